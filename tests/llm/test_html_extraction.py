import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import queries
from logweir.llm.boosting import fit_forest
from logweir.llm.dom import parse_pages
from logweir.llm.dom_features import node_features
from logweir.llm.html_extraction import (
    generate_training_pages,
    decode_tree,
    extract_main_text,
    fit_extractor,
)
from tests.comparing import assert_rows_equal, records, read_table_records
from tests.llm.corpora import generate_prose, with_conflicting_columns

_PAGES_SCHEMA = "page_id bigint, url string, html string"

# Hand-written layouts with synthetic text. None of them appear in the model's training data.
_A, _B, _C, _OTHER = (
    " ".join(generate_prose(n_words, n_words).split()) for n_words in (70, 45, 12, 90)
)
_MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
_BODY_HTML = f"<h1>The headline</h1><p>{_A}</p><p>{_B}</p><p>{_C}</p>"
_EXPECTED_MAIN_TEXT = f"The headline\n{_A}\n{_B}\n{_C}"
_LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav>{_MENU_HTML}</nav></header><main><article>{_BODY_HTML}</article>
        <aside><h2>About</h2><p>{_OTHER}</p></aside></main><footer><p>All rights reserved.</p></footer>""",
    "classes": f"""<div id="cookieBanner">We use cookies on this site. <button>Accept</button></div>
        <div class="top-menu">{_MENU_HTML}</div><div class="entry-content">{_BODY_HTML}</div>
        <div class="sidebar"><p>{_OTHER}</p></div><div id="footer">Imprint and contact.</div>""",
    "nameless": f"""<div><div>{_MENU_HTML}</div></div><div><div>{_BODY_HTML}</div><div><h3>More</h3>{_MENU_HTML}</div></div>
        <div>&copy; 2024 Example. <a href="/p">Privacy</a></div>""",
    "long comments": f"""<article>{_BODY_HTML}<section id="comments"><h2>3 comments</h2>
        {f'<article class="comment"><b>Reader</b><p>{_OTHER}</p></article>' * 3}
        <form><label>Name</label><textarea>Your words</textarea></form></section></article>""",
    "nameless comments": f"""<div>{_MENU_HTML}</div><div class="a">{_BODY_HTML}</div><div class="b"><h3>Readers say</h3>
        {f'<div class="c"><div>Reader, 2 May</div><p>{_OTHER}</p><a href="#">Reply</a></div>' * 4}</div>""",
    "interrupted": f"""<nav>{_MENU_HTML}</nav><article><header><h1>The headline</h1></header><p>{_A}</p>
        <div class="advert"><p>Buy one now and get another for free.</p></div><p>{_B}</p>
        <script>document.write("<p>no</p>")</script><p hidden>no</p><p>{_C}</p>
        <div class="share"><a href="#">Share</a> <a href="#">Print</a></div></article>""",
    "joined names": f"""<div id="mainmenu">{_MENU_HTML}</div><div id="cookiebar"><p>{_OTHER}</p></div>
        <div id="maincontent">{_BODY_HTML}</div><div id="rightsidebar"><p>{_OTHER}</p></div>
        <div id="usercomments"><p>{_OTHER}</p><p>{_OTHER}</p></div><div id="pagefooter"><p>Imprint.</p></div>""",
    "inline adverts": f"""<nav>{_MENU_HTML}</nav><article><h1>The headline</h1><p>{_A}</p>
        <ins class="adslot"><b>Buy one now</b> and get another for free.</ins><p>{_B}</p>
        <span class="sponsored">{_OTHER}</span> <p>{_C}</p></article>""",
    "table": f"<table><tr><td>{_MENU_HTML}<td>{_BODY_HTML}<tr><td colspan=2>&copy; Example</table>",
    "inside a form": f'<form id="all"><div class="nav">{_MENU_HTML}</div><div id="content">{_BODY_HTML}</div></form>',
    "bare": _BODY_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_training_pages(spark))


def _extract_texts(spark, model, pages: list[str | None]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, None, page) for page_id, page in enumerate(pages)], _PAGES_SCHEMA
    )
    rows = records(
        extract_main_text(with_conflicting_columns(pages_df, "text", "n_chars"), model)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return [row["text"] for row in rows]


def test_extracts_article_from_hand_written_layouts(spark, model):
    assert dict(
        zip(_LAYOUTS, _extract_texts(spark, model, list(_LAYOUTS.values())))
    ) == dict.fromkeys(_LAYOUTS, _EXPECTED_MAIN_TEXT)


def test_inline_element_with_class_or_id_does_not_split_sentence():
    nodes = parse_pages(
        [
            '<div>See <a class="related">this</a> too</div><h2><span id="discussion">Talk</span></h2>'
        ]
    )
    assert nodes.texts == ["", "", "See this too", "", "Talk"] and not nodes.hints.any()


def test_hint_keywords_do_not_match_inside_unrelated_words():
    assert not parse_pages(
        ['<div class="commentary football platform history research address">x</div>']
    ).hints.any()


def test_high_precision_and_recall_on_held_out_layouts(spark, model):
    rows = records(
        extract_main_text(
            generate_training_pages(spark, 500, seed=10**6), model, keep=["main_text"]
        )
    )
    extracted, expected = (
        {line for row in rows for line in row[column].splitlines()}
        for column in ("text", "main_text")
    )
    precision, recall = (
        len(extracted & expected) / len(blocks) for blocks in (extracted, expected)
    )
    assert min(precision, recall) >= 0.975


def test_handles_html_entities_whitespace_and_edge_case_pages(spark, model):
    paragraphs = [f"{_A} {index}" for index in range(5000)]
    entities_html = f"<article><p>{_A}<p> caf&eacute; &amp;\n\t<b>cr</b>&#232;me &lt;b&gt; &#x1F600; <br>{_B}"
    cases = [
        (None, ""),
        ("", ""),
        ("<!-- nothing --><style>p {}</style>", ""),
        (f"<nav>{_MENU_HTML}</nav><footer>Contact us.</footer>", ""),
        (entities_html, f"{_A}\ncafé & crème <b> 😀\n{_B}"),
        (_A, _A),
        (_A, _A),
        ("<div>" * 20_000 + _BODY_HTML, _EXPECTED_MAIN_TEXT),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    assert _extract_texts(spark, model, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert _extract_texts(spark, model, []) == []


_TAGS = [
    f"<{slash}{tag}>"
    for tag in "p div b a li td tr ul script svg h1 br".split()
    for slash in ("", "/")
]
_MALFORMED_HTML_STRATEGY = st.lists(
    st.sampled_from([*_TAGS, "x ", "<", "&", "<![", "<![if x]>", "<p hidden>", "</>"])
).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_MALFORMED_HTML_STRATEGY, min_size=1, max_size=3))
def test_malformed_html_produces_valid_tree_and_finite_features(pages):
    nodes = parse_pages(pages)
    index = np.arange(len(nodes.parent))
    assert np.all(
        (nodes.parent <= index)
        & (index < nodes.end)
        & (nodes.end <= nodes.end[nodes.parent])
    )
    assert np.isfinite(node_features(nodes)).all()
    assert np.array_equal(
        node_features(nodes),
        np.concatenate([node_features(parse_pages([page])) for page in pages]),
    )


def test_decode_tree_finds_highest_scoring_consistent_labeling():
    nodes = parse_pages(["<div><p>a</p>b<div></div></div><div>c<br>d</div>"])
    rng = np.random.default_rng(0)

    def is_consistent(labels) -> bool:
        parents_of_selected = {
            nodes.parent[node] for node in range(1, len(labels)) if labels[node]
        }
        return all(
            labels[node] == (node in parents_of_selected)
            for node in range(len(labels))
            if not nodes.texts[node]
        )

    valid_labelings = np.array(
        list(filter(is_consistent, product([False, True], repeat=len(nodes.texts))))
    )
    for logits in rng.normal(size=(200, len(nodes.texts))):
        assert (
            decode_tree(nodes, logits)
            == valid_labelings[np.argmax(valid_labelings @ logits)].tolist()
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    targets = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    forest = fit_forest(features[:5000], targets[:5000])
    assert np.mean((forest.logits(features[5000:]) > 0) == targets[5000:]) > 0.95


def test_main_texts_query_extracts_article_from_each_sample_page(spark, data_root):
    expected = []
    for page in read_table_records(str(data_root / "sf0.1"), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, str(data_root / "sf0.1")), expected)
