import json
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweir.llm import bpe, queries
from logweir.llm.vocabularies import vocabulary_file
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_prose,
    with_conflicting_columns,
)

_EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u2000",
    "'s",
    "'LL",
    "'",
    "e\u0301",
    "\u0301",
    "Σ",
    "İ",
    "ß",
]
_EDGE_CASE_FRAGMENTS += [
    "aaaa",
    "J",
    "12",
    "!",
    ".",
    "=",
    "\u0338",
    "<|endoftext|>",
    "<|startoftext|>",
]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=6)
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.Codec, Tokenizer]:
    path = vocabulary_file(request.param)
    return bpe.Codec(path), Tokenizer.from_file(str(path))


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, tokenizer = both
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(encoded) == [
        tokenizer.decode(token_ids, skip_special_tokens=False)
        for token_ids in encoded.to_pylist()
    ]


def test_merges_lowest_rank_first_and_skips_stale_entries():
    a, b, c, bc, ab, aa = range(6)
    ranks = [{b: 1, a: 2}, {c: 0}, {}, {}, {}, {}]
    merged_ids = [bc, ab, aa]
    assert bpe.merge_symbols([a, b, c, a, b], ranks, merged_ids) == [a, bc, ab]
    assert bpe.merge_symbols([a] * 5, ranks, merged_ids) == [aa, aa, a]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 50)
    path = vocabulary_file("word_bpe_49k.json")
    text = generate_prose(2000, 0)
    codec = bpe.Codec(path)
    assert codec.encode(pa.array([text])).to_pylist() == [
        Tokenizer.from_file(str(path)).encode(text).ids
    ]
    assert len(codec._word_ids) <= 50


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(spark):
    path = vocabulary_file("byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, generate_prose(200_000, 0)),
        (99, "ab" * 100_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "token_ids")
    encoded_df = bpe.encode(docs_df, path, keep=["doc_id", "token_ids"])
    assert_rows_equal(
        bpe.decode(encoded_df, path), [(doc_id, text or "") for doc_id, text in rows]
    )
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6, 65])], "doc_id int, token_ids array<int>"
    )
    assert_rows_equal(bpe.decode(invalid_ids_df, path), [(1, ""), (2, "ab")])
    assert bpe.encode(documents(spark, []), path).count() == 0


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Codec(tmp_path / "other.json")


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)
