import random
from collections import Counter

import numpy as np
import pytest

from logweir.llm import queries
from logweir.llm.jaccard_join import (
    choose_prefix_matches,
    near_duplicate_groups,
    similar_pairs,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def _make_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate edge cases, a large near-duplicate group, a chain with dissimilar ends, and a pair at the threshold."""
    base_text = generate_prose(200, 0)
    long_text = generate_prose(20_000, 1)
    chain = [generate_prose(150, 2)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    unique_words = [f"w{i}" for i in range(24)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 50, 0).upper(),
        *chain,
    ]
    texts += [replace_random_words(base_text, seed % 8, seed) for seed in range(120)]
    texts += [" ".join(unique_words[:length]) for length in (24, 20)] + [
        " ".join(unique_words[5:])
    ]
    return dict(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))


def _make_small_vocabulary_corpus() -> dict[int, str]:
    """Generate texts from a small vocabulary, so every shingle is frequent and pivots miss many similar pairs."""
    rng = random.Random(3)
    return {
        doc_id: " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 14)))
        for doc_id in range(250)
    }


@pytest.mark.parametrize(
    "texts, width, threshold",
    [
        (_make_near_duplicate_corpus(), 5, 0.8),
        (_make_small_vocabulary_corpus(), 1, 0.7),
    ],
)
def test_groups_match_brute_force(spark, texts, width, threshold):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "size", "label", "component_id"
    )
    assert_rows_equal(
        near_duplicate_groups(docs_df, width, threshold),
        brute_force.groups(texts, width, threshold),
    )


def test_similarity_join_finds_all_pairs(spark):
    texts = _make_small_vocabulary_corpus() | {-1: None}
    shingle_sets = {
        doc_id: brute_force.shingle_set(text, 1) for doc_id, text in texts.items()
    }
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingle_sets if shingle_sets[other_id] == shingles
        )
        for doc_id, shingles in shingle_sets.items()
    }
    expected = brute_force.find_similar_pairs(shingle_sets, 0.6)
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    pairs_df, members_df = similar_pairs(documents(spark, texts), 1, 0.6)
    assert_rows_equal(
        pairs_df,
        [
            (a, b, expected[a, b])
            for a, b in expected
            if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ],
    )
    assert_rows_equal(
        members_df,
        [(doc_id, canonical_ids[doc_id], degrees[doc_id]) for doc_id in texts],
    )


def test_prefix_is_extended_only_while_posting_lists_are_short():
    assert choose_prefix_matches(np.array([50] * 100), 80) > 2
    assert choose_prefix_matches(np.array([2] * 21 + [10_000] * 79), 80) == 1
    assert choose_prefix_matches(np.array([50]), 1) == 1


def test_duplicate_ids_share_a_node_and_null_ids_have_no_component(spark):
    rows = [(7, "a b"), (7, "a b"), (7, "c d"), (3, "C d"), (9, "a b"), (None, "a b")]
    expected = [(doc_id, 1, doc_id and 3) for doc_id, _ in rows]
    assert_rows_equal(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.jaccard_groups(spark, sample_dir),
        brute_force.groups(sample_texts, 4, 0.85),
    )
