import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import queries
from logweir.llm.repeated_passages import remove_repeated_passages
from logweir.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from tests.comparing import assert_rows_equal, records
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)

_REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abababababab", b"a" * 20]),
    max_size=40,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    _REPETITIVE_BYTES_STRATEGY.map(b"".join), st.sampled_from([2, 7, 14, 20, 50, 1000])
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert lcp_array(data, suffixes, depth).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), min_size=1))
def test_merges_sorted_runs(runs):
    keys = np.array([key for run in runs for key in run])
    order = merge_runs(keys, list(map(len, runs)))
    assert sorted(order) == list(range(len(keys))) and keys[order].tolist() == sorted(
        keys
    )


def _assert_matches_brute_force(docs_df, texts, width, **options):
    result_rows = records(
        remove_repeated_passages(docs_df, width, as_bytes=True, **options)
    )
    actual = {
        row["doc_id"]: (
            [(span["start"], span["stop"]) for span in row["removed"]],
            row["text"],
        )
        for row in result_rows
    }
    assert len(result_rows) == len(texts) and actual == brute_force.without_repeats(
        texts, width
    )
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["text"]) for row in result_rows
    )


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 19])
def test_deduplication_matches_brute_force_within_and_across_shards(spark, shard_bytes):
    shared_text = generate_prose(60, 0)
    long_text = generate_prose(15_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 40, 2),
        "é" * 40,
        "èé" + "é" * 40,
        shared_text + shared_text,
    ]
    texts += [
        f"{generate_prose(30, seed)} {replace_random_words(shared_text, seed % 3, seed)} {generate_prose(9, -seed)}"
        for seed in range(3, 90)
    ]
    texts += [
        shared_text[:49],
        shared_text[:30],
        shared_text[30:60],
        shared_text.encode()[:50].decode(errors="ignore"),
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts)
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts_by_id), "spans", "version", "kept", "n_bytes"
    )
    _assert_matches_brute_force(docs_df, texts_by_id, 50, shard_bytes=shard_bytes)


def test_short_windows_in_a_small_alphabet_match_brute_force(spark):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices("ab\0", k=rng.randrange(120)))
        for doc_id in range(80)
    }
    _assert_matches_brute_force(documents(spark, texts), texts, 9, shard_bytes=300)


def test_removal_preserves_valid_utf8_and_ignores_matches_with_same_or_null_id(spark):
    shared_text = generate_prose(20, 5)
    rows = [
        (1, f"{shared_text}é"),
        (1, f"{shared_text}é"),
        (2, f"{shared_text}è!"),
        (2, "short"),
        (None, shared_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "n_removed")
    deduplicated_df = remove_repeated_passages(
        docs_df, keep=["doc_id", "odd.name", "n_removed"]
    ).drop("n_bytes", "removed")
    unchanged_rows = [
        (doc_id, "clash", 0, text) for doc_id, text in rows if not text.endswith("!")
    ]
    assert_rows_equal(
        deduplicated_df,
        [*unchanged_rows, (2, "clash", len(shared_text.encode()) + 1, "!")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, (spans, retained_bytes) in brute_force.without_repeats(
        sample_texts, 50
    ).items():
        n_bytes = len((sample_texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(queries.passage_dedup(spark, sample_dir), expected)
