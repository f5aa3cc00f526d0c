"""Compute corpus-wide counts for each document's words, shingles or anchors.

Exploding a corpus into one row per key and joining the counts back would shuffle many times its size. Instead,
documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys and packs them into
one row per bucket for global aggregation. Totals are sent back only for keys that also occur elsewhere. This avoids
skew: a key in every document costs one entry per block, and no task handles more than about a block's worth of keys.
"""

from collections.abc import Callable
from math import ceil
from typing import Any, Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from logweir.llm.arrays import (
    to_list_array,
    list_lengths,
    segment_ids,
    concat_ranges,
    run_boundaries,
)
from logweir.llm.batches import arrow_schema

BLOCK_BYTES = 4 << 20

_ROW_BYTES = 64
_TOTALS_SCHEMA = (
    "block bigint, slots array<int>, counts array<bigint>, firsts array<bigint>"
)


class KeyCounts(NamedTuple):
    """The 64-bit ``hashes`` of a block's distinct keys, and the ``counts`` to aggregate.

    ``firsts``, if given, holds each key's first occurrence and is aggregated by taking the minimum. If ``words`` is
    given, the words are the keys and the totals are exact. Otherwise, 32 bits of the hash identify a key within its
    bucket. About one key in several thousand then collides with another, the same one in every block, and shares its
    totals. Counts are therefore never too low, and first occurrences never too late.
    """

    hashes: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray | None = None
    words: pa.Array | None = None


def first_occurrence_rows(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the row in which each code first appears. Codes must be numbered in order of first appearance."""
    return rows[run_boundaries(np.maximum.accumulate(codes))[:-1]]


def _bucket_keys(
    key_counts: KeyCounts, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return key indices sorted by bucket, and their bucket ids. A key's position in this order is its *slot*."""
    buckets = ((key_counts.hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _optional_lists(
    offsets: np.ndarray, values: np.ndarray | None, indices: np.ndarray
) -> pa.Array:
    return (
        pa.nulls(len(offsets) - 1, pa.list_(pa.int64()))
        if values is None
        else to_list_array(offsets, values[indices])
    )


def _build_count_requests(
    block_id: int, key_counts: KeyCounts, n_buckets: int
) -> pa.Table:
    order, buckets = _bucket_keys(key_counts, n_buckets)
    offsets = run_boundaries(buckets)
    keys = (
        key_counts.hashes[order].astype(np.int32)
        if key_counts.words is None
        else key_counts.words.take(order)
    )
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int64),
            "block": np.full(len(offsets) - 1, block_id),
            "first_slot": offsets[:-1],
            "keys": to_list_array(offsets, keys),
            "counts": to_list_array(offsets, key_counts.counts[order].astype(np.int64)),
            "firsts": _optional_lists(offsets, key_counts.firsts, order),
        }
    )


def _aggregate_bucket(questions: pa.Table) -> pa.Table:
    """Aggregate a bucket's count requests and return, per block, the totals of its keys requested more than once."""
    keys, counts, firsts = (
        questions[name].combine_chunks() for name in ("keys", "counts", "firsts")
    )
    sizes = list_lengths(keys)
    codes = keys.flatten().dictionary_encode().indices.to_numpy()
    shared_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    totals = np.zeros(len(codes), np.int64)
    global_firsts = None
    np.add.at(totals, codes[shared_idx], counts.flatten().to_numpy()[shared_idx])
    if not firsts.null_count:
        global_firsts = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(
            global_firsts, codes[shared_idx], firsts.flatten().to_numpy()[shared_idx]
        )
    request_rows = segment_ids(sizes)[shared_idx]
    offsets = run_boundaries(request_rows)
    return pa.table(
        {
            "block": questions["block"].take(request_rows[offsets[:-1]]),
            "slots": to_list_array(
                offsets,
                concat_ranges(questions["first_slot"].to_numpy(), sizes)[
                    shared_idx
                ].astype(np.int32),
            ),
            "counts": to_list_array(offsets, totals[codes[shared_idx]]),
            "firsts": _optional_lists(offsets, global_firsts, codes[shared_idx]),
        }
    )


def _apply_global_counts(
    key_counts: KeyCounts, totals: pa.Table, n_buckets: int
) -> KeyCounts:
    def flatten_column(name: str) -> np.ndarray:
        return totals[name].combine_chunks().flatten().to_numpy()

    shared_idx = _bucket_keys(key_counts, n_buckets)[0][flatten_column("slots")]
    counts = key_counts.counts.astype(np.int64)
    firsts = None
    counts[shared_idx] = flatten_column("counts")
    if key_counts.firsts is not None:
        firsts = key_counts.firsts.copy()
        firsts[shared_idx] = flatten_column("firsts")
    return key_counts._replace(counts=counts, firsts=firsts)


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    """Sort a block by all columns so that both passes see the same row order, regardless of shuffle order."""
    return (
        block.sort_by([(name, "ascending") for name in block.column_names])
        .combine_chunks()
        .to_batches()[0]
    )


def map_with_global_counts(
    docs: DataFrame,
    count_keys: Callable[[pa.RecordBatch], tuple[KeyCounts, Any]],
    finalize: Callable[[pa.RecordBatch, KeyCounts, Any], dict],
    schema: str,
    key_type: Literal["hashes", "words"] = "hashes",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute rows of ``schema`` from blocks of ``docs`` and the corpus-wide totals of their keys.

    ``docs`` must have ``doc_id`` as its first column and a non-null ``text`` column. Each block is sorted by all
    columns and includes its id in a ``block`` column. ``count_keys`` returns the block's local key counts and any
    state that ``finalize`` needs. ``finalize`` receives the block, the key counts updated with corpus-wide totals,
    and that state, and returns the output columns by name.
    """
    total_bytes = (
        docs.agg(F.sum(octet_length("text") + lit(_ROW_BYTES).cast("bigint"))).first()[
            0
        ]
        or 0
    )
    n_blocks = max(
        ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    result_schema = arrow_schema(schema)

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), count_keys(_sort_block(block))[0], n_blocks
        )

    def finalize_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        batch = _sort_block(block)
        key_counts, state = count_keys(batch)
        return pa.table(
            finalize(batch, _apply_global_counts(key_counts, totals, n_blocks), state),
            result_schema,
        )

    blocks = docs.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    ).groupBy("block")
    requests_df = blocks.applyInArrow(
        build_requests,
        f"bucket bigint, block bigint, first_slot bigint, keys array<{'string' if key_type == 'words' else 'int'}>, "
        "counts array<bigint>, firsts array<bigint>",
    )
    totals_df = requests_df.groupBy("bucket").applyInArrow(
        _aggregate_bucket, _TOTALS_SCHEMA
    )
    return blocks.cogroup(totals_df.groupBy("block")).applyInArrow(
        finalize_block, schema
    )
