"""Exact substring deduplication with suffix arrays: remove passages that also occur in an earlier document.

A *window* is a substring of ``min_bytes`` bytes from one document. The algorithm has three stages:

1. **Sharding.** A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so equal windows share
   an anchor. Windows are partitioned by ``home``, the first document containing their anchor, and adjacent windows with
   the same ``home`` are shuffled as one passage. Windows whose anchor is in no other document cannot match and are skipped.
2. **Suffix arrays.** Each shard builds a suffix array over its passages. Common prefixes of ``min_bytes`` identify
   groups of equal windows, in which all but those from the first document are duplicates.
3. **Merging.** A skewed ``home`` key is salted across several shards. Each emits its remaining windows as sorted runs,
   which are merged by binary search to find cross-shard duplicates.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logweir.llm.arrays import (
    to_binary_array,
    to_list_array,
    flat_bytes,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    to_python_list,
    run_boundaries,
    mix64,
)
from logweir.llm.batches import arrow_schema, map_rows, quoted, sanitize_text
from logweir.llm.census import KeyCounts, first_occurrence_rows, map_with_global_counts
from logweir.llm.suffix_arrays import lcp_array, merge_runs, suffix_array
from logweir.operators.lookups import lookup_join
from logweir.sources.workspace import materialize, materialize_result

SHARD_BYTES = 1 << 19

# Number of windows hashed per chunk. Also an approximate upper bound on the windows per passage.
_STRIDE = 1 << 15

# ``version`` distinguishes rows with the same id but different text.
_PASSAGES_SCHEMA = (
    "home bigint, doc_id bigint, version bigint, start bigint, bytes binary"
)
_SPANS_SCHEMA = "doc_id bigint, version bigint, start bigint, stop bigint"
_RUNS_SCHEMA = "home bigint, part bigint, windows binary, places binary"
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("version", "<i8"), ("start", "<i4")])


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with each run's position in the block and anchor code."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    codes: np.ndarray


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask over the bytes of concatenated texts, true where a full window within one text starts."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - min_bytes + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from length 1 to ``width`` by repeatedly combining it with a shifted copy."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring starting at each position."""
    steps = _doubling_steps(width)
    hashes = mix64(np.arange(256))[data]
    for step, factor in zip(steps, mix64(np.arange(len(steps))) | 1):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute each window's anchor, which is never 0.

    Substrings of 60% of a window rarely match by chance, but still let adjacent windows share an anchor.
    """
    width = ceil(0.6 * min_bytes)
    anchors = _string_hashes(data, width)
    for step in _doubling_steps(min_bytes - width + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    return anchors | 1


def _count_anchors(
    block: pa.RecordBatch, min_bytes: int
) -> tuple[KeyCounts, _AnchorRuns]:
    """Return the document frequency of each anchor in a block, capped at 2, and the anchor runs."""
    offsets, data = flat_bytes(block["text"])
    is_window_start = _window_start_mask(offsets, min_bytes)
    run_chunks = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start in range(0, len(data) - min_bytes + 1, _STRIDE):
        anchors = _compute_anchors(
            data[start : start + _STRIDE + min_bytes - 1], min_bytes
        )
        anchors *= is_window_start[start : start + len(anchors)]
        bounds = run_boundaries(anchors)
        valid_runs = np.flatnonzero(anchors[bounds[:-1]])
        run_chunks.append(
            (
                start + bounds[valid_runs],
                start + bounds[valid_runs + 1],
                anchors[bounds[valid_runs]],
            )
        )
    starts, stops, anchors = map(np.concatenate, zip(*run_chunks))
    rows = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    codes, unique_anchors = pd.factorize(anchors)
    first_rows = first_occurrence_rows(codes, rows)
    counts = np.ones(len(unique_anchors), np.int64)
    counts[codes[rows != first_rows[codes]]] = 2
    return KeyCounts(
        mix64(unique_anchors), counts, block["doc_id"].to_numpy()[first_rows]
    ), _AnchorRuns(rows, starts, stops, codes)


def _extract_shared_passages(
    block: pa.RecordBatch, tally: KeyCounts, stretches: _AnchorRuns, min_bytes: int
) -> dict:
    """Extract windows whose anchor occurs in multiple documents, merging adjacent ones with the same ``home``."""
    offsets, data = flat_bytes(block["text"])
    shared_runs = np.flatnonzero(tally.counts[stretches.codes] > 1)
    rows, starts, stops, codes = (column[shared_runs] for column in stretches)
    home_ids = tally.firsts[codes]
    bounds = run_boundaries(
        rows, home_ids, shared_runs - np.arange(len(shared_runs)), starts // _STRIDE
    )
    first, last = bounds[:-1], bounds[1:] - 1
    return {
        "home": home_ids[first],
        "doc_id": block["doc_id"].take(rows[first]),
        "version": block["version"].take(rows[first]),
        "start": starts[first] - offsets[rows[first]],
        "bytes": [
            data[start : stop + min_bytes - 1].tobytes()
            for start, stop in zip(starts[first], stops[last])
        ],
    }


def _occurs_in_earlier_doc(doc_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag each window whose group of equal windows contains a smaller ``doc_id``."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, bounds[:-1]), np.diff(bounds)
    )


def _windows_to_spans(
    doc_ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, min_bytes: int
) -> dict:
    """Merge each run of consecutive windows into a single byte span."""
    bounds = run_boundaries(doc_ids, versions, starts - np.arange(len(starts)))
    first = bounds[:-1]
    last = bounds[1:] - 1
    starts = starts.astype(np.int64)
    return dict(
        doc_id=doc_ids[first],
        version=versions[first],
        start=starts[first],
        stop=starts[last] + min_bytes,
    )


def _partition_sorted_windows(
    data: np.ndarray,
    windows: np.ndarray,
    locations: np.ndarray,
    n_partitions: int,
    min_bytes: int,
) -> dict:
    """Hash-partition sorted windows by content into ``n_partitions`` runs, preserving the sort order."""
    partition_ids = (
        mix64(_string_hashes(data, min_bytes)[windows]) % n_partitions
    ).astype(np.int64)
    order = np.argsort(partition_ids, kind="stable")
    bounds = run_boundaries(partition_ids[order])
    return {
        "part": partition_ids[order[bounds[:-1]]],
        "windows": to_binary_array(
            bounds * min_bytes, sliding_window_view(data, min_bytes)[windows[order]]
        ),
        "places": to_binary_array(bounds, locations[order]),
    }


def _search_shard(passages: pa.Table, min_bytes: int, schema: pa.Schema) -> pa.Table:
    """Find a shard's duplicate spans. For a salted ``home`` key, also emit sorted runs for the cross-shard merge."""
    offsets, data = flat_bytes(passages["bytes"].combine_chunks())
    doc_ids, versions, starts = (
        passages[name].to_numpy() for name in ("doc_id", "version", "start")
    )
    passage_ids = segment_ids(np.diff(offsets))
    shifts = starts - offsets[:-1]

    def get_locations(
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = passage_ids[positions]
        return doc_ids[rows], versions[rows], positions + shifts[rows]

    suffixes = suffix_array(data, min_bytes)
    group_ids = np.cumsum(lcp_array(data, suffixes, min_bytes) < min_bytes)
    is_window = _window_start_mask(offsets, min_bytes)[suffixes]
    windows = suffixes[is_window]
    is_duplicate = _occurs_in_earlier_doc(
        doc_ids[passage_ids[windows]], run_boundaries(group_ids[is_window])
    )
    duplicate_starts = np.flatnonzero(np.bincount(windows[is_duplicate]))
    tables = [
        schema.empty_table(),
        pa.table(_windows_to_spans(*get_locations(duplicate_starts), min_bytes)),
    ]
    if n_shards := passages["shards"][0].as_py():
        remaining = windows[~is_duplicate]
        runs = _partition_sorted_windows(
            data,
            remaining,
            np.rec.fromarrays(get_locations(remaining), _LOCATION_DTYPE),
            n_shards,
            min_bytes,
        )
        tables.append(
            pa.table(
                {
                    "home": np.full(len(runs["part"]), passages["home"][0].as_py()),
                    **runs,
                }
            )
        )
    return pa.concat_tables(tables, promote_options="default")


def _merge_shards(runs: pa.Table, min_bytes: int) -> pa.Table:
    """Merge sorted runs and return the spans of windows that occur in an earlier document in another shard."""
    offsets, data = flat_bytes(runs["windows"].combine_chunks())
    windows = data.view(f"S{min_bytes}")
    order = merge_runs(windows, np.diff(offsets) // min_bytes)
    locations = flat_bytes(runs["places"].combine_chunks())[1].view(_LOCATION_DTYPE)[
        order
    ]
    duplicates = locations[
        _occurs_in_earlier_doc(locations["doc_id"], run_boundaries(windows[order]))
    ]
    duplicates = duplicates[np.lexsort([duplicates["start"], duplicates["doc_id"]])]
    return pa.table(
        _windows_to_spans(
            duplicates["doc_id"], duplicates["version"], duplicates["start"], min_bytes
        )
    )


def _assign_shards(passages: DataFrame, shard_bytes: int) -> DataFrame:
    """Add the shard key (``crowded_home``, ``shard``) and, for skewed ``home`` keys, the shard count ``shards``."""
    key_sizes = materialize(
        passages.groupBy("home").agg(F.sum(octet_length("bytes")).alias("size"))
    )
    is_skewed = col("size") > shard_bytes
    unskewed_bytes = key_sizes.where(~is_skewed).agg(F.sum("size")).first()[0] or 1
    skewed_keys = materialize(
        key_sizes.where(is_skewed).select(
            "home", F.ceil(col("size") / shard_bytes).alias("shards")
        )
    )
    default_shard = pmod(xxhash64("home"), lit(ceil(4 * unskewed_bytes / shard_bytes)))
    return lookup_join(passages, skewed_keys, ["home"], "left").withColumns(
        {
            "crowded_home": when(col("shards").isNotNull(), col("home")),
            "shard": coalesce(
                pmod(xxhash64("doc_id", "start"), "shards"), default_shard
            ),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the sorted duplicate ``spans`` of each document that has any. Spans may overlap."""
    count_fn = partial(_count_anchors, min_bytes=min_bytes)
    extract_fn = partial(_extract_shared_passages, min_bytes=min_bytes)
    passages = materialize(
        map_with_global_counts(texts, count_fn, extract_fn, _PASSAGES_SCHEMA)
    )
    combined_schema = arrow_schema(f"{_SPANS_SCHEMA}, {_RUNS_SCHEMA}")

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, min_bytes, combined_schema)

    def merge_shards(runs: pa.Table) -> pa.Table:
        return _merge_shards(runs, min_bytes)

    shards = _assign_shards(passages, shard_bytes).groupBy("crowded_home", "shard")
    shard_results = materialize(
        shards.applyInArrow(search_shard, f"{_SPANS_SCHEMA}, {_RUNS_SCHEMA}")
    )
    local_spans = shard_results.where("part IS NULL").select(
        "doc_id", "version", "start", "stop"
    )
    runs = shard_results.where("part IS NOT NULL").select(
        "home", "part", "windows", "places"
    )
    spans = local_spans.unionByName(
        runs.groupBy("home", "part").applyInArrow(merge_shards, _SPANS_SCHEMA)
    )
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return spans.groupBy("doc_id", "version").agg(sorted_spans.alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array, as_bytes: bool) -> list:
    """Merge overlapping or adjacent spans and remove them from the texts."""
    rows = segment_ids(list_lengths(spans))
    flat_spans = spans.flatten()
    starts, stops = (
        flat_spans.field("start").to_numpy(),
        flat_spans.field("stop").to_numpy(),
    )
    bounds = run_boundaries(rows, np.cumsum(starts > np.roll(stops, 1)))
    rows, starts, stops = rows[bounds[:-1]], starts[bounds[:-1]], stops[bounds[1:] - 1]
    output_texts = to_python_list(texts.cast(pa.binary()))
    original_sizes = list(map(len, output_texts))
    for first, last in pairwise(run_boundaries(rows).tolist()):
        text = output_texts[rows[first]]
        segments = [
            text[a:b]
            for a, b in zip([0, *stops[first:last]], [*starts[first:last], len(text)])
        ]
        output_texts[rows[first]] = b"".join(
            segments
            if as_bytes
            else (segment.decode(errors="ignore").encode() for segment in segments)
        )
    removed_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return [
        original_sizes,
        np.bincount(rows, stops - starts, len(output_texts)).astype(np.int64),
        to_list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(output_texts))),
            removed_spans,
        ),
        pa.array(output_texts, pa.binary()),
    ]


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    keep: Sequence[str] = ("doc_id",),
    as_bytes: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Returns one row per input row: the ``keep`` columns, ``n_bytes``, ``n_removed``, the maximal ``removed`` spans as
    byte offsets, and the remaining ``text``. If a span splits a multi-byte character, its other bytes are dropped too;
    with ``as_bytes`` they are retained and ``text`` is binary. Matching uses the original text, before any removal.

    Null texts are treated as empty, and texts are never truncated. Duplicates within a document or between rows with
    the same ``doc_id`` are retained. Rows with a null id pass through and are excluded from matching.
    Columns not in ``keep`` are dropped, and output columns replace ``keep`` columns of the same name.
    Empty input returns an empty DataFrame.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    versioned_docs = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(sanitize_text()).alias("version"),
        sanitize_text().alias("text"),
        struct(*map(quoted, keep)).alias("kept"),
    )
    texts = versioned_docs.drop("kept").where("doc_id IS NOT NULL")
    spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(texts, min_bytes, shard_bytes)
    )
    schema_prefix = "n_bytes bigint, n_removed bigint, removed array<struct<start bigint, stop bigint>>, text "
    deduplicated = map_rows(
        versioned_docs.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left"),
        ["kept"] if keep else [],
        [col("text"), col("spans")],
        partial(_remove_spans, as_bytes=as_bytes),
        schema_prefix + ("binary" if as_bytes else "string"),
    )
    output_cols = deduplicated.drop("kept").columns
    return deduplicated.select(
        *(
            col("kept")[name].alias(name)
            for name in keep
            if name.lower() not in output_cols
        ),
        *output_cols,
    )
