"""An exact Jaccard self-join on word shingles, with adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency across the corpus. Two sets with an overlap of at least *a* share
*m* shingles among their first ``size - a + m``. A larger *m* scans more postings but leaves fewer candidates to verify,
so each document uses the ``matches`` value with the lowest estimated cost and extends its prefix accordingly.
A pair must share at least as many prefix shingles as the smaller of its two ``matches`` values.

Shingles are compared by 64-bit hashes. Only a hash collision within a pair of documents could change a result.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from logweir.llm.arrays import to_list_array, lengths_to_offsets, segment_ids, mix64
from logweir.llm.batches import sanitize_text
from logweir.llm.census import KeyCounts, map_with_global_counts
from logweir.llm.words import hash_strings, split_words
from logweir.operators.graphs import find_connected_components
from logweir.operators.lookups import lookup_join, salted_join
from logweir.sources.workspace import materialize, materialize_result

_MAX_MATCHES = 4

# Cost of verifying a candidate, in units of scanned postings: a fixed cost per pair plus a cost per shingle.
_PAIR_COST, _SHINGLE_COST = 4.0, 0.05

_POSTINGS_PER_TILE = 1000

_SETS_SCHEMA = "doc_id bigint, size bigint, digest binary, matches int, prefix_length int, shingles array<bigint>"
_OTHER_DOC_STRUCT = "struct(doc_id, size, shared, size - position AS rest, matches)"
_HIGHER_IS_BETTER_FIELDS = ("shared", "rest", "matches")


class _Shingles(NamedTuple):
    """Distinct shingles of each document in a batch, encoded as indices into the batch's ``KeyCounts``."""

    sizes: np.ndarray
    codes: np.ndarray


def _count_shingles(block: pa.RecordBatch, width: int) -> tuple[KeyCounts, _Shingles]:
    """Compute the document frequency of each shingle in a batch."""
    words = split_words(pc.ascii_lower(block["text"]))
    # Zero-pad each text so that shingles never span documents and a text shorter than the width yields one shingle.
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * (len(block) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.rows] = hash_strings(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset, factor in enumerate(mix64(np.arange(width)) | 1):
        hashes += padded[offset : offset + len(hashes)] * factor
    starts = words.offsets[:-1] + padding * np.arange(len(block))
    stops = starts + np.maximum(words.per_text - padding, words.per_text > 0)
    sets = [
        pd.unique(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    codes, unique_hashes = pd.factorize(np.concatenate(sets))
    return KeyCounts(unique_hashes, np.bincount(codes)), _Shingles(
        np.fromiter(map(len, sets), np.int64), codes
    )


def choose_prefix_matches(frequencies: np.ndarray, min_overlap: int) -> int:
    """Return the lowest-cost number of required prefix matches, given a document's sorted shingle frequencies.

    Requiring *m* matches scans the postings of a prefix *m* - 1 shingles longer than the minimum. Each candidate
    accounts for *m* of these postings, and *k* in the prefix for each *k* < *m*, which bounds the candidate count.
    """
    options = np.arange(1, min(_MAX_MATCHES, min_overlap) + 1)
    n_postings = np.cumsum(frequencies - 1)[
        len(frequencies) - min_overlap + options - 1
    ]
    max_candidates = np.minimum.accumulate(n_postings / options)
    return int(
        options[
            np.argmin(
                n_postings
                + max_candidates * (_PAIR_COST + _SHINGLE_COST * len(frequencies))
            )
        ]
    )


def _build_ordered_sets(
    block: pa.RecordBatch, tally: KeyCounts, found: _Shingles, threshold: Fraction
) -> dict:
    """Sort each document's shared shingles by frequency. Documents with too few to match get a null ``digest``."""
    frequencies = tally.counts[found.codes]
    hashes = tally.hashes.view(np.int64)
    n_shared = np.bincount(
        segment_ids(found.sizes)[frequencies > 1], minlength=len(block)
    )
    n_shared *= block["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    digests, matches, prefix_lengths = ([None] * len(block) for _ in range(3))
    sets = [np.empty(0, np.int64)] * len(block)
    for row, (start, stop) in enumerate(
        pairwise(lengths_to_offsets(found.sizes).tolist())
    ):
        min_overlap = ceil(threshold * (stop - start))
        if n_shared[row] < max(min_overlap, 1):
            continue
        doc_hashes = hashes[found.codes[start:stop]]
        shingle_frequencies = frequencies[start:stop]
        order = np.lexsort([doc_hashes, shingle_frequencies])
        sets[row] = doc_hashes[order[-n_shared[row] :]]
        digests[row] = xxhash.xxh3_128_digest(doc_hashes[order].tobytes())
        # Estimate costs for equal-sized sets, the common case; the prefix must still cover the smallest matching set.
        equal_size_overlap = ceil(2 * threshold / (1 + threshold) * (stop - start))
        matches[row] = min(
            choose_prefix_matches(shingle_frequencies[order], equal_size_overlap),
            min_overlap,
        )
        prefix_lengths[row] = n_shared[row] - min_overlap + matches[row]
    return {
        "doc_id": block["doc_id"],
        "size": found.sizes,
        "digest": digests,
        "matches": matches,
        "prefix_length": prefix_lengths,
        "shingles": to_list_array(
            lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
        ),
    }


class _JoinIndex:
    """Materialised tables for one join. Documents with identical shingle sets are represented by their minimum id."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        count_shingles = partial(_count_shingles, width=shingle_words)
        build_sets = partial(_build_ordered_sets, threshold=self.threshold)
        sets = materialize(
            map_with_global_counts(texts, count_shingles, build_sets, _SETS_SCHEMA)
        )
        self.sizes = sets.select("doc_id", col("size").alias("n_shingles"))
        eligible_sets = sets.where("digest IS NOT NULL")
        representatives = materialize(
            eligible_sets.groupBy("digest").agg(F.min("doc_id").alias("representative"))
        )
        self.members = lookup_join(
            eligible_sets.select("doc_id", "digest"), representatives, ["digest"]
        ).drop("digest")
        self.sets = lookup_join(
            eligible_sets,
            representatives.toDF("digest", "doc_id"),
            ["digest", "doc_id"],
            "semi",
        )
        # Shingles unique to a document have the lowest frequency, so they occupy the first positions.
        prefixes = self.sets.selectExpr(
            "doc_id",
            "size",
            "matches",
            "size(shingles) AS shared",
            "slice(shingles, 1, prefix_length) AS head",
        )
        postings = prefixes.select("*", posexplode("head").alias("place", "shingle"))
        self.postings = materialize(
            postings.selectExpr(
                "shingle",
                "doc_id",
                "size",
                "shared",
                "matches",
                "size - shared + place AS position",
            )
        )

    def _least_overlap(self, size: Column, other_size: Column) -> Column:
        ratio = self.threshold / (1 + self.threshold)
        scaled = (size + other_size) * ratio.numerator + (ratio.denominator - 1)
        return call_function("div", scaled, lit(ratio.denominator))

    def _could_link(self, other: Column) -> Column:
        """Return whether a posting is a valid prefix match with ``other``, whose set has ``rest`` shingles remaining.

        Both sets must have enough shingles shared with other documents, and both postings must be in the pair's prefixes.
        """
        min_overlap = self._least_overlap(col("size"), other["size"])
        remaining = least(col("size") - col("position"), other["rest"])
        return (least("shared", other["shared"]) >= min_overlap) & (
            remaining + least("matches", other["matches"]) > min_overlap
        )

    def _verify(self, posting_pairs: DataFrame) -> DataFrame:
        """Return verified pairs (``left``, ``right``, ``jaccard``) from postings joined to ``other`` on shingle."""
        candidates = materialize(
            posting_pairs.where(
                self._could_link(col("other")) & (col("doc_id") != col("other.doc_id"))
            )
            .groupBy(col("doc_id").alias("left"), col("other.doc_id").alias("right"))
            .agg(
                (count("*") >= F.min(least("matches", "other.matches"))).alias(
                    "has_enough"
                )
            )
            .where("has_enough")
            .drop("has_enough")
        )
        sets = self.sets.select("doc_id", "size", "shingles")
        pairs = salted_join(
            candidates,
            sets.toDF("right", "right_size", "right_set"),
            ["right"],
            spread_by="left",
        )
        pairs = pairs.join(sets.toDF("left", "left_size", "left_set"), "left")
        sizes = (col("left_size"), col("right_size"))
        overlap = col("overlap")
        with_overlap = pairs.withColumn(
            "overlap", F.size(array_intersect("left_set", "right_set"))
        )
        edges = with_overlap.where(overlap >= self._least_overlap(*sizes))
        return edges.select(
            "left",
            "right",
            (overlap / (sizes[0] + sizes[1] - overlap)).alias("jaccard"),
        )

    def pivot_links(self) -> DataFrame:
        """Find edges to up to three pivot postings per shingle: two from the most typical sets and one at random.

        These edges connect nearly all of a large near-duplicate group at a cost linear in the number of postings.
        """
        sort_keys = (
            "(position, size - shared, doc_id)",
            "(size - shared, position, doc_id)",
            "xxhash64(doc_id)",
        )
        pivot_array = array(
            *(
                expr(f"min_by({_OTHER_DOC_STRUCT}, {sort_key})")
                for sort_key in sort_keys
            )
        )
        pivots = self.postings.groupBy("shingle").agg(
            pivot_array.alias("pivots"), count("*").alias("n")
        )
        pivot_postings = pivots.where("n > 1").select(
            "shingle", explode(array_distinct("pivots")).alias("other")
        )
        return self._verify(
            salted_join(self.postings, pivot_postings, ["shingle"], spread_by="doc_id")
        )

    def links_between(self, labels: DataFrame | None = None) -> DataFrame:
        """Find all edges between documents with different ``labels``, without generating same-label pairs.

        Postings are grouped into cells by shingle and label, and each cell is split into tiles of bounded size. Each
        posting probes the tiles of its shingle's other cells that could contain a match, and pairs with smaller sets.
        """
        postings = self.postings.withColumn("label", col("doc_id"))
        if labels is not None:
            postings = lookup_join(self.postings, labels, ["doc_id"], "left")
            postings = materialize(
                postings.withColumn("label", coalesce("label", "doc_id"))
            )
        # A posting that fails the prefix filter against an identical set cannot match a larger set either.
        indexed = postings.where(self._could_link(expr(_OTHER_DOC_STRUCT)))
        indexed = indexed.selectExpr(
            "shingle", "label AS cell", f"{_OTHER_DOC_STRUCT} AS other"
        )
        labels_differ = (F.min("label") < F.max("label")).alias("is_mixed")
        multi_label_shingles = (
            postings.groupBy("shingle").agg(labels_differ).where("is_mixed")
        )
        bounds = F.min("other.size").alias("size"), *(
            F.max(f"other.{field}").alias(field) for field in _HIGHER_IS_BETTER_FIELDS
        )
        cells = indexed.groupBy("shingle", "cell").agg(
            F.ceil(count("*") / _POSTINGS_PER_TILE).alias("tiles"),
            struct(*bounds).alias("at_best"),
        )
        cells = materialize(cells.join(multi_label_shingles, "shingle", "semi"))
        tile = pmod(xxhash64("other.doc_id"), "tiles").alias("tile")
        tiles = lookup_join(indexed, cells, ["shingle", "cell"]).select(
            "shingle", "cell", tile, "other"
        )
        is_candidate_cell = expr(
            "label != cell AND at_best.size <= size"
        ) & self._could_link(col("at_best"))
        probes = lookup_join(postings, cells, ["shingle"]).where(is_candidate_cell)
        probes = probes.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        posting_pairs = probes.join(tiles, ["shingle", "cell", "tile"])
        return self._verify(
            posting_pairs.where("(other.size, other.doc_id) < (size, doc_id)")
        )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``doc_id`` in ``edges`` with the minimum id of its connected component as ``label``."""
    labels = materialize(find_connected_components(edges.select("left", "right")))
    min_ids = materialize(labels.groupBy("label").agg(F.min("node").alias("smallest")))
    return materialize(
        lookup_join(labels, min_ids, ["label"]).selectExpr(
            "node AS doc_id", "smallest AS label"
        )
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    relabelled = lookup_join(df, labels.toDF(column, "new_label"), [column], "left")
    return relabelled.withColumn(column, coalesce("new_label", column)).drop(
        "new_label"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each document is a set of distinct ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter text
    is one shingle. Two documents share an edge if their Jaccard similarity is at least ``threshold``. The components
    are exact. Edges to pivots are found first, followed by all edges between the resulting components, which avoids
    enumerating every pair within a large group of duplicates.

    Null texts and texts without words have no shingles or edges, and long texts are not truncated. Rows that share a
    ``doc_id`` form one node with the edges of all their texts; a row with a null id has no edges and no component.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """

    def compute_components() -> DataFrame:
        index = _JoinIndex(docs, shingle_words, threshold)
        pivot_labels = _connected_components(index.pivot_links())
        doc_representatives = materialize(
            index.members.groupBy("doc_id").agg(
                collect_set("representative").alias("own")
            )
        )
        # When an id has multiple texts, connect all of their representatives.
        same_id_edges = doc_representatives.where("size(own) > 1").select(
            array_min("own"), explode("own")
        )
        cross_edges = materialize(
            index.links_between(pivot_labels)
            .select("left", "right")
            .union(same_id_edges)
        )
        merged_labels = _connected_components(
            _relabel(_relabel(cross_edges, "left", pivot_labels), "right", pivot_labels)
        )
        members = doc_representatives.select(
            "doc_id", array_min("own").alias("component_id")
        )
        components = _relabel(
            _relabel(members, "component_id", pivot_labels),
            "component_id",
            merged_labels,
        )
        all_docs = index.sizes.join(components, "doc_id", "left")
        return all_docs.withColumn("component_id", coalesce("component_id", "doc_id"))

    return materialize_result(docs.sparkSession, compute_components)


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs and each document's representative, with similarity as in ``near_duplicate_groups``.

    The first DataFrame has ``left``, ``right`` and ``jaccard`` for every matching pair of distinct sets, identified by
    their representatives with the smaller id first. The second maps each ``doc_id`` to its ``representative``, the
    minimum id with an identical set, and ``n_links``, the number of other documents it matches, including duplicates.
    """
    index = _JoinIndex(docs, shingle_words, threshold)
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    edges = materialize(index.links_between().select(*endpoints, "jaccard").distinct())
    members = materialize(index.members.distinct())
    member_counts = materialize(
        members.groupBy("representative").agg(count("*").alias("copies"))
    )
    symmetric_edges = (
        edges.select("left", "right")
        .union(edges.select("right", "left"))
        .toDF("end", "representative")
    )
    neighbour_counts = lookup_join(
        symmetric_edges, member_counts, ["representative"]
    ).selectExpr("end AS representative", "copies")
    match_counts = materialize(
        neighbour_counts.union(member_counts)
        .groupBy("representative")
        .agg(F.sum("copies").alias("reach"))
    )
    all_docs = index.sizes.join(
        lookup_join(members, match_counts, ["representative"]), "doc_id", "left"
    )
    return edges, all_docs.selectExpr(
        "doc_id",
        "coalesce(representative, doc_id) AS representative",
        "coalesce(reach - 1, 0) AS n_links",
    )
