"""Approximate nearest neighbour search by inner product over learned partitions.

Each vector is assigned to the partition the router scores highest. A query probes its top few partitions and runs an
exact search within them. Partitions are split into shards and their queries into blocks, so each task compares a
bounded number of vectors regardless of partition skew.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    try_divide,
    xxhash64,
)

from logweir.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from logweir.llm.batches import arrow_schema, broadcast_model, map_rows
from logweir.llm.learned_partitions import Router, fit_router
from logweir.sources.workspace import materialize

# Approximate number of vector components per shard or query block.
TILE_COMPONENTS = 1 << 20

_MAX_SCORES_PER_BATCH = 1 << 20
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


class VectorIndex(NamedTuple):
    """Indexed ``rows`` (``vec_id``, ``embedding``, ``partition``) and the row count of each partition."""

    rows: DataFrame
    sizes: np.ndarray
    router: Router
    dimension: int


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to non-null ids with finite, non-zero vectors, then deduplicate by id, keeping the minimum vector."""
    embedding = col("embedding")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(embedding).alias("embedding")
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each to ``dimension``."""
    lists = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    lengths = list_lengths(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])


def _rows_per_partition(df: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def build_index(
    vectors: DataFrame,
    max_sample: int = 10_000,
    n_partitions: int | None = None,
    target_recall: float = 0.95,
    seed: int = 0,
) -> VectorIndex:
    """Index all (``vec_id``, ``embedding``) rows, learning partitions from a sample of at most ``max_sample`` rows.

    Rows are dropped if the id or vector is null, or if the vector is all zeros or has a null or non-finite component.
    Rows are deduplicated by id. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("target_recall must lie above 0 and be at most 1")
    valid_df = materialize(_clean_vectors(vectors))
    dimension = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
    sample = (
        valid_df.orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(max_sample)
        .toArrow()["embedding"]
    )
    router = fit_router(
        _to_matrix(sample, dimension), n_partitions, target_recall, seed
    )
    router_bc = broadcast_model(vectors.sparkSession, router)

    def assign_partitions(embeddings: pa.Array) -> list:
        return [
            router_bc.value.logits(_to_matrix(embeddings, dimension)).argmax(axis=1)
        ]

    indexed_df = materialize(
        map_rows(
            valid_df,
            valid_df.columns,
            [col("embedding")],
            assign_partitions,
            "partition int",
        )
    )
    return VectorIndex(
        indexed_df,
        _rows_per_partition(indexed_df, router.n_partitions),
        router,
        dimension,
    )


def _top_n_mask(group_ids: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask selecting the first ``limit`` entries of each group. ``group_ids`` must be sorted."""
    sizes = np.bincount(group_ids)
    return concat_ranges(np.zeros_like(sizes), sizes) < limit


def _rank_tile(
    queries: pa.Table, shard: pa.Table, k: int, dimension: int, schema: pa.Schema
) -> pa.Table:
    """Return each query's top ``k`` in a shard. A matrix product selects candidates, with a rounding tolerance."""
    tables = [schema.empty_table()]
    if not len(queries) or not len(shard):
        return tables[0]
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], dimension)
    # Duplicate vectors tie, so only their k smallest ids can rank; keep one extra in case one is the query itself.
    group_ids = np.unique(
        vectors.view(f"V{8 * dimension}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort([ids, group_ids])
    order = order[_top_n_mask(group_ids[order], k + 1)]
    ids = ids[order]
    components = vectors[order].T.copy()
    for batch in queries.to_batches(ceil(_MAX_SCORES_PER_BATCH / len(ids))):
        query_ids, query_vectors = batch["query_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimension
        )
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, query_vectors @ components, -np.inf)
        tolerance = (
            4
            * dimension
            * np.finfo(float).eps
            * (np.abs(query_vectors) @ np.abs(components).max(axis=1))
        )
        cutoff = (
            np.partition(approx_scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            - tolerance
        )
        query_idx, candidate_idx = np.nonzero(
            ~(approx_scores < cutoff[:, None]) & is_not_self
        )
        # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
        scores = sum(
            q[query_idx] * v[candidate_idx] for q, v in zip(query_vectors.T, components)
        )
        top_k = np.lexsort([ids[candidate_idx], -scores, query_idx])[
            _top_n_mask(query_idx, k)
        ]
        tables.append(
            pa.table(
                [query_ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]],
                schema=schema,
            )
        )
    return pa.concat_tables(tables)


def _pieces(counts: Sequence[int], rows_per_split: int) -> Column:
    """Return the number of splits for each row's ``partition``, given the per-partition row ``counts``."""
    split_counts = " ".join(
        str(max(ceil(count / rows_per_split), 1)) for count in counts
    )
    return get(split(lit(split_counts), " ").cast("array<bigint>"), col("partition"))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries are (``vec_id``, ``embedding``) rows, cleaned as in ``build_index``; a query never matches its own id.
    The score is the double-precision inner product, with ties broken by ascending ``vec_id``. Each query searches
    ``probes`` partitions (by default, enough to meet the index's target recall), or more if those contain too few
    rows. It therefore gets ``k`` matches, or all other rows if there are fewer. The result is empty if there are no
    queries or the index is empty.
    """
    probes = index.router.probes if probes is None else probes
    if k < 1 or probes < 1:
        raise ValueError("k and probes must be at least 1")
    router_bc = broadcast_model(queries.sparkSession, index.router)
    sizes = index.sizes
    dimension = index.dimension
    schema = arrow_schema(_MATCHES_SCHEMA)

    def route_queries(embeddings: pa.Array) -> list:
        probe_order = np.argsort(
            -router_bc.value.logits(_to_matrix(embeddings, dimension)),
            axis=1,
            kind="stable",
        )
        rows_before = np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
        is_probed = (np.arange(len(sizes)) < probes) | (rows_before <= k)
        return [
            to_list_array(
                lengths_to_offsets(is_probed.sum(axis=1)), probe_order[is_probed]
            )
        ]

    def rank_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _rank_tile(query_block, shard, k, dimension, schema)

    routed_df = map_rows(
        _clean_vectors(queries),
        ["vec_id", "embedding"],
        [col("embedding")],
        route_queries,
        "partitions array<int>",
    )
    probes_df = materialize(routed_df).selectExpr(
        "vec_id AS query_id", "embedding", "explode(partitions) AS partition"
    )
    rows_per_split = ceil(tile_components / dimension)
    n_shards = _pieces(sizes, rows_per_split)
    n_blocks = _pieces(_rows_per_partition(probes_df, len(sizes)), rows_per_split)
    query_blocks_df = probes_df.withColumn(
        "block", pmod(xxhash64("query_id"), n_blocks)
    )
    query_blocks_df = query_blocks_df.withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    shards_df = index.rows.withColumn("shard", pmod(xxhash64("vec_id"), n_shards))
    shards_df = shards_df.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    tile_keys = "partition", "shard", "block"
    matches_df = (
        query_blocks_df.groupBy(*tile_keys)
        .cogroup(shards_df.groupBy(*tile_keys))
        .applyInArrow(rank_tile, _MATCHES_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return recall@k of ``search`` against an exact search of all partitions, or 1 if there are no true neighbours."""
    exact_df = search(index, queries, k, probes=index.router.n_partitions).select(
        "query_id", "vec_id"
    )
    joined_df = exact_df.join(search(index, queries, k), ["query_id", "vec_id"], "left")
    return joined_df.agg(
        coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
    ).first()[0]
