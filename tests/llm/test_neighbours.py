from collections import defaultdict

import numpy as np
import pytest

from logweir.llm import queries
from logweir.llm.learned_partitions import partition_graph, neighbour_graph
from logweir.llm.neighbours import build_index, measure_recall, search
from tests.comparing import assert_rows_equal, collect_rows, read_table_records
from tests.llm.corpora import with_conflicting_columns

_VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def _make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[np.arange(n_vectors) % 30]
    return (
        (centres + 0.3 * rng.normal(size=centres.shape))
        * rng.uniform(0.7, 1.4, (n_vectors, 1))
    ).astype(np.float32)


def _brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k_indices = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k_indices, 1)
        ]
    return rows


def _recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    vectors = _make_clustered_vectors(1500)
    graph = neighbour_graph(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.arange(1500)
    )
    partition_ids = partition_graph(graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [150] * 10
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.2


def test_clustered_vectors_need_few_probes_despite_duplicates(spark):
    matrix = _make_clustered_vectors(3000)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(list(vectors.items()), _VECTORS_SCHEMA),
        "partition",
        "rank",
        "score",
    )
    index = build_index(vectors_df, max_sample=2000)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert (
        index.sizes.sum() == 3000
        and index.router.probes < index.router.n_partitions / 4
    )
    expected = _brute_force_knn(vectors, list(range(0, 3000, 100)), 10)
    assert_rows_equal(
        search(
            index,
            queries_df,
            10,
            probes=index.router.n_partitions,
            tile_components=16 * 25,
        ),
        expected,
    )
    assert (
        measure_recall(index, queries_df, 10)
        == _recall(collect_rows(search(index, queries_df, 10)), expected)
        >= 0.9
    )


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        _VECTORS_SCHEMA,
    )
    expected = _brute_force_knn(dict(valid_rows) | {4: [-1.0, 0.0]}, [1, 3, 4, 5], 20)
    assert_rows_equal(search(build_index(vectors_df), vectors_df, 20), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], _VECTORS_SCHEMA)
    assert search(build_index(empty_df), empty_df, 5).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_returns_exact_scores_and_meets_recall_target(spark, data_root, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_records(str(data_root / scale), "embeddings")
    }
    expected = _brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = sorted(
        collect_rows(queries.nearest_neighbours(spark, str(data_root / scale)))
    )
    neighbours_by_query = defaultdict(list)
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in expected
    ) and _recall(actual, expected) >= 0.9
    for query_id, _, vec_id, score in actual:
        assert vec_id != query_id and score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours_by_query.values())
