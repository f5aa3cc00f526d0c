"""Tests comparing the graph algorithms with in-memory reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from logweir.operators import graphs, site_graph
from logweir.plans import requests as queries
from tests.brute_force.logs import extract_url_path
from tests.builders import SITE, logs, request
from tests.comparing import assert_rows_equal, collect_rows, read_table_records

GRAPH_TOPOLOGIES = {
    "chain with a way back": Counter(
        [*pairwise("/abcdefghijklmnopq"), ("q", "a"), ("z", "/")]
    ),
    "hub that feeds a trap": Counter(
        [*((f"in{n}", "/") for n in range(30)), ("/", "x"), ("x", "y"), ("y", "x")]
    ),
    "fan and diamond": Counter(
        [
            *(("/", f"p{n}") for n in range(20)),
            ("p7", "end"),
            ("p10", "end"),
            ("p10", "end"),
        ]
    ),
    "no home": Counter([("a", "b")]),
}


def read_edges(data_dir):
    edges, origin = Counter(), f"https://{SITE}"
    for row in read_table_records(data_dir, "access_logs"):
        referer = row["http_referer"] or ""
        target = extract_url_path(row["request_url"])
        if (
            row["status"] == 200
            and target is not None
            and referer.startswith(origin + "/")
        ):
            source = extract_url_path(referer.removeprefix(origin))
            if source != target and not target.startswith("/static/"):
                edges[source, target] += 1
    return edges


def make_edges_df(spark, edges):
    rows = [(*edge, weight) for edge, weight in edges.items()]
    return spark.createDataFrame(rows, "source string, target string, weight bigint")


def assert_matches_page_rank(result_df, edges):
    page_indices = {
        page: index
        for index, page in enumerate({page for edge in edges for page in edge})
    }
    num_pages = len(page_indices)
    transitions = np.zeros((num_pages, num_pages))
    for (source, target), weight in edges.items():
        transitions[page_indices[target], page_indices[source]] = weight
    in_degrees = np.count_nonzero(transitions, axis=1)
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(num_pages, 0.15 / num_pages),
    )
    rows = collect_rows(result_df)
    assert {page: count for page, _, count in rows} == dict(
        zip(page_indices, in_degrees)
    )
    assert {page: score for page, score, _ in rows} == pytest.approx(
        dict(zip(page_indices, scores)), rel=1e-3
    )
    assert sum(score for _, score, _ in rows) == pytest.approx(1, abs=1e-9)


def compute_expected_depths(edges):
    visited, frontier, depth = {"/": (0, None)}, {"/"}, 0
    while frontier:
        depth += 1
        frontier_edges = sorted(
            edge for edge in edges if edge[0] in frontier and edge[1] not in visited
        )
        visited |= {
            target: (depth, source) for source, target in reversed(frontier_edges)
        }
        frontier = {target for _, target in frontier_edges}
    return [
        (page, *visited.get(page, (None, None)))
        for page in {page for edge in edges for page in edge}
    ]


def find_connected_components(requests):
    neighbours = defaultdict(set)
    for row in requests:
        if row["remote_addr"] is not None and row["remote_user"] not in (None, "", "-"):
            address = ("address", row["remote_addr"])
            user = ("user", row["remote_user"])
            neighbours[address].add(user)
            neighbours[user].add(address)
    while neighbours:
        component = [next(iter(neighbours))]
        for node in component:
            component += neighbours.pop(node).difference(component)
        addresses = [name for node_type, name in component if node_type == "address"]
        yield from (
            (addr, min(addresses), len(addresses), len(component) - len(addresses))
            for addr in addresses
        )


def test_page_rank_matches_reference(spark, data_dir):
    assert_matches_page_rank(queries.page_rank(spark, data_dir), read_edges(data_dir))


def test_link_depth_matches_reference(spark, data_dir):
    assert_rows_equal(
        queries.page_link_depth(spark, data_dir),
        compute_expected_depths(read_edges(data_dir)),
    )


def test_visitor_components_match_reference(spark, data_dir):
    assert_rows_equal(
        queries.visitor_components(spark, data_dir),
        find_connected_components(read_table_records(data_dir, "access_logs")),
    )


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_page_rank_with_sharded_nodes(spark, shape):
    assert_matches_page_rank(
        graphs.compute_page_rank(
            make_edges_df(spark, GRAPH_TOPOLOGIES[shape]), links_per_shard=3
        ),
        GRAPH_TOPOLOGIES[shape],
    )


@pytest.mark.parametrize("shape", GRAPH_TOPOLOGIES)
def test_shortest_paths_with_sharded_nodes(spark, shape):
    assert_rows_equal(
        graphs.find_shortest_paths(
            make_edges_df(spark, GRAPH_TOPOLOGIES[shape]), "/", links_per_shard=3
        ),
        compute_expected_depths(GRAPH_TOPOLOGIES[shape]),
    )


def test_components_handle_long_chains_high_degree_nodes_and_name_collisions(spark):
    chain = Random(1).sample(range(2000), 2000)
    pairs = [
        (f"c{address}", f"u{edge_index}")
        for edge_index, endpoints in enumerate(pairwise(chain))
        for address in endpoints
    ]
    pairs += [("proxy", f"p{number}") for number in range(500)] + [
        ("home", "p7"),
        ("x", "y"),
        ("y", "x"),
    ]
    requests = [
        request(remote_addr=address, remote_user=user) for address, user in pairs
    ]
    assert_rows_equal(
        site_graph.find_visitor_components(logs(spark, requests)),
        find_connected_components(requests),
    )
