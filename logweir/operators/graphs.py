"""Graph algorithms implemented as joins and aggregations. No task ever holds all neighbours of a node.

Each algorithm iterates until convergence and materializes its intermediate state in the shared workspace.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from logweir.functions.columns import total
from logweir.operators.rows import drop_nulls, with_table_totals
from logweir.sources.workspace import materialize

_LINKS_PER_SHARD = 100_000

# Number of supersteps run in a single query plan between materializations.
_STEPS_PER_PASS = 8

_TERM_COLUMNS = [f"term_{step}" for step in range(_STEPS_PER_PASS + 1)]


def _build_sharded_graph(
    links: DataFrame, links_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Build node and edge DataFrames from distinct ``source``, ``target``, ``weight`` links.

    Each node's outgoing edges are salted into ``shards`` buckets according to its out-degree. ``share`` is
    the edge's fraction of the node's total outgoing weight.
    """
    links = materialize(links)
    endpoints = links.select(
        posexplode(array("source", "target")).alias("end", "node"), "weight"
    )
    is_outgoing = col("end") == 0
    nodes = materialize(
        endpoints.groupBy("node").agg(
            ceil(count_if(is_outgoing) / links_per_shard).alias("shards"),
            F.sum(when(is_outgoing, col("weight"))).alias("out_weight"),
            count_if(~is_outgoing).alias("in_links"),
        )
    )
    edges = links.join(nodes, col("source") == col("node")).select(
        "node",
        pmod(xxhash64("target"), "shards").alias("shard"),
        "target",
        (col("weight") / col("out_weight")).alias("share"),
    )
    return nodes.drop("out_weight"), materialize(edges)


def _send_messages(
    state: DataFrame, edges: DataFrame, is_active: Column
) -> GroupedData:
    """Send active nodes' state along their edges and group by receiving ``node``, including its own row (shard -1)."""
    last_shard = when(is_active, col("shards") - 1).otherwise(-1)
    replicated = state.withColumn("shard", explode(sequence(lit(-1), last_shard)))
    return replicated.join(edges, ["node", "shard"], "left").groupBy(
        coalesce("target", "node").alias("node")
    )


def _own_value(column: str) -> Column:
    """Return an aggregate expression that selects ``column`` from the receiving node's own row."""
    return expr(f"max(if(shard = -1, {column}, NULL))")


def _with_propagated_terms(
    state: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each of ``_TERM_COLUMNS`` after the first by propagating the damped previous term along the edges."""
    for step, (prev_term, next_term) in enumerate(pairwise(_TERM_COLUMNS), start=1):
        state_columns = (
            _own_value(name).alias(name)
            for name in ("shards", "summed", *_TERM_COLUMNS[:step])
        )
        received = damping * total(col(prev_term) * col("share"))
        state = _send_messages(state, edges, col(prev_term) > 0).agg(
            *state_columns, received.alias(next_term)
        )
    return materialize(state)


def _solve_min_residual_weights(state: DataFrame) -> list[float]:
    """Solve for weights that sum to 1 and minimize the L2 norm of the weighted sum of ``_TERM_COLUMNS``."""
    products = state.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0)" for a in _TERM_COLUMNS for b in _TERM_COLUMNS)
    ).first()
    gram = np.reshape(products, (len(_TERM_COLUMNS), len(_TERM_COLUMNS)))
    base_weights = np.eye(len(_TERM_COLUMNS))[-1]
    directions = np.eye(len(_TERM_COLUMNS))[:-1] - base_weights
    coefficients = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram @ base_weights, rcond=None
    )[0]
    return (base_weights + coefficients @ directions).tolist()


def _sum_weighted_terms(weights: Sequence[float]) -> Column:
    return sum(col(name) * weight for name, weight in zip(_TERM_COLUMNS, weights))


def compute_page_rank(
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_shard: int = _LINKS_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank: ``node``, ``in_links`` and a ``score`` with relative error at most ``tolerance``.

    Scores are proportional to the solution of x = 1 + Mx, where M is the damped transition matrix;
    teleportation and dangling nodes only change the scale. The residual of a partial sum of
    1 + M1 + (M^2)1 + ... is exactly its next term. The optimal linear combination of the latest partial sums
    has a much smaller residual (reduced rank extrapolation), which halves the number of steps. A residual of
    at most e at every node bounds the relative error of every x by e.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance above 0")
    # Normalizing by the sum of all x can double the relative error.
    max_residual = tolerance / (2 + tolerance)
    nodes, edges = _build_sharded_graph(links, links_per_shard)
    state = nodes.withColumns({"summed": lit(0.0), _TERM_COLUMNS[0]: lit(1.0)})
    while True:
        state = _with_propagated_terms(state, edges, damping)
        weights = _solve_min_residual_weights(state)
        if state.filter(F.abs(_sum_weighted_terms(weights)) > max_residual).isEmpty():
            break
        partial_sum = sum(map(col, _TERM_COLUMNS[:-1]), start=col("summed"))
        state = state.select(
            "node",
            "shards",
            partial_sum.alias("summed"),
            col(_TERM_COLUMNS[-1]).alias(_TERM_COLUMNS[0]),
        )
    # Each term appears in all later partial sums, so its coefficient is the sum of their weights.
    estimate = col("summed") + _sum_weighted_terms(
        [1 - cumulative for cumulative in accumulate(weights)]
    )
    raw_scores = with_table_totals(
        state.select("node", estimate.alias("x")), all_x=F.sum("x")
    )
    return raw_scores.join(nodes, "node").select(
        "node", (col("x") / col("all_x")).alias("score"), "in_links"
    )


def find_shortest_paths(
    links: DataFrame, start: str, links_per_shard: int = _LINKS_PER_SHARD
) -> DataFrame:
    """Run a breadth-first search from ``start``, returning each ``node`` with its ``depth`` and predecessor ``via``.

    Ties go to the smallest predecessor. Both columns are null for unreachable nodes. Settled nodes are
    removed from the search state after each pass.
    """
    nodes, edges = _build_sharded_graph(links, links_per_shard)
    is_start = col("node") == start
    state = nodes.withColumns(
        {
            "depth": when(is_start, 0),
            "via": lit(None).cast("string"),
            "on_frontier": is_start,
        }
    )
    is_message = col("target").isNotNull()
    is_newly_reached = _own_value("depth").isNull() & bool_or(is_message)
    state_updates = [
        _own_value("shards").alias("shards"),
        coalesce(_own_value("depth"), F.min(when(is_message, col("depth") + 1))).alias(
            "depth"
        ),
        when(is_newly_reached, F.min(when(is_message, col("node"))))
        .otherwise(_own_value("via"))
        .alias("via"),
        is_newly_reached.alias("on_frontier"),
    ]
    is_unsettled = col("on_frontier") | col("depth").isNull()
    settled = []
    while True:
        for _ in range(_STEPS_PER_PASS):
            # A node without its own state row was settled in an earlier pass.
            state = drop_nulls(
                _send_messages(state, edges, col("on_frontier")).agg(*state_updates),
                "shards",
            )
        state = materialize(state)
        if state.filter("on_frontier").isEmpty():
            return reduce(DataFrame.unionByName, settled, state).select(
                "node", "depth", "via"
            )
        settled.append(state.filter(~is_unsettled))
        state = state.filter(is_unsettled)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected ``left``, ``right`` edges its component's representative as ``label``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is relabelled to the node with
    the lowest hash among itself and its neighbours. Each pass removes a constant fraction of the nodes on
    average, so even a long chain needs only a logarithmic number of passes over a shrinking graph.
    """
    endpoints, contractions = ("left", "right"), []
    edges = materialize(edges)
    for iteration in count():
        hashed = (
            struct(xxhash64(lit(iteration), column), col(column).alias("node"))
            for column in endpoints
        )
        candidates = edges.select(
            explode(array(*endpoints)).alias("node"), least(*hashed).alias("offer")
        )
        labels = materialize(
            candidates.groupBy("node").agg(F.min("offer")["node"].alias("label"))
        )
        contractions.append(labels)
        contracted = _relabel(_relabel(edges, "left", labels), "right", labels).filter(
            "left != right"
        )
        canonical = contracted.select(
            least(*endpoints).alias("left"), greatest(*endpoints).alias("right")
        )
        edges = materialize(canonical.distinct())
        if edges.isEmpty():
            break
    return reduce(
        lambda acc, prev_labels: _relabel(prev_labels, "label", acc),
        reversed(contractions),
    )
