"""Learn a partitioning of vector space from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A small classifier
trained on the partition labels can then assign any vector to a partition and rank the partitions for a query.
"""

from math import ceil, isqrt
from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import concat_ranges
from logweir.llm.learning import Adam, softmax

_GRAPH_DEGREE = 20
_PROPAGATION_ITERATIONS = 20
_HIDDEN_UNITS = 128
_STEPS = 400
_BATCH = 256
_RATE = 0.01

# One in this many sample vectors is held out from training to measure recall.
_HOLDOUT_INTERVAL = 5


class Router(NamedTuple):
    """A two-layer classifier over normalised vectors, with the number of top-ranked partitions to probe per query."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    probes: int
    measured_recall: float

    @property
    def n_partitions(self) -> int:
        return len(self.layers[-1])

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return (
            _hidden(self.layers, _normalize_vectors(vectors)) @ self.layers[2]
            + self.layers[3]
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit root mean square. A query's magnitude does not affect its nearest neighbours."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    return (scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))).astype(
        np.float32
    )


def _hidden(layers: tuple, inputs: np.ndarray) -> np.ndarray:
    return np.maximum(inputs @ layers[0] + layers[1], 0)


def neighbour_graph(vectors: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """For each row index in ``sources``, return the indices of the other rows with the largest inner products."""
    degree = min(_GRAPH_DEGREE, len(vectors) - 1)
    neighbours = []
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    for chunk in np.array_split(sources, ceil(len(sources) / _BATCH)):
        distances = -_normalize_vectors(vectors[chunk]) @ scaled.T
        distances[np.arange(len(chunk)), chunk] = np.inf
        neighbours.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.concatenate(neighbours)


def _assign_partitions(affinity: np.ndarray) -> np.ndarray:
    """Assign each node to its highest-affinity partition with spare capacity, prioritising nodes by affinity."""
    n_nodes, n_partitions = affinity.shape
    capacity = np.full(n_partitions, ceil(n_nodes / n_partitions))
    assignments = np.full(n_nodes, -1)
    while len(unassigned := np.flatnonzero(assignments < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort([-affinity[unassigned, preferred], preferred])
        n_candidates = np.bincount(preferred, minlength=n_partitions)
        accepted = order[
            concat_ranges(np.zeros_like(n_candidates), n_candidates)
            < capacity[preferred[order]]
        ]
        assignments[unassigned[accepted]] = preferred[accepted]
        capacity -= np.minimum(n_candidates, capacity)
    return assignments


def _neighbour_counts(
    sources: np.ndarray, target_partitions: np.ndarray, n_nodes: int, n_partitions: int
) -> np.ndarray:
    return np.bincount(
        sources * n_partitions + target_partitions, minlength=n_nodes * n_partitions
    ).reshape(n_nodes, n_partitions)


def partition_graph(
    graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into balanced partitions by label propagation, favouring each node's most common neighbour label."""
    n_nodes = len(graph)
    starts = np.repeat(np.arange(n_nodes), graph.shape[1])
    sources = np.concatenate([starts, graph.ravel()])
    targets = np.concatenate([graph.ravel(), starts])
    assignments = rng.permutation(n_nodes) % n_partitions
    # Carry over decayed affinity from earlier iterations so that neighbours do not oscillate between partitions.
    affinity = rng.random((n_nodes, n_partitions))
    for _ in range(_PROPAGATION_ITERATIONS):
        affinity = affinity / 2 + _neighbour_counts(
            sources, assignments[targets], n_nodes, n_partitions
        )
        assignments = _assign_partitions(affinity)
    return assignments


def _train_classifier(
    inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> tuple:
    input_dim = inputs.shape[1]
    n_partitions = targets.shape[1]
    shapes = (
        (input_dim, _HIDDEN_UNITS),
        (_HIDDEN_UNITS,),
        (_HIDDEN_UNITS, n_partitions),
        (n_partitions,),
    )
    layers = tuple(
        rng.normal(0, 0.3 * shape[0] ** -0.5, shape).astype(np.float32)
        for shape in shapes
    )
    optimisers = list(map(Adam, layers))
    for learning_rate in np.linspace(_RATE, _RATE / 10, _STEPS).tolist():
        batch = rng.integers(len(inputs), size=_BATCH)
        hidden = _hidden(layers, inputs[batch])
        d_logits = softmax(hidden @ layers[2] + layers[3], axis=1) - targets[batch]
        d_hidden = (d_logits @ layers[2].T) * (hidden > 0)
        gradients = (
            inputs[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient, learning_rate)
    return layers


def fit_router(
    sample: np.ndarray, n_partitions: int | None, target_recall: float, seed: int
) -> Router:
    """Learn the partitions and the minimum number of probes that reaches ``target_recall`` on held-out vectors.

    ``n_partitions`` defaults to the square root of the training set size. The sample is deduplicated first.
    """
    rng = np.random.default_rng(seed)
    sample = rng.permutation(np.unique(sample, axis=0))
    n_held_out = len(sample) // _HOLDOUT_INTERVAL
    if n_held_out < _GRAPH_DEGREE:
        # Too few vectors to measure recall, so fall back to a single partition.
        return Router(
            (
                np.zeros((sample.shape[1], 1)),
                np.zeros(1),
                np.zeros((1, 1)),
                np.zeros(1),
            ),
            1,
            1.0,
        )
    training = sample[n_held_out:]
    nodes = np.arange(len(training))
    n_classes = min(n_partitions or isqrt(len(training)), len(training))
    graph = neighbour_graph(training, nodes)
    # Use the partition distribution of a vector and its neighbours as a soft label, since queries must probe those.
    neighbour_partitions = partition_graph(graph, n_classes, rng)[
        np.column_stack([nodes, graph])
    ]
    counts = _neighbour_counts(
        np.repeat(nodes, neighbour_partitions.shape[1]),
        neighbour_partitions.ravel(),
        len(nodes),
        n_classes,
    )
    targets = counts.astype(np.float32) / neighbour_partitions.shape[1]
    router = Router(
        _train_classifier(_normalize_vectors(training), targets, rng), n_classes, 1.0
    )
    logits = router.logits(sample)
    partition_ranks = np.argsort(np.argsort(-logits[:n_held_out], axis=1), axis=1)
    relevant_partitions = logits.argmax(axis=1)[
        neighbour_graph(sample, np.arange(n_held_out))
    ]
    recalls = (
        np.cumsum(
            np.bincount(
                np.take_along_axis(partition_ranks, relevant_partitions, 1).ravel()
            )
        )
        / relevant_partitions.size
    )
    cutoff_rank = int(np.searchsorted(recalls, target_recall))
    return router._replace(
        probes=cutoff_rank + 1, measured_recall=float(recalls[cutoff_rank])
    )
