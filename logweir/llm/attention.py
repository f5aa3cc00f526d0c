"""A causal transformer over subword ids, with forward and backward passes implemented in numpy.

The batch dimension is the last axis of each array. With short context windows and a small hidden size, this makes
every operation one long vectorized loop instead of thousands of tiny matrix multiplications.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, prod
from typing import NamedTuple

import numpy as np

from logweir.llm.arrays import segment_ids, concat_ranges
from logweir.llm.learning import Adam
from logweir.llm.subword_trees import HuffmanPaths, SubwordTrees

_BATCH_SUBWORDS = 12_000

# Small shards train for extra epochs to reach a minimum number of optimizer steps, up to a maximum epoch count.
_LEAST_STEPS, _MOST_EPOCHS = 250, 30

# At the full learning rate, attention can converge prematurely on a single position.
_LEARNING_RATE_FACTORS = {
    "query_key_value": 0.1,
    "distance_bias": 0.3,
    "merge": 0.3,
    "expand": 0.3,
    "contract": 0.3,
}

_LAYER_NORM_EPSILON = 1e-5


@dataclass(frozen=True)
class Architecture:
    """Network size hyperparameters. The defaults are small enough to train on a full corpus using CPUs.

    Each of the ``layers`` has ``heads`` attention heads, and a feed-forward network of ``expansion`` times the width.
    """

    width: int = 8
    window: int = 8
    overlap: int = 3
    classes: int = 16
    layers: int = 1
    heads: int = 2
    expansion: int = 2

    def __post_init__(self):
        sizes = self.width, self.classes, self.layers, self.heads, self.expansion
        if min(sizes) < 1 or not 0 <= self.overlap < self.window:
            raise ValueError(
                "all sizes must be positive, and the overlap shorter than the window"
            )


class _LayerNormOutput(NamedTuple):
    values: np.ndarray
    scale: np.ndarray


class _LayerActivations(NamedTuple):
    """A layer's forward-pass activations, cached for backpropagation."""

    inputs: _LayerNormOutput
    projected: np.ndarray
    attention: list[np.ndarray]
    context: np.ndarray
    attended: _LayerNormOutput
    expanded: np.ndarray


def _exponential(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping the logits so that sums and ratios of the results fit in float32."""
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)


def _normalize(exp_logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits *= 1 / exp_logits.sum(axis, keepdims=True)
    return exp_logits


def _flatten(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(len(vectors), -1)


def _project(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Multiply ``matrix`` by each vector. One matmul per position keeps the operands in the CPU cache."""
    result = np.empty((len(matrix), *vectors.shape[1:]), vectors.dtype)
    np.matmul(
        np.ascontiguousarray(matrix),
        vectors.transpose(1, 0, 2),
        out=result.transpose(1, 0, 2),
    )
    return result


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.transpose(1, 0, 2) @ right.transpose(1, 2, 0)).sum(axis=0)


def _sum_by_row(rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indices in ``rows`` and the sum of the vectors for each index."""
    unique_rows = np.flatnonzero(np.bincount(rows) > 0)
    row_to_group = np.empty(unique_rows.max(initial=0) + 1, np.intp)
    row_to_group[unique_rows] = np.arange(len(unique_rows))
    group_ids = row_to_group.take(rows)
    return unique_rows, np.stack(
        [np.bincount(group_ids, values) for values in vectors],
        axis=1,
        dtype=vectors.dtype,
    )


def _layer_norm(vectors: np.ndarray) -> _LayerNormOutput:
    """Normalize to zero mean and unit variance, and append a constant 1. The next projection learns gain and bias."""
    values = np.empty((len(vectors) + 1, *vectors.shape[1:]), vectors.dtype)
    centered = np.subtract(vectors, vectors.sum(axis=0) / len(vectors), out=values[:-1])
    scale = 1 / np.sqrt(
        np.einsum("dqb,dqb->qb", centered, centered) / len(vectors)
        + _LAYER_NORM_EPSILON
    )
    centered *= scale
    values[-1] = 1
    return _LayerNormOutput(values, scale)


def _layer_norm_backward(
    norm_output: _LayerNormOutput, d_values: np.ndarray
) -> np.ndarray:
    """Backpropagate through layer norm, overwriting ``d_values`` with the input gradient."""
    normalized = norm_output.values[:-1]
    d_values -= d_values.sum(axis=0) / len(normalized)
    d_values -= normalized * (
        np.einsum("dqb,dqb->qb", d_values, normalized) / len(normalized)
    )
    d_values *= norm_output.scale
    return d_values


class Network:
    """A decoder-only transformer that predicts the next subword.

    Subword and position embeddings pass through layers of scaled multi-head causal attention, with a learned relative
    position bias, and a ReLU feed-forward network. Each sublayer uses pre-layer norm and a residual connection. The
    output is a hierarchical softmax: a softmax over classes (Goodman, 2001), then binary decisions at the internal
    nodes (``forks``) of that class's tree. This gives a normalized distribution over the whole vocabulary, at a cost
    logarithmic in its size. The last id is the end-of-text token, which also precedes each text's first subword.
    """

    def __init__(
        self,
        architecture: Architecture,
        counts: np.ndarray,
        class_of: np.ndarray,
        seed: int = 0,
    ):
        self.architecture = architecture
        self.class_of = class_of
        self.end_id = len(counts) - 1
        self._trees = SubwordTrees(counts, class_of)
        self._batch_windows = ceil(_BATCH_SUBWORDS / architecture.window)
        width = architecture.width
        layers = architecture.layers
        heads = architecture.heads
        head_dim = ceil(width / heads)
        class_counts = np.bincount(class_of, counts + 0.5)
        self._query_scale = head_dim**-0.5
        self._shapes = {
            "embedding": (len(counts), width),
            "forks": (self._trees.n_forks, width + 1),
            "position": (width, architecture.window),
            "query_key_value": (layers, 3 * heads * head_dim, width + 1),
            "distance_bias": (layers, heads, architecture.window),
            "merge": (layers, width, heads * head_dim),
            "expand": (layers, architecture.expansion * width, width + 1),
            "contract": (layers, width, architecture.expansion * width),
            "output": (len(class_counts), width + 1),
        }
        n_params = sum(map(prod, self._shapes.values()))
        self.weights = (
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32)
        )
        params = self.parts()
        left_counts, right_counts = self._trees.flows(counts + 0.5)
        params["forks"][:, :-1], params["forks"][:, -1] = 0, np.log(
            right_counts / left_counts
        )
        params["output"][:, -1] = np.log(class_counts / class_counts.mean())
        params["distance_bias"][:] = -0.5 * np.abs(np.arange(architecture.window) - 1)

    def parts(self) -> dict[str, np.ndarray]:
        """Return the parameters by name, as views into the flat ``weights`` array."""
        params, remaining = {}, self.weights
        for name, shape in self._shapes.items():
            params[name], remaining = (
                remaining[: prod(shape)].reshape(shape),
                remaining[prod(shape) :],
            )
        return params

    def support(self, ids: np.ndarray) -> np.ndarray:
        """Count, for each of the ``weights``, the subwords in ``ids`` that affect it during training."""
        counts = np.bincount(ids, minlength=self.end_id + 1)
        width = self.architecture.width
        support = np.concatenate(
            [
                np.repeat(counts, width),
                np.repeat(sum(self._trees.flows(counts)), width + 1),
            ]
        )
        return np.pad(
            support, (0, len(self.weights) - len(support)), constant_values=len(ids)
        )

    def _layer(
        self, params: dict, layer: int, stream: np.ndarray, first: int
    ) -> tuple[np.ndarray, _LayerActivations]:
        """Apply one layer to a (width, window, batch) residual stream, keeping positions from ``first`` onward."""
        inputs, (_, window, batch_size) = _layer_norm(stream), stream.shape
        projected = _project(params["query_key_value"][layer], inputs.values)
        queries, keys, values = projected = projected.reshape(
            3, self.architecture.heads, -1, window, batch_size
        )
        queries[:, :, first:] *= self._query_scale
        context = np.empty_like(queries[:, :, first:])
        attention = []
        for pos in range(first, window):
            visible = np.s_[:, :, : pos + 1]  # Causal mask
            scores = np.einsum("hdb,hdkb->hkb", queries[:, :, pos], keys[visible])
            scores += params["distance_bias"][layer, :, pos::-1, None]
            attention.append(_normalize(_exponential(scores), axis=1))
            np.einsum(
                "hkb,hdkb->hdb",
                attention[-1],
                values[visible],
                out=context[:, :, pos - first],
            )
        context = context.reshape(-1, window - first, batch_size)
        result = _project(params["merge"][layer], context)
        result += stream[:, first:]
        attended = _layer_norm(result)
        expanded = _project(params["expand"][layer], attended.values)
        result += _project(
            params["contract"][layer], expanded.clip(0, np.inf, out=expanded)
        )
        return result, _LayerActivations(
            inputs, projected, attention, context, attended, expanded
        )

    def _through_layer(
        self,
        params: dict,
        layer: int,
        cache: _LayerActivations,
        d_stream: np.ndarray,
        grads: dict,
    ) -> None:
        """Backpropagate through one layer, updating ``d_stream`` in place and storing weight gradients in ``grads``."""
        grads["contract"][layer] = _sum_outer_products(d_stream, cache.expanded)
        d_expanded = _project(params["contract"][layer].T, d_stream)
        d_expanded *= cache.expanded > 0
        grads["expand"][layer] = _sum_outer_products(d_expanded, cache.attended.values)
        d_stream += _layer_norm_backward(
            cache.attended, _project(params["expand"][layer].T[:-1], d_expanded)
        )
        grads["merge"][layer] = _sum_outer_products(d_stream, cache.context)
        queries, keys, values = cache.projected
        d_queries, d_keys, d_values = d_projected = np.zeros_like(cache.projected)
        d_context = _project(params["merge"][layer].T, d_stream).reshape(queries.shape)
        for pos, attention in enumerate(cache.attention):
            visible = np.s_[:, :, : pos + 1]
            d_scores = np.einsum("hdb,hdkb->hkb", d_context[:, :, pos], values[visible])
            d_scores -= np.einsum("hkb,hkb->hb", d_scores, attention)[:, None]
            d_scores *= attention
            grads["distance_bias"][layer, :, pos::-1] += np.einsum("hkb->hk", d_scores)
            np.einsum(
                "hkb,hdkb->hdb", d_scores, keys[visible], out=d_queries[:, :, pos]
            )
            d_keys[visible] += np.einsum("hkb,hdb->hdkb", d_scores, queries[:, :, pos])
            d_values[visible] += np.einsum(
                "hkb,hdb->hdkb", attention, d_context[:, :, pos]
            )
        d_queries *= self._query_scale
        d_projected = d_projected.reshape(-1, *d_stream.shape[1:])
        grads["query_key_value"][layer] = _sum_outer_products(
            d_projected, cache.inputs.values
        )
        d_stream += _layer_norm_backward(
            cache.inputs, _project(params["query_key_value"][layer].T[:-1], d_projected)
        )

    def _forward(
        self, params: dict, ids: np.ndarray, first: int = 0
    ) -> tuple[_LayerNormOutput, list[_LayerActivations]]:
        """Return hidden states from position ``first`` onward, and layer activations, for (window, batch) ``ids``."""
        stream = params["embedding"].take(ids, axis=0).transpose(2, 0, 1).copy()
        caches = []
        stream += params["position"][:, :, None]
        for layer in range(self.architecture.layers):
            stream, cache = self._layer(
                params,
                layer,
                stream,
                first if layer == self.architecture.layers - 1 else 0,
            )
            caches.append(cache)
        return _layer_norm(stream), caches

    def _class_places(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened class scores."""
        return self.class_of.take(targets) * targets.size + np.arange(
            targets.size
        ).reshape(targets.shape)

    @staticmethod
    def _steps(
        params: dict, hidden: _LayerNormOutput, paths: HuffmanPaths
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden state, node weights and odds against the target branch for each step in ``paths``."""
        vectors = paths.spread(_flatten(hidden.values))
        node_weights = (
            params["forks"]
            .take(paths.forks, axis=0)
            .T.repeat(np.diff(paths.runs), axis=1)
        )
        return (
            vectors,
            node_weights,
            _exponential(np.einsum("ds,ds->s", vectors, node_weights) * -paths.sides),
        )

    def log_probabilities(
        self, ids: np.ndarray, targets: np.ndarray, first: int = 0
    ) -> np.ndarray:
        """Return the natural log probability of each of the ``targets`` from position ``first`` onward."""
        params, targets = self.parts(), targets[first:]
        hidden = self._forward(params, ids, first)[0]
        paths = self._trees.paths(targets.ravel())
        scores = _exponential(_project(params["output"], hidden.values))
        path_logp = -paths.total(np.log(1 + self._steps(params, hidden, paths)[-1]))
        return np.log(
            scores.take(self._class_places(targets)) / scores.sum(axis=0)
        ) + path_logp.reshape(targets.shape)

    def gradients(
        self, ids: np.ndarray, targets: np.ndarray, target_mask: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return gradients of the total loss, excluding padding, for shared weights (by name) and input vectors."""
        params = self.parts()
        grads = {
            name: np.zeros_like(values)
            for name, values in params.items()
            if name != "embedding"
        }
        (hidden, caches), paths = self._forward(params, ids), self._trees.paths(
            targets.ravel()
        )
        d_logits = _exponential(_project(params["output"], hidden.values))
        d_logits *= target_mask / d_logits.sum(axis=0)
        d_logits.ravel()[self._class_places(targets)] -= target_mask
        grads["output"] = _sum_outer_products(d_logits, hidden.values)
        d_hidden = _project(params["output"].T[:-1], d_logits)
        vectors, node_weights, odds_against = self._steps(params, hidden, paths)
        d_steps = (
            odds_against
            / (1 + odds_against)
            * -paths.sides
            * paths.spread(target_mask.ravel())
        )
        vectors *= d_steps
        node_ids, d_nodes = _sum_by_row(
            paths.forks, np.add.reduceat(vectors, paths.runs[:-1], axis=1)
        )
        grads["forks"][node_ids] = d_nodes
        node_weights *= d_steps
        d_hidden += paths.total(node_weights[:-1]).reshape(d_hidden.shape)
        d_stream = _layer_norm_backward(hidden, d_hidden)
        for layer in reversed(range(len(caches))):
            self._through_layer(params, layer, caches[layer], d_stream, grads)
        grads["position"] = np.einsum("dqb->dq", d_stream)
        return grads, d_stream

    def _batches(
        self, ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (inputs, targets, target mask) batches of windows that predict ``ids`` from each start to its stop."""
        window_offsets = np.arange(self.architecture.window + 1)[:, None]
        batch_size = self._batch_windows
        shifted_ids = np.insert(ids, 0, self.end_id)
        for i in range(0, len(starts), batch_size):
            positions = starts[i : i + batch_size] + window_offsets
            windows = shifted_ids.take(positions, mode="clip").astype(np.intp)
            yield windows[:-1], windows[1:], positions[:-1] < stops[i : i + batch_size]

    def train(
        self, ids: np.ndarray, offsets: np.ndarray, rate: float, seed: int
    ) -> None:
        """Train with Adam on shuffled windows of the texts in ``ids``, which are delimited by ``offsets``."""
        window = self.architecture.window
        rng = np.random.default_rng(seed)
        windows_per_text = -(-np.diff(offsets) // window)
        text_ids = segment_ids(windows_per_text)
        starts = offsets[text_ids] + window * concat_ranges(
            np.zeros_like(windows_per_text), windows_per_text
        )
        epochs = min(
            ceil(_LEAST_STEPS * self._batch_windows / len(starts)), _MOST_EPOCHS
        )
        order = np.concatenate([rng.permutation(len(starts)) for _ in range(epochs)])
        optimizers = {name: Adam(values) for name, values in self.parts().items()}
        lr_schedule = np.linspace(
            rate, rate / 10, ceil(len(order) / self._batch_windows)
        ).tolist()
        for batch, lr in zip(
            self._batches(ids, starts[order], offsets[1:][text_ids][order]), lr_schedule
        ):
            grads, d_inputs = self.gradients(*batch)
            d_nodes = grads.pop("forks")
            active_nodes = np.flatnonzero(d_nodes[:, -1] != 0)
            optimizers["forks"].step(d_nodes[active_nodes], lr, rows=active_nodes)
            for name, gradient in grads.items():
                optimizers[name].step(
                    gradient, lr * _LEARNING_RATE_FACTORS.get(name, 1)
                )
            unique_ids, d_embeddings = _sum_by_row(batch[0].ravel(), _flatten(d_inputs))
            optimizers["embedding"].step(d_embeddings, lr, rows=unique_ids)

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text in ``ids``, as delimited by ``offsets``.

        Scoring uses a sliding window. A text's first window scores all its positions. Each later window starts with
        ``overlap`` already scored subwords that serve only as context, so every subword is scored exactly once.
        """
        window = self.architecture.window
        overlap = self.architecture.overlap
        stride = window - overlap
        n_texts = len(offsets) - 1
        n_extra_windows = -(-np.maximum(np.diff(offsets) - window, 0) // stride)
        extra_text_ids = segment_ids(n_extra_windows)
        extra_starts = offsets[extra_text_ids] + stride * concat_ranges(
            np.ones_like(n_extra_windows), n_extra_windows
        )
        totals = np.zeros(n_texts)
        for text_ids, starts, first in (np.arange(n_texts), offsets[:-1], 0), (
            extra_text_ids,
            extra_starts,
            overlap,
        ):
            window_scores = [
                (
                    self.log_probabilities(inputs, targets, first) * target_mask[first:]
                ).sum(axis=0)
                for inputs, targets, target_mask in self._batches(
                    ids, starts, offsets[text_ids + 1]
                )
            ]
            totals += np.bincount(
                text_ids, np.concatenate([[], *window_scores]), n_texts
            )
        return totals / log(10)
