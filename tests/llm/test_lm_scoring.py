import random
from collections import Counter
from math import log, log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logweir.llm import attention, queries
from logweir.llm.attention import Architecture, Network
from logweir.llm.learning import softmax
from logweir.llm.lm_scoring import fit_language_model, score_corpus, score_texts
from logweir.llm.vocabularies import vocabulary_file
from tests.comparing import assert_rows_equal, records
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    generate_prose,
    with_conflicting_columns,
)

_BASE_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture
def network() -> Network:
    model = Network(
        Architecture(width=5, window=7, overlap=2), np.arange(1, 13), np.arange(12) % 4
    )
    model.weights *= 5
    return model


def test_next_subword_distribution_is_normalised_and_causal(network):
    ids = np.random.default_rng(0).integers(12, size=(7, 3))
    log_probs_by_target = np.array(
        [
            network.log_probabilities(ids, np.full_like(ids, target))
            for target in range(12)
        ]
    )
    assert np.exp(log_probs_by_target).sum(axis=0) == pytest.approx(1, abs=1e-5)
    perturbed_ids = np.concatenate([ids[:2], (ids[2:3] + 1) % 12, ids[3:]])
    differs = (
        network.log_probabilities(perturbed_ids, np.zeros_like(ids))
        != log_probs_by_target[0]
    )
    assert not differs[:2].any() and differs[2:].any(axis=1).all()


def test_gradients_match_finite_differences(network, monkeypatch):
    monkeypatch.setattr(attention, "_exponential", np.exp)
    rng = np.random.default_rng(1)
    (ids, targets), loss_mask = (
        rng.integers(12, size=(2, 7, 4)),
        rng.random((7, 4)) < 0.8,
    )
    network.weights = network.weights.astype(np.float64)
    grads, input_grads = network.gradients(ids, targets, loss_mask)
    grads["embedding"] = np.stack(
        [np.bincount(ids.ravel(), grad.ravel(), 12) for grad in input_grads], axis=1
    )
    for name, values in network.parts().items():
        for index in np.ndindex(values.shape):
            losses = []
            for delta in 1e-5, -2e-5, 1e-5:
                values[index] += delta
                losses.append(
                    -(network.log_probabilities(ids, targets) * loss_mask).sum()
                )
            assert grads[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-5
            ), name


def _reference_class_probabilities(network: Network, ids: np.ndarray) -> np.ndarray:
    """Run a reference transformer forward pass on one window in float64, with one row per position."""
    params = {name: values.astype(float) for name, values in network.parts().items()}

    def layer_norm_with_bias_column(x: np.ndarray) -> np.ndarray:
        normalised = (x - x.mean(axis=1, keepdims=True)) / np.sqrt(
            x.var(axis=1, keepdims=True) + 1e-5
        )
        return np.column_stack([normalised, np.ones(len(x))])

    hidden = params["embedding"][ids] + params["position"].T
    distances = np.subtract(*np.indices((len(ids), len(ids))))
    for layer in range(network.architecture.layers):
        qkv = params["query_key_value"][layer] @ layer_norm_with_bias_column(hidden).T
        head_outputs = []
        qkv_by_head = qkv.reshape(3, network.architecture.heads, -1, len(ids))
        for queries, keys, values, bias in zip(
            *qkv_by_head, params["distance_bias"][layer]
        ):
            scores = queries.T @ keys / np.sqrt(len(keys)) + bias[distances]
            head_outputs.append(
                softmax(np.where(distances < 0, -np.inf, scores), axis=1) @ values.T
            )
        hidden += np.hstack(head_outputs) @ params["merge"][layer].T
        hidden += (
            np.maximum(
                layer_norm_with_bias_column(hidden) @ params["expand"][layer].T, 0
            )
            @ params["contract"][layer].T
        )
    return softmax(layer_norm_with_bias_column(hidden) @ params["output"].T, axis=1)


@pytest.fixture
def deep_network() -> Network:
    """Return a two-layer network with fully random weights and classes of one to seven subwords."""
    architecture = Architecture(width=5, window=7, overlap=2, layers=2, heads=3)
    model = Network(
        architecture, np.arange(12) ** 2, np.repeat(np.arange(3), [7, 4, 1])
    )
    model.weights = np.random.default_rng(3).normal(0, 0.5, len(model.weights))
    return model


@pytest.mark.parametrize("first", [0, 2])
def test_network_matches_reference_transformer(deep_network, first):
    ids = np.random.default_rng(4).integers(12, size=7)
    windows, targets = np.meshgrid(ids, np.arange(12), indexing="ij")
    class_probs = (
        np.exp(deep_network.log_probabilities(windows, targets, first))
        @ np.eye(3)[deep_network.class_of]
    )
    assert class_probs == pytest.approx(
        _reference_class_probabilities(deep_network, ids)[first:], abs=1e-9
    )


def test_deep_network_gradients_match_finite_differences(deep_network, monkeypatch):
    test_gradients_match_finite_differences(deep_network, monkeypatch)


@pytest.mark.parametrize(
    "class_of", [np.zeros(8, int), np.arange(8)], ids=["one class", "a class each"]
)
def test_subword_and_class_predictions_both_depend_on_context(class_of):
    cycle = np.append(np.tile(np.arange(7), 500), 7)
    network = Network(Architecture(), np.bincount(cycle), class_of)
    network.train(np.tile(cycle, 10), len(cycle) * np.arange(11), rate=0.05, seed=0)
    reversed_cycle = np.append(cycle[-2::-1], 7)
    seen_score, unseen_score = network.score(
        np.concatenate([cycle, reversed_cycle]), len(cycle) * np.arange(3)
    ) / len(cycle)
    assert seen_score > log10(0.9) and unseen_score < log10(0.05)


def test_overlapping_windows_score_each_subword_once(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(11, size=length), network.end_id]
        for length in (0, 1, 6, 7, 11, 12, 40)
    ]
    expected = []
    for sequence in sequences:
        total = 0
        padded_ids = [network.end_id, *sequence, *[0] * 7]
        for position, target in enumerate(sequence):
            start = 0 if position < 7 else (position - 2) // 5 * 5
            window = np.array(padded_ids[start : start + 7])[:, None]
            total += network.log_probabilities(window, np.full_like(window, target))[
                position - start, 0
            ]
        expected.append(total / log(10))
    assert network.score(
        np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    ) == pytest.approx(expected, rel=1e-4)


def test_sharded_training_learns_dependency_that_requires_attention(spark, ranks):
    def generate_text(seed: int, follows_pattern: bool) -> str:
        """Generate sentences in which the subject determines the object if `follows_pattern` is true."""
        rng = random.Random(seed)
        food_by_animal = {
            "cat": "milk",
            "dog": "bone",
            "horse": "grass",
            "bird": "seed",
        }
        animals = rng.choices(list(food_by_animal), k=100)
        return " ".join(
            f"{animal} likes {food_by_animal[animal if follows_pattern else rng.choice(list(food_by_animal))]}"
            for animal in animals
        )

    train_df = documents(spark, [generate_text(seed, True) for seed in range(1500)])
    model = fit_language_model(train_df, ranks, share_subwords=100_000)
    test_df = documents(
        spark, [generate_text(-seed, seed % 2 == 0) for seed in range(1, 21)]
    )
    scores = [row["score"] for row in records(score_texts(test_df, model))]
    ideal_score = 100 * log10(1 / 4)
    assert (
        1.25 * ideal_score < min(scores[1::2]) < ideal_score
        and max(scores[::2]) < 2 * ideal_score
    )


def _compute_expected_base_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenised_docs = [
        (doc_id, [*brute_force.words(text, lower=True), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenised_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenised_docs
    ]


@pytest.mark.parametrize("first_held_out", [0, 5], ids=["no training rows", "some"])
def test_scores_edge_case_long_and_duplicate_rows_without_truncation(
    spark, ranks, first_held_out
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(100_000, 0)]),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    rows += [(None, "one more")] * bool(first_held_out)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "held_out", "score", "ids"
    )
    scored_df = score_corpus(docs_df, col("doc_id") >= first_held_out, ranks)
    assert_rows_equal(
        scored_df.select(_BASE_COLUMNS),
        _compute_expected_base_scores(
            rows, lambda doc_id: doc_id is not None and doc_id >= first_held_out
        ),
    )
    scores = {row["doc_id"]: row["score"] for row in records(scored_df)}
    assert (
        all(-np.inf < score < 0 for score in scores.values()) and scores[11] < -100_000
    )
    assert scores[0] == pytest.approx(scores[2]) and scores[4] == pytest.approx(
        scores[5]
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert score_corpus(documents(spark, []), lit(False), ranks).count() == 0


def test_query_matches_unigram_baseline_and_generalises(
    spark, sample_dir, sample_texts
):
    scored_df = queries.lm_scores(spark, sample_dir)
    assert_rows_equal(
        scored_df.select(_BASE_COLUMNS),
        _compute_expected_base_scores(
            list(sample_texts.items()),
            lambda doc_id: crc32(str(doc_id).encode()) % 5 == 1,
        ),
    )
    score_per_subword = dict(
        scored_df.groupBy("held_out")
        .agg(F.sum("score") / F.sum("n_subwords"))
        .collect()
    )
    assert (
        score_per_subword[True] == pytest.approx(score_per_subword[False], rel=0.05)
        and score_per_subword[True] > -2.3
    )
