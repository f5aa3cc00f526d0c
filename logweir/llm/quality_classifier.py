"""Ordinal regression of graded ratings on hashed text features, with a cumulative logit link (McCullagh, 1980).

All grades share one weight vector, which gives each text a single score. Ordered thresholds split the score range:
P(grade > k) = sigmoid(score - thresholds[k]). Tail probabilities are therefore monotonic in k.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from logweir.llm.arrays import (
    to_list_array,
    flat_bytes,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    mix64,
)
from logweir.llm.batches import broadcast_model, map_rows, sanitize_text
from logweir.llm.learning import Adam, sigmoid
from logweir.llm.words import Words, hash_strings, split_words

HASH_BITS = 20

# The first buckets are reserved for style features, and the rest hold word features. Word prefixes are hashed too,
# as a language-independent form of stemming.
_STYLE_BUCKETS = 1 << 14
_STEM_LENGTHS = (4, 5, 7)

# A style feature shared by every word of a text is weighted like this many individual words.
_STYLE_SCALE = 20

# Word counts for smoothing style ratios (noisy in short texts) and damping word features (weaker in long texts).
_SHORT_TEXT, _LONG_TEXT = 10, 150

_PUNCTUATION = "".join(
    character for character in map(chr, range(33, 127)) if not character.isalnum()
)

# A feature is selected if its frequency in some grade differs from the other grades by this many standard errors.
_MIN_EVIDENCE = 4.0
_STEPS, _RATE = 400, 0.2
_L1, _L2 = 0.3, 0.003

# Fraction of word features dropped at each training step, so that co-occurring words all receive weight.
_WORD_DROPOUT = 0.5


class OrdinalModel(NamedTuple):
    """Model parameters: one weight per hash bucket and ``n_grades - 1`` thresholds in ascending order."""

    weights: np.ndarray
    thresholds: np.ndarray


class _SparseFeatures(NamedTuple):
    """A sparse matrix of texts by hash buckets, in coordinate (COO) format."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode each word's letter case and its leading and trailing punctuation as an integer."""
    offsets, data = flat_bytes(vocabulary)
    punctuation_codes = np.array(
        [byte * (chr(byte) in _PUNCTUATION) for byte in range(256)]
    )
    shapes = np.zeros(len(vocabulary), np.int64)
    for positions in (
        offsets[:-1],
        np.maximum(offsets[1:] - 2, offsets[:-1]),
        offsets[1:] - 1,
    ):
        shapes = shapes << 8 | punctuation_codes[data[positions]]
    for has_case in pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title:
        shapes = shapes << 1 | np.asarray(has_case(vocabulary))
    return shapes


def _count_buckets(rows: np.ndarray, buckets: np.ndarray) -> _SparseFeatures:
    """Count the occurrences of each (text, bucket) pair."""
    codes, pairs = pd.factorize(rows << HASH_BITS | buckets)
    return _SparseFeatures(
        pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1), np.bincount(codes)
    )


def _repetition_features(words: Words) -> list[_SparseFeatures]:
    """Count consecutive duplicate words (bucket 0) and repeated bigrams (buckets 1 to 4) per text.

    Bigram counts are binned by repetition ratio because the effect is nonlinear: a refrain does not indicate spam.
    """
    doc_word_codes = pd.factorize(words.rows << 32 | words.codes)[0]
    rows = words.rows[1:]
    dup_word_rows = rows[doc_word_codes[:-1] == doc_word_codes[1:]]
    dup_bigram_rows = rows[
        pd.Index(doc_word_codes[:-1] << 32 | doc_word_codes[1:]).duplicated()
    ]
    ratio_bins = (
        4
        * np.bincount(dup_bigram_rows)[dup_bigram_rows]
        // words.per_text[dup_bigram_rows]
    )
    return [
        _count_buckets(dup_word_rows, np.zeros_like(dup_word_rows)),
        _count_buckets(dup_bigram_rows, 1 + ratio_bins),
    ]


def _extract_features(words: Words) -> _SparseFeatures:
    """Extract log counts of words and stems, and ratios of word shapes, word lengths and repetitions."""
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    lengths = pc.utf8_length(normalized).to_numpy()
    features = []
    for stem_len in None, *_STEM_LENGTHS:
        terms = (
            normalized
            if stem_len is None
            else pc.utf8_slice_codeunits(normalized, 0, stem_len)
        ).dictionary_encode()
        hashes = mix64(hash_strings(terms.dictionary) + np.uint64(stem_len or 0))[
            terms.indices
        ]
        buckets = _STYLE_BUCKETS + (
            hashes % ((1 << HASH_BITS) - _STYLE_BUCKETS)
        ).astype(np.int64)
        is_long_enough = (lengths >= (stem_len or 0))[words.codes]
        counts = _count_buckets(
            words.rows[is_long_enough], buckets[words.codes[is_long_enough]]
        )
        features.append(counts._replace(values=np.log2(1 + counts.values)))
    styles = (
        (mix64(codes) % _STYLE_BUCKETS).astype(np.int64)
        for codes in (_shapes(words.vocabulary), ~(lengths // 3))
    )
    for counts in *_repetition_features(words), *(
        _count_buckets(words.rows, buckets[words.codes]) for buckets in styles
    ):
        features.append(
            counts._replace(
                values=_STYLE_SCALE
                * counts.values
                / (words.per_text[counts.rows] + _SHORT_TEXT)
            )
        )
    return _SparseFeatures(*map(np.concatenate, zip(*features)))


def _normalize_by_length(
    features: _SparseFeatures, n_words: np.ndarray
) -> _SparseFeatures:
    """Damp word features by the square root of length for long texts, which contain more words by chance."""
    damping = np.sqrt(_LONG_TEXT / np.maximum(n_words, _LONG_TEXT))[features.rows]
    return features._replace(
        values=features.values * np.where(features.buckets < _STYLE_BUCKETS, 1, damping)
    )


def _select_informative_buckets(
    features: _SparseFeatures, grades: np.ndarray
) -> np.ndarray:
    """Return the buckets whose values differ significantly between grades.

    Values are treated as counts, so a stem repeated many times in a single text of a rare grade can also qualify.
    """
    totals = np.bincount(features.buckets, features.values, 1 << HASH_BITS)
    is_informative = np.zeros(1 << HASH_BITS, bool)
    for grade in np.unique(grades):
        has_grade = grades == grade
        residuals = (has_grade - has_grade.mean())[features.rows]
        deviations = np.bincount(
            features.buckets, features.values * residuals, len(totals)
        )
        is_informative |= deviations**2 > _MIN_EVIDENCE**2 * has_grade.var() * totals
    # Style features are few and dense, so they skip the significance test.
    is_informative[:_STYLE_BUCKETS] = totals[:_STYLE_BUCKETS] > 0
    return np.flatnonzero(is_informative)


def _ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Build thresholds from the top threshold and the log gaps below it, which guarantees ascending order."""
    return np.cumsum([threshold_params[0], *-np.exp(threshold_params[1:])])[::-1]


def _fit_calibration_scale(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> float:
    """Find the maximum-likelihood logit scale that calibrates a model trained with word dropout to full texts."""
    scales = np.linspace(1, 1 / (1 - _WORD_DROPOUT), 10)
    cutpoints = np.array([-np.inf, *thresholds, np.inf])
    cdf_upper, cdf_lower = (
        sigmoid(np.outer(scales, cutpoints[idx] - scores))
        for idx in (grades + 1, grades)
    )
    return scales[np.log(cdf_upper - cdf_lower + 1e-12).sum(axis=1).argmax()]


def _maximize_likelihood(
    features: _SparseFeatures, n_words: np.ndarray, grades: np.ndarray, n_grades: int
) -> OrdinalModel:
    selected_buckets = _select_informative_buckets(features, grades)
    is_selected = np.isin(features.buckets, selected_buckets)
    rows, buckets, all_values = _normalize_by_length(
        _SparseFeatures(*(column[is_selected] for column in features)), n_words
    )
    columns = np.searchsorted(selected_buckets, buckets)
    rng = np.random.default_rng(0)
    # The prior makes the top grade the most likely.
    prior = np.array([-2.0, *[0.0] * (n_grades - 2)])
    weights = np.zeros(len(selected_buckets))
    threshold_params = prior.copy()
    weight_optimizer = Adam(weights)
    threshold_optimizer = Adam(threshold_params)
    for learning_rate in np.linspace(_RATE, _RATE / 10, _STEPS):
        values = all_values * (
            (buckets < _STYLE_BUCKETS) | (rng.random(len(buckets)) >= _WORD_DROPOUT)
        )
        scores = np.bincount(rows, values * weights[columns], len(grades))
        cutpoints = np.array([-np.inf, *_ordered_thresholds(threshold_params), np.inf])
        cdf_upper = sigmoid(cutpoints[grades + 1] - scores)
        cdf_lower = sigmoid(cutpoints[grades] - scores)
        # For numerical stability, factor the likelihood as cdf_upper * (1 - cdf_lower) * (1 - exp(-gap)).
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 50))[grades]
        d_cutpoints = np.bincount(grades + 1, cdf_upper - 1 - gap_term, n_grades + 1)
        d_cutpoints += np.bincount(grades, cdf_lower + gap_term, n_grades + 1)
        d_threshold_params = np.cumsum(d_cutpoints[1:-1])[::-1] * np.array(
            [1, *-np.exp(threshold_params[1:])]
        )
        d_weights = np.bincount(
            columns, values * (1 - cdf_upper - cdf_lower)[rows], len(weights)
        )
        weight_optimizer.step(d_weights + _L2 * weights, learning_rate, l1=_L1)
        threshold_optimizer.step(
            d_threshold_params + _L2 * (threshold_params - prior), learning_rate
        )
    scale = _fit_calibration_scale(
        np.bincount(rows, all_values * weights[columns], len(grades)),
        _ordered_thresholds(threshold_params),
        grades,
    )
    all_weights = np.zeros(1 << HASH_BITS, np.float32)
    all_weights[selected_buckets] = scale * weights
    return OrdinalModel(all_weights, scale * _ordered_thresholds(threshold_params))


def fit_grades(
    docs: DataFrame, ratings: DataFrame, n_grades: int, max_examples: int = 6000
) -> OrdinalModel:
    """Fit an ordinal model on the full texts of ``docs``. ``ratings`` maps ``doc_id`` to ``grade`` (0 is worst).

    At most ``max_examples`` ratings are sampled by id hash, and only their features are collected to the driver.
    Duplicate ratings are dropped, as are those that are null, out of range, or for a missing text or one with no
    words. If none remain, the model assigns every text the top grade.
    """
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    sort_keys = xxhash64("doc_id"), "doc_id", "grade"
    valid_ratings = ratings.select("doc_id", col("grade").cast("int")).where(
        col("grade").between(0, n_grades - 1)
    )
    sampled_ratings = (
        valid_ratings.join(docs.select("doc_id"), "doc_id", "semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ratings), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> list:
        words = split_words(texts)
        batch_features = _extract_features(words)
        order = np.argsort(batch_features.rows, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(batch_features.rows, minlength=len(texts))
        )
        return [
            words.per_text,
            *(
                to_list_array(offsets, column[order])
                for column in (
                    batch_features.buckets,
                    np.float32(batch_features.values),
                )
            ),
        ]

    schema = "n_words bigint, buckets array<int>, values array<float>"
    examples = map_rows(
        labeled_docs,
        sampled_ratings.columns,
        [sanitize_text()],
        featurize_batch,
        schema,
    )
    sample = (
        examples.where("n_words > 0").orderBy(*sort_keys).limit(max_examples).toArrow()
    )
    buckets = sample["buckets"].combine_chunks()
    values = sample["values"].combine_chunks()
    features = _SparseFeatures(
        segment_ids(list_lengths(buckets)),
        buckets.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return _maximize_likelihood(
        features, sample["n_words"].to_numpy(), sample["grade"].to_numpy(), n_grades
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row, returning the ``keep`` columns plus ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is P(grade >= ``min_grade``), where ``min_grade`` defaults to the top grade. ``kept`` is true
    if it is at least ``min_probability``. Texts are never truncated. Null texts and texts with no words get grade 0.
    Rows are scored independently, so duplicates and null ids pass through. Columns not in ``keep`` are dropped, and
    output columns replace ``keep`` columns of the same name. Empty input returns an empty DataFrame.
    """
    min_grade = len(model.thresholds) if min_grade is None else min_grade
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def grade_batch(texts: pa.Array) -> list:
        words, (weights, thresholds) = split_words(texts), model_broadcast.value
        features = _normalize_by_length(_extract_features(words), words.per_text)
        scores = np.bincount(
            features.rows, features.values * weights[features.buckets], len(texts)
        )
        tail_probs = sigmoid(scores - thresholds[:, None]) * (words.per_text > 0)
        return [
            tail_probs.sum(axis=0),
            tail_probs[min_grade - 1],
            tail_probs[min_grade - 1] >= min_probability,
        ]

    return map_rows(
        docs,
        keep,
        [sanitize_text()],
        grade_batch,
        "expected_grade double, tail_probability double, kept boolean",
    )
