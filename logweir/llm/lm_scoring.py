"""Score documents with a causal self-attention language model trained on the corpus itself.

Each text is ASCII-lowercased, split into words, tokenized into subwords and terminated with an end-of-sequence (EOS)
token. Training uses every subword of every training document: the corpus is split into shards of bounded size, each
task runs gradient descent on one shard from the same initial weights, and Spark averages the results. There are three
rounds of increasing size, each initialized from the previous round's averaged weights.
"""

from collections.abc import Iterator, Sequence
from copy import deepcopy
from itertools import pairwise
from math import ceil, log10
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from logweir.llm.arrays import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
)
from logweir.llm.attention import Architecture, Network
from logweir.llm.batches import broadcast_model, map_rows, slice_batches, sanitize_text
from logweir.llm.census import (
    BLOCK_BYTES,
    KeyCounts,
    first_occurrence_rows,
    map_with_global_counts,
)
from logweir.llm.vocabularies import ByteTokenizer
from logweir.llm.words import Words, hash_strings, split_words
from logweir.sources.workspace import materialize

SUBWORDS_PER_SHARD = 4_000_000

_FIRST_RATE, _LATER_RATE = 0.05, 0.015


class SubwordEncoder:
    """Encodes words as token ids from a tiktoken rank file. Each distinct word in a batch is encoded once."""

    def __init__(self, tokenizer_path: str | Path):
        self._tokenizer = ByteTokenizer(tokenizer_path, pattern=" [^ ]+")
        self.end_id = len(self._tokenizer.token_bytes)
        self.id_type = np.min_scalar_type(self.end_id)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the text offsets."""
        vocab_ids = self._tokenizer.encode(
            " ".join(["", *to_python_list(words.vocabulary)])
        )
        word_starts = lengths_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy() + 1
        )
        boundaries = np.searchsorted(
            lengths_to_offsets(self._tokenizer.token_bytes[vocab_ids]), word_starts
        )
        lengths = np.diff(boundaries)[words.codes]
        ids = vocab_ids.astype(self.id_type)[
            concat_ranges(boundaries[words.codes], lengths)
        ]
        offsets = lengths_to_offsets(lengths)[words.offsets]
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def classes(self, counts: np.ndarray, n_classes: int) -> np.ndarray:
        """Bucket tokens, in lexicographic order, into classes of roughly equal total frequency."""
        order = np.append(self._tokenizer.spelling_order, self.end_id)
        masses = counts[order] + 0.5
        # Cap each token's mass at one class so that very frequent tokens leave enough classes for the rest.
        for _ in range(n_classes):
            masses = np.minimum(masses, masses.sum() / n_classes)
        class_ids = np.zeros(len(counts), np.intp)
        class_ids[order] = (np.cumsum(masses) - masses / 2) / masses.sum() * n_classes
        return np.unique(class_ids, return_inverse=True)[1]


class LanguageModel(NamedTuple):
    subwords: SubwordEncoder
    network: Network


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts))


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> dict:
    return {"n_subwords": np.diff(offsets), "ids": to_binary_array(offsets, ids)}


def _unpack_ids(packed: pa.Array, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = flat_bytes(packed)
    return data.view(id_type), offsets // id_type.itemsize


def _count_ids(encoded_df: DataFrame, encoder: SubwordEncoder) -> np.ndarray:
    """Count occurrences of each token id. The result collected to the driver is bounded by the vocabulary size."""
    vocab_size = encoder.end_id + 1
    id_type = encoder.id_type

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                _unpack_ids(batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    id_counts = (
        encoded_df.select("ids")
        .mapInArrow(count_ids, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return totals


def _train_round(
    network: Network,
    shards_df: DataFrame,
    id_type: np.dtype,
    learning_rate: float,
    seed: int,
) -> None:
    """Train a replica per shard and average the parameters into ``network``, weighted by their subword support."""
    network_bc = broadcast_model(shards_df.sparkSession, network)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = _unpack_ids(sorted_shard["ids"].combine_chunks(), id_type)
        replica = deepcopy(network_bc.value)
        replica.train(ids, offsets, learning_rate, seed + shard["share"][0].as_py())
        support = replica.support(ids)
        indices = np.flatnonzero(support)
        return pa.table(
            {
                "place": indices,
                "support": support[indices],
                "weight": replica.weights[indices].astype(float),
            }
        )

    weights_df = shards_df.groupBy("share").applyInArrow(
        train_shard, "place bigint, support bigint, weight double"
    )
    means = (
        weights_df.groupBy("place")
        .agg(expr("sum(weight * support) / sum(support)"))
        .toArrow()
    )
    network.weights[means[0].to_numpy()] = means[1].to_numpy()


def _fit(
    encoded_df: DataFrame,
    encoder: SubwordEncoder,
    architecture: Architecture,
    share_subwords: int,
    seed: int,
) -> Network:
    counts = _count_ids(encoded_df, encoder)
    network = Network(
        architecture, counts, encoder.classes(counts, architecture.classes), seed
    )
    n_shards = ceil(counts.sum() / share_subwords)
    shards_df = encoded_df.select(
        "doc_id",
        "ids",
        pmod(xxhash64("doc_id", "n_subwords"), lit(n_shards)).alias("share"),
    )
    for start, stop in pairwise(
        sorted({0, min(n_shards, 1), ceil(n_shards / 3), n_shards})
    ):
        round_df = shards_df.filter(col("share").between(start, stop - 1))
        _train_round(
            network,
            round_df,
            encoder.id_type,
            _LATER_RATE if start else _FIRST_RATE,
            seed,
        )
    return network


def fit_language_model(
    docs: DataFrame,
    tokenizer_path: str | Path,
    architecture: Architecture = Architecture(),
    share_subwords: int = SUBWORDS_PER_SHARD,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row. Empty input yields a roughly uniform distribution over subwords."""
    encoder = SubwordEncoder(tokenizer_path)
    encoder_bc = broadcast_model(docs.sparkSession, encoder)

    def encode_texts(texts: pa.Array) -> list:
        return list(
            _pack_ids(*encoder_bc.value.encode(_split_lowercase_words(texts))).values()
        )

    encoded_df = materialize(
        map_rows(
            docs,
            ["doc_id"],
            [sanitize_text()],
            encode_texts,
            "n_subwords bigint, ids binary",
        )
    )
    return LanguageModel(
        encoder, _fit(encoded_df, encoder, architecture, share_subwords, seed)
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, ``n_subwords`` and ``score``, the log10 probability of its full ``text``.

    Input is handled as in ``score_corpus``. An output column overwrites a ``keep`` column with the same name.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> list:
        ids, offsets = model_bc.value.subwords.encode(_split_lowercase_words(texts))
        return [np.diff(offsets), model_bc.value.network.score(ids, offsets)]

    return map_rows(
        docs, keep, [sanitize_text()], score_batch, "n_subwords bigint, score double"
    )


def _count_training_words(block: pa.RecordBatch) -> tuple[KeyCounts, Words]:
    """Count occurrences of every word in a block, excluding occurrences in held-out texts."""
    words = _split_lowercase_words(block["text"])
    is_training = ~block["held_out"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        words.codes[is_training[words.rows]], minlength=len(words.vocabulary)
    )
    first_blocks = np.full(len(counts), block["block"][0].as_py())
    return (
        KeyCounts(
            hash_strings(words.vocabulary), counts, first_blocks, words.vocabulary
        ),
        words,
    )


def _word_statistics(
    block: pa.RecordBatch, word_counts: KeyCounts, words: Words
) -> dict:
    """Aggregate word statistics per text. ``n_new`` attributes each training word to one text, so it sums to V."""
    is_known = word_counts.counts > 0
    is_new = is_known & (word_counts.firsts == block["block"][0].as_py())
    return {
        "doc_id": block["doc_id"],
        "held_out": block["held_out"],
        "n_words": words.per_text,
        "n_known": words.total(is_known).astype(np.int64),
        "n_new": np.bincount(
            first_occurrence_rows(words.codes, words.rows)[is_new], minlength=len(block)
        ),
        "log_counts": words.total(np.log10(2 * word_counts.counts + 1)),
    }


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    tokenizer_path: str | Path,
    architecture: Architecture = Architecture(),
    share_subwords: int = SUBWORDS_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full ``text`` of every row.

    ``score`` is the attention model's log10 probability of the text's ``n_subwords`` subwords. ``base_score`` is the
    log10 probability of its ``n_tokens`` tokens (words plus EOS) under a unigram baseline that ignores order: a token
    seen c times has probability (c + 0.5) / (N + 0.5 (V + 1)), where N is ``train_tokens`` and V is the number of
    distinct training tokens. ``n_known`` counts the tokens with c > 0. The output has one row per input row and
    includes ``doc_id`` and ``held_out``.

    Null or empty text is encoded as EOS only, and there is no length limit. A null ``held_out`` is treated as false.
    Duplicate rows and rows with a null id are all counted, and identical texts get the same score. Other columns are
    ignored. If there are no training rows, the network stays untrained. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    encoder = SubwordEncoder(tokenizer_path)
    encoder_bc = broadcast_model(spark, encoder)
    id_type = encoder.id_type

    def compute_stats_and_encode(
        block: pa.RecordBatch, word_counts: KeyCounts, words: Words
    ) -> dict:
        return _word_statistics(block, word_counts, words) | _pack_ids(
            *encoder_bc.value.encode(words)
        )

    held_out = coalesce(held_out, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("bigint"),
        held_out.alias("held_out"),
        sanitize_text().alias("text"),
    )
    schema = (
        "doc_id bigint, held_out boolean, n_words bigint, n_known bigint, n_new bigint, log_counts double, "
        "n_subwords bigint, ids binary"
    )
    # Words repeat far more often than shingles, so larger blocks greatly reduce shuffle volume.
    encoded_df = materialize(
        map_with_global_counts(
            texts_df,
            _count_training_words,
            compute_stats_and_encode,
            schema,
            "words",
            2 * BLOCK_BYTES,
        )
    )
    totals = encoded_df.selectExpr(
        "count_if(NOT held_out)", "sum(if(held_out, 0, n_words + 1))", "sum(n_new)"
    ).first()
    n_eos, train_tokens, distinct_words = (total or 0 for total in totals)
    eos_in_vocab = int(n_eos > 0)
    # Double the numerator and denominator so that an out-of-vocabulary word adds exactly zero to the sum of logs.
    log_total = log10(2 * train_tokens + distinct_words + eos_in_vocab + 1)
    network_bc = broadcast_model(
        spark,
        _fit(
            encoded_df.filter("NOT held_out"),
            encoder,
            architecture,
            share_subwords,
            seed,
        ),
    )

    def score_batch(packed: pa.Array) -> list:
        return [network_bc.value.score(*_unpack_ids(packed, id_type))]

    n_tokens = col("n_words") + 1
    return map_rows(
        encoded_df,
        encoded_df.drop("ids").columns,
        [col("ids")],
        score_batch,
        "score double",
    ).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + eos_in_vocab).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("log_counts") + log10(2 * n_eos + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )
