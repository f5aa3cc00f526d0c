"""Corpus pipeline that filters, deduplicates, mixes and encodes raw documents into token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents`` and
``labels``. All stages except the last preserve their input columns. The first stage drops documents whose text is
null or has no words, though every stage accepts them. A null source is treated as a separate source, and empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, size, struct

from logweir.llm import bpe, queries
from logweir.llm.jaccard_join import near_duplicate_groups
from logweir.llm.mixing import apply_mix
from logweir.llm.quality_classifier import grade_documents
from logweir.llm.repeated_passages import remove_repeated_passages
from logweir.llm.vocabularies import vocabulary_file
from logweir.llm.words import WORD_PATTERN
from logweir.operators.lookups import lookup_join
from logweir.sources.workspace import materialize, materialize_result


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the other columns into a struct to avoid name collisions with operator output."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier flags as junk or toxic."""
    graded_df = grade_documents(
        _pack_rows(docs), queries.fit_quality_model(spark, sf_dir), keep=["row", "text"]
    )
    return _unpack_rows(graded_df.filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group connected by 80% Jaccard similarity on five-word shingles.

    If several rows share that id, keep the one whose text sorts last. Rows with a null id are always kept.
    """
    groups_df = near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    canonical_counts_df = (
        groups_df.filter("doc_id = component_id").groupBy("doc_id").count()
    )
    tied_ids_df = materialize(canonical_counts_df.filter("count > 1").select("doc_id"))
    excluded_ids_df = materialize(
        groups_df.filter("doc_id != component_id").select("doc_id").union(tied_ids_df)
    )
    ties_by_id = lookup_join(_pack_rows(docs), tied_ids_df, ["doc_id"], "semi").groupBy(
        "doc_id"
    )
    deduped_df = ties_by_id.agg(
        expr("max_by(struct(doc_id, text, row), struct(text, to_json(row))) AS chosen")
    )
    return _unpack_rows(
        lookup_join(_pack_rows(docs), excluded_ids_df, ["doc_id"], "anti").unionByName(
            deduped_df.select("chosen.*")
        )
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more bytes found in an earlier document, dropping documents this leaves with no words."""
    deduped_df = remove_repeated_passages(_pack_rows(docs), min_bytes=50, keep=["row"])
    remaining_df = deduped_df.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return _unpack_rows(remaining_df).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so that each source matches its weight in the standard mix."""
    return apply_mix(docs, queries.standard_mix(docs))


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row with BPE, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    encoded_df = bpe.encode(
        docs, vocabulary_file(queries.WORD_VOCABULARY), keep=["doc_id", "source"]
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result in the shared directory for the next."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
