"""Named queries, each applying one operator with its production settings to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2, size, when

from logweir.llm import (
    bpe,
    html_extraction,
    jaccard_join,
    lm_scoring,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
)
from logweir.llm.vocabularies import vocabulary_file
from logweir.sources.datasets import read_parquet, get_table_path

# Vocabulary files used by the queries, relative to the tokenizer directory.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table and spread it across partitions, since its rows cost far more to process than to shuffle."""
    return read_parquet(spark, get_table_path(data_dir, name), spread=True)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 1.5x the corpus, and at most two epochs per source."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def fit_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.OrdinalModel:
    """Fit a three-grade model on the labels: 0 for low-quality, 1 for high-quality but toxic, and 2 for clean text."""
    grade = (
        when(col("quality") == 0, 0)
        .when(col("toxic") == 1, 1)
        .when(expr("quality = 1 AND toxic = 0"), 2)
    )
    labels, docs = (
        read_parquet(spark, get_table_path(data_dir, name))
        for name in ("labels", "documents")
    )
    return quality_classifier.fit_grades(
        docs, labels.select("doc_id", grade.alias("grade")), n_grades=3
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the threshold."""
    return quality_classifier.grade_documents(
        read_corpus_table(spark, data_dir), fit_quality_model(spark, data_dir)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    model = html_extraction.fit_extractor(
        html_extraction.generate_training_pages(spark)
    )
    return html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), model
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_parquet(spark, get_table_path(data_dir, "embeddings"))
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir),
        vocabulary_file(WORD_VOCABULARY),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measurements, failure bitmask, and outcomes under the base and current policies."""
    results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(read_corpus_table(spark, data_dir))
    )
    results = results.withColumn(
        "base_failed",
        ~quality_rules.passes_policy(col("failures"), quality_rules.BASE_POLICY),
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more bytes that occur in an earlier document, and return per-document statistics."""
    deduplicated = repeated_passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir), min_bytes=50, as_bytes=True
    )
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("text", 256).alias("kept_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using Jaccard similarity >= 0.85 on 4-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=4, threshold=0.85
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the corpus, and under a unigram model."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    docs = read_parquet(spark, get_table_path(data_dir, "documents"))
    return lm_scoring.score_corpus(
        docs, held_out, vocabulary_file(MULTILINGUAL_VOCABULARY)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``standard_mix`` takes from each document."""
    mix = standard_mix(read_corpus_table(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "epochs", "copies"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line, tokenizing each document once as a whole."""
    docs = read_corpus_table(spark, data_dir)
    return token_counts.count_tokens(
        docs, token_counts.line_sections(), vocabulary_file(BYTE_VOCABULARY)
    )


QUERIES = (
    quality_grades,
    main_texts,
    nearest_neighbours,
    bpe_round_trip,
    rule_verdicts,
    passage_dedup,
    jaccard_groups,
    lm_scores,
    source_mix,
    line_token_counts,
)
