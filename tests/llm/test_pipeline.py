from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logweir.llm.vocabularies import vocabulary_file
from logweir.sources.workspace import materialize
from tests.comparing import assert_rows_equal, records, read_table_records
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir) -> list[list[dict]]:
    """Return the sample documents followed by each stage's output, materialized between stages."""
    dfs = [spark.read.parquet(f"{sample_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], sample_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return list(map(records, dfs))


def _texts_by_doc_id(rows: list[dict]) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in rows}


def test_drops_low_quality_and_toxic_documents_and_keeps_clean_ones(
    outputs, sample_dir
):
    retained_texts = _texts_by_doc_id(outputs[1])
    labels = read_table_records(sample_dir, "labels")
    assert retained_texts.items() <= _texts_by_doc_id(outputs[0]).items()
    assert sum(
        (row["doc_id"] in retained_texts) == (row["quality"] > row["toxic"])
        for row in labels
    ) >= 0.99 * len(labels)


def test_keeps_one_document_per_near_duplicate_group(outputs):
    canonical_ids = {
        component_id
        for _, _, component_id in brute_force.groups(
            _texts_by_doc_id(outputs[1]), 5, 0.8
        )
    }
    assert sorted(row["doc_id"] for row in outputs[2]) == sorted(canonical_ids) and len(
        canonical_ids
    ) < len(outputs[1])


def test_removes_repeated_passages(outputs):
    deduplicated = brute_force.without_repeats(_texts_by_doc_id(outputs[2]), 50)
    expected = {
        doc_id: retained_bytes.decode(errors="ignore")
        for doc_id, (_, retained_bytes) in deduplicated.items()
        if retained_bytes.strip()
    }
    assert _texts_by_doc_id(outputs[3]) == expected != _texts_by_doc_id(outputs[2])
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[3])


def test_mixing_upsamples_documents_to_token_budget(outputs):
    words_before, words_after = (
        sum(len(brute_force.words(row["text"])) for row in rows)
        for rows in outputs[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert max(Counter(row["doc_id"] for row in outputs[4]).values()) == 2
    assert _texts_by_doc_id(outputs[4]).items() < _texts_by_doc_id(outputs[3]).items()


def test_pipeline_encodes_every_row_of_mixed_corpus(spark, sample_dir, outputs):
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file("word_bpe_49k.json")))
    encoded = [
        (row, reference_tokenizer.encode(row["text"], add_special_tokens=False).ids)
        for row in outputs[4]
    ]
    expected = [
        (row["doc_id"], row["source"], len(ids), ",".join(map(str, ids)))
        for row, ids in encoded
    ]
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "source", "n_tokens", "array_join(token_ids, ',')"
        ),
        expected,
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(30_000, 0), generate_prose(30_000, 0)]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (3, texts[3]), (None, "no id")]
    ]
    conflicting_columns = (
        "row",
        "key",
        "kept",
        "copies",
        "component_id",
        "n_removed",
        "token_ids",
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, _DOCUMENTS_SCHEMA), *conflicting_columns
    )
    result_df = stage(spark, docs_df, sample_dir)
    result_rows = records(result_df)
    id_counts = Counter(row["doc_id"] for row in result_rows)
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes and all(
            row[column] == "clash"
            for row in result_rows
            for column in conflicting_columns
        )
    dropped_ids = {
        "quality_classifier": {0, 1, 2},
        "jaccard_join": {5, 12},
        "suffix_array_dedup": {12},
    }.get(name, set())
    assert not dropped_ids & id_counts.keys()
    expected = Counter(row[0] for row in rows if row[0] not in dropped_ids)
    if name == "jaccard_join":
        assert id_counts == Counter(set(expected))
    elif name != "quality_classifier":
        assert id_counts >= expected
    assert stage(spark, docs_df.limit(0), sample_dir).count() == 0


def test_deduplication_keeps_one_row_per_document(spark):
    duplicate_text = generate_prose(80, 1)
    other_text = generate_prose(80, 2)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, other_text),
        (3, None),
        (4, "alone"),
        (None, duplicate_text),
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, with_conflicting_columns(make_documents_df(spark, rows), "chosen"), ""
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, duplicate_text), (3, other_text), (4, "alone"), (None, duplicate_text)],
    )
