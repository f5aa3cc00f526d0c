"""Tests for the CLI and the query plan properties that determine how the operators scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from logweir.llm import queries
from logweir.llm.__main__ import main
from tests.test_every_query import get_query_plan


def _capture_query_plans(spark, query, data_dir: str) -> list[str]:
    """Return the plan of each intermediate write, then of the result, with small-input optimisations disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        with patch("logweir.sources.datasets._SMALL_INPUT_BYTES_PER_CORE", 0):
            result_df = query(spark, data_dir)
    return [*plans, get_query_plan(result_df)]


@pytest.mark.parametrize(
    "name", ["quality_grades", "bpe_round_trip", "rule_verdicts", "line_token_counts"]
)
def test_row_wise_operators_read_two_columns_in_one_pass_without_a_shuffle(
    spark, sample_dir, name
):
    (plan,) = _capture_query_plans(spark, getattr(queries, name), sample_dir)
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_mixing_scans_text_once_without_python_udfs_or_single_task_sorts(
    spark, sample_dir
):
    plans = "\n".join(_capture_query_plans(spark, queries.source_mix, sample_dir))
    assert (
        not re.search("Python|Arrow|Pandas|SinglePartition", plans)
        and plans.count("text:string") == 1
    )
    assert all(
        "_range" in window for window in re.findall(r"windowspecdefinition\(\w+", plans)
    )


def test_cli_runs_query(spark, sample_dir, sample_texts, tmp_path):
    main(["rule_verdicts", sample_dir, str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == len(sample_texts)
