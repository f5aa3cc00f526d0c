"""Tests for Bloom filtering and skewed joins, where one join key accounts for a third of the rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from logweir.operators.lookups import salted_join, apply_bloom_filter
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def shuffling_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    shuffling_session, how
):
    skewed_df = shuffling_session.range(0, 30_000, 1, 32).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    lookup_df = shuffling_session.range(0, 30_000, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(spark.range(300_000), spark.range(0, 300_000, 3))
    counts = dict(filtered_df.groupBy(col("id") % 3 == 0).count().collect())
    assert counts[True] == 100_000 and counts.get(False, 0) < 100
