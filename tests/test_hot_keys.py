"""Tests for skewed joins where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from feverline.operators import joins
from feverline.operators.joins import lookup_join, salted_join
from tests.support import assert_rows, session_settings

NUM_ROWS = 3_000


@pytest.fixture(autouse=True)
def nothing_else_splits_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SLICE_ROWS", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        yield


def create_skewed_df(spark, n_rows=NUM_ROWS):
    """Create a DataFrame where a third of the rows have key 0 and a ninth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 9 != 1, row_id % 500)
    return spark.range(n_rows, numPartitions=2).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_skewed_df(spark)
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (0, 1), (0, 2), (7, 3), (NULL, 4), (-1, 5) t(key, x)"
    )
    salted_df = salted_join(df, lookup_df, ["key"], ["id"], how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, unsalted_df)


@pytest.mark.parametrize(("size", "slice_rows"), [(NUM_ROWS, 20), (300_000, 2_000)])
def test_hot_key_is_spread_across_partitions(spark, monkeypatch, size, slice_rows):
    monkeypatch.setattr(joins, "SLICE_ROWS", slice_rows)
    df = create_skewed_df(spark, size)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], ["id"], "left")
    by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    partition_sizes = [
        row.size
        for row in by_partition.agg(count("*").alias("size"), F.max("count")).collect()
    ]
    assert sum(partition_sizes) == size and max(partition_sizes) < size / 7


def test_keys_beyond_hot_key_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "SLICE_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    df = create_skewed_df(spark)
    key_counts_df = df.groupBy("key").count()
    assert_rows(
        salted_join(df, key_counts_df, ["key"], ["id"]), df.join(key_counts_df, "key")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="unmatched"):
        salted_join(
            create_skewed_df(spark), create_skewed_df(spark), ["key"], ["id"], "full"
        )
