"""Test that skew-aware joins match plain joins and distribute a hot key with a third of the rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from wellcast.operators import skew
from wellcast.operators.quantiles import join_values_to_bins
from wellcast.session import session_setting

NUM_ROWS = 120_000


@pytest.fixture(autouse=True)
def plain_shuffles(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture
def rows(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 > 0, F.col("id") % 5000)
    return spark.range(NUM_ROWS).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(4000).select(
        F.col("id").cast("int").alias("key"), F.hash("id").alias("x")
    )


def checksum(joined_df):
    return joined_df.agg(F.count("*"), F.sum(F.hash("id", "key", "x"))).first()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_plain_join(rows, table, how):
    salted_df = skew.salted_join(rows, table, ["key"], "id", how)
    assert checksum(salted_df) == checksum(rows.join(table, "key", how))
    partition_counts_df = (
        salted_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 5


def test_salted_join_does_not_auto_broadcast(spark, rows, table):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10MB"):
        assert "Broadcast" not in get_physical_plan(
            skew.salted_join(rows, table, ["key"], "id")
        )


def test_uniform_keys_need_no_salting(spark):
    assert skew.estimate_salt_buckets(spark.range(NUM_ROWS), ["id"]) is None


def test_lookup_join_broadcasts_only_below_size_threshold(rows, table, monkeypatch):
    broadcast_join_df = skew.lookup_join(rows, table, ["key"], "id")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1000)
    shuffle_join_df = skew.lookup_join(rows, table, ["key"], "id")
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert checksum(broadcast_join_df) == checksum(shuffle_join_df)


def test_duplicate_values_do_not_skew_quantile_bin_join(spark):
    value = F.when(F.col("id") % 5 < 2, 0).otherwise(F.col("id"))
    values_df = (
        spark.range(NUM_ROWS)
        .select(F.lit(0), value, F.lit(1))
        .toDF("band", "value", "copies")
    )
    joined_df = join_values_to_bins(
        values_df, values_df.select("band").limit(1), [], are_small=False
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("copies"))
        .collect()
    )
    assert sum(copies for *_, copies in partition_counts) == NUM_ROWS
    assert max(row_count for _, row_count, _ in partition_counts) < NUM_ROWS / 5
