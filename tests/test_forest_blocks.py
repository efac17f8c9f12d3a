"""Tests that LargeForest encodes its rows once and stores them in blocks of bounded size."""

from pyspark.sql import functions as F

from tests.support import collect_tuples
from wellcast.models import large_forest
from wellcast.models.large_forest import LargeForest
from wellcast.models.tree_arrays import Growth

TREE_PARAMS = Growth([10], numbers=1, depth=1, min_leaf=1, one_hot=False)


def test_rows_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(large_forest, "BLOCK_ROWS", 250)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def track_read(record_id):
        read_count.add(1)
        return record_id

    level = (F.col("id") % 10).cast("int")
    columns = {"level": level, "label": (level > 6).cast("double")}
    train_df = spark.range(1000, numPartitions=2).withColumns(columns)
    tracked_df = train_df.withColumn("registro_id", track_read("id"))
    forest = LargeForest.fit(tracked_df, 1000, ["level"], TREE_PARAMS, trees=1, seed=1)
    assert collect_tuples(forest.nodes.filter("node > 1"), "node", "value") == [
        (2, 0),
        (3, 1),
    ]
    assert read_count.value == 1000


def test_skewed_inputs_are_distributed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(large_forest, "BLOCK_ROWS", 25_000)
    columns = {"registro_id": F.col("id"), "level": F.lit(0), "label": F.lit(1.0)}
    skewed_df = spark.range(100_000).withColumns(columns)
    blocks_df = large_forest._build_blocks(
        skewed_df, 100_000, ["level"], TREE_PARAMS, seed=1
    )
    block_sizes = [
        size for (size,) in collect_tuples(blocks_df, F.length("labels") / 8)
    ]
    assert sum(block_sizes) == 100_000 and max(block_sizes) < 50_000
