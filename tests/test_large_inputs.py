"""Tests that large inputs are prepared and encoded in few passes with bounded task sizes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_tuples
from wellcast.models.encoder import GRID_STEPS, FeatureEncoder
from wellcast.models.training import History
from wellcast.operators import panel, quantiles
from wellcast.sources.tables import read_filings


def test_medians_and_bin_edges_are_computed_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", 50)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def generate_tef(record_id):
        read_count.add(1)
        return min(record_id // 3 / 8, 31.0)

    train_df = spark.range(1000, numPartitions=2).select(
        generate_tef("id").alias("tef"), F.lit("a").alias("x")
    )
    encoder = FeatureEncoder.fit(train_df, ["tef"], ["x"])
    assert read_count.value == 1000
    values = np.minimum(np.arange(1000) // 3 / 8, 31.0)
    steps = np.arange(GRID_STEPS + 1) / GRID_STEPS
    grid = np.unique(values[999 - (999 * steps**2).astype(int)])
    assert encoder.preprocessing.medians == {"tef": np.median(values)}
    assert encoder.cuts["tef"] == pytest.approx((grid[1:] + grid[:-1]) / 2)


def test_preparation_limits_rows_per_task(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(panel, "TASK_ROWS", 1_000)
    filings_df = read_filings(spark, sample_dir)
    prepared_df = History.of(filings_df).prepared
    rows_per_file_df = prepared_df.groupBy("_metadata.file_name").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2_000
    assert collect_tuples(prepared_df) == collect_tuples(panel.prepare(filings_df))
