"""Tests that gradient boosting limits its partition count to avoid task overhead."""

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import Boosting
from wellcast.schema import CATEGORICAL_FEATURES


def test_boosting_trains_on_all_rows_in_few_partitions(spark, monkeypatch):
    input_stats, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, examples_df):
        partition_count = F.count_distinct("task")
        tagged_df = examples_df.withColumn("task", F.spark_partition_id())
        input_stats.append(
            tuple(tagged_df.agg(partition_count, F.count("*"), F.sum("weight")).first())
        )
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    record_id = F.col("registro_id")
    categorical_columns = {
        name: (F.floor(record_id / 12**i) % 12).cast("string")
        for i, name in enumerate(CATEGORICAL_FEATURES)
    }
    numeric_columns = {
        "mes": record_id % 12 + 1,
        "prod_pet": (record_id % 7).cast("double"),
    }
    train_df = (
        spark.range(240_000)
        .toDF("registro_id")
        .withColumns(categorical_columns | numeric_columns)
    )
    Forecaster.fit(train_df, Boosting(trees=20, depth=1, rate=0.1), ["mes"])
    assert input_stats == [(3, 240_000, 240_000)]
