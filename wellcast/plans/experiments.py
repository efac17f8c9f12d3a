"""Exploratory model comparisons on raw filings with positive oil production.

These models use same-month injections and operating days, and are not evaluated on a true
out-of-time holdout. They identify promising features and model configurations; the training jobs
measure actual forecast performance.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.metrics import regression_metrics
from wellcast.functions.rules import has_full_key
from wellcast.models.bundle import Bundle
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import EXPLORATORY_FOREST, RANDOM_FOREST, Learner
from wellcast.operators.evaluation import accuracy_by
from wellcast.operators.ordering import with_previous_value
from wellcast.operators.profiling import filter_producing
from wellcast.operators.splits import last_quarter_split, random_split
from wellcast.plans.reporting import publish_summary
from wellcast.schema import CATEGORICAL_FEATURES, TRAINING_COLUMNS
from wellcast.session import run_concurrently
from wellcast.sources.published import publish
from wellcast.sources.tables import read_filings
from wellcast.workspace import materialize, resolve_output_dir, materialize_to_parquet

SAME_MONTH_NUMERIC_FEATURES = ["mes", "iny_agua", "iny_gas", "tef"]
_MODEL_COLUMNS = [
    "registro_id",
    "prod_pet",
    *SAME_MONTH_NUMERIC_FEATURES,
    *CATEGORICAL_FEATURES,
]


def compare_exploratory_models(
    spark: SparkSession, data_dir: str, learner: Learner = EXPLORATORY_FOREST
) -> DataFrame:
    """Evaluate a mean baseline, a random forest and a log-target forest on a random split.

    Another forest is evaluated on a temporal split (October to December) to show how much the
    random split overestimates performance.
    """
    producing_df = materialize_to_parquet(
        filter_producing(read_filings(spark, data_dir)).select(_MODEL_COLUMNS),
        "designs",
    )
    experiments = [
        ("baseline", random_split(), None),
        ("forest", random_split(), learner),
        ("forest_log", random_split(), replace(learner, log_target=True)),
        ("forest_temporal", last_quarter_split(), learner),
    ]
    metric_dfs = run_concurrently(
        spark,
        *[
            partial(_evaluate_experiment, producing_df, *experiment)
            for experiment in experiments
        ],
    )
    return reduce(DataFrame.unionByName, metric_dfs)


def benchmark_history_feature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = RANDOM_FOREST,
) -> DataFrame:
    """Forecast October to December with and without the lagged oil production feature.

    The lag comes from the well's previous filing in the same year, even if months are missing in
    between. Writes ``forecasts``, both models' ``metrics``, and the lag model's
    ``metrics_by_month`` and ``bundle``. Scoring rejects this bundle because it uses same-month
    injections and operating days.
    """
    output_dir = resolve_output_dir(spark, output_dir, "history-benchmark")
    lagged_df = materialize_to_parquet(
        filter_producing(_with_previous_filing(read_filings(spark, data_dir))), "lagged"
    )
    train_df, test_df = (
        lagged_df.filter(last_quarter_split() == split) for split in ("train", "test")
    )
    has_lag = F.col("prod_pet_lag1").isNotNull()
    features_with_lag = [*SAME_MONTH_NUMERIC_FEATURES, "prod_pet_lag1"]
    no_lag_model, lag_model = run_concurrently(
        spark,
        partial(Forecaster.fit, train_df, learner, SAME_MONTH_NUMERIC_FEATURES),
        partial(Forecaster.fit, train_df.filter(has_lag), learner, features_with_lag),
    )
    Bundle(lag_model, {"selected_model": "with_lag1"}).save(
        spark, f"{output_dir}/bundle"
    )

    scored_df = lag_model.predict(
        no_lag_model.predict(test_df, "without_history"), "with_lag1"
    ).select(
        "registro_id",
        "mes",
        F.col("prod_pet").alias("real"),
        "prod_pet_lag1",
        "without_history",
        F.when(has_lag, F.col("with_lag1")).alias("with_lag1"),
    )
    forecasts_df = publish(scored_df, f"{output_dir}/forecasts")
    model_names = ["without_history", "with_lag1"]
    unpivoted_df = forecasts_df.unpivot(
        ["mes", "real"], model_names, "modelo", "predicha"
    ).dropna()
    publish_summary(accuracy_by(unpivoted_df, "modelo"), output_dir, "metrics")
    monthly_metrics_df = accuracy_by(
        unpivoted_df.filter(F.col("modelo") == "with_lag1"), "mes"
    )
    publish_summary(monthly_metrics_df, output_dir, "metrics_by_month")
    return forecasts_df


def _evaluate_experiment(
    rows: DataFrame, name: str, split: Column, learner: Learner | None
) -> DataFrame:
    """Return one row of test metrics, predicting the training mean if ``learner`` is None."""
    train_df = rows.filter(split == "train")
    test_df = rows.filter(split == "test")
    train_count, train_mean = train_df.agg(F.count("*"), F.avg("prod_pet")).first()
    if learner is None:
        scored_df = test_df.withColumn("predicha", F.lit(train_mean))
    else:
        scored_df = Forecaster.fit(
            train_df, learner, SAME_MONTH_NUMERIC_FEATURES
        ).predict(test_df)
    metrics_df = scored_df.withColumnRenamed("prod_pet", "real").agg(
        *regression_metrics()
    )
    return materialize(
        metrics_df.select(
            F.lit(name).alias("modelo"),
            (F.col("registros") + train_count).alias("used_rows"),
            F.col("registros").alias("test_rows"),
            "mae",
            "rmse",
            "r2",
        )
    )


def _with_previous_filing(filings_df: DataFrame) -> DataFrame:
    """Add ``prod_pet_lag1``: oil production from the well's previous filing that year, if any."""
    selected_df = filings_df.select("registro_id", *TRAINING_COLUMNS)
    lagged_df = with_previous_value(
        selected_df.filter(has_full_key()),
        keys=["idpozo", "anio"],
        order=["mes", "registro_id"],
        value=F.col("prod_pet"),
        name="prod_pet_lag1",
    )
    combined_df = lagged_df.unionByName(
        selected_df.filter(~has_full_key()), allowMissingColumns=True
    )
    return combined_df.select(*_MODEL_COLUMNS, "prod_pet_lag1")
