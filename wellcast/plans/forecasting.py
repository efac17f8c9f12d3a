"""Well production forecasting and backtesting jobs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.metrics import absolute_error
from wellcast.models.bundle import Bundle
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import COMPACT_FOREST, Learner
from wellcast.operators.evaluation import accuracy_by
from wellcast.operators.panel import (
    build_panel,
    is_prepared,
    build_next_month_features,
    select_prepared_rows,
    materialize_prepared,
    filter_usable_filings,
    with_lags,
)
from wellcast.operators.splits import latest_months, reserved_months
from wellcast.plans.reporting import publish_summary
from wellcast.plans.scoring import ensure_bundle
from wellcast.schema import PREDICTION_COLUMNS, LAGGED_MEASURES, PANEL_KEY
from wellcast.session import run_concurrently
from wellcast.sources.published import PublishedTable, publish
from wellcast.sources.tables import read_filings
from wellcast.workspace import materialize, resolve_output_dir


def forecast_next_month(
    spark: SparkSession, data_dir: str, bundle_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use the saved bundle to forecast next month for each well with a filing in the latest month.

    ``forecasts`` is partitioned by month, and a rerun overwrites only the month it forecasts.
    """
    bundle = Bundle.load(spark, bundle_dir)
    output_dir = resolve_output_dir(spark, output_dir, "next-month")
    filings_df = read_filings(spark, data_dir)
    latest_date = filter_usable_filings(filings_df).agg(F.max("fecha")).first()[0]
    if latest_date is None:
        raise DataError("There is no usable filing to forecast from.")
    in_latest_month = (F.col("anio") == latest_date.year) & (
        F.col("mes") == latest_date.month
    )
    scored_df = bundle.score(
        build_next_month_features(build_panel(filings_df.filter(in_latest_month)))
    )
    forecasts_df = materialize(
        scored_df.select(*PANEL_KEY, "prod_pet_lag1", *PREDICTION_COLUMNS)
    )
    table = PublishedTable(spark, f"{output_dir}/forecasts", F.col("fecha"))
    forecast_periods = table.periods_of(forecasts_df)
    table.replace_periods(forecasts_df, forecast_periods)
    return table.read(forecast_periods)


def train_and_forecast_next_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next month with the bundle in the output directory, training one if none exists."""
    output_dir = resolve_output_dir(spark, output_dir, "next-month")
    bundle_dir = ensure_bundle(spark, data_dir, f"{output_dir}/bundle")
    return forecast_next_month(spark, data_dir, bundle_dir, output_dir)


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizons: int = 3,
    learner: Learner = COMPACT_FOREST,
) -> DataFrame:
    """Backtest a recursive multi-step forecast, using each prediction as the next month's lag.

    Filings after the forecast origin are never used as inputs; injections, operating days and
    categorical features are held at their origin values. Writes ``forecasts`` and
    ``metrics_by_horizon``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "recursive")
    panel_df = materialize(with_lags(build_panel(read_filings(spark, data_dir))))
    prepared_df = select_prepared_rows(panel_df)
    train_df = prepared_df.filter(
        F.col("fecha") < min(reserved_months(prepared_df, horizons))
    )
    [origin] = latest_months(train_df, 1)
    forecaster = Forecaster.fit(train_df, learner)

    step_df = panel_df.filter((F.col("fecha") == origin) & is_prepared())
    projected_measures = {
        measure: F.col(f"{measure}_lag1") for measure in LAGGED_MEASURES
    }
    projected_measures["prod_pet"] = F.greatest("predicha", F.lit(0.0))
    horizon_dfs = []
    for horizon in range(1, horizons + 1):
        step_df = materialize(
            forecaster.predict(build_next_month_features(step_df)).withColumns(
                projected_measures
            )
        )
        horizon_dfs.append(step_df.withColumn("horizon", F.lit(horizon)))

    actuals_df = panel_df.filter(F.col("fecha") > origin).select(
        *PANEL_KEY, F.col("prod_pet").alias("real")
    )
    comparison_df = (
        reduce(DataFrame.unionByName, horizon_dfs)
        .join(actuals_df, PANEL_KEY, "left")
        .select(
            "idpozo",
            "horizon",
            "fecha",
            F.col("prod_pet_lag1").alias("lag_used"),
            F.col("prod_pet").alias("predicha"),
            "real",
        )
    )
    forecasts_df = publish(comparison_df, f"{output_dir}/forecasts")
    horizon_metrics_df = accuracy_by(
        forecasts_df.filter(F.col("real").isNotNull()), "horizon"
    )
    publish_summary(horizon_metrics_df, output_dir, "metrics_by_horizon")
    return forecasts_df


def rolling_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: int = 3,
    learner: Learner = COMPACT_FOREST,
) -> DataFrame:
    """Run a walk-forward backtest over the latest months, retraining on earlier data for each.

    Writes ``forecasts``, and the model and persistence baseline MAE to ``metrics_by_month``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "rolling")
    prepared_df = materialize_prepared(read_filings(spark, data_dir))

    def backtest_month(month: date) -> DataFrame:
        train_df = prepared_df.filter(F.col("fecha") < month)
        forecaster = Forecaster.fit(train_df, learner)
        return forecaster.predict(prepared_df.filter(F.col("fecha") == month)).select(
            *PANEL_KEY,
            F.lit(train_df.agg(F.max("fecha")).first()[0]).alias("trained_until"),
            F.lit(forecaster.fitted_rows).cast("long").alias("train_rows"),
            F.col("prod_pet").alias("real"),
            "predicha",
            "prod_pet_lag1",
        )

    backtest_tasks = [
        partial(backtest_month, month) for month in reserved_months(prepared_df, months)
    ]
    scored_df = reduce(DataFrame.unionByName, run_concurrently(spark, *backtest_tasks))
    forecasts_df = publish(scored_df, f"{output_dir}/forecasts")
    monthly_metrics_df = forecasts_df.groupBy("fecha").agg(
        F.avg(absolute_error()).alias("mae"),
        F.avg(F.abs(F.col("real") - F.col("prod_pet_lag1"))).alias("persistence_mae"),
    )
    publish_summary(monthly_metrics_df, output_dir, "metrics_by_month")
    return forecasts_df.drop("prod_pet_lag1")
