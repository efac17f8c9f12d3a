"""Jobs that calibrate, apply and evaluate prediction intervals."""

from pyspark.sql import DataFrame, SparkSession

from wellcast.operators import conformal
from wellcast.operators.conformal import COVERAGE
from wellcast.operators.panel import prepare
from wellcast.operators.registry import compute_bundle_coverage, get_served_forecasts
from wellcast.plans.accuracy import load_forecast_pairs
from wellcast.sources.published import publish
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import resolve_output_dir


def calibrate_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Compute each logged model's conformal radii, overall and by quartile of lagged oil volume.

    Writes them to ``intervals``, one row per model in the format that scoring expects. Fails if
    no forecast has a matching actual volume.
    """
    output_dir = resolve_output_dir(spark, output_dir, "intervals")
    groups = conformal.calibrate(load_forecast_pairs(spark, data_dir), coverage)
    publish(
        conformal.build_prediction_intervals(groups, coverage),
        f"{output_dir}/intervals",
    )
    return groups


def approx_conformal_radius(
    spark: SparkSession, data_dir: str, coverage: float = COVERAGE
) -> DataFrame:
    """Approximate each model's global radius with a quantile sketch, never underestimating it."""
    return conformal.estimate_radii(load_forecast_pairs(spark, data_dir), coverage)


def apply_bundle_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-process logged raw forecasts for serving and add each bundle's prediction interval."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return get_served_forecasts(
        forecast_log, read_table(spark, data_dir, "model_bundles")
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical and target coverage of each bundle's prediction intervals."""
    bundles = read_table(spark, data_dir, "model_bundles")
    return compute_bundle_coverage(load_forecast_pairs(spark, data_dir), bundles)


def persistence_interval_backtest(
    spark: SparkSession,
    data_dir: str,
    calibration_months: int = 3,
    coverage: float = COVERAGE,
) -> DataFrame:
    """Backtest next-month coverage of persistence intervals calibrated on a rolling window."""
    prepared = prepare(read_filings(spark, data_dir))
    return conformal.backtest_persistence(prepared, calibration_months, coverage)
