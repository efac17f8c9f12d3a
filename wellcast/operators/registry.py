"""Model registry operators: bundle load status, lineage and served forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.intervals import interval_radius
from wellcast.functions.numbers import is_finite
from wellcast.functions.rules import holds, matching_condition_names
from wellcast.operators.answers import with_served_predictions
from wellcast.operators.conformal import coverage_aggregates
from wellcast.operators.skew import lookup_join
from wellcast.schema import PREDICTION_COLUMNS

BUNDLE_VERSION = 1

# Maps each required bundle component to its manifest field, in reporting order.
REQUIRED_FIELDS = {
    "artifact_schema_version": "artifact_schema_version",
    "features": "features",
    "metadata": "metadata",
    "model": "model_path",
}


def with_load_status(bundles: DataFrame) -> DataFrame:
    """Add ``missing_fields``, ``status`` and ``is_loadable`` to bundle manifests.

    Legacy models (``is_bare``) predate manifests, so they have no required fields.
    """
    missing_checks = {
        name: ~F.col("is_bare") & F.col(field).isNull()
        for name, field in REQUIRED_FIELDS.items()
    }
    status = (
        F.when(F.col("is_bare"), "legacy")
        .when(F.size("missing_fields") > 0, "missing_fields")
        .when(F.col("artifact_schema_version") != BUNDLE_VERSION, "unsupported_version")
        .when(~holds(F.col("can_predict")), "cannot_predict")
        .otherwise("ok")
    )
    return (
        bundles.withColumn("missing_fields", matching_condition_names(missing_checks))
        .withColumn("status", status)
        .withColumn("is_loadable", F.col("status").isin("legacy", "ok"))
    )


def build_bundle_lineage(bundles: DataFrame, forecast_log: DataFrame) -> DataFrame:
    """Return the training metadata and logged forecast count for each loadable bundle."""
    forecast_counts = forecast_log.groupBy("bundle_id").count()
    metadata_fields = bundles.schema["metadata"].dataType.names
    return (
        with_load_status(bundles)
        .filter("is_loadable")
        .join(forecast_counts, "bundle_id", "left")
        .select(
            "bundle_id",
            F.when(F.col("is_bare"), "legacy")
            .otherwise("bundle")
            .alias("artifact_format"),
            _manifest_field("features").alias("features"),
            *[
                _manifest_field(f"metadata.{name}").alias(name)
                for name in metadata_fields
            ],
            _manifest_field("prediction_interval.method_name").alias("interval_method"),
            F.coalesce("count", F.lit(0)).alias("forecasts"),
        )
    )


def get_served_forecasts(forecast_log: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return each finite logged forecast as served, with its bundle's prediction interval."""
    interval_fields = ["prediction_interval", "residual_quantiles"]
    intervals = bundles.select(
        "bundle_id", *[_manifest_field(name).alias(name) for name in interval_fields]
    )
    forecasts = forecast_log.filter(is_finite("predicha"))
    joined = lookup_join(
        forecasts, intervals, ["bundle_id"], spread_by="forecast_id", how="left"
    )
    predictions = with_served_predictions(
        joined, F.col("prediction_interval"), F.col("residual_quantiles")
    )
    return predictions.select("forecast_id", "interval_kind", *PREDICTION_COLUMNS)


def compute_bundle_coverage(
    forecast_actuals: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Return the empirical and target coverage for each bundle with a conformal interval."""
    interval = F.col("prediction_interval")
    conformal = bundles.filter(~F.col("is_bare") & interval.isNotNull())
    return (
        lookup_join(
            forecast_actuals,
            conformal.select("bundle_id", interval),
            ["bundle_id"],
            "forecast_id",
        )
        .withColumn("radius", interval_radius(interval))
        .filter(F.col("radius").isNotNull())
        .groupBy("bundle_id")
        .agg(
            *coverage_aggregates(),
            F.max(interval["coverage_target"]).alias("coverage_target"),
        )
    )


def _manifest_field(field: str) -> Column:
    """Return a manifest field. Always null for legacy models, which have no manifest."""
    return F.when(~F.col("is_bare"), F.col(field))
