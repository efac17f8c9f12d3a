"""Model governance jobs: bundle validation, lineage and audits of published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.errors import BundleError
from wellcast.functions.literals import create_literal_df
from wellcast.models.bundle import Bundle, get_manifest
from wellcast.operators.metric_audit import audit_reports
from wellcast.operators.quality import fail_if_any
from wellcast.operators.registry import build_bundle_lineage, with_load_status
from wellcast.plans.scoring import ensure_bundle
from wellcast.sources.tables import read_table
from wellcast.workspace import resolve_output_dir

_BUNDLE_DESCRIPTION_SCHEMA = """
    artifact_format string, artifact_schema_version int, can_predict boolean,
    features array<string>, selected_model string, dataset_sha256 string, trained_until date,
    validation_from date, calibration_from date, test_from date, prediction_semantics string,
    interval_method string, conditional_feature string, coverage_target double,
    calibration_records bigint"""


def validate_model_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each registered model can be loaded for scoring, with the reason if not."""
    validated_df = with_load_status(read_table(spark, data_dir, "model_bundles"))
    return validated_df.select("bundle_id", "status", "missing_fields", "is_loadable")


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source dataset, split cutoffs and forecast count for each loadable model."""
    bundles_df = read_table(spark, data_dir, "model_bundles")
    return build_bundle_lineage(bundles_df, read_table(spark, data_dir, "forecast_log"))


def describe_saved_bundle(
    spark: SparkSession, data_dir: str, bundle_dir: str | None = None
) -> DataFrame:
    """Describe a saved bundle's features, dataset, cutoffs, prediction interval and target.

    ``data_dir`` is read only to train a bundle if none exists. The model is loaded and
    smoke-tested, and an error is raised if it cannot be served. A model without a manifest is
    reported as ``legacy`` and has no lineage.
    """
    bundle_dir = ensure_bundle(
        spark, data_dir, resolve_output_dir(spark, bundle_dir, "bundle")
    )
    if not Bundle.load(spark, bundle_dir).can_predict(spark):
        raise BundleError(f"The model at {bundle_dir} gives no finite forecast.")
    description = _flatten_manifest(get_manifest(spark, bundle_dir).read())
    return create_literal_df(
        spark, [description | {"can_predict": True}], _BUNDLE_DESCRIPTION_SCHEMA
    )


def list_bundle_versions(spark: SparkSession, bundle_dir: str) -> DataFrame:
    """Describe and smoke-test each bundle version in a directory, current version first."""
    manifests = get_manifest(spark, bundle_dir)
    rows = []
    if not Bundle.is_stored(spark, bundle_dir):
        raise BundleError(f"There is no bundle at {bundle_dir}.")
    for version in range(manifests.version(), 0, -1) or [0]:
        try:
            can_predict = Bundle.load(spark, bundle_dir, version).can_predict(spark)
        except BundleError:
            can_predict = False
        description = _flatten_manifest(manifests.read(version))
        rows.append(description | {"bundle_id": version, "can_predict": can_predict})
    return create_literal_df(
        spark, rows, f"bundle_id bigint, {_BUNDLE_DESCRIPTION_SCHEMA}"
    )


def audit_published_metrics(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare each section of each published report with the notebook output that it cites.

    With ``strict``, fail unless all sections match, reporting the published and observed values.
    """
    reports_df = read_table(spark, data_dir, "published_metrics")
    audit_df = audit_reports(reports_df, read_table(spark, data_dir, "notebook_cells"))
    if strict:
        failures_df = audit_df.filter(F.col("status") != "ok")
        fail_if_any(
            failures_df, "Some published metrics are not borne out by their notebooks"
        )
    return audit_df.drop("published")


def _flatten_manifest(manifest: dict | None) -> dict:
    if manifest is None:
        return {"artifact_format": "legacy"}
    interval = manifest.get("prediction_interval") or {}
    return {
        **manifest,
        **(manifest.get("metadata") or {}),
        **interval,
        "artifact_format": "bundle",
        "interval_method": interval.get("method_name"),
    }
