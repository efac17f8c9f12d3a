"""Jobs that score feature rows and raw JSON requests with a saved model.

Scoring only loads an existing bundle. The ``train_and_*`` jobs use the bundle in the output
directory: if it is missing, they first train a compact model, which all later runs reuse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.models.bundle import Bundle
from wellcast.models.training import fit_serving_bundle, build_history_and_fingerprint
from wellcast.operators import requests
from wellcast.operators.quality import (
    validate_features,
    get_rejected_rows,
    get_valid_rows,
)
from wellcast.schema import PREDICTION_COLUMNS
from wellcast.sources.published import publish
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import materialize, resolve_output_dir


def ensure_bundle(spark: SparkSession, data_dir: str, bundle_dir: str) -> str:
    """Train and save a calibrated compact forest if no bundle exists; return ``bundle_dir``."""
    if not Bundle.is_stored(spark, bundle_dir):
        dataset = build_history_and_fingerprint(
            read_filings(spark, data_dir), allow_empty=True
        )
        fit_serving_bundle(*dataset).save(spark, bundle_dir)
    return bundle_dir


def validate_score_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the scoring input and list the failed fields for each row.

    Writes valid rows to ``valid`` and invalid rows to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "row-validation")
    validated_rows = _load_validated_rows(spark, data_dir)
    publish(get_valid_rows(validated_rows), f"{output_dir}/valid")
    publish(get_rejected_rows(validated_rows), f"{output_dir}/quarantine")
    return validated_rows.select("row_id", "is_valid", "failed_fields")


def score_feature_rows(
    spark: SparkSession, data_dir: str, bundle_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each valid row with the saved bundle and write the predictions to ``scored``.

    Invalid rows go to ``quarantine``. Fails before reading any rows if the bundle is invalid.
    """
    bundle = Bundle.load(spark, bundle_dir)
    output_dir = resolve_output_dir(spark, output_dir, "scoring")
    validated_rows = _load_validated_rows(spark, data_dir)
    publish(get_rejected_rows(validated_rows), f"{output_dir}/quarantine")
    scored = bundle.score(get_valid_rows(validated_rows)).select(
        "row_id", *PREDICTION_COLUMNS
    )
    return publish(scored, f"{output_dir}/scored")


def train_and_score_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feature rows with the bundle in ``output_dir``, training one if it is missing."""
    output_dir = resolve_output_dir(spark, output_dir, "scoring")
    bundle_dir = ensure_bundle(spark, data_dir, f"{output_dir}/bundle")
    return score_feature_rows(spark, data_dir, bundle_dir, output_dir)


def flatten_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten raw requests into one typed, unvalidated row per item, for replay and debugging.

    Requests with a missing, malformed or wrongly structured payload go to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "requests")
    parsed_requests = requests.parse_requests(
        read_table(spark, data_dir, "score_requests")
    )
    publish(
        requests.get_malformed_requests(parsed_requests), f"{output_dir}/quarantine"
    )
    return requests.explode_request_items(parsed_requests)


def process_score_requests(
    spark: SparkSession, data_dir: str, bundle_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score raw requests with the saved bundle and write one JSON line each to ``responses``.

    Returns one row per item of an accepted request (status 200), and a single row with
    ``item_no`` 0 for a request that is invalid (422) or too large (413).
    """
    bundle = Bundle.load(spark, bundle_dir)
    output_dir = resolve_output_dir(spark, output_dir, "answers")
    raw_requests = read_table(spark, data_dir, "score_requests")
    validated_requests = requests.validate_parsed_requests(
        requests.parse_requests(raw_requests)
    )
    is_accepted = F.col("status") == requests.ACCEPTED
    items = requests.explode_request_items(
        validated_requests.filter(is_accepted), "endpoint", "status"
    )
    columns = ["request_id", "item_no", "status", *PREDICTION_COLUMNS]
    predictions = materialize(bundle.score(items).select(*columns, "endpoint"))
    rejected_requests = materialize(
        validated_requests.filter(~is_accepted).drop("items", "payload")
    )
    publish(
        requests.build_responses(predictions, rejected_requests),
        f"{output_dir}/responses",
        "json",
    )
    error_rows = rejected_requests.withColumn("item_no", F.lit(0))
    return predictions.unionByName(error_rows, allowMissingColumns=True).select(columns)


def train_and_answer_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the raw requests with the bundle in ``output_dir``, training one if it is missing."""
    output_dir = resolve_output_dir(spark, output_dir, "answers")
    bundle_dir = ensure_bundle(spark, data_dir, f"{output_dir}/bundle")
    return process_score_requests(spark, data_dir, bundle_dir, output_dir)


def _load_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        validate_features(read_table(spark, data_dir, "score_rows").distinct())
    )
