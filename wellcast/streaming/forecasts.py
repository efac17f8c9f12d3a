"""Streaming jobs for the forecast service: scoring, accuracy and drift monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.dates import is_in_periods, month_start, week_start
from wellcast.functions.numbers import is_finite
from wellcast.models.bundle import Bundle
from wellcast.operators.drift import (
    count_labels,
    compute_label_shares,
    compute_total_variation,
)
from wellcast.operators.evaluation import (
    sum_error_terms,
    compute_error_terms,
    filed_oil,
    join_forecasts_to_actuals,
)
from wellcast.operators.panel import prepare
from wellcast.operators.quality import (
    validate_features,
    get_rejected_rows,
    get_valid_rows,
)
from wellcast.plans.scoring import ensure_bundle
from wellcast.schema import PREDICTION_COLUMNS, FILING_KEY, CATEGORICAL_FEATURES
from wellcast.sources.published import PublishedTable
from wellcast.sources.tables import read_filings
from wellcast.streaming.runner import (
    Pace,
    with_deduplication,
    run_filing_stream,
    run_stream,
    stream_table,
)
from wellcast.workspace import materialize, materialize_dealt, resolve_output_dir

# If the total magnitude added to and subtracted from a running sum exceeds the sum by this
# factor, the sum has lost floating-point precision and is recomputed.
MAX_TURNOVER = 10_000


def stream_score_rows(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score deduplicated incoming rows with the saved bundle and append predictions to ``scored``.

    Invalid rows go to ``quarantine`` with their failed fields and are returned with null predictions.
    """
    bundle = Bundle.load(spark, bundle_dir)
    output_dir = resolve_output_dir(spark, output_dir, "scoring-stream")
    scored_table = PublishedTable(spark, f"{output_dir}/scored")
    quarantine_table = PublishedTable(spark, f"{output_dir}/quarantine")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_features(batch_df)
        scored_table.append(
            bundle.score(get_valid_rows(validated_df)).select(
                "row_id", *PREDICTION_COLUMNS
            ),
            batch_id,
        )
        quarantine_table.append(get_rejected_rows(validated_df), batch_id)

    scoring_stream = stream_table(spark, data_dir, "score_rows", pace)
    run_stream(
        scoring_stream, with_deduplication(score_batch, output_dir), output_dir, pace
    )
    predictions_df = scored_table.read().select(
        "row_id", F.lit(True).alias("is_valid"), *PREDICTION_COLUMNS
    )
    rejected_df = quarantine_table.read().select(
        "row_id", F.lit(False).alias("is_valid")
    )
    return predictions_df.unionByName(rejected_df, allowMissingColumns=True)


def train_and_stream_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming rows with the bundle in the output directory, training one if it is missing."""
    output_dir = resolve_output_dir(spark, output_dir, "scoring-stream")
    bundle_dir = ensure_bundle(spark, data_dir, f"{output_dir}/bundle")
    return stream_score_rows(spark, data_dir, bundle_dir, output_dir, pace)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each model's monthly ``errors`` as forecasts and filings arrive.

    Either may arrive first, and a revision retracts an earlier actual, which a stream-stream join
    does not support. Both are stored by month instead. Each batch joins only its own well-months,
    before and after applying the batch, and adds the delta to the stored error sums. Filings for
    months with no forecasts are stored but not joined.
    """
    output_dir = resolve_output_dir(spark, output_dir, "error-stream")
    forecasts_table = PublishedTable(spark, f"{output_dir}/forecasts", month_start())
    actuals_table = PublishedTable(spark, f"{output_dir}/reals", month_start())
    errors_table = PublishedTable(spark, f"{output_dir}/errors", month_start())
    forecast_columns = ["forecast_id", "modelo", *FILING_KEY, "predicha"]
    row_count = F.col("registros")
    metrics = {
        "mae": F.col("absolute") / row_count,
        "rmse": F.sqrt(F.col("squared") / row_count),
    }

    def update_errors(batch_df: DataFrame, batch_id: int) -> None:
        new_forecasts_df = batch_df.filter(F.col("forecast_id").isNotNull()).select(
            forecast_columns
        )
        # The first batch's actuals are joined directly, so preserve their partitioning.
        # Later batches are unioned with stored actuals first.
        materialize_fn = materialize if errors_table.exists() else materialize_dealt
        new_actuals_df = materialize_fn(filed_oil(batch_df))
        is_join_candidate = F.col("forecast_id").isNotNull() | is_in_periods(
            forecasts_table.periods()
        )
        months = errors_table.periods_of(batch_df.filter(is_join_candidate))

        def compute_updated_terms(
            prior_forecasts_df: DataFrame, prior_actuals_df: DataFrame
        ) -> DataFrame:
            join_inputs = prior_forecasts_df.unionByName(
                new_forecasts_df
            ), prior_actuals_df.unionByName(new_actuals_df)
            return compute_error_terms(
                join_forecasts_to_actuals(*join_inputs, months=months)
            )

        def compute_updated_sums() -> DataFrame:
            if not errors_table.exists():
                return sum_error_terms(
                    compute_error_terms(
                        join_forecasts_to_actuals(
                            new_forecasts_df, new_actuals_df, months=months
                        )
                    )
                )
            affected_keys_df = materialize(
                batch_df.filter(is_in_periods(months)).select(FILING_KEY).distinct()
            )
            prior_inputs = [
                materialize(table.read_keys(affected_keys_df, FILING_KEY, months))
                for table in (forecasts_table, actuals_table)
            ]
            retractions_df = compute_error_terms(
                join_forecasts_to_actuals(*prior_inputs, months=months), -1
            )
            delta_df = compute_updated_terms(*prior_inputs).union(retractions_df)
            prior_sums_df = errors_table.read(months).select(delta_df.columns)
            sums_df = materialize(sum_error_terms(prior_sums_df.union(delta_df)))
            total_magnitude = F.col("turnover")
            is_precise = is_finite(total_magnitude) & (
                total_magnitude <= MAX_TURNOVER * F.col("squared")
            )
            if sums_df.filter(~is_precise).isEmpty():
                return sums_df
            return sum_error_terms(
                compute_updated_terms(
                    forecasts_table.read(months), actuals_table.read(months)
                )
            )

        if not errors_table.holds_batch(batch_id):
            errors_table.replace_periods(
                compute_updated_sums().withColumns(metrics), months, batch_id
            )
        forecasts_table.append(new_forecasts_df, batch_id)
        actuals_table.append(new_actuals_df, batch_id)

    forecast_stream = stream_table(spark, data_dir, "forecast_log", pace).select(
        forecast_columns
    )
    filing_columns = ["registro_id", *FILING_KEY, "prod_pet"]
    run_filing_stream(
        spark,
        data_dir,
        filing_columns,
        update_errors,
        output_dir,
        pace,
        beside=forecast_stream,
    )
    return errors_table.read().select("modelo", "anio", "mes", "registros", *metrics)


def stream_category_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track weekly ``drift`` of categorical scoring inputs against the full prepared history.

    Each batch appends its weekly ``label_counts``, from which the affected weeks are recomputed.
    """
    output_dir = resolve_output_dir(spark, output_dir, "drift-stream")
    baseline_shares = compute_label_shares(
        prepare(read_filings(spark, data_dir)), CATEGORICAL_FEATURES
    )
    counts_table = PublishedTable(
        spark, f"{output_dir}/label_counts", F.col("week_start")
    )
    drift_table = PublishedTable(spark, f"{output_dir}/drift", F.col("week_start"))

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = batch_df.withColumn("week_start", week_start("sent_at"))
        counts_table.append(
            count_labels(weekly_df, CATEGORICAL_FEATURES, by=["week_start"]), batch_id
        )
        weeks = counts_table.periods_of(weekly_df)
        drift_table.replace_periods(
            compute_total_variation(
                baseline_shares, counts_table.read(weeks), ["week_start"]
            ),
            weeks,
        )

    scoring_stream = stream_table(spark, data_dir, "score_rows", pace).select(
        "row_id", "sent_at", *CATEGORICAL_FEATURES
    )
    run_stream(
        scoring_stream, with_deduplication(update_drift, output_dir), output_dir, pace
    )
    return drift_table.read()
