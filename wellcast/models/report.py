"""The evaluation report for a training run, as a long-format table and a JSON document.

Sections that grow with the data (per-category metrics and the source file list) are written by
Spark as JSON Lines. The document references each of them by its output directory.
"""

from datetime import UTC, datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.models.training import TrainingRun
from wellcast.operators.conformal import coverage_aggregates
from wellcast.operators.drift import compute_label_drift, compute_psi
from wellcast.operators.evaluation import accuracy_by_segment, accuracy_with_totals
from wellcast.operators.splits import summarize_periods
from wellcast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wellcast.session import run_concurrently
from wellcast.sources.documents import absolute_path
from wellcast.sources.published import PublishedTable
from wellcast.sources.tables import source_files

REPORT_VERSION = 2

# Maps each holdout segment column to the report section that holds its breakdown.
SEGMENT_SECTIONS = {
    "provincia": "metrics_by_province",
    "cuenca": "metrics_by_basin",
    "rango_produccion": "metrics_by_production_range",
    "estado_pozo": "metrics_new_vs_known_wells",
}
LABEL_SECTIONS = [SEGMENT_SECTIONS["provincia"], SEGMENT_SECTIONS["cuenca"]]
MODEL_SECTIONS = {
    "validation": "validation_metrics_by_model",
    "test": "metrics_by_model",
}
COUNT_METRICS = {"registros", "month_count", "covered"}


def build_report_metrics(run: TrainingRun) -> DataFrame:
    """Return all report metrics in long format: ``section``, ``item``, ``metric`` and ``value``."""
    history, holdout_df = run.history, run.holdout
    development_df = history.development()
    test_df = history.rows("test")
    psi_df, label_drift_df = run_concurrently(
        holdout_df.sparkSession,
        lambda: compute_psi(development_df, test_df, NUMERIC_FEATURES, by=[]).drop(
            "registros"
        ),
        lambda: compute_label_drift(development_df, test_df, CATEGORICAL_FEATURES),
    )
    periods_df = summarize_periods(history.prepared, history.cutoffs)
    segments_df = accuracy_by_segment(holdout_df, list(SEGMENT_SECTIONS))
    coverage_df = holdout_df.groupBy("modelo").agg(*coverage_aggregates())
    sections = [
        _unpivot_metrics(
            run.metrics.replace(MODEL_SECTIONS, subset="split"),
            F.col("split"),
            "modelo",
        ),
        _unpivot_metrics(
            segments_df.replace(SEGMENT_SECTIONS, subset="dimension"),
            F.col("dimension"),
            "segment",
        ),
        _unpivot_metrics(periods_df, F.lit("records_by_split"), "split"),
        _unpivot_metrics(
            accuracy_with_totals(holdout_df, "fecha"),
            F.lit("metrics_by_month"),
            "fecha",
        ),
        _unpivot_metrics(coverage_df, F.lit("test_coverage"), "modelo"),
        _unpivot_metrics(psi_df, F.lit("numeric_drift"), "feature"),
        _unpivot_metrics(label_drift_df, F.lit("label_drift"), "feature"),
    ]
    return reduce(DataFrame.union, sections)


def build_report_document(
    run: TrainingRun, metrics_df: DataFrame, source_path: str, output_dir: str
) -> dict[str, Any]:
    """Build the report: run metadata, periods, prediction interval and metrics by section and item.

    ``metrics_df`` is the stored metrics table and ``source_path`` is the input path of the filings.
    Large sections are written to ``output_dir``.
    """
    spark = metrics_df.sparkSession
    history = run.history
    bundle = run.bundle
    large_sections = {
        name: _pivot_by_segment(metrics_df, name) for name in LABEL_SECTIONS
    }
    large_sections["source_files"] = source_files(spark, source_path)

    def write_section(name: str) -> tuple[str, dict[str, str]]:
        table = PublishedTable(spark, f"{output_dir}/{name}")
        table.replace(large_sections[name], "json")
        return name, {"json_lines": table.folders()[0]}

    periods = summarize_periods(history.prepared, history.cutoffs).collect()
    document = {
        "report_schema_version": REPORT_VERSION,
        "generated_at_utc": datetime.now(UTC).isoformat(timespec="seconds"),
        "source": absolute_path(spark, source_path),
        "dataset_sha256": bundle.metadata["dataset_sha256"],
        "prepared_records": sum(period.registros for period in periods),
        "selected_model": bundle.metadata["selected_model"],
        "candidates": bundle.metadata["candidates"],
        "selection_metric": "validation_mae",
        "periods": {
            period.split: {
                "first_month": period.first_month,
                "last_month": period.last_month,
            }
            for period in sorted(periods, key=lambda period: period.first_month)
        },
        "prediction_interval": bundle.prediction_interval,
        **dict(
            run_concurrently(
                spark, *[partial(write_section, name) for name in large_sections]
            )
        ),
    }
    inline_metrics_df = metrics_df.filter(~F.col("section").isin(LABEL_SECTIONS))
    for section, item, metric, value in sorted(
        inline_metrics_df.collect(), key=lambda row: row[:3]
    ):
        metric_value = int(value) if metric in COUNT_METRICS else value
        document.setdefault(section, {}).setdefault(item, {})[metric] = metric_value
    return document


def _pivot_by_segment(metrics_df: DataFrame, section: str) -> DataFrame:
    """Pivot a section's metrics to one row per segment."""
    return (
        metrics_df.filter(F.col("section") == section)
        .groupBy(F.col("item").alias("segment"))
        .pivot("metric", ["registros", "mae", "rmse", "r2"])
        .max("value")
        .withColumn("registros", F.col("registros").cast("long"))
    )


def _unpivot_metrics(df: DataFrame, section: Column, item_col: str) -> DataFrame:
    """Unpivot the numeric columns into ``metric`` and ``value`` rows."""
    metric_cols = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
    ]
    values = [F.col(name).cast("double") for name in metric_cols]
    wide_df = df.select(
        section.alias("section"), F.col(item_col).cast("string").alias("item"), *values
    )
    return wide_df.unpivot(["section", "item"], metric_cols, "metric", "value")
