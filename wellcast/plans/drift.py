"""Jobs that measure feature drift between training data and test or serving data."""

from pyspark.sql import DataFrame, SparkSession

from wellcast.functions.dates import week_start
from wellcast.operators.drift import compute_label_drift, compute_psi
from wellcast.operators.panel import prepare
from wellcast.operators.splits import find_cutoffs
from wellcast.schema import CATEGORICAL_FEATURES, LAG_COLUMNS, NUMERIC_FEATURES
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import materialize


def drift_numeric_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's population stability index (PSI) from development to test."""
    development, test = _load_development_and_test(spark, data_dir, NUMERIC_FEATURES)
    return compute_psi(development, test, NUMERIC_FEATURES, by=[]).drop("registros")


def drift_categorical_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's total variation distance from development to test."""
    development, test = _load_development_and_test(
        spark, data_dir, CATEGORICAL_FEATURES
    )
    return compute_label_drift(development, test, CATEGORICAL_FEATURES)


def serving_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly PSI of lag features in scoring requests against the full prepared history."""
    history = materialize(prepare(read_filings(spark, data_dir)).select(LAG_COLUMNS))
    score_rows = read_table(spark, data_dir, "score_rows")
    weekly_lags = score_rows.select(
        "row_id", week_start("sent_at").alias("week_start"), *LAG_COLUMNS
    ).distinct()
    return compute_psi(history, weekly_lags, LAG_COLUMNS, by=["week_start"])


def _load_development_and_test(
    spark: SparkSession, data_dir: str, features: list[str]
) -> tuple[DataFrame, DataFrame]:
    prepared = materialize(
        prepare(read_filings(spark, data_dir)).select("fecha", *features)
    )
    cutoffs = find_cutoffs(prepared, allow_empty=True)
    return prepared.filter(cutoffs.development()), prepared.filter(
        cutoffs.during("test")
    )
