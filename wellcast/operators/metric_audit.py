"""Validate published model metrics against the output of the cited notebook cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.skew import salted_join

SUMMARY_FIELDS = ["mae", "rmse", "r2"]
MONTH_FIELDS = ["month_no", "records", *SUMMARY_FIELDS]
MONTH_LINES = 3

# Matches MAE, RMSE and R² separated by arbitrary text. Each match is anchored to the end of the
# previous one and never backtracks, so long logs with incomplete results still parse in linear time.
_SUMMARY_PATTERN = (
    r"(?sU)\G(?>.*?MAE:\s+([0-9.]+))(?>.*?RMSE:\s+([0-9.]+))(?>.*?R²:\s+([0-9.]+))"
)

# Matches one row of the Q4 monthly metrics table: month, row count, MAE, RMSE and R².
_MONTH_LINE_PATTERN = (
    r"(?dmU)^[^\S\n]*(10|11|12)\s+([0-9]+)\.0\s+([0-9.]+)\s+([0-9.]+)\s+([0-9.]+)\s*$"
)


def audit_reports(reports: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare the ``published`` and ``observed`` metrics for each report and ``section``.

    ``status`` is ``no_cell``, ``unreadable``, ``mismatch`` or ``ok``. Cells are parsed before the
    join, so only the extracted metrics are shuffled, once regardless of how many reports cite them.
    """
    join_keys = ["notebook_id", "cell_index"]
    joined = salted_join(
        _explode_citations(reports),
        _parse_cell_metrics(cells),
        join_keys,
        "report_id",
        "left",
    )
    observed = F.when(F.col("section") == "by_month", F.col("months")).otherwise(
        F.col("summary")
    )
    status = (
        F.when(F.col("is_found").isNull(), "no_cell")
        .when(observed.isNull(), "unreadable")
        .when(observed == F.col("published"), "ok")
        .otherwise("mismatch")
    )
    return joined.select(
        "report_id",
        "section",
        status.alias("status"),
        "published",
        observed.alias("observed"),
    )


def _explode_citations(reports: DataFrame) -> DataFrame:
    def to_double_array(metrics: Column, fields: list[str]) -> Column:
        return F.array(*[metrics[name].cast("double") for name in fields])

    published = {
        "without_history": to_double_array(F.col("without_history"), SUMMARY_FIELDS),
        "with_lag1": to_double_array(F.col("with_lag1"), SUMMARY_FIELDS),
        "by_month": F.flatten(
            F.transform("by_month", lambda row: to_double_array(row, MONTH_FIELDS))
        ),
    }
    sections = [
        F.struct(
            F.lit(name).alias("section"),
            F.col("source_cells")[name].alias("cell_index"),
            metrics.alias("published"),
        )
        for name, metrics in published.items()
    ]
    return reports.select("report_id", "notebook_id", F.inline(F.array(*sections)))


def _parse_cell_metrics(cells: DataFrame) -> DataFrame:
    """Parse each cell's last ``summary`` and ``months`` table into numeric arrays (null on failure)."""

    def extract_all(pattern: str, group: int) -> Column:
        return F.regexp_extract_all("text", F.lit(pattern), group)

    def null_if_incomplete(name: str, expected_size: int) -> Column:
        return F.when(
            F.size(F.array_compact(name)) == expected_size, F.col(name)
        ).alias(name)

    last_summary = [
        F.try_element_at(extract_all(_SUMMARY_PATTERN, group), F.lit(-1))
        for group in (1, 2, 3)
    ]
    numeric_tokens = F.regexp_extract_all(
        F.array_join("month_lines", " "), F.lit("[0-9.]+"), 0
    )
    monthly_metrics = F.when(F.size("month_lines") == MONTH_LINES, numeric_tokens)
    return (
        cells.withColumn("text", F.array_join("fragments", ""))
        .withColumn("month_lines", extract_all(_MONTH_LINE_PATTERN, 0))
        .withColumn("summary", F.array(*last_summary).try_cast("array<double>"))
        .withColumn("months", monthly_metrics.try_cast("array<double>"))
        .select(
            "notebook_id",
            "cell_index",
            F.lit(True).alias("is_found"),
            null_if_incomplete("summary", len(SUMMARY_FIELDS)),
            null_if_incomplete("months", MONTH_LINES * len(MONTH_FIELDS)),
        )
    )
