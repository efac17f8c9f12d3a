"""Date expressions that never raise on an invalid year or month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period key for rows without a valid year and month.
UNDATED = "undated"


def has_valid_month() -> Column:
    """Return whether ``anio`` has four digits and ``mes`` is 1 to 12, or null if unknown."""
    return F.col("anio").between(1000, 9999) & F.col("mes").between(1, 12)


def month_start() -> Column:
    """Return the first day of the month given by ``anio`` and ``mes``, or null if invalid."""
    return F.when(has_valid_month(), F.make_date("anio", "mes", F.lit(1)))


def is_in_periods(periods: Collection[str]) -> Column:
    """Build a filter for filings in ``periods`` that supports Parquet predicate pushdown."""
    start_dates = [
        date.fromisoformat(period) for period in periods if period != UNDATED
    ]
    years = {start.year for start in start_dates}
    months = {start.month for start in start_dates}
    pushdown_filter = F.col("anio").isin(sorted(years)) & F.col("mes").isin(
        sorted(months)
    )
    if UNDATED in periods:
        pushdown_filter |= (
            F.col("anio").isNull() | F.col("mes").isNull() | ~has_valid_month()
        )
    return pushdown_filter & (month_start().isNull() | month_start().isin(start_dates))


def month_number() -> Column:
    """Return months since year zero, so consecutive months differ by one. Accepts any year."""
    return F.when(
        F.col("mes").between(1, 12), F.col("anio").cast("long") * 12 + F.col("mes")
    )


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(F.col(timestamp_col).cast("date"), "week")
