"""Forecast accuracy metrics over the ``real`` (actual) and ``predicha`` (predicted) columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellcast.functions.numbers import bin_label


def absolute_error() -> Column:
    """Return the absolute difference between the actual and predicted volume."""
    return F.abs(F.col("real") - F.col("predicha"))


def regression_metrics() -> list[Column]:
    """Return aggregate expressions for ``registros``, ``mae``, ``rmse`` and ``r2``.

    ``r2`` is null for a single row. For a constant target it is 1 if all errors are zero, else 0.
    A constant target is detected from its min and max, as its computed variance may be nonzero.
    """
    error = absolute_error()
    count = F.count("*")
    mse = F.avg(error * error)
    r2 = F.when(
        F.min("real") == F.max("real"), (F.max(error) == 0).cast("double")
    ).otherwise(1 - F.try_divide(mse, F.var_pop("real")))
    return [
        count.alias("registros"),
        F.avg(error).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(count > 1, r2).alias("r2"),
    ]


def production_range() -> Column:
    """Bin actual oil volume, in cubic metres, into the ranges used by evaluation reports."""
    return bin_label(
        F.col("real"), [10, 100, 500], ["0–10", "10–100", "100–500", ">500"]
    )


def high_producer_range() -> Column:
    """Bin actual oil volume, in cubic metres, into ranges that separate the largest producers."""
    labels = ["0-100", "100-500", "500-1000", "1000-5000", ">5000"]
    return bin_label(F.col("real"), [100, 500, 1000, 5000], labels)
