"""Prediction intervals around the ``predicha`` column, selected by each row's ``prod_pet_lag1``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellcast.functions.numbers import is_finite


def interval_radius(interval: Column) -> Column:
    """Return the radius of the first lag group containing the row's lag, else the global radius."""
    lag = F.col("prod_pet_lag1")

    def contains_lag(group: Column) -> Column:
        above_lower = group["lower_lag"].isNull() | (lag > group["lower_lag"])
        within_upper = group["upper_lag"].isNull() | (lag <= group["upper_lag"])
        return group.isNotNull() & is_finite(lag) & above_lower & within_upper

    matching_radii = F.coalesce(
        F.filter(interval["lag_groups"], contains_lag)["radius"], F.array()
    )
    return F.array_append(matching_radii, interval["global_radius"])[0]


def is_covered() -> Column:
    """Return whether ``real`` is within ``radius`` of the forecast (lower bound clipped at 0)."""
    forecast = F.col("predicha")
    radius = F.col("radius")
    return F.col("real").between(
        F.greatest(forecast - radius, F.lit(0.0)), forecast + radius
    )
