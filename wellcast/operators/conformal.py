"""Calibrate split-conformal prediction intervals and evaluate their coverage.

The radius is the k-th smallest of n calibration errors, where k = min(n, ceil(coverage * (n + 1))).
"""

from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.intervals import is_covered
from wellcast.functions.metrics import absolute_error
from wellcast.functions.numbers import is_finite
from wellcast.operators.ordering import rank_rows
from wellcast.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from wellcast.operators.skew import lookup_join
from wellcast.workspace import materialize

COVERAGE = 0.9
METHOD = "mondrian_split_conformal_absolute_residual"

# Lag groups with fewer calibration pairs fall back to the global radius.
MIN_GROUP_PAIRS = 100

SKETCH_ACCURACY = 2_000
SKETCH_STEPS = 1_000


def conformal_rank(n: Column, coverage: float) -> Column:
    """Return the rank k of the radius, using decimals so floating-point error cannot inflate it."""
    if not 0 < coverage < 1:
        raise ValueError(f"Coverage must lie between 0 and 1, not {coverage}.")
    return F.least(n, F.ceil((n + 1) * F.lit(Decimal(str(coverage)))).cast("long"))


def compute_conformal_radii(
    df: DataFrame,
    keys: list[str],
    error: Column,
    coverage: float,
    row_count: int | None = None,
) -> DataFrame:
    """Compute the exact ``radius`` and the number of calibration ``records`` per group."""
    rank = F.array(conformal_rank(F.col("n"), coverage))
    order_stats = compute_order_statistics(df, keys, error, rank, row_count)
    return order_stats.select(
        *keys, F.col("value").alias("radius"), F.col("n").alias("records")
    )


def calibrate(pairs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Compute each model's global radius (group 0) and one per quartile of lagged oil production.

    High-producing wells have much larger errors, so a single radius would be too wide for most
    wells and too narrow for the most important ones. Duplicate quartile edges are merged. Each
    group covers lags in (``lower_lag``, ``upper_lag``], where null means unbounded. The result is
    materialized.
    """
    lag = F.col("prod_pet_lag1")
    group = F.col("group_no")
    errors = _materialize_errors(
        pairs.filter(is_finite(lag)), absolute_error(), "modelo", lag
    )
    if (row_count := errors.count()) == 0:
        raise DataError(
            "No forecast has a real volume and a lag to calibrate intervals with."
        )

    edges = F.array_distinct("quantiles")
    inner_edges = F.filter(edges, lambda _, index: index.between(1, F.size(edges) - 2))
    quartiles = compute_exact_quantiles(
        errors, ["modelo"], lag, parts=4, count=row_count
    )
    cut_points = materialize(
        quartiles.select(
            "modelo", inner_edges.alias("cuts"), (F.size(edges) > 1).alias("has_groups")
        )
    )
    lag_group = F.size(F.filter("cuts", lambda edge: edge < lag)) + 1
    groups = F.when(F.col("has_groups"), F.array(F.lit(0), lag_group)).otherwise(
        F.lit([0])
    )
    grouped = lookup_join(errors, cut_points, ["modelo"], spread_by="row_id").select(
        "modelo", "cuts", "error", F.explode(groups).alias("group_no")
    )
    return materialize(
        compute_conformal_radii(
            grouped, ["modelo", "group_no", "cuts"], F.col("error"), coverage, row_count
        )
        .filter((group == 0) | (F.col("records") >= MIN_GROUP_PAIRS))
        .select(
            "modelo",
            group,
            F.get("cuts", group - 2).alias("lower_lag"),
            F.get("cuts", group - 1).alias("upper_lag"),
            "radius",
            "records",
        )
    )


def build_prediction_intervals(
    groups: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Aggregate each model's groups (at most five) into a ``prediction_interval`` for scoring."""
    is_global = F.col("group_no") == 0
    lag_group = F.struct("lower_lag", "upper_lag", "radius", "records")
    interval = F.struct(
        F.lit(METHOD).alias("method_name"),
        F.lit(coverage).alias("coverage_target"),
        F.max(F.when(is_global, F.col("radius"))).alias("global_radius"),
        F.max(F.when(is_global, F.col("records"))).alias("calibration_records"),
        F.sort_array(F.collect_list(F.when(~is_global, lag_group))).alias("lag_groups"),
    )
    return groups.groupBy("modelo").agg(interval.alias("prediction_interval"))


def calibrate_one_model(pairs: DataFrame, coverage: float = COVERAGE) -> dict[str, Any]:
    """Calibrate on a single model's pairs and return the prediction interval in bundle format."""
    groups = calibrate(pairs.withColumn("modelo", F.lit("")), coverage)
    interval = (
        build_prediction_intervals(groups, coverage)
        .first()
        .prediction_interval.asDict(True)
    )
    return {**interval, "conditional_feature": "prod_pet_lag1"}


def estimate_radii(pairs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Estimate each model's radius with a mergeable quantile sketch and compute its exact coverage.

    The sketch is queried at the first step that exceeds rank k by the sketch's rank error, so the
    radius is never underestimated and is overestimated by at most about 0.2% in rank.
    """
    errors = _materialize_errors(pairs, absolute_error(), "modelo")
    first_step = int(coverage * SKETCH_STEPS)
    percentiles = [step / SKETCH_STEPS for step in range(first_step, SKETCH_STEPS + 1)]
    row_count = F.count("*")
    adjusted_percentile = (
        conformal_rank(row_count, coverage) / row_count + 1 / SKETCH_ACCURACY
    )
    step = F.least(
        F.ceil(adjusted_percentile * SKETCH_STEPS), F.lit(SKETCH_STEPS)
    ).cast("int")
    radius = F.get(
        F.percentile_approx("error", percentiles, SKETCH_ACCURACY), step - first_step
    )
    radii = materialize(
        errors.groupBy("modelo").agg(row_count.alias("records"), radius.alias("radius"))
    )
    return (
        lookup_join(errors, radii, ["modelo"], spread_by="row_id")
        .groupBy("modelo", "records", "radius")
        .agg(_coverage_rate())
    )


def coverage_aggregates() -> list[Column]:
    """Return ``registros``, ``covered`` and ``coverage`` aggregates for pairs with a ``radius``."""
    covered = F.count_if(is_covered())
    return [
        F.count("*").alias("registros"),
        covered.alias("covered"),
        (covered / F.count("*")).alias("coverage"),
    ]


def backtest_persistence(
    prepared: DataFrame, window: int, coverage: float = COVERAGE
) -> DataFrame:
    """Backtest persistence intervals per month, calibrating on the preceding ``window`` months.

    Each error is exploded to the following ``window`` months so all months are calibrated at once.
    """
    if window < 1:
        raise ValueError(f"Calibration needs at least one month, not {window}.")
    error = F.abs(F.col("prod_pet") - F.col("prod_pet_lag1"))
    errors = _materialize_errors(prepared, error, "fecha")
    months = rank_rows(errors.select("fecha").distinct(), month_no=["fecha"])
    indexed_errors = lookup_join(errors, months, ["fecha"], spread_by="row_id")
    target_months = F.explode(
        F.sequence(F.col("month_no") + 1, F.col("month_no") + window)
    )
    window_errors = indexed_errors.withColumn("month_no", target_months).filter(
        F.col("month_no") > window
    )
    radii = materialize(
        compute_conformal_radii(window_errors, ["month_no"], F.col("error"), coverage)
    )
    return (
        lookup_join(indexed_errors, radii, ["month_no"], spread_by="row_id")
        .groupBy("fecha", F.col("records").alias("calibration_records"), "radius")
        .agg(
            F.count("*").alias("registros"),
            F.avg("error").alias("mae"),
            _coverage_rate(),
        )
    )


def _materialize_errors(
    df: DataFrame, error: Column, *columns: Column | str
) -> DataFrame:
    """Materialize ``error`` with a ``row_id`` for salting joins, as error values often repeat."""
    row_id = F.monotonically_increasing_id().alias("row_id")
    return materialize(df.select(*columns, error.alias("error"), row_id))


def _coverage_rate() -> Column:
    return (F.count_if(F.col("error") <= F.col("radius")) / F.count("*")).alias(
        "coverage"
    )
