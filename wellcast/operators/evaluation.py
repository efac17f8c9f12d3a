"""Evaluate forecasts against the actual volumes reported in later filings.

A *pair* is a row with a model name (``modelo``), its forecast (``predicha``) and the actual oil
production (``real``).
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.functions.dates import is_in_periods, month_start
from wellcast.functions.metrics import (
    absolute_error,
    regression_metrics,
    high_producer_range,
)
from wellcast.functions.numbers import SEED, is_finite, deterministic_rand
from wellcast.functions.rules import has_full_key
from wellcast.operators.ordering import rank_rows
from wellcast.operators.quantiles import compute_order_statistics
from wellcast.operators.skew import lookup_join, salted_join
from wellcast.operators.splits import Cutoffs, PeriodLengths, well_status
from wellcast.schema import FILING_KEY
from wellcast.workspace import materialize

BASELINES = ["persistencia", "media"]
MAX_PUSHDOWN_YEARS = 100

# Ties in validation error are broken in this order, then by model name.
PREFERRED_MODELS = ["random_forest", "hist_gradient_boosting"]


def filed_oil(filings: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Return the last loaded filing with non-null oil per well and month, with ``label_cols``."""
    latest_values = [
        F.max_by(name, "registro_id").alias(name) for name in ["prod_pet", *label_cols]
    ]
    return (
        filings.filter(has_full_key() & F.col("prod_pet").isNotNull())
        .groupBy(FILING_KEY)
        .agg(F.max("registro_id").alias("registro_id"), *latest_values)
    )


def join_forecasts_to_actuals(
    forecast_log: DataFrame,
    filings: DataFrame,
    label_cols: Sequence[str] = (),
    months: Collection[str] | None = None,
) -> DataFrame:
    """Join finite logged forecasts to non-negative actual oil production by well and month.

    Forecasts span only a few of the stored years, so a year filter is pushed down to the filings
    scan. Pass ``months`` covering all forecasts to skip the extra scan that finds those years.
    """
    if months is not None:
        filings = filings.filter(is_in_periods(months))
    else:
        years = [
            row.anio
            for row in forecast_log.select("anio")
            .distinct()
            .take(MAX_PUSHDOWN_YEARS + 1)
        ]
        if len(years) <= MAX_PUSHDOWN_YEARS:
            filings = filings.filter(F.col("anio").isin(years))
    forecasts = forecast_log.filter(is_finite("predicha") & F.col("idpozo").isNotNull())
    actuals = filed_oil(filings, label_cols).withColumnRenamed("prod_pet", "real")
    return salted_join(
        forecasts, actuals.filter(F.col("real") >= 0), FILING_KEY, "forecast_id"
    )


def build_baseline_pairs(prepared: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Build validation and test pairs for both baseline models, tagged by ``split``.

    ``persistencia`` predicts the previous month's production. ``media`` predicts the mean of the
    data available for fitting: train for the validation split, train and validation for test.
    """
    oil = F.col("prod_pet")
    train_mean, development_mean = prepared.agg(
        F.avg(F.when(cutoffs.during("train"), oil)),
        F.avg(F.when(cutoffs.development(), oil)),
    ).first()
    mean = F.when(cutoffs.during("validation"), train_mean).otherwise(development_mean)
    return (
        prepared.filter(cutoffs.during("validation", "test"))
        .select(
            cutoffs.split().alias("split"),
            oil.alias("real"),
            F.col("prod_pet_lag1").alias("persistencia"),
            mean.alias("media"),
        )
        .unpivot(["split", "real"], BASELINES, "modelo", "predicha")
    )


def accuracy_by(pairs: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the row count, MAE, RMSE and R-squared per group."""
    return pairs.groupBy(*keys).agg(*regression_metrics())


def compute_error_terms(pairs: DataFrame, sign: int = 1) -> DataFrame:
    """Compute each pair's contribution to its model's monthly sums. A ``sign`` of -1 retracts it."""
    error = absolute_error()
    return pairs.select(
        "modelo",
        "anio",
        "mes",
        F.lit(sign).cast("long").alias("registros"),
        (sign * error).alias("absolute"),
        (sign * error * error).alias("squared"),
        (error * error).alias("turnover"),
    )


def sum_error_terms(terms: DataFrame) -> DataFrame:
    """Aggregate error terms or partial sums. Additions and retractions both increase ``turnover``."""
    totals = [
        F.sum(name).alias(name)
        for name in ("registros", "absolute", "squared", "turnover")
    ]
    sums = terms.groupBy("modelo", "anio", "mes").agg(*totals)
    return sums.filter(F.col("registros") > 0)


def accuracy_by_segment(pairs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Compute accuracy per model, ``dimension`` and ``segment`` in one pass.

    Null segments are reported as "nan".
    """
    segments = pairs.unpivot(
        ["modelo", "real", "predicha"], dimensions, "dimension", "segment"
    )
    return accuracy_by(
        segments.fillna("nan", ["segment"]), "modelo", "dimension", "segment"
    )


def accuracy_with_totals(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute accuracy metrics and total actual and forecast production per group."""
    totals = [F.sum(name).alias(f"total_{name}") for name in ("real", "predicha")]
    return pairs.groupBy(*keys).agg(*regression_metrics(), *totals)


def bias_by_range(pairs: DataFrame) -> DataFrame:
    """Compute the mean actual, mean forecast and MAE per model and range of actual production.

    Results are rounded half-even to two decimals. Means are first rounded to nine decimals so that
    summation order cannot change how an exact half is rounded.
    """

    def rounded_mean(value: Column | str) -> Column:
        return F.bround(F.round(F.avg(value), 9), 2)

    return pairs.groupBy("modelo", high_producer_range().alias("rango")).agg(
        F.count("*").alias("registros"),
        rounded_mean("real").alias("produccion_media"),
        rounded_mean("predicha").alias("prediccion_media"),
        rounded_mean(absolute_error()).alias("mae"),
    )


def with_well_status(
    pairs: DataFrame, filings: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Add whether each well had a filing by the model's training cutoff.

    Pairs whose model has no known cutoff are dropped.
    """
    training_cutoffs = bundles.select("bundle_id", "metadata.trained_until").dropna()
    first_filings = filings.groupBy("idpozo").agg(
        F.min(month_start()).alias("first_month")
    )
    with_cutoff = materialize(
        lookup_join(pairs, training_cutoffs, ["bundle_id"], spread_by="forecast_id")
    )
    joined = salted_join(
        with_cutoff, first_filings, ["idpozo"], spread_by="forecast_id"
    )
    return joined.select(
        "*", well_status(F.col("first_month") <= F.col("trained_until"))
    )


def compute_validation_errors(
    pairs: DataFrame, lengths: PeriodLengths = PeriodLengths()
) -> DataFrame:
    """Compute each model's validation row count and MAE, splitting on the months in ``pairs``."""
    month = F.struct("anio", "mes").cast("string")
    monthly_errors = materialize(
        pairs.groupBy("modelo", "anio", "mes").agg(
            F.count("*").alias("pairs"), F.sum(absolute_error()).alias("error")
        )
    )
    months = monthly_errors.select("anio", "mes", month.alias("month")).distinct()
    latest_months = months.orderBy(F.desc("anio"), F.desc("mes")).take(lengths.reserved)
    validation_months = [
        row.month for row in latest_months[lengths.calibration + lengths.test :]
    ]
    return (
        monthly_errors.filter(month.isin(validation_months))
        .groupBy("modelo")
        .agg(
            F.sum("pairs").alias("registros"),
            (F.sum("error") / F.sum("pairs")).alias("mae"),
        )
    )


def flag_selected_model(
    errors: DataFrame, preferred: list[str] = PREFERRED_MODELS
) -> DataFrame:
    """Add ``is_baseline`` and flag the trained model with the lowest ``mae`` as ``is_selected``.

    Errors are rounded to nine decimals so that summation order cannot break a tie.
    """
    preference = F.array_position(F.lit(preferred[::-1]), F.col("modelo")).desc()
    models = errors.withColumn("is_baseline", F.col("modelo").isin(BASELINES))
    ranked = rank_rows(
        models, place=["is_baseline", F.round("mae", 9), preference, "modelo"]
    )
    is_selected = (F.col("place") == 1) & ~F.col("is_baseline")
    return ranked.select(*models.columns, is_selected.alias("is_selected"))


def sample_for_scatter_plot(
    pairs: DataFrame, row_id: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` pairs per model and add the ``axis_limit`` for plotting.

    Each pair gets a deterministic random value. Each model's threshold is a count-based order
    statistic of those values, so only the sampled pairs need to be sorted.
    """
    columns = [row_id, "modelo", "real", "predicha"]
    candidates = materialize(
        pairs.select(*columns, deterministic_rand(row_id, seed).alias("draw"))
    )
    threshold_rank = F.array(F.least("n", F.lit(sample_size)))
    thresholds = compute_order_statistics(
        candidates, ["modelo"], F.col("draw"), threshold_rank
    )
    window = Window.partitionBy("modelo")
    return (
        lookup_join(candidates, materialize(thresholds), ["modelo"], spread_by=row_id)
        .filter(F.col("draw") <= F.col("value"))
        .withColumn("place", F.row_number().over(window.orderBy("draw", row_id)))
        .filter(F.col("place") <= sample_size)
        .select(
            *columns,
            F.max(F.greatest("real", "predicha")).over(window).alias("axis_limit"),
        )
    )
