"""Data profiling for filings: size, missing values, distributions and history length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.dates import month_number
from wellcast.functions.hashing import row_hash
from wellcast.operators.ordering import get_top_rows, with_previous_value
from wellcast.operators.quantiles import compute_exact_quantiles

# Maps each entity counted in the overview to its identifying column.
ENTITIES = {
    "wells": "idpozo",
    "companies": "empresa",
    "provinces": "provincia",
    "basins": "cuenca",
}


def build_overview(filings: DataFrame) -> DataFrame:
    """Return a one-row summary of table size, exact duplicates, entity counts and distinct months.

    Duplicate detection shuffles row hashes instead of full rows. Each distinct count runs as a
    separate single-column aggregation; the results are unioned and collapsed into one row.
    """
    source = filings.drop("registro_id")
    hash_counts = source.groupBy(row_hash(source.columns)).count()
    stats = hash_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.lit(len(source.columns)).alias("column_count"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows"),
    )
    distinct_counts = [
        F.count_distinct(column).alias(name) for name, column in ENTITIES.items()
    ]
    for agg_expr in [
        *distinct_counts,
        F.sort_array(F.collect_set("mes")).alias("month_values"),
    ]:
        stats = stats.unionByName(source.agg(agg_expr), allowMissingColumns=True)
    return stats.agg(*[F.max(name).alias(name) for name in stats.columns])


def build_column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's data type, non-null count and null count in one scan, most nulls first."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count(name).alias("non_null_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for name, dtype in df.dtypes
    ]
    profile = _aggregate_to_rows(df, column_stats)
    ranked = get_top_rows(
        profile, [F.desc("null_count"), "column_name"], len(column_stats)
    )
    return ranked.select(*profile.columns, "puesto")


def describe(df: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric column (``measure``)."""
    moments = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
        )
        for name in df.columns
    ]
    unpivoted = df.unpivot([], df.columns, "measure", "value")
    quartiles = compute_exact_quantiles(unpivoted, ["measure"], F.col("value"), parts=4)
    quartile_names = ["minimum", "p25", "p50", "p75", "maximum"]
    quartile_columns = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(quartile_names)
    ]
    quartiles_by_measure = quartiles.select("measure", *quartile_columns)
    return _aggregate_to_rows(df, moments).join(quartiles_by_measure, "measure", "left")


def estimate_percentiles(
    df: DataFrame, percentiles: list[int], accuracy: int
) -> DataFrame:
    """Estimate percentiles per numeric column, with a relative rank error of at most ``1/accuracy``.

    Builds one mergeable sketch per column in a single scan.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in df.columns
    ]
    return (
        _aggregate_to_rows(df, sketches)
        .select("*", F.posexplode(F.lit(percentiles)).alias("index", "pct"))
        .select("measure", "pct", "n", F.get("estimates", "index").alias("estimate"))
    )


def filter_producing(filings: DataFrame) -> DataFrame:
    """Return the filings with positive oil production."""
    return filings.filter(F.col("prod_pet") > 0)


def summarize_producing_wells(filings: DataFrame) -> DataFrame:
    """Aggregate producing filings by well: filing count, mean and peak oil production."""
    return (
        filter_producing(filings)
        .filter(F.col("idpozo").isNotNull())
        .groupBy("idpozo")
        .agg(
            F.count("*").alias("registros"),
            F.avg("prod_pet").alias("produccion_media"),
            F.max("prod_pet").alias("produccion_max"),
        )
    )


def build_seasonal_profile(filings: DataFrame) -> DataFrame:
    """Sum oil production and count producing filings by month of year, across all years."""
    return (
        filings.filter(F.col("mes").isNotNull())
        .groupBy("mes")
        .agg(
            F.coalesce(F.sum("prod_pet"), F.lit(0.0)).alias("produccion_petroleo"),
            F.count_if(F.col("prod_pet") > 0).alias("producing_rows"),
        )
    )


def compute_naive_lags(filings: DataFrame) -> DataFrame:
    """Compute a naive oil production lag per well, ordering filings by month and ignoring the year.

    ``status`` classifies the result as ``no_lag``, ``consecutive`` (the previous calendar month) or
    ``false_lag`` (taken from another year, from a revision or across a gap).
    """
    columns = ["registro_id", "idpozo", "anio", "mes", "prod_pet"]
    lagged = with_previous_value(
        filings.filter(F.col("idpozo").isNotNull()).select(columns),
        keys=["idpozo"],
        order=[F.asc_nulls_last("mes"), "registro_id"],
        value=F.struct("prod_pet", month_number().alias("month")),
        name="previous",
    )
    status = (
        F.when(F.col("previous.prod_pet").isNull(), "no_lag")
        .when(F.col("previous.month") + 1 == month_number(), "consecutive")
        .otherwise("false_lag")
    )
    lag = F.col("previous.prod_pet").alias("naive_lag")
    return lagged.select(*columns, lag, status.alias("status"))


def _aggregate_to_rows(df: DataFrame, agg_structs: list[Column]) -> DataFrame:
    """Evaluate aggregate structs that share a schema in one pass, returning one row per struct."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )
