"""Exploratory data analysis and profiling jobs for the filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators import profiling
from wellcast.operators.rollups import MEAN_GAS, MEAN_OIL, rollup
from wellcast.plans.reporting import publish_summary
from wellcast.schema import CATEGORICAL_FEATURES, LAGGED_MEASURES
from wellcast.sources.tables import read_filings
from wellcast.workspace import materialize, resolve_output_dir

PROFILED_VOLUMES = [
    "prod_pet",
    "prod_gas",
    "prod_agua",
    "iny_agua",
    "iny_gas",
    "iny_co2",
]
DECILES_AND_QUARTILES = sorted([*range(10, 100, 10), 25, 75])


def preview_filings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` filings in load order.

    The ID column is read on its own first, so the scan of all columns can skip nearly every
    row group.
    """
    filings_df = read_filings(spark, data_dir)
    id_rows = filings_df.select("registro_id").orderBy("registro_id").take(count)
    max_id = id_rows[-1].registro_id if id_rows else 0
    return (
        filings_df.filter(F.col("registro_id") <= max_id)
        .orderBy("registro_id")
        .limit(count)
    )


def profile_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the table's size, duplicate rows, distinct entities and months.

    Also writes the first five rows to ``preview``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "overview")
    publish_summary(preview_filings(spark, data_dir), output_dir, "preview")
    return profiling.build_overview(read_filings(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each source column, highest null count first."""
    return profiling.build_column_profile(
        read_filings(spark, data_dir).drop("registro_id")
    )


def profile_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the model input columns in producing filings."""
    producing_df = profiling.filter_producing(read_filings(spark, data_dir))
    return profiling.build_column_profile(
        producing_df.select("mes", *LAGGED_MEASURES, *CATEGORICAL_FEATURES)
    )


def profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the volume columns and for positive oil production."""
    positive_oil = F.when(F.col("prod_pet") > 0, F.col("prod_pet")).alias(
        "prod_pet_positive"
    )
    return profiling.describe(
        read_filings(spark, data_dir).select(*PROFILED_VOLUMES, positive_oil)
    )


def approx_measure_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate volume deciles and quartiles in one scan (relative rank error ``1/accuracy``)."""
    volumes_df = read_filings(spark, data_dir).select(PROFILED_VOLUMES)
    return profiling.estimate_percentiles(volumes_df, DECILES_AND_QUARTILES, accuracy)


def calendar_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate oil and producing filings by month of year to show seasonality and invalid months."""
    return profiling.build_seasonal_profile(read_filings(spark, data_dir))


def well_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's mean oil and gas production per filing, highest mean oil first."""
    averages_df = rollup(
        read_filings(spark, data_dir), ["idpozo"], [MEAN_OIL, MEAN_GAS]
    )
    return averages_df.orderBy(F.desc_nulls_last(MEAN_OIL), F.asc_nulls_last("idpozo"))


def well_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of producing filings per well, with their mean and peak oil production."""
    return profiling.summarize_producing_wells(read_filings(spark, data_dir))


def history_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize producing filing counts per well to assess whether lag features are viable."""
    filing_counts_df = materialize(well_history(spark, data_dir).select("registros"))
    return profiling.describe(filing_counts_df).drop("measure")


def naive_lag_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each filing for incorrect lags caused by ordering on month number alone.

    Writes the counts of filings with and without a lag to ``lag_counts``.
    """
    audit_df = materialize(profiling.compute_naive_lags(read_filings(spark, data_dir)))
    lag_counts_df = audit_df.agg(
        F.count("naive_lag").alias("with_lag"),
        F.count_if(F.col("naive_lag").isNull()).alias("without_lag"),
    )
    publish_summary(
        lag_counts_df, resolve_output_dir(spark, output_dir, "lag-audit"), "lag_counts"
    )
    return audit_df
