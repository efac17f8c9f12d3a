"""Jobs that evaluate forecast accuracy against actual filed volumes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellcast.functions.metrics import production_range
from wellcast.functions.numbers import SEED
from wellcast.operators import evaluation
from wellcast.operators.evaluation import accuracy_by
from wellcast.operators.panel import prepare
from wellcast.operators.splits import find_cutoffs
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import materialize


def load_forecast_pairs(
    spark: SparkSession, data_dir: str, labels: Sequence[str] = ()
) -> DataFrame:
    """Join logged forecasts to actual oil production, including the filing's ``labels`` columns."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return evaluation.join_forecasts_to_actuals(
        forecast_log, read_filings(spark, data_dir), labels
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the persistence (last month) and mean baselines by holdout period."""
    columns = ["fecha", "prod_pet", "prod_pet_lag1"]
    prepared = materialize(prepare(read_filings(spark, data_dir)).select(columns))
    pairs = evaluation.build_baseline_pairs(prepared, find_cutoffs(prepared))
    return accuracy_by(pairs, "split", "modelo")


def metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R² for each logged model."""
    return accuracy_by(load_forecast_pairs(spark, data_dir), "modelo")


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model accuracy by province, basin and production range to identify weak segments."""
    pairs = load_forecast_pairs(spark, data_dir, ["provincia", "cuenca"])
    binned_pairs = pairs.withColumn("rango_produccion", production_range())
    return evaluation.accuracy_by_segment(
        binned_pairs, ["provincia", "cuenca", "rango_produccion"]
    )


def metrics_new_vs_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy for wells known at training time and for new wells."""
    pairs = evaluation.with_well_status(
        load_forecast_pairs(spark, data_dir),
        read_filings(spark, data_dir),
        read_table(spark, data_dir, "model_bundles"),
    )
    return accuracy_by(pairs, "modelo", "estado_pozo")


def monthly_forecast_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, forecast totals and actual totals per model and month."""
    return evaluation.accuracy_with_totals(
        load_forecast_pairs(spark, data_dir), "modelo", "anio", "mes"
    )


def error_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean forecast and actual oil by production range to detect underpredicted large wells."""
    return evaluation.bias_by_range(load_forecast_pairs(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the trained model with the lowest validation MAE, excluding the last six months."""
    return evaluation.flag_selected_model(
        evaluation.compute_validation_errors(load_forecast_pairs(spark, data_dir))
    )


def sample_forecast_pairs(
    spark: SparkSession, data_dir: str, size: int = 5000, seed: int = SEED
) -> DataFrame:
    """Deterministically sample each model's forecast/actual pairs for a scatter plot."""
    return evaluation.sample_for_scatter_plot(
        load_forecast_pairs(spark, data_dir), "forecast_id", size, seed
    )
