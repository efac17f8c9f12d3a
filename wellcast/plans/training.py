"""Jobs that train, select, explain and report on forecast models."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.literals import complex_literal
from wellcast.models.attribution import BACKGROUND_ROWS, mean_attribution
from wellcast.models.bundle import Bundle
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import (
    CANDIDATE_SETS,
    COMPACT_FOREST,
    DEEP_BOOSTING,
    INDICATOR_FOREST,
    RANDOM_FOREST,
    STANDARD_BOOSTING,
    Learner,
)
from wellcast.models.report import build_report_document, build_report_metrics
from wellcast.models.training import (
    History,
    TrainingRun,
    run_training,
    get_candidate_params,
)
from wellcast.operators.evaluation import accuracy_by, sample_for_scatter_plot
from wellcast.operators.fingerprints import compute_table_fingerprints
from wellcast.operators.ordering import get_top_rows
from wellcast.operators.panel import fail_on_duplicates, require_training_columns
from wellcast.operators.splits import PeriodLengths
from wellcast.plans.reporting import publish_summary
from wellcast.schema import PANEL_KEY
from wellcast.session import run_concurrently
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.published import PublishedTable, publish
from wellcast.sources.tables import get_filings_path, read_filings
from wellcast.workspace import resolve_output_dir

log = logging.getLogger(__name__)

SCATTER_POINTS = 5_000


def train_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_months: int = 3,
    calibration_months: int = 3,
    test_months: int = 3,
    candidates: str = "standard",
    strict: bool = False,
    explain: bool = False,
    publish_dir: str | None = None,
) -> DataFrame:
    """Select, calibrate, test and save a model; return its forecasts for the test period.

    ``candidates`` is ``standard`` (forest and boosting), ``extended`` (adds deeper boosting) or
    ``compact``. Fails if required columns are missing, if no month is left to train on, or, with
    ``strict``, if a well-month has duplicate filings.

    Writes ``holdout_predictions`` and a ``scatter`` plot sample as CSV, the JSON ``report`` (also
    to ``publish_dir``, if given) and its metrics table, ``figures``. With ``explain``, also writes
    the feature ``attribution``. The ``bundle`` that scoring loads is saved last.
    """
    period_lengths = PeriodLengths(validation_months, calibration_months, test_months)
    output_dir = resolve_output_dir(spark, output_dir, "training")
    filings = read_filings(spark, data_dir)
    require_training_columns(filings)
    if strict:
        fail_on_duplicates(filings)
    run = run_training(filings, _get_candidate_set(candidates), period_lengths)

    holdout = run.holdout.drop("registro_id").withColumnRenamed(
        "modelo", "selected_model"
    )
    run_concurrently(
        spark,
        partial(publish, holdout, f"{output_dir}/holdout_predictions", "csv"),
        partial(_publish_scatter, run, output_dir),
        partial(_write_report, run, data_dir, output_dir),
    )
    if publish_dir:
        PublishedDocument(spark, publish_dir).publish(
            _get_report_document(spark, output_dir).read()
        )
    if explain:
        _publish_attribution(run.bundle.forecaster, run.history, output_dir)
    run.bundle.save(spark, f"{output_dir}/bundle")
    log.info("Saved %s to %s/bundle", run.bundle.metadata["selected_model"], output_dir)
    return holdout.drop("rango_produccion")


def publish_evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: str = "standard",
    publish_dir: str | None = None,
) -> DataFrame:
    """Publish an evaluation report for the current data without changing the serving model.

    Reuses the report in ``output_dir`` if its candidates and dataset fingerprint match; otherwise
    trains and evaluates the candidates first. The JSON document is written to ``publish_dir``
    (default ``published``), which retains every version. Returns the report's metrics, one per
    row, with the dataset fingerprint and the selected model.
    """
    output_dir = resolve_output_dir(spark, output_dir, "evaluation")
    filings = read_filings(spark, data_dir)
    learners = _get_candidate_set(candidates)
    report = _get_report_document(spark, output_dir).read() or {}
    is_current = (
        report.get("candidates") == get_candidate_params(learners)
        and report["dataset_sha256"]
        == compute_table_fingerprints(filings, keys=[]).first().fingerprint
    )
    if not is_current:
        report = _write_report(run_training(filings, learners), data_dir, output_dir)
    PublishedDocument(spark, publish_dir or f"{output_dir}/published").publish(report)
    run_metadata = {
        name: F.lit(report[name]) for name in ("dataset_sha256", "selected_model")
    }
    return spark.read.parquet(report["figures"]["parquet"]).withColumns(run_metadata)


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = RANDOM_FOREST,
) -> DataFrame:
    """Fit a random forest on development data, save it as ``bundle`` and forecast the test period.

    The ``forecasts`` output comes from the reloaded model, so it matches what scoring would return.
    """
    output_dir = resolve_output_dir(spark, output_dir, "forest")
    history = History.of(read_filings(spark, data_dir), allow_empty=True)
    model = Forecaster.fit(history.development(), learner)
    Bundle(model, {"selected_model": "random_forest"}).save(
        spark, f"{output_dir}/bundle"
    )
    reloaded_model = Bundle.load(spark, f"{output_dir}/bundle").forecaster
    return publish(
        _predict_with_actuals(reloaded_model, history.rows("test")),
        f"{output_dir}/forecasts",
    )


def fit_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    standard: Learner = STANDARD_BOOSTING,
    deep: Learner = DEEP_BOOSTING,
) -> DataFrame:
    """Fit standard and deep boosting models concurrently on the training split.

    Writes the validation period's ``forecasts`` and each model's ``validation_metrics``.
    """
    output_dir = resolve_output_dir(spark, output_dir, "boosting")
    history = History.of(read_filings(spark, data_dir))

    def fit_and_predict(name: str, learner: Learner) -> DataFrame:
        predictions = _predict_with_actuals(
            Forecaster.fit(history.rows("train"), learner), history.rows("validation")
        )
        return predictions.select(F.lit(name).alias("modelo"), "*")

    standard_predictions, deep_predictions = run_concurrently(
        spark,
        partial(fit_and_predict, "hist_gradient_boosting", standard),
        partial(fit_and_predict, "deep_boosting", deep),
    )
    forecasts = publish(
        standard_predictions.union(deep_predictions), f"{output_dir}/forecasts"
    )
    publish_summary(accuracy_by(forecasts, "modelo"), output_dir, "validation_metrics")
    return forecasts


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    count: int = 15,
    learner: Learner = INDICATOR_FOREST,
) -> DataFrame:
    """Return the most important numeric and one-hot features of a forest fit on development data."""
    history = History.of(read_filings(spark, data_dir), allow_empty=True)
    importances = Forecaster.fit(history.development(), learner).importances()
    exploded_importances = F.explode(
        complex_literal(importances, "map<string, double>")
    )
    importances_df = spark.range(1).select(
        exploded_importances.alias("variable", "importancia")
    )
    return get_top_rows(importances_df, [F.desc("importancia"), "variable"], count)


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = COMPACT_FOREST,
    background_rows: int = BACKGROUND_ROWS,
) -> DataFrame:
    """Rank features by their contribution to test forecasts and write ``attribution`` as CSV.

    The background sample has ``background_rows`` development rows spanning the full range of oil
    production. A larger sample gives a more stable estimate, and the cost grows linearly.
    """
    output_dir = resolve_output_dir(spark, output_dir, "attribution")
    history = History.of(read_filings(spark, data_dir), allow_empty=True)
    forecaster = Forecaster.fit(history.development(), learner)
    return _publish_attribution(forecaster, history, output_dir, background_rows)


def _get_candidate_set(name: str) -> dict[str, Learner]:
    if name not in CANDIDATE_SETS:
        raise ValueError(
            f"Unknown candidates {name!r}; choose from {', '.join(CANDIDATE_SETS)}."
        )
    return CANDIDATE_SETS[name]


def _predict_with_actuals(forecaster: Forecaster, df: DataFrame) -> DataFrame:
    return forecaster.predict(df).select(
        *PANEL_KEY, F.col("prod_pet").alias("real"), "predicha"
    )


def _publish_scatter(run: TrainingRun, output_dir: str) -> None:
    sample = sample_for_scatter_plot(run.holdout, "registro_id", SCATTER_POINTS)
    publish(sample, f"{output_dir}/scatter", "csv")


def _publish_attribution(
    model: Forecaster,
    history: History,
    output_dir: str,
    background_rows: int = BACKGROUND_ROWS,
) -> DataFrame:
    test = history.rows("test")
    development = history.development()
    attribution = mean_attribution(model, test, development, background_rows)
    return publish(attribution, f"{output_dir}/attribution", "csv")


def _get_report_document(spark: SparkSession, output_dir: str) -> PublishedDocument:
    return PublishedDocument(spark, f"{output_dir}/report")


def _write_report(run: TrainingRun, data_dir: str, output_dir: str) -> dict:
    spark = run.holdout.sparkSession
    metrics_table = PublishedTable(spark, f"{output_dir}/figures")
    metrics_table.replace(build_report_metrics(run))
    document = build_report_document(
        run, metrics_table.read(), get_filings_path(spark, data_dir), output_dir
    )
    document["figures"] = {"parquet": metrics_table.folders()[0]}
    _get_report_document(spark, output_dir).publish(document)
    return document
