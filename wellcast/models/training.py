"""Training pipeline. Each time-based split has a single purpose, to prevent data leakage.

Candidates are fitted on *train*, compared on *validation*, then refitted on both. The selected
model's intervals are calibrated on *calibration*, and *test* is used only for final evaluation.
"""

from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast import __version__
from wellcast.functions.metrics import production_range
from wellcast.models.bundle import Bundle
from wellcast.models.encoder import FeatureEncoder
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import COMPACT_FOREST, Learner
from wellcast.operators.conformal import calibrate_one_model
from wellcast.operators.evaluation import (
    accuracy_by,
    build_baseline_pairs,
    flag_selected_model,
)
from wellcast.operators.fingerprints import compute_table_fingerprints
from wellcast.operators.panel import materialize_prepared
from wellcast.operators.splits import (
    Cutoffs,
    PeriodLengths,
    find_cutoffs,
    get_holdout_wells,
)
from wellcast.schema import CATEGORICAL_FEATURES, MODEL_NUMERIC_FEATURES, PANEL_KEY
from wellcast.session import run_concurrently
from wellcast.workspace import materialize

PREDICTION_SEMANTICS = (
    "one_step_ahead_monthly_forecast: a well's oil in the month after the one that the lags "
    "describe; all inputs must be known before the forecast month"
)

_WELL_MONTH_COLUMNS = [*PANEL_KEY, "provincia", "cuenca"]


@dataclass(frozen=True)
class History:
    """A prepared dataset, materialized in month order, and its split cutoffs."""

    prepared: DataFrame
    cutoffs: Cutoffs

    @classmethod
    def of(
        cls,
        filings_df: DataFrame,
        lengths: PeriodLengths = PeriodLengths(),
        allow_empty: bool = False,
    ) -> "History":
        """Prepare and split filings. See :func:`find_cutoffs` for ``allow_empty``."""
        prepared_df = materialize_prepared(filings_df)
        return cls(prepared_df, find_cutoffs(prepared_df, lengths, allow_empty))

    def rows(self, *splits: str) -> DataFrame:
        """Return the prepared rows in the given splits."""
        return self.prepared.filter(self.cutoffs.during(*splits))

    def development(self) -> DataFrame:
        """Return the train and validation rows used to fit the final model."""
        return self.prepared.filter(self.cutoffs.development())


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run.

    ``metrics`` holds the accuracy of all candidates and baselines by ``split`` and ``modelo``.
    ``holdout`` holds the selected model's prediction for every test row.
    """

    history: History
    bundle: Bundle
    metrics: DataFrame
    holdout: DataFrame


def run_training(
    filings_df: DataFrame,
    candidates: dict[str, Learner],
    lengths: PeriodLengths = PeriodLengths(),
) -> TrainingRun:
    """Run model selection, refitting, interval calibration and test evaluation."""
    history, fingerprint = build_history_and_fingerprint(filings_df, lengths)

    # All candidates are refitted for the test comparison, so refits need not wait for selection.
    refit_trials, validation_trials = run_concurrently(
        filings_df.sparkSession,
        partial(
            _run_trials,
            history,
            candidates,
            ["train", "validation"],
            ["calibration", "test"],
        ),
        partial(_run_trials, history, candidates, ["train"], ["validation"]),
    )
    results = [*refit_trials.values(), *validation_trials.values()]

    baselines_df = build_baseline_pairs(history.prepared, history.cutoffs)
    prediction_dfs = [
        predictions_df.select(baselines_df.columns) for _, predictions_df in results
    ]
    evaluation_df = reduce(DataFrame.union, prediction_dfs, baselines_df).filter(
        "split != 'calibration'"
    )
    metrics_df = materialize(accuracy_by(evaluation_df, "split", "modelo"))
    ranking_df = flag_selected_model(
        metrics_df.filter("split = 'validation'"), preferred=list(candidates)
    )
    selected = ranking_df.filter("is_selected").first().modelo

    forecaster, predictions_df = refit_trials[selected]
    interval = calibrate_one_model(predictions_df.filter("split = 'calibration'"))
    lineage = _build_lineage(selected, fingerprint, history) | {
        "candidates": get_candidate_params(candidates)
    }
    bundle = Bundle(forecaster, lineage, interval)
    holdout_df = (
        predictions_df.filter("split = 'test'")
        .join(get_holdout_wells(history.prepared, history.cutoffs), "idpozo")
        .select(
            *_WELL_MONTH_COLUMNS,
            "real",
            "predicha",
            bundle.radius().alias("radius"),
            "estado_pozo",
            production_range().alias("rango_produccion"),
            "modelo",
            "registro_id",
        )
    )
    return TrainingRun(history, bundle, metrics_df, materialize(holdout_df))


def get_candidate_params(candidates: dict[str, Learner]) -> dict[str, dict[str, Any]]:
    """Return each candidate's hyperparameters in the format used by bundles and reports."""
    return {name: asdict(learner) for name, learner in candidates.items()}


def fit_serving_bundle(
    history: History,
    fingerprint: str,
    name: str = "compact_forest",
    learner: Learner = COMPACT_FOREST,
) -> Bundle:
    """Fit one model on train and validation, then calibrate it, skipping model selection."""
    forecaster, predictions_df = _run_trial(
        history, name, learner, ["train", "validation"], ["calibration"]
    )
    return Bundle(
        forecaster,
        _build_lineage(name, fingerprint, history),
        calibrate_one_model(predictions_df),
    )


def build_history_and_fingerprint(
    filings_df: DataFrame,
    lengths: PeriodLengths = PeriodLengths(),
    allow_empty: bool = False,
) -> tuple[History, str]:
    """Return the filings' :class:`History` and the dataset fingerprint recorded in bundles."""
    history, fingerprint_row = run_concurrently(
        filings_df.sparkSession,
        partial(History.of, filings_df, lengths, allow_empty),
        compute_table_fingerprints(filings_df, keys=[]).first,
    )
    return history, fingerprint_row.fingerprint


def _run_trials(
    history: History,
    candidates: dict[str, Learner],
    fit_on: list[str],
    forecast: list[str],
) -> dict[str, tuple[Forecaster, DataFrame]]:
    """Run :func:`_run_trial` for all candidates concurrently, sharing one encoder."""
    encoder = FeatureEncoder.fit(
        history.rows(*fit_on), MODEL_NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    trial = partial(
        _run_trial, history, fit_on=fit_on, forecast=forecast, encoder=encoder
    )
    tasks = [partial(trial, *candidate) for candidate in candidates.items()]
    return dict(
        zip(candidates, run_concurrently(history.prepared.sparkSession, *tasks))
    )


def _run_trial(
    history: History,
    name: str,
    learner: Learner,
    fit_on: list[str],
    forecast: list[str],
    encoder: FeatureEncoder | None = None,
) -> tuple[Forecaster, DataFrame]:
    """Fit on the ``fit_on`` splits; return the model and actuals vs. predictions for ``forecast``."""
    forecaster = Forecaster.fit(history.rows(*fit_on), learner, encoder=encoder)
    predictions_df = forecaster.predict(history.rows(*forecast)).select(
        "registro_id",
        *_WELL_MONTH_COLUMNS,
        "prod_pet_lag1",
        history.cutoffs.split().alias("split"),
        F.lit(name).alias("modelo"),
        F.col("prod_pet").alias("real"),
        "predicha",
    )
    return forecaster, materialize(predictions_df)


def _build_lineage(name: str, fingerprint: str, history: History) -> dict[str, Any]:
    return {
        "selected_model": name,
        "dataset_sha256": fingerprint,
        "trained_until": str(history.development().agg(F.max("fecha")).first()[0]),
        **{
            f"{period}_from": str(start)
            for period, start in asdict(history.cutoffs).items()
        },
        "horizon_months": 1,
        "prediction_semantics": PREDICTION_SEMANTICS,
        "wellcast_version": __version__,
        "spark_version": history.prepared.sparkSession.version,
    }
