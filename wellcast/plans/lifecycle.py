"""Model lifecycle jobs: hyperparameter tuning, retraining and promotion."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from itertools import batched, chain, product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.literals import create_literal_df
from wellcast.models.bundle import Bundle, promote_bundle
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import RANDOM_FOREST, Forest, Learner
from wellcast.models.training import (
    History,
    fit_serving_bundle,
    build_history_and_fingerprint,
)
from wellcast.operators.panel import apply_filing_updates
from wellcast.operators.splits import PeriodLengths, reserved_months
from wellcast.plans.reporting import publish_summary
from wellcast.schema import PANEL_KEY
from wellcast.session import run_concurrently
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.published import publish
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import resolve_output_dir, materialize_to_parquet

_TRIAL_SCHEMA = """
    trees int, max_depth int, fold int, validation_from date, train_rows bigint, registros bigint,
    mae double, persistence_mae double"""


def tune_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: Sequence[int] = (50, 150),
    depths: Sequence[int] = (8, 15),
    folds: int = 3,
    fold_months: int = 3,
) -> DataFrame:
    """Tune the random forest's tree count and depth with time series cross-validation.

    The folds are the last months of the development period, each predicted by models trained only
    on earlier months; the calibration and test splits do not affect selection. Selects the lowest
    mean MAE, breaking ties by lower depth, then fewer trees. Writes ``trials``, including the
    persistence baseline MAE, and saves the best model, refit on all development data, as
    ``bundle``.
    """
    learners = [
        replace(RANDOM_FOREST, trees=num_trees, depth=depth)
        for depth, num_trees in product(sorted(set(depths)), sorted(set(trees)))
    ]
    if not learners or min(folds, fold_months) < 1:
        raise ValueError(
            "Tuning needs a setting to try and a fold of at least one month."
        )
    output_dir = resolve_output_dir(spark, output_dir, "tuning")
    history, fingerprint = build_history_and_fingerprint(
        read_filings(spark, data_dir), allow_empty=True
    )
    months = sorted(reserved_months(history.development(), folds * fold_months))
    trials_by_fold = run_concurrently(
        spark,
        *[
            partial(_evaluate_fold, history.prepared, learners, fold, validation_months)
            for fold, validation_months in enumerate(
                batched(months, fold_months), start=1
            )
        ],
    )
    mean_maes = [
        fmean(trial["mae"] for trial in trials) for trials in zip(*trials_by_fold)
    ]
    best_learner = learners[mean_maes.index(min(mean_maes))]
    is_best = (F.col("trees") == best_learner.trees) & (
        F.col("max_depth") == best_learner.depth
    )
    trials = create_literal_df(
        spark, [*chain(*trials_by_fold)], _TRIAL_SCHEMA
    ).withColumn("is_best", is_best)
    publish_summary(trials, output_dir, "trials")

    bundle = fit_serving_bundle(history, fingerprint, "random_forest", best_learner)
    bundle.metadata["settings"] = asdict(best_learner)
    bundle.save(spark, f"{output_dir}/bundle")
    return trials.drop("persistence_mae")


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str | None = None,
    store_dir: str | None = None,
    learner: Learner = RANDOM_FOREST,
) -> DataFrame:
    """Retrain with the monthly feed and promote the challenger only if it has a lower MAE.

    The feed is read from ``feed_dir``, which defaults to ``data_dir``. The incumbent and the
    challenger are evaluated on the last three prepared months of the updated data. Bundles are
    cached under ``models/<dataset fingerprint>`` so that none is trained twice. Scoring loads
    ``bundle``, a pointer to the serving model. Promotion updates this pointer last, after
    ``comparison`` and ``decision`` are written.
    """
    store_dir = resolve_output_dir(spark, store_dir, "model-store")
    serving_path = f"{store_dir}/bundle"
    filings = read_filings(spark, data_dir)
    updated_filings = apply_filing_updates(
        filings, read_table(spark, feed_dir or data_dir, "monthly_updates")
    )
    (old_history, old_fingerprint), (new_history, new_fingerprint) = run_concurrently(
        spark,
        partial(_prepare_training_history, filings),
        lambda: _prepare_training_history(
            materialize_to_parquet(updated_filings, "updated")
        ),
    )

    def load_or_train_model(
        history: History, fingerprint: str
    ) -> tuple[Forecaster, bool]:
        """Return the model for a dataset and whether it was newly trained."""
        path = f"{store_dir}/models/{fingerprint}"
        if Bundle.is_stored(spark, path):
            return Bundle.load(spark, path).forecaster, False
        bundle = fit_serving_bundle(history, fingerprint, "random_forest", learner)
        bundle.save(spark, path)
        return bundle.forecaster, True

    incumbent, is_newly_trained = load_or_train_model(old_history, old_fingerprint)
    if is_newly_trained or not Bundle.is_stored(spark, serving_path):
        promote_bundle(spark, serving_path, f"../models/{old_fingerprint}")
    challenger, _ = load_or_train_model(new_history, new_fingerprint)

    scored = challenger.predict(
        incumbent.predict(new_history.rows("test"), "incumbent"), "challenger"
    )
    model_names = ["incumbent", "challenger", "persistence"]
    renamed = scored.withColumnsRenamed(
        {"prod_pet": "real", "prod_pet_lag1": "persistence"}
    )
    comparison = publish(
        renamed.select(*PANEL_KEY, "real", *model_names), f"{store_dir}/comparison"
    )
    metrics = comparison.agg(
        *[
            F.avg(F.abs(F.col("real") - F.col(name))).alias(f"{name}_mae")
            for name in model_names
        ]
    ).first()
    promoted = metrics.challenger_mae < metrics.incumbent_mae
    decision = {
        "incumbent": old_fingerprint,
        "challenger": new_fingerprint,
        "promoted": promoted,
    }
    PublishedDocument(spark, f"{store_dir}/decision").publish(
        decision | metrics.asDict()
    )
    if promoted:
        promote_bundle(spark, serving_path, f"../models/{new_fingerprint}")
    return comparison.drop("persistence").withColumns(
        {
            "challenger_rows": F.lit(challenger.fitted_rows).cast("long"),
            "promoted": F.lit(promoted),
        }
    )


def _evaluate_fold(
    prepared: DataFrame, learners: list[Forest], fold: int, months: Sequence[date]
) -> list[dict]:
    """Return one trial result per learner. Each model is released as soon as it is evaluated."""
    validation = prepared.filter(F.col("fecha").between(months[0], months[-1]))
    trials = []
    for model in Forecaster.fit_each(
        prepared.filter(F.col("fecha") < months[0]), learners
    ):
        metrics = model.predict(validation).agg(
            F.count("*").alias("registros"),
            F.avg(F.abs(F.col("prod_pet") - F.col("predicha"))).alias("mae"),
            F.avg(F.abs(F.col("prod_pet") - F.col("prod_pet_lag1"))).alias(
                "persistence_mae"
            ),
        )
        trials.append(
            {
                "trees": model.learner.trees,
                "max_depth": model.learner.depth,
                "fold": fold,
                "validation_from": months[0].isoformat(),
                "train_rows": model.fitted_rows,
                **metrics.first().asDict(),
            }
        )
    return trials


def _prepare_training_history(filings: DataFrame) -> tuple[History, str]:
    """Return the history and its fingerprint. Fails if no month precedes calibration and test."""
    history, fingerprint = build_history_and_fingerprint(filings, allow_empty=True)
    reserved_months(history.prepared, PeriodLengths.calibration + PeriodLengths.test)
    return history, fingerprint
