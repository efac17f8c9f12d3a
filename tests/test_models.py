"""Tests for forecaster holdout accuracy, persistence, explainability and bundle validation.

All tests use small ensembles, which exercise the same code paths as the standard ones.
"""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_feature_row,
    create_df,
    with_record_ids,
    get_physical_plan,
    collect_tuples,
)
from wellcast.errors import BundleError, DataError
from wellcast.models import learners
from wellcast.models.bundle import Bundle, get_manifest
from wellcast.models.encoder import FeatureEncoder
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import Boosting, Forest
from wellcast.models.training import History
from wellcast.plans import governance
from wellcast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TABLE_SCHEMAS
from wellcast.sources.tables import read_filings

TWO_PART_FOREST = Forest(trees=33, depth=6)


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return History.of(read_filings(spark, sample_dir))


@pytest.fixture(scope="module")
def forecaster(history):
    return Forecaster.fit(history.development(), TWO_PART_FOREST)


def collect_forecasts(model, df):
    return collect_tuples(model.predict(df), "registro_id", "predicha")


def create_examples_df(spark, rows):
    schema = f"registro_id long, prod_pet double, {TABLE_SCHEMAS['score_rows']}"
    return create_df(spark, with_record_ids(rows), schema)


def test_split_date_filter_is_pushed_down(history):
    plan = get_physical_plan(history.rows("test"))
    assert f"GreaterThanOrEqual(fecha,{history.cutoffs.test})" in plan


def test_subforests_match_forest_hyperparameters(spark):
    estimators = learners.RANDOM_FOREST.estimators(bins=256)
    assert sum(estimator.getNumTrees() for estimator in estimators) == 150
    assert (
        len({estimator.getSeed() for estimator in estimators}) == len(estimators)
        and estimators[0].getSeed() == 42
    )
    assert {
        (estimator.getMaxDepth(), estimator.getMinInstancesPerNode())
        for estimator in estimators
    } == {(15, 2)}


def test_forest_is_independent_of_partitioning_and_parallelism(
    spark, history, forecaster, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1000)
    refitted = Forecaster.fit(history.development().repartition(7), TWO_PART_FOREST)
    assert refitted.encoder.cuts == forecaster.encoder.cuts
    test_df = history.rows("test")
    assert_same_rows(
        collect_forecasts(refitted, test_df), collect_forecasts(forecaster, test_df)
    )


def test_boosting_iteration_scales_residual_by_learning_rate(spark):
    cases = [(1, 0.0, 0.0), (1, 1.0, 10.0), (2, 0.0, 100.0), (2, 1.0, 110.0)]
    train_df = create_examples_df(
        spark, [dict(zip(["mes", "tef_lag1", "prod_pet"], case)) for case in cases]
    )
    model = Forecaster.fit(train_df, Boosting(trees=2, depth=1, rate=0.1))
    assert_same_rows(
        collect_forecasts(model, train_df), [(1, 4.5), (2, 5.5), (3, 104.5), (4, 105.5)]
    )


def test_boosting_presets_have_expected_hyperparameters():
    standard = learners.STANDARD_BOOSTING
    deep = learners.DEEP_BOOSTING
    assert (standard.trees, standard.rate, standard.seed) == (200, 0.1, 42)
    assert (deep.trees, deep.depth, deep.rate, deep.seed) == (300, 8, 0.05, 42)


def test_forest_beats_mean_baseline_on_test_split(history, forecaster):
    train_mean, train_max = (
        history.development().agg(F.avg("prod_pet"), F.max("prod_pet")).first()
    )
    scored_df = forecaster.predict(history.rows("test"))
    actual, predicted = np.array(collect_tuples(scored_df, "prod_pet", "predicha")).T
    assert len(forecaster.parts) == 2
    assert np.abs(actual - predicted).mean() < np.abs(actual - train_mean).mean() / 4
    assert 0 <= predicted.min() <= predicted.max() <= train_max


def test_missing_values_and_unseen_categories_are_scored(spark, forecaster):
    edge_cases = [
        {},
        make_feature_row(),
        make_feature_row(prod_pet_lag1=1e15),
        make_feature_row(cuenca="", mes=None),
    ]
    edge_cases.append(make_feature_row(tef_lag1=np.nan))
    scored_df = forecaster.predict(create_df(spark, edge_cases, "score_rows"))
    assert np.isfinite(collect_tuples(scored_df, "predicha")).tolist() == [
        [True]
    ] * len(edge_cases)


def test_high_cardinality_feature_retains_all_categories(spark, output_dir):
    rare_rows = [{"cuenca": f"rare {i:03d}", "prod_pet": 1000.0} for i in range(999)]
    train_df = create_examples_df(
        spark, rare_rows * 8 + [{"cuenca": "common", "prod_pet": 10.0}] * 50
    )
    Forecaster.fit(train_df, Forest(trees=1, depth=2)).save(spark, output_dir)
    model = Forecaster.load(spark, output_dir)
    test_df = create_examples_df(
        spark, [{"cuenca": basin} for basin in ("common", None, "rare 998", "new")]
    )
    assert collect_forecasts(model, test_df) == [(1, 10), (2, 10), (3, 1000), (4, 1000)]
    encoded = [
        sorted(model.encoder.transform(test_df, one_hot).collect())
        for one_hot in (False, True)
    ]
    index_vectors, one_hot_vectors = (
        [row.features.toArray()[5:] for row in rows] for rows in encoded
    )
    assert [vector[-1] for vector in index_vectors] == [0, 0, 999, 1000]
    assert [np.flatnonzero(vector).tolist() for vector in one_hot_vectors] == [
        [0],
        [0],
        [999],
        [],
    ]
    assert len(model.encoder.variables(one_hot=True)) == 5 + 1000


def test_numeric_imputation_uses_exact_median(spark):
    train_df = create_examples_df(
        spark, [{"tef_lag1": days} for days in (1.0, 2.0, 4.0, 8.0, None)]
    )
    medians = FeatureEncoder.fit(
        train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ).preprocessing.medians
    assert (medians["tef_lag1"], medians["mes"]) == (3, None)


def test_fit_rejects_empty_training_data(history):
    with pytest.raises(DataError, match="no rows"):
        Forecaster.fit(history.prepared.limit(0), TWO_PART_FOREST)


def test_bundle_round_trip_preserves_forecasts(spark, history, forecaster, output_dir):
    saved = Bundle(forecaster, {"selected_model": "forest"}, {"global_radius": 3.0})
    saved.save(spark, output_dir)
    reloaded = Bundle.load(spark, output_dir)
    assert replace(reloaded, forecaster=forecaster) == saved
    test_df = history.rows("test")
    assert collect_forecasts(reloaded.forecaster, test_df) == collect_forecasts(
        forecaster, test_df
    )


def test_legacy_model_scores_without_prediction_interval(spark, forecaster, output_dir):
    forecaster.save(spark, output_dir)
    [prediction] = (
        Bundle.load(spark, output_dir)
        .score(create_df(spark, [{}], "score_rows"))
        .collect()
    )
    assert prediction.produccion_predicha >= 0
    assert (prediction.inferior, prediction.superior) == (None, None)
    [metadata] = governance.describe_saved_bundle(spark, "unread", output_dir).collect()
    assert metadata[:3] == ("legacy", None, True) and set(metadata[3:]) == {None}


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        (None, "no bundle"),
        ({"metadata": None, "features": None}, "lacks: features, metadata"),
        ({"artifact_schema_version": 2}, "version 2"),
        ({}, "No model is stored"),
    ],
)
def test_load_rejects_invalid_bundles(spark, output_dir, changes, message):
    if changes is not None:
        manifest = {
            "artifact_schema_version": 1,
            "model_path": "m",
            "features": [],
            "metadata": {},
        }
        get_manifest(spark, output_dir).publish(manifest | changes)
    with pytest.raises(BundleError, match=message):
        Bundle.load(spark, output_dir)


def test_manifest_features_must_match_model(spark, forecaster, output_dir):
    Bundle(forecaster).save(spark, output_dir)
    manifest = get_manifest(spark, output_dir)
    manifest.publish(manifest.read() | {"features": ["mes"]})
    with pytest.raises(BundleError, match="other features"):
        Bundle.load(spark, output_dir)
    versions_df = governance.list_bundle_versions(spark, output_dir)
    assert collect_tuples(versions_df, "bundle_id", "can_predict") == [
        (1, True),
        (2, False),
    ]
