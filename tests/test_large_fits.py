"""Tests that large-scale training yields complete, correct models with few passes and low memory use."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_feature_row, create_df, collect_tuples
from wellcast.models import forecaster, large_forest, tree_arrays
from wellcast.models.bundle import Bundle
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import CANDIDATE_SETS, Boosting, Forest
from wellcast.models.training import History
from wellcast.models.tree_arrays import Growth
from wellcast.operators.encoding import with_categorical_metadata
from wellcast.plans import experiments, lifecycle, training
from wellcast.sources.tables import read_filings

FOREST = Forest(trees=20, depth=15, min_leaf=2)


@pytest.fixture(scope="module", autouse=True)
def every_fit_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecaster, "LARGE_FIT_ROWS", 0)
        yield


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return History.of(read_filings(spark, sample_dir))


@pytest.fixture(scope="module")
def forest(history):
    return Forecaster.fit(history.development(), FOREST)


def collect_forecasts(model, df):
    return collect_tuples(model.predict(df), "registro_id", "predicha")


def test_subtree_matches_mllib_decision_tree(history, forest):
    train_df = history.development()
    level_counts = forest.encoder.level_counts
    max_codes = {
        name: count - 1
        for name, count in level_counts.items()
        if name.endswith("_code")
    }
    encoded_df = forest.encoder.levels(train_df).withColumns(
        {x: F.col(x).cast("double") for x in level_counts}
    )
    assembler = VectorAssembler(inputCols=list(level_counts), outputCol="features")
    examples_df = assembler.transform(with_categorical_metadata(encoded_df, max_codes))
    mllib_tree = DecisionTreeRegressor(
        labelCol="prod_pet", maxDepth=7, minInstancesPerNode=5
    )
    mllib_tree.setMaxBins(forest.encoder.bins(one_hot=False))
    table = (
        mllib_tree.fit(examples_df).transform(examples_df).drop("features").toArrow()
    )
    levels = np.array([table[name] for name in level_counts], int)
    labels = table["prod_pet"].to_numpy()
    tree_params = Growth(
        list(level_counts.values()), numbers=5, depth=7, min_leaf=5, one_hot=False
    )
    nodes = pa.concat_tables(
        tree_arrays.grow_subtree(1, levels, np.ones(len(labels)), labels, tree_params)
    )
    leaf_indices = tree_arrays.traverse_tree(
        tree_arrays.flatten_tree(nodes, tree_params)[1], levels
    )
    assert nodes["value"].to_numpy()[leaf_indices] == pytest.approx(
        table["prediction"].to_numpy()
    )


def test_large_forest_has_configured_tree_count_and_depth(history, forest):
    nodes_df = forest.parts[0].nodes
    tree_depths = collect_tuples(
        nodes_df.groupBy("tree").agg(F.floor(F.log2(F.max("node") + 0.5)))
    )
    assert tree_depths == [(tree, 15) for tree in range(20)]
    root_values = [
        value for (value,) in collect_tuples(nodes_df.where("node = 1"), "value")
    ]
    assert len(set(root_values)) == 20
    train_mean = history.development().agg(F.avg("prod_pet")).first()[0]
    assert np.mean(root_values) == pytest.approx(train_mean, rel=0.03)
    scored_df = forest.predict(history.rows("test"))
    actual, predicted = np.array(collect_tuples(scored_df, "prod_pet", "predicha")).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - train_mean).mean() / 4


def test_forest_predictions_are_independent_of_partitioning(
    history, forest, monkeypatch
):
    monkeypatch.setattr(large_forest, "BLOCK_ROWS", 3_000)
    monkeypatch.setattr(large_forest, "BRANCH_CELLS", 1_000)
    refitted_model = Forecaster.fit(history.development().repartition(7), FOREST)
    test_df = history.rows("test")
    assert_same_rows(
        collect_forecasts(refitted_model, test_df), collect_forecasts(forest, test_df)
    )


def test_nodes_exceeding_task_size_limit_can_be_leaves(history, monkeypatch):
    monkeypatch.setattr(large_forest, "BRANCH_CELLS", 0)
    seasonal_oil = F.when(F.col("mes") > 6, 0.7).otherwise(0.1)
    train_df = history.development().withColumn("prod_pet", seasonal_oil)
    model = Forecaster.fit(train_df, FOREST)
    assert model.parts[0].nodes.count() == 20 * 3
    assert_same_rows(
        collect_forecasts(model, train_df),
        collect_tuples(train_df, "registro_id", "prod_pet"),
    )


def test_boosting_aggregates_duplicate_inputs_without_changing_predictions(
    history, monkeypatch
):
    row_counts, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, examples_df):
        row_counts.append(examples_df.count())
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    monkeypatch.setattr(forecaster, "TREES_PER_PART", 0)
    train_df = history.development()
    learner = Boosting(trees=4, depth=4, rate=0.5, min_leaf=200)
    aggregated_model = Forecaster.fit(train_df, learner)
    monkeypatch.setattr(forecaster, "LARGE_FIT_ROWS", aggregated_model.fitted_rows)
    row_model = Forecaster.fit(train_df, learner)
    distinct_count = (
        row_model.encoder.levels(train_df)
        .select(*row_model.encoder.level_counts)
        .distinct()
        .count()
    )
    assert (
        row_counts == [distinct_count, train_df.count()]
        and distinct_count < train_df.count()
    )
    assert_same_rows(
        collect_forecasts(aggregated_model, train_df),
        collect_forecasts(row_model, train_df),
    )


def test_large_forest_reports_feature_importance_per_category(history):
    basin = F.element_at(
        F.lit(["a", "b", "c"]), (F.col("registro_id") % 3 + 1).cast("int")
    )
    oil = F.when(basin == "b", 100.0).otherwise(0.0) + (F.col("mes") > 6).cast("int")
    train_df = history.development().withColumns({"cuenca": basin, "prod_pet": oil})
    model = Forecaster.fit(train_df, Forest(trees=20, depth=4, one_hot=True))
    importances = model.importances()
    assert list(importances) == model.encoder.variables(one_hot=True)
    assert {name for name, importance in importances.items() if importance} == {
        "cuenca=b",
        "mes",
    }
    assert importances["cuenca=b"] > 0.999 and sum(
        importances.values()
    ) == pytest.approx(1)
    unseen_category_df = model.predict(train_df.withColumn("cuenca", F.lit("new")))
    assert collect_tuples(unseen_category_df.select("predicha").distinct()) == [
        (0,),
        (1,),
    ]


def test_evaluation_report_computes_large_forest_mae(
    spark, sample_dir, history, forest, monkeypatch
):
    monkeypatch.setitem(CANDIDATE_SETS, "large", {"forest": FOREST})
    report_df = training.publish_evaluation_report(
        spark, sample_dir, candidates="large"
    )
    actual_df = report_df.where(
        "section = 'metrics_by_model' and item = 'forest' and metric = 'mae'"
    )
    mae = F.avg(F.abs(F.col("prod_pet") - F.col("predicha")))
    expected_df = forest.predict(history.rows("test")).agg(mae)
    assert_same_rows(collect_tuples(actual_df, "value"), collect_tuples(expected_df))


def test_reloaded_large_forest_gives_same_forecasts(spark, history, forest, output_dir):
    Bundle(forest).save(spark, output_dir)
    reloaded = Bundle.load(spark, output_dir).forecaster
    assert collect_forecasts(reloaded, history.rows("test")) == collect_forecasts(
        forest, history.rows("test")
    )
    edge_cases = [
        {},
        make_feature_row(),
        make_feature_row(prod_pet_lag1=1e15),
        make_feature_row(tef_lag1=np.nan),
    ]
    forecasts = collect_tuples(
        reloaded.predict(create_df(spark, edge_cases, "score_rows")), "predicha"
    )
    train_max = history.development().agg(F.max("prod_pet")).first()[0]
    assert [0 <= forecast <= train_max for (forecast,) in forecasts] == [True] * len(
        edge_cases
    )


def test_retraining_compares_large_forests_and_publishes_bundle(
    spark, sample_dir, output_dir
):
    comparison_df = lifecycle.retrain_and_promote_model(
        spark, sample_dir, None, output_dir, FOREST
    )
    pdf = comparison_df.toPandas()
    incumbent_mae, challenger_mae = (
        (pdf.real - pdf[name]).abs().mean() for name in ("incumbent", "challenger")
    )
    assert (
        max(incumbent_mae, challenger_mae)
        < (pdf.real - pdf.real.mean()).abs().mean() / 2
    )
    assert set(pdf.promoted) == {challenger_mae < incumbent_mae}
    served_bundle = Bundle.load(spark, f"{output_dir}/bundle")
    assert isinstance(served_bundle.forecaster.parts[0], large_forest.LargeForest)
    assert served_bundle.can_predict(spark)


def test_forests_of_different_sizes_share_one_fit(history, forest, monkeypatch):
    fit_calls = []
    original_fit = large_forest.LargeForest.fit
    monkeypatch.setattr(
        large_forest.LargeForest,
        "fit",
        lambda *args: fit_calls.append(1) or original_fit(*args),
    )
    shallow_learner = Forest(trees=25, depth=4, min_leaf=2)
    test_df = history.rows("test")
    models = list(Forecaster.fit_each(history.development(), [shallow_learner, FOREST]))
    assert len(fit_calls) == 1
    for model, standalone_model in zip(
        models, [Forecaster.fit(history.development(), shallow_learner), forest]
    ):
        assert_same_rows(
            collect_forecasts(model, test_df),
            collect_forecasts(standalone_model, test_df),
        )


def test_large_forest_bundle_reproduces_holdout_predictions(
    spark, sample_dir, output_dir, history, monkeypatch
):
    candidates = {"stumps": Boosting(trees=20, depth=1, rate=0.01), "forest": FOREST}
    monkeypatch.setitem(CANDIDATE_SETS, "large", candidates)
    holdout_df = training.train_forecast_model(
        spark, sample_dir, output_dir, candidates="large"
    )
    saved_model = Bundle.load(spark, f"{output_dir}/bundle").forecaster
    assert isinstance(saved_model.parts[0], large_forest.LargeForest)
    columns = ["idpozo", "fecha", "predicha"]
    assert collect_tuples(
        saved_model.predict(history.rows("test")), *columns
    ) == collect_tuples(holdout_df, *columns)


def test_large_forests_with_different_features_score_same_rows(spark, sample_dir):
    pdf = experiments.benchmark_history_feature(
        spark, sample_dir, learner=FOREST
    ).toPandas()
    assert pdf.with_lag1.isna().equals(pdf.prod_pet_lag1.isna())
    assert pdf.without_history.min() > 0 and pdf.with_lag1.min() > 0
    non_null_pdf = pdf.dropna()
    mae = (
        non_null_pdf[["with_lag1", "without_history"]]
        .sub(non_null_pdf.real, axis=0)
        .abs()
        .mean()
    )
    assert mae.with_lag1 < mae.without_history
