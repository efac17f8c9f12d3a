"""Tests for the training jobs: row selection, forecast accuracy and outputs."""

import hashlib
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_filing,
    with_record_ids,
    run_sql,
    read_output_rows,
    read_table_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import BundleError, DataError
from wellcast.models.bundle import Bundle
from wellcast.models.learners import CANDIDATE_SETS, Boosting, Forest
from wellcast.plans import (
    accuracy_sql,
    drift_sql,
    experiments,
    forecasting,
    ingest,
    training,
)
from wellcast.plans.shared_sql import HAS_KEY, PERIODS_CTE
from wellcast.schema import FEATURES
from wellcast.sources.documents import PublishedDocument

SMALL_FOREST = Forest(trees=5, depth=6)
SMALL_BOOSTING = Boosting(trees=3, depth=4, rate=0.5)


def build_periods_query(select_clause):
    return f"with {PERIODS_CTE} select {select_clause}"


def json_lines(spark, section):
    return spark.read.json(section["json_lines"]).collect()


def assert_halves_baseline_mae(predictions_df):
    pdf = predictions_df.select("real", "predicha").dropna().toPandas()
    mae = (pdf.real - pdf.predicha).abs().mean()
    assert mae < (pdf.real - pdf.real.mean()).abs().mean() / 2


def test_training_end_to_end(spark, sample_dir, output_dir, monkeypatch):
    candidates = {"stump": Boosting(trees=2, depth=1, rate=0.1), "forest": SMALL_FOREST}
    monkeypatch.setitem(CANDIDATE_SETS, "small", candidates)
    publish_dir = f"{output_dir}/copy"
    holdout_df = training.train_forecast_model(
        spark,
        sample_dir,
        output_dir,
        candidates="small",
        explain=True,
        publish_dir=publish_dir,
    )

    expected_sql = build_periods_query(
        """idpozo, fecha, provincia, cuenca, prod_pet as "real",
           if(idpozo in (select idpozo from periods where age > 6), 'conocido', 'nuevo')
               as estado_pozo, 'forest' as selected_model
           from periods where split = 'test'"""
    )
    assert_matches_sql(holdout_df.drop("predicha", "radius"), expected_sql, sample_dir)
    assert_halves_baseline_mae(holdout_df)
    written_df = read_output_rows(spark, output_dir, "holdout_predictions")
    assert collect_tuples(written_df.drop("rango_produccion")) == collect_tuples(
        holdout_df
    )
    assert (
        read_output_rows(spark, output_dir, "attribution").first().feature
        == "prod_pet_lag1"
    )

    report = PublishedDocument(spark, f"{output_dir}/report").read()
    assert PublishedDocument(spark, publish_dir).read() == report
    holdout_pdf = holdout_df.toPandas()
    abs_errors = (holdout_pdf.real - holdout_pdf.predicha).abs()
    coverage = (abs_errors <= holdout_pdf.radius).mean()
    assert coverage >= 0.85
    assert report["test_coverage"]["forest"]["coverage"] == pytest.approx(coverage)
    assert report["metrics_by_model"]["forest"]["mae"] == pytest.approx(
        abs_errors.mean()
    )
    basins = json_lines(spark, report["metrics_by_basin"])
    [source] = json_lines(spark, report["source_files"])
    assert sum(basin.registros for basin in basins) == len(holdout_pdf)
    assert report["source"].endswith(source.file_name)
    content = Path(sample_dir, source.file_name).read_bytes()
    assert source.sha256 == hashlib.sha256(content).hexdigest()
    sections = {"validation": "validation_metrics_by_model", "test": "metrics_by_model"}
    for split, baseline, _, mae, *_ in run_sql(
        accuracy_sql.BASELINE_ACCURACY, sample_dir
    )[1]:
        assert set(report[sections[split]]) == {
            "stump",
            "forest",
            "media",
            "persistencia",
        }
        assert report[sections[split]][baseline]["mae"] == pytest.approx(mae)

    bundle = Bundle.load(spark, f"{output_dir}/bundle")
    dataset = ingest.fingerprint_dataset(spark, sample_dir).first()
    assert (
        bundle.metadata["dataset_sha256"]
        == report["dataset_sha256"]
        == dataset.fingerprint
    )
    assert (
        bundle.metadata["trained_until"]
        == report["periods"]["validation"]["last_month"]
    )
    assert bundle.metadata["test_from"] == str(holdout_pdf.fecha.min())
    row_counts = {
        split: stats["registros"] for split, stats in report["records_by_split"].items()
    }
    assert (
        bundle.forecaster.fitted_rows == row_counts["train"] + row_counts["validation"]
    )
    assert (
        bundle.prediction_interval["calibration_records"] == row_counts["calibration"]
    )

    monkeypatch.delattr(training, "run_training")
    metrics_df = training.publish_evaluation_report(
        spark, sample_dir, output_dir, "small"
    )
    assert PublishedDocument(spark, f"{output_dir}/published").read() == report
    assert metrics_df.first().selected_model == "forest"


def test_evaluation_report_handles_edge_case_filings(
    spark, awkward_dir, output_dir, monkeypatch
):
    monkeypatch.setitem(CANDIDATE_SETS, "small", {"forest": SMALL_FOREST})
    metrics_df = training.publish_evaluation_report(
        spark, awkward_dir, output_dir, "small"
    )
    drift = collect_tuples(
        metrics_df.where("section = 'numeric_drift'"), "item", "value"
    )
    assert_same_rows(drift, run_sql(drift_sql.NUMERIC_DRIFT, awkward_dir)[1])
    report = PublishedDocument(spark, f"{output_dir}/published").read()
    for name in ("metrics_by_province", "metrics_by_basin"):
        report[name] = {row.segment: row for row in json_lines(spark, report[name])}
    for section, item, metric, value in collect_tuples(
        metrics_df, "section", "item", "metric", "value"
    ):
        assert report[section][item][metric] == value


@pytest.mark.parametrize(
    ("job", "months"),
    [(training.train_forecast_model, 9), (forecasting.rolling_retrain_backtest, 3)],
)
def test_rejects_insufficient_history(spark, data_dir, job, months):
    filings = [make_filing("a", 2024, month, 1.0) for month in range(1, months + 2)]
    write_table(data_dir, "produccion", with_record_ids(filings))
    with pytest.raises(DataError, match=f"needs {months + 1} prepared months"):
        job(spark, data_dir)


def test_strict_training_rejects_unresolved_revisions(spark, awkward_dir):
    with pytest.raises(DataError, match="more than once"):
        training.train_forecast_model(spark, awkward_dir, strict=True)


def test_random_forest_predicts_test_split(spark, sample_dir):
    forecasts_df = training.fit_random_forest(spark, sample_dir, learner=SMALL_FOREST)
    expected_sql = build_periods_query(
        'idpozo, fecha, prod_pet as "real" from periods where age <= 3'
    )
    assert_matches_sql(forecasts_df.drop("predicha"), expected_sql, sample_dir)
    assert_halves_baseline_mae(forecasts_df)


def test_both_boosting_models_predict_validation_split(spark, sample_dir, output_dir):
    deep_boosting = Boosting(trees=3, depth=6, rate=0.5)
    forecasts_df = training.fit_boosted_trees(
        spark, sample_dir, output_dir, SMALL_BOOSTING, deep_boosting
    )
    expected_sql = build_periods_query(
        "idpozo, fecha from periods where split = 'validation'"
    )
    models = [
        name
        for (name,) in collect_tuples(
            read_output_rows(spark, output_dir, "validation_metrics"), "modelo"
        )
    ]
    assert models == ["deep_boosting", "hist_gradient_boosting"]
    for model in models:
        model_df = forecasts_df.where(forecasts_df.modelo == model)
        assert_matches_sql(model_df.select("idpozo", "fecha"), expected_sql, sample_dir)
        assert_halves_baseline_mae(model_df)


def test_feature_importances_sum_to_one_and_rank_oil_lag_first(spark, sample_dir):
    learner = Forest(trees=5, depth=6, one_hot=True)
    rows = collect_tuples(
        training.forest_feature_importance(spark, sample_dir, 1000, learner)
    )
    ranks, features, importances = zip(*rows)
    assert ranks == tuple(range(1, len(rows) + 1))
    assert features[0] == "prod_pet_lag1"
    assert {feature.split("=")[0] for feature in features} == set(FEATURES)
    assert list(importances) == sorted(importances, reverse=True)
    assert sum(importances) == pytest.approx(1)


def test_attribution_ranks_all_ten_features(spark, sample_dir):
    rows = training.feature_attribution(
        spark, sample_dir, learner=SMALL_FOREST
    ).collect()
    assert [(row.puesto, row.sample_rows) for row in rows] == [
        (n, 1000) for n in range(1, 11)
    ]
    assert rows[0].feature == "prod_pet_lag1"
    assert {row.feature for row in rows} == set(FEATURES)


def test_exploratory_forests_beat_mean_baseline(spark, sample_dir):
    result_df = experiments.compare_exploratory_models(spark, sample_dir, SMALL_FOREST)
    scores = {row.modelo: row for row in result_df.collect()}
    counts_sql = "select count(*), count(mes), count_if(mes > 9) from produccion where prod_pet > 0"
    [(producing_count, dated_count, q4_count)] = run_sql(counts_sql, sample_dir)[1]
    baseline = scores.pop("baseline")
    temporal = scores["forest_temporal"]
    assert (temporal.used_rows, temporal.test_rows) == (dated_count, q4_count)
    for name in ("forest", "forest_log"):
        assert (scores[name].used_rows, scores[name].test_rows) == (
            producing_count,
            baseline.test_rows,
        )
    assert baseline.r2 <= 0
    assert all(score.mae < baseline.mae for score in scores.values())


def test_lag_feature_improves_forecasts(spark, sample_dir, output_dir):
    result_df = experiments.benchmark_history_feature(
        spark, sample_dir, output_dir, SMALL_FOREST
    )
    expected_sql = f"""
        select registro_id, mes, prod_pet as "real",
               if({HAS_KEY},
                  lag(prod_pet) over (partition by idpozo, anio order by mes, registro_id),
                  null) as prod_pet_lag1
        from produccion qualify prod_pet > 0 and mes >= 10"""
    assert_matches_sql(
        result_df.drop("without_history", "with_lag1"), expected_sql, sample_dir
    )
    assert result_df.where("isnull(with_lag1) != isnull(prod_pet_lag1)").isEmpty()
    mae_by_model = dict(
        collect_tuples(read_output_rows(spark, output_dir, "metrics"), "modelo", "mae")
    )
    assert mae_by_model["with_lag1"] < mae_by_model["without_history"]
    monthly_metrics_df = read_output_rows(spark, output_dir, "metrics_by_month")
    assert {(10,), (11,), (12,)} <= set(collect_tuples(monthly_metrics_df, "mes"))
    with pytest.raises(BundleError, match="other features.*'tef', 'prod_pet_lag1'"):
        Bundle.load(spark, f"{output_dir}/bundle")


def test_recursive_forecast_uses_predictions_as_lags_without_leakage(
    spark, awkward_dir, data_dir
):
    result_df = forecasting.recursive_forecast(spark, awkward_dir, learner=SMALL_FOREST)
    expected_sql = build_periods_query(
        """origin.idpozo, horizon::int as horizon, later.prod_pet as "real"
           from (select *, unnest([1, 2, 3]) as horizon from periods where age = 4) origin
           left join panel later
             on later.idpozo = origin.idpozo and later.fecha = origin.fecha + to_months(horizon)"""
    )
    assert_matches_sql(
        result_df.select("idpozo", "horizon", "real"), expected_sql, awkward_dir
    )
    origin_sql = build_periods_query(
        "idpozo, prod_pet, fecha from periods where age = 4"
    )
    _, origin_rows = run_sql(origin_sql, awkward_dir)
    next_lag = {well: oil for well, oil, _ in origin_rows}
    for well, _, lag_used, forecast in collect_tuples(
        result_df, "idpozo", "horizon", "lag_used", "predicha"
    ):
        assert lag_used == next_lag[well]
        next_lag[well] = forecast

    filings = read_table_rows(awkward_dir, "produccion")
    for row in filings:
        is_after_origin = row["anio"] == 2024 and row["mes"] in range(
            origin_rows[0][2].month + 1, 13
        )
        if is_after_origin and row["prod_pet"] is not None:
            row.update(prod_pet=row["prod_pet"] * 100, tef=1.0, cuenca="changed")
    write_table(data_dir, "produccion", filings)
    perturbed_df = forecasting.recursive_forecast(spark, data_dir, learner=SMALL_FOREST)
    assert_same_rows(
        collect_tuples(perturbed_df.drop("real")),
        collect_tuples(result_df.drop("real")),
    )


def test_backtest_retrains_on_expanding_window(spark, sample_dir, output_dir):
    result_df = forecasting.rolling_retrain_backtest(
        spark, sample_dir, output_dir, 3, SMALL_FOREST
    )
    expected_sql = build_periods_query("""idpozo, fecha,
           (select max(fecha) from periods where age > tested.age) as trained_until,
           (select count(*) from periods where age > tested.age) as train_rows, prod_pet as "real"
           from periods tested where age <= 3""")
    assert_matches_sql(result_df.drop("predicha"), expected_sql, sample_dir)
    assert_halves_baseline_mae(result_df)
    persistence_sql = build_periods_query(
        "fecha, avg(abs(prod_pet - prod_pet_lag1)) as persistence_mae "
        "from periods where age <= 3 group by fecha"
    )
    monthly_metrics_df = read_output_rows(spark, output_dir, "metrics_by_month")
    assert_matches_sql(monthly_metrics_df.drop("mae"), persistence_sql, sample_dir)
