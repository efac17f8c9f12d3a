"""Tests for hyperparameter tuning with walk-forward validation and for model promotion."""

from datetime import datetime
from statistics import fmean

import pytest

from tests.support import (
    assert_matches_sql,
    make_filing,
    with_record_ids,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import DataError
from wellcast.models.bundle import Bundle, get_manifest
from wellcast.models.forecaster import Forecaster
from wellcast.models.learners import Forest
from wellcast.plans import ingest, lifecycle
from wellcast.plans.shared_sql import PERIODS_CTE
from wellcast.sources.documents import PublishedDocument

TINY_FOREST = Forest(trees=2, depth=3)


def make_yearly_filings(year, oil, months=12):
    return [
        make_filing(well, year, month + 1, oil)
        for well in "abc"
        for month in range(months)
    ]


def make_updates(filings):
    sent_at = datetime(2026, 1, 1)
    return [
        {**row, "update_id": update_id, "sent_at": sent_at}
        for update_id, row in enumerate(filings)
    ]


def test_each_fold_trains_only_on_earlier_months(spark, sample_dir, output_dir):
    trials_df = lifecycle.tune_forecast_model(
        spark, sample_dir, output_dir, [3], [6, 1], 2, 2
    )
    expected_sql = f"""
        with {PERIODS_CTE}, folds(fold, oldest) as (values (1, 10), (2, 8))
        select fold, min(fecha) filter (age = oldest) as validation_from,
               count(*) filter (age > oldest) as train_rows,
               count(*) filter (age <= oldest) as registros,
               avg(abs(prod_pet - prod_pet_lag1)) filter (age <= oldest) as persistence_mae
        from folds join periods on age >= oldest - 1 group by fold"""
    best_trials_df = read_output_rows(spark, output_dir, "trials").filter("is_best")
    assert_matches_sql(
        best_trials_df.drop("trees", "max_depth", "mae", "is_best"),
        expected_sql,
        sample_dir,
    )
    rows = trials_df.collect()
    best_mae, other_mae = (
        fmean(row.mae for row in rows if row.is_best is flag) for flag in (True, False)
    )
    assert len(rows) == 4 and best_mae < other_mae
    bundle = Bundle.load(spark, f"{output_dir}/bundle")
    assert (
        bundle.forecaster.learner
        == Forest(**bundle.metadata["settings"])
        == Forest(3, 6, 2)
    )
    assert bundle.forecaster.fitted_rows == max(
        row.train_rows + row.registros for row in rows
    )


def test_rejects_insufficient_history(spark, data_dir):
    write_table(
        data_dir,
        "produccion",
        with_record_ids(make_yearly_filings(2023, 1.0, months=7)),
    )
    write_table(
        data_dir, "monthly_updates", make_updates(make_yearly_filings(2024, 1.0))
    )
    with pytest.raises(DataError, match="needs 10 prepared months"):
        lifecycle.tune_forecast_model(spark, data_dir)
    with pytest.raises(DataError, match="needs 7 prepared months"):
        lifecycle.retrain_and_promote_model(spark, data_dir)


@pytest.mark.parametrize(("new_oil", "promoted"), [(500.0, True), (10.0, False)])
def test_challenger_is_promoted_only_if_better(
    spark, data_dir, output_dir, monkeypatch, new_oil, promoted
):
    def retrain():
        return lifecycle.retrain_and_promote_model(
            spark, data_dir, None, output_dir, TINY_FOREST
        )

    write_table(
        data_dir, "produccion", with_record_ids(make_yearly_filings(2023, 10.0))
    )
    write_table(
        data_dir,
        "monthly_updates",
        make_updates(
            make_yearly_filings(2024, 1.0) + make_yearly_filings(2024, new_oil)
        ),
    )
    first_run_df = retrain()
    actual = collect_tuples(
        first_run_df, "real", "incumbent", "challenger_rows", "promoted"
    )
    assert actual == [(new_oil, 10.0, 3 * 17, promoted)] * 9
    decision = PublishedDocument(spark, f"{output_dir}/decision").read()
    assert (decision["incumbent_mae"], decision["persistence_mae"]) == (new_oil - 10, 0)
    assert (
        decision["incumbent"]
        == ingest.fingerprint_dataset(spark, data_dir).first().fingerprint
    )
    served_fingerprint = Bundle.load(spark, f"{output_dir}/bundle").metadata[
        "dataset_sha256"
    ]
    assert served_fingerprint == decision["challenger" if promoted else "incumbent"]

    monkeypatch.delattr(Forecaster, "fit")
    assert collect_tuples(retrain()) == collect_tuples(first_run_df)
    assert get_manifest(spark, f"{output_dir}/bundle").version() == 1 + promoted
