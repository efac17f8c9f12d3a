"""Tests that candidate models trained on the same rows share a fitted encoder."""

from tests.support import make_filing, create_df, with_record_ids
from wellcast.models.encoder import FeatureEncoder
from wellcast.models.learners import Boosting, Forest
from wellcast.models.training import run_training


def test_fits_encoder_once_per_training_period(spark, monkeypatch):
    row_counts, original_fit = [], FeatureEncoder.fit

    def fit_spy(df, *features):
        row_counts.append(df.count())
        return original_fit(df, *features)

    monkeypatch.setattr(FeatureEncoder, "fit", fit_spy)
    filings = [
        make_filing(well, 2024, month, float(month))
        for well in "abcd"
        for month in range(1, 13)
    ]
    candidates = {
        "forest": Forest(trees=2, depth=2),
        "boosting": Boosting(2, depth=2, rate=0.5),
    }
    run = run_training(
        create_df(spark, with_record_ids(filings), "produccion"), candidates
    )
    assert sorted(row_counts) == [4 * 2, 4 * 5]
    assert run.bundle.forecaster.encoder.preprocessing.medians["prod_pet_lag1"] == 3
