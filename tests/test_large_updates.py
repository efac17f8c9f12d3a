"""Tests that unchanged rows avoid a shuffle even when the updates are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_tuples
from wellcast.operators import skew
from wellcast.operators.revisions import get_latest_filings
from wellcast.plans import updates, updates_sql
from wellcast.schema import FILING_KEY
from wellcast.sources.published import PublishedTable


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)


@pytest.fixture
def joined_counts(monkeypatch):
    """Record how many candidate rows each `skew.sift` prefilter call passes to the exact join."""
    counts, original_sift = [], skew.sift

    def spy_sift(*args):
        candidates_df, unmatched_df = original_sift(*args)
        counts.append(candidates_df.count())
        return candidates_df, unmatched_df

    monkeypatch.setattr(skew, "sift", spy_sift)
    return counts


def create_filings_df(spark, first_id, count):
    return spark.range(count).select(
        F.col("id").cast("string").alias("idpozo"),
        F.lit(2024).alias("anio"),
        F.lit(1).alias("mes"),
        (F.col("id") + first_id).alias("registro_id"),
    )


@pytest.mark.parametrize(("words", "joined"), [(skew.FILTER_WORDS, 200), (1, 5000)])
def test_read_after_upsert_joins_only_candidate_rows(
    spark, output_dir, joined_counts, monkeypatch, words, joined
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    table = PublishedTable(spark, output_dir)
    table.replace(create_filings_df(spark, 0, 5000))
    table.upsert(create_filings_df(spark, 5000, 200).coalesce(1), FILING_KEY)
    assert collect_tuples(table.read(), "registro_id") == [
        (record_id,) for record_id in range(200, 5200)
    ]
    assert joined_counts == [joined]


def test_only_revised_filings_are_joined(spark, joined_counts):
    latest_df = get_latest_filings(
        create_filings_df(spark, 0, 5000).union(create_filings_df(spark, 5000, 200))
    )
    expected = [(record_id, 1 + record_id // 5000) for record_id in range(200, 5200)]
    assert collect_tuples(latest_df, "registro_id", "versions") == expected
    assert joined_counts == [400]


@pytest.mark.parametrize("words", [skew.FILTER_WORDS, 3])
def test_revisions_resolve_correctly_despite_filter_false_positives(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    latest_df = updates.resolve_revisions(spark, awkward_dir)
    assert_matches_sql(latest_df, updates_sql.CURRENT_FILINGS, awkward_dir)
