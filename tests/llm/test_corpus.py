"""Test that broadcast and shuffle plans deduplicate ids identically, even with extra columns."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, make_dirty_documents
from tests.support import get_physical_plan, collect_tuples
from wellcast.llm.corpus import (
    deduplicate_by_id,
    semi_join_on_doc_id,
    select_documents_by_id,
)
from wellcast.operators import skew
from wellcast.session import session_setting


@pytest.fixture
def docs(spark):
    versions_df = documents(spark, {1: "b", 2: "x"}).union(
        documents(spark, {1: "a", 2: None})
    )
    df = make_dirty_documents(versions_df).union(documents(spark, {3: "once"}))
    extra_exprs = [
        "0 as id",
        "0 as row",
        "0 as place",
        "0 as `meta.score`",
        "map('k', text) as tags",
    ]
    return df.selectExpr(*extra_exprs, "*")


@pytest.mark.parametrize("broadcast_rows", [0, skew.BROADCAST_ROWS])
def test_deduplicate_keeps_minimum_row_per_id(docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    deduplicated_df = deduplicate_by_id(docs, "doc_id")
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "text", "tags.k") == [
        (1, "a", "a"),
        (2, None, None),
        (3, "once", "once"),
    ]
    plan = get_physical_plan(deduplicated_df)
    assert "row_number(), 1, Partial" in plan
    assert ("LeftAnti" in plan) == bool(broadcast_rows)


def test_deduplicate_skips_shuffle_when_ids_are_unique(spark):
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_id(documents(spark, "abc"), "doc_id")
    )


@pytest.mark.parametrize("broadcast_rows", [0, skew.BROADCAST_ROWS])
def test_semi_join_handles_full_int64_id_range(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 2, 2**63 - 1]
    df = documents(spark, dict.fromkeys([*ids, None], ""))
    for selected_ids in (ids[::2], ids[1::2], []):
        keys_df = make_dirty_documents(
            documents(spark, dict.fromkeys(selected_ids, ""))
        )
        assert (
            sorted(row.doc_id for row in semi_join_on_doc_id(df, keys_df).collect())
            == selected_ids
        )


def test_semi_join_broadcasts_dense_ids_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    df = spark.range(6_400).toDF("doc_id")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = semi_join_on_doc_id(df, df.filter("doc_id % 4 > 0"))
        assert "hashpartitioning" not in get_physical_plan(matched_df)
        assert matched_df.count() == 4_800


def test_select_documents_by_id_preserves_schema(docs):
    selected_df = select_documents_by_id(docs, docs.filter(F.col("doc_id") != 2))
    assert selected_df.dtypes == docs.dtypes
    assert collect_tuples(selected_df, "doc_id", "text") == [(1, "a"), (3, "once")]
