"""Test row numbers, ranks and lags against a plain sort, on single-task and distributed paths."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples
from wellcast.operators import ordering, skew
from wellcast.operators.ordering import (
    order_by_score_desc,
    with_row_number,
    rank_rows,
    get_top_rows,
    with_previous_value,
)
from wellcast.session import session_setting


@pytest.fixture(autouse=True)
def several_slices(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_row_number(
        spark.range(5000).repartition(7), [F.desc("id")], "number"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df) == [
        (index, 5000 - index) for index in range(5000)
    ]


def test_with_row_number_handles_empty_input(spark):
    assert with_row_number(spark.range(0), ["id"], "number").isEmpty()


@pytest.mark.parametrize("one_task_rows", [0, 100])
def test_ranks_ignore_floating_point_error_and_put_nulls_last(
    spark, monkeypatch, one_task_rows
):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    scores = [
        ("b", 0.1 + 0.2),
        ("a", 0.3),
        (None, 0.3),
        ("A", None),
        ("z", 9.0),
        ("y", -1.0),
    ]
    scores_df = create_df(
        spark, [{"name": n, "score": s} for n, s in scores], "name string, score double"
    )
    ranked_df = rank_rows(scores_df, place=order_by_score_desc("score", "name"))
    assert dict(ranked_df.dtypes)["place"] == "int"
    assert collect_tuples(ranked_df, "place", "name") == list(
        enumerate(["z", "a", "b", None, "y", "A"], 1)
    )


def test_get_top_rows_returns_all_rows_when_limit_exceeds_count(spark):
    assert collect_tuples(get_top_rows(spark.range(2), [F.desc("id")], 10)) == [
        (1, 1),
        (2, 0),
    ]


def test_lag_crosses_block_boundaries_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 16)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(skew, "PIECE_ROWS", 10)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    rng = random.Random(1)
    keys = ["hot", "hot", "warm", *(f"cold{n}" for n in range(20))]
    rows = [
        {
            "id": n,
            "key": rng.choice(keys[: rng.choice([3, 23])]),
            "x": rng.choice([None, n, n]),
        }
        for n in range(1000)
    ]
    last_value_by_key, expected = {}, []
    for row in rows:
        expected.append((row["id"], last_value_by_key.get(row["key"])))
        last_value_by_key[row["key"]] = row["x"]

    df = create_df(spark, rows, "id int, key string, x int").repartition(5)
    skewed_df = df.filter(skew.estimate_salt_buckets(df, ["key"]) > 1)
    assert set(collect_tuples(skewed_df, "key")) == {("hot",), ("warm",)}
    result_df = with_previous_value(df, ["key"], ["id"], F.col("x"), "previous")
    assert collect_tuples(result_df, "id", "previous") == expected
