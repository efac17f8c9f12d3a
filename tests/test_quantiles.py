"""Test that histogram-based quantiles match sort-based quantiles."""

import random
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples
from wellcast.operators import quantiles

_rng = random.Random(3)
GROUPS = {
    "long tail": [_rng.lognormvariate(3, 2) for _ in range(2001)],
    "mostly zero": [0.0] * 900 + [-0.0] * 50 + [_rng.random() for _ in range(100)],
    "crowded": [1e6 + _rng.random() * 1e-3 for _ in range(3000)],
    "both signs": [_rng.gauss(0, 0.01) for _ in range(500)] + [-1e300, 1e300],
    "constant": [4.2] * 7,
    "single": [-1.0],
}


def create_groups_df(spark, groups):
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    return create_df(spark, rows, "name string, x double")


@pytest.mark.parametrize("cells_per_pass", [32, 5000, quantiles.CELLS_PER_PASS])
def test_deciles_are_exact_regardless_of_pass_count(spark, monkeypatch, cells_per_pass):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", cells_per_pass)
    results = quantiles.compute_exact_quantiles(
        create_groups_df(spark, GROUPS), ["name"], F.col("x"), 10
    ).collect()
    assert {row.name: row.n for row in results} == {
        name: len(values) for name, values in GROUPS.items()
    }
    for row in results:
        expected = np.percentile(GROUPS[row.name], range(0, 101, 10))
        assert row.quantiles == pytest.approx(expected, rel=1e-14, abs=1e-15)


def test_only_finite_values_are_ranked(spark):
    df = create_groups_df(
        spark, {"some": [nan, 3.0, None, inf, 1.0, -inf, 2.0], "none": [None, nan]}
    )
    result_df = quantiles.compute_order_statistics(
        df, ["name"], F.col("x"), F.array(F.lit(1), "n")
    )
    assert collect_tuples(result_df) == [("some", 3, 1, 1.0), ("some", 3, 3, 3.0)]
