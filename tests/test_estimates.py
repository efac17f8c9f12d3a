"""Test that sketches and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil, floor

import pytest

from tests.support import create_df, run_sql, read_table_rows, collect_tuples
from wellcast.operators.conformal import estimate_radii
from wellcast.operators.evaluation import sample_for_scatter_plot
from wellcast.operators.rollups import estimate_distinct_wells
from wellcast.plans import accuracy, analytics, exploration, intervals
from wellcast.plans.shared_sql import FORECAST_ACTUALS_CTE
from wellcast.sources.tables import read_filings


def query_pairs_by_model(expression, data_dir):
    query = f"with {FORECAST_ACTUALS_CTE} select modelo, list_sort(list({expression})) from pairs group by 1"
    return dict(run_sql(query, data_dir)[1])


def assert_radii_within_bounds(radii_df, errors_by_model):
    rows = radii_df.collect()
    assert {row.modelo for row in rows} == set(errors_by_model)
    for model, record_count, radius, coverage in rows:
        errors = errors_by_model[model]
        rank = min(record_count, ceil(9 * (record_count + 1) / 10))
        max_rank = min(record_count, rank + ceil(0.005 * record_count) + 1)
        assert record_count == len(errors)
        assert errors[rank - 1] <= radius <= errors[max_rank - 1]
        assert coverage == bisect_right(errors, radius) / record_count


def test_approx_distinct_wells_within_error_bounds(spark, sample_dir):
    wells_by_segment = defaultdict(list)
    for row in read_table_rows(sample_dir, "produccion"):
        for dimension in ("provincia", "cuenca", "empresa", "total"):
            wells_by_segment[dimension, row.get(dimension)].append(row["idpozo"])
    estimates = collect_tuples(analytics.approx_distinct_wells(spark, sample_dir))
    assert len(estimates) == len(wells_by_segment)
    for dimension, segment, record_count, estimate in estimates:
        exact_count = len(set(wells_by_segment[dimension, segment]) - {None})
        assert record_count == len(wells_by_segment[dimension, segment])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_duplicates_do_not_change_distinct_well_estimate(spark, awkward_dir):
    filings_df = read_filings(spark, awkward_dir)
    baseline_df = estimate_distinct_wells(filings_df, ["cuenca"], 0.02)
    with_duplicates_df = estimate_distinct_wells(
        filings_df.union(filings_df), ["cuenca"], 0.02
    )
    assert collect_tuples(baseline_df.drop("registros")) == collect_tuples(
        with_duplicates_df.drop("registros")
    )


def test_approx_quantiles_within_error_bounds(spark, sample_dir):
    filings = read_table_rows(sample_dir, "produccion")
    estimates = exploration.approx_measure_quantiles(spark, sample_dir).collect()
    assert len(estimates) == 6 * 11
    for measure, percentile, count, estimate in estimates:
        values = sorted(row[measure] for row in filings if row[measure] is not None)
        quantile = percentile / 100
        assert count == len(values)
        assert values[floor((quantile - 0.005) * count) - 1] <= estimate
        assert estimate <= values[ceil((quantile + 0.005) * count)]


def test_approx_radii_within_error_bounds_for_logged_models(spark, sample_dir):
    errors = query_pairs_by_model('abs("real" - predicha)', sample_dir)
    assert_radii_within_bounds(
        intervals.approx_conformal_radius(spark, sample_dir), errors
    )


def test_approx_radii_within_error_bounds_across_sample_sizes(spark):
    sizes = [*range(1, 42), 99, 100, 499, 999, 1000, 1001, 2009, 30_000]
    errors = {str(size): [float(n) for n in range(size)] for size in sizes}
    rows = [
        {"modelo": m, "real": x, "predicha": 0.0}
        for m, xs in errors.items()
        for x in xs
    ]
    pairs_df = create_df(
        spark, rows, "modelo string, real double, predicha double"
    ).repartition(5)
    assert_radii_within_bounds(estimate_radii(pairs_df), errors)


def test_scatter_sample_has_exact_size_and_is_uniform_and_deterministic(
    spark, sample_dir
):
    sample = accuracy.sample_forecast_pairs(spark, sample_dir, size=1000).collect()
    for model, all_ids in query_pairs_by_model("forecast_id", sample_dir).items():
        rows = [row for row in sample if row.modelo == model]
        sampled_ids = sorted({row.forecast_id for row in rows} & set(all_ids))
        assert len(rows) == len(sampled_ids) == 1000
        assert {row.axis_limit for row in rows} == {
            max(max(r.real, r.predicha) for r in rows)
        }
        relative_ranks = [
            bisect_left(all_ids, forecast_id) / len(all_ids)
            for forecast_id in sampled_ids
        ]
        assert relative_ranks == pytest.approx(
            [n / 1000 for n in range(1000)], abs=0.04
        )

    repartitioned_df = accuracy.load_forecast_pairs(spark, sample_dir).repartition(5)
    assert collect_tuples(
        sample_for_scatter_plot(repartitioned_df, "forecast_id", 1000)
    ) == sorted(map(tuple, sample))


def test_scatter_sample_returns_all_pairs_for_small_input(spark, awkward_dir):
    all_ids = sorted(
        n
        for ids in query_pairs_by_model("forecast_id", awkward_dir).values()
        for n in ids
    )
    sample_df = accuracy.sample_forecast_pairs(spark, awkward_dir)
    assert collect_tuples(sample_df, "forecast_id") == [(n,) for n in all_ids]
