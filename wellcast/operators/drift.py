"""Measure feature drift between current data and a baseline.

``by`` lists the grouping columns, such as a week. Each group of current rows is compared with the
baseline separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.literals import complex_literal
from wellcast.functions.numbers import is_finite
from wellcast.operators.encoding import label_counts
from wellcast.operators.quantiles import compute_exact_quantiles
from wellcast.workspace import materialize

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 1e-6
MISSING_LABEL = "<NA>"


def compute_psi(
    baseline: DataFrame, current: DataFrame, features: list[str], by: list[str]
) -> DataFrame:
    """Compute the population stability index and finite value count per group and numeric feature.

    Bins are right-closed, use the baseline's distinct deciles and are unbounded at both extremes.
    At most ten bins per feature are collected, so each side needs one aggregation and no join.
    ``psi`` is null if either side has no values. ``baseline`` should be stored or materialized.
    """
    values = baseline.unpivot([], features, "feature", "value")
    deciles = compute_exact_quantiles(
        values, ["feature"], F.col("value"), parts=10
    ).collect()
    edges = {row.feature: sorted(set(row.quantiles))[1:-1] for row in deciles}
    histograms = [
        _cumulative_counts(name, edges.get(name, [])).alias(name) for name in features
    ]
    expected = baseline.agg(*histograms).first()
    comparisons = [
        F.struct(
            F.lit(name).alias("feature"),
            complex_literal(expected[name], "array<bigint>").alias("expected"),
            F.col(name).alias("observed"),
        )
        for name in features
    ]
    terms = F.zip_with(
        _bin_shares("expected"),
        _bin_shares("observed"),
        lambda p, q: (q - p) * F.ln(q / p),
    )
    has_values = (F.array_max("expected") > 0) & (F.array_max("observed") > 0)
    psi = F.when(
        has_values, F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    )
    return (
        current.groupBy(by)
        .agg(*histograms)
        .select(*by, F.inline(F.array(*comparisons)))
        .select(
            *by, "feature", F.array_max("observed").alias("registros"), psi.alias("psi")
        )
    )


def compute_label_shares(baseline: DataFrame, features: list[str]) -> DataFrame:
    """Compute the relative frequency (``baseline_share``) of each ``label`` per ``feature``."""
    counts = materialize(
        label_counts(baseline.fillna(MISSING_LABEL, features), features)
    )
    row_count = (
        counts.filter(F.col("feature") == features[0]).agg(F.sum("count")).first()[0]
    )
    share = F.try_divide("count", F.lit(row_count or 0))
    return counts.select("feature", "label", share.alias("baseline_share"))


def count_labels(current: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Count rows per group, ``feature`` and ``label``. Counts are additive across batches."""
    labels = current.fillna(MISSING_LABEL, features).unpivot(
        by, features, "feature", "label"
    )
    return labels.groupBy(*by, "feature", "label").count()


def compute_total_variation(
    shares: DataFrame, counts: DataFrame, by: list[str]
) -> DataFrame:
    """Compute the row count and total variation distance from ``shares`` per group and feature.

    Half the L1 distance between two distributions equals the sum of their positive differences,
    so only labels present in a group need a lookup. The distance is null if the baseline is empty.
    """
    keys = [*by, "feature"]
    labels = counts.groupBy(*keys, "label").agg(F.sum("count").alias("count"))
    totals = labels.groupBy(keys).agg(F.sum("count").alias("registros"))
    share_diff = F.col("count") / F.col("registros") - F.coalesce(
        "baseline_share", F.lit(0.0)
    )
    distance = F.least(F.sum(F.greatest(share_diff, F.lit(0.0))), F.lit(1.0))
    return (
        labels.join(shares, ["feature", "label"], "left")
        .join(totals, keys)
        .groupBy(*keys, "registros")
        .agg(F.when(F.lit(not shares.isEmpty()), distance).alias("total_variation"))
    )


def compute_label_drift(
    baseline: DataFrame, current: DataFrame, features: list[str]
) -> DataFrame:
    """Compute ``total_variation`` per feature between two datasets; null if either is empty."""
    counts = count_labels(current, features, by=[])
    distances = compute_total_variation(
        compute_label_shares(baseline, features), counts, by=[]
    )
    all_features = current.sparkSession.range(1).select(
        F.explode(F.lit(features)).alias("feature")
    )
    return all_features.join(distances.drop("registros"), "feature", "left")


def _cumulative_counts(feature: str, edges: list[float]) -> Column:
    """Return cumulative counts of finite values: zero, the count up to each edge, and the total."""
    value = F.when(is_finite(F.col(feature).cast("double")), F.col(feature))
    return F.array(
        F.lit(0), *[F.count_if(value <= edge) for edge in edges], F.count(value)
    )


def _bin_shares(counts_col: str) -> Column:
    """Convert cumulative counts to per-bin shares, floored at ``MIN_BIN_SHARE``."""
    num_bins = F.size(counts_col) - 1
    return F.zip_with(
        F.slice(counts_col, 1, num_bins),
        F.slice(counts_col, 2, num_bins),
        lambda start, end: F.greatest(
            (end - start) / F.array_max(counts_col), F.lit(MIN_BIN_SHARE)
        ),
    )
