"""Build the well-month panel and prepare training rows from it.

* A filing is *usable* if it has a well ID, a valid month and non-null oil production.
* The *panel* contains the most recently loaded usable filing for each well and month.
* A panel row is *prepared* if its oil production is non-negative and its well has a panel row
  exactly one calendar month earlier, which supplies the ``_lag1`` values. Gaps are never filled.
  A month with negative production is excluded from training but still supplies the next month's lag.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.dates import month_start
from wellcast.operators.quality import fail_if_any
from wellcast.operators.revisions import get_latest_rows
from wellcast.operators.skew import estimate_salt_buckets, lookup_join
from wellcast.schema import (
    FEED_ORDER,
    FILING_KEY,
    CATEGORICAL_FEATURES,
    LAGGED_MEASURES,
    LAG_COLUMNS,
    PANEL_KEY,
    TRAINING_COLUMNS,
)
from wellcast.session import session_setting
from wellcast.workspace import materialize, materialize_dealt, materialize_to_parquet

PANEL_VALUES = [*LAGGED_MEASURES, *CATEGORICAL_FEATURES]
PREPARED_VALUES = ["prod_pet", *LAG_COLUMNS, *CATEGORICAL_FEATURES]
PREPARED_COLUMNS = [*PANEL_KEY, "registro_id", "anio", "mes", *PREPARED_VALUES]

TASK_ROWS = 400_000


def require_training_columns(filings: DataFrame) -> None:
    """Raise :class:`DataError` if training columns are missing, listing them in sorted order."""
    if missing := [
        name for name in sorted(TRAINING_COLUMNS) if name not in filings.columns
    ]:
        raise DataError(f"Required columns are missing: {', '.join(missing)}")


def filter_usable_filings(filings: DataFrame) -> DataFrame:
    """Return the filings eligible for the panel, adding the month start date as ``fecha``."""
    return filings.withColumn("fecha", month_start()).filter(
        F.col("idpozo").isNotNull()
        & F.col("prod_pet").isNotNull()
        & F.col("fecha").isNotNull()
    )


def repartition_by_well(usable_filings: DataFrame, order: list[str]) -> DataFrame:
    """Repartition usable filings by well so that deduplication and lags share one shuffle.

    Wells that are hot keys are first deduplicated to the latest filing per month by ``order``, to
    avoid sending all their revisions to a single task.
    """
    salt_buckets = estimate_salt_buckets(usable_filings, ["idpozo"])
    if salt_buckets is not None:
        is_hot_key = salt_buckets > 1
        deduplicated = get_latest_rows(
            usable_filings.filter(is_hot_key), PANEL_KEY, order
        )
        usable_filings = usable_filings.filter(~is_hot_key).unionByName(deduplicated)
    return usable_filings.repartition("idpozo")


def select_filings_by_well(filings: DataFrame) -> DataFrame:
    """Select the panel inputs, partitioned by well so the panel and its lags need no further shuffle.

    The cost of hot key detection pays off for wide rows, such as those with categorical features.
    """
    require_training_columns(filings)
    usable_filings = filter_usable_filings(filings).select(
        "registro_id", "fecha", *TRAINING_COLUMNS
    )
    return repartition_by_well(usable_filings, ["registro_id"])


def build_panel(
    filings: DataFrame, value_columns: list[str] = PANEL_VALUES
) -> DataFrame:
    """Return ``registro_id`` and ``value_columns`` from the latest usable filing per well and month.

    ``registro_id`` is unique, so every ``max_by`` reads from the same filing. Aggregating per column
    also lets the optimizer prune unused columns all the way down to the scan.
    """
    latest_values = [
        F.max_by(name, "registro_id").alias(name) for name in value_columns
    ]
    return (
        filter_usable_filings(filings)
        .groupBy(PANEL_KEY)
        .agg(F.max("registro_id").alias("registro_id"), *latest_values)
    )


def with_lags(panel: DataFrame, measures: list[str] = LAGGED_MEASURES) -> DataFrame:
    """Add the previous calendar month's measures to each panel row, or null if that month is missing.

    The panel has one row per well and month, so window size is bounded regardless of filing count.
    """
    well_window = Window.partitionBy("idpozo").orderBy("fecha")
    is_consecutive = F.lag("fecha").over(well_window) == F.add_months("fecha", -1)
    return panel.withColumns(
        {
            f"{name}_lag1": F.when(is_consecutive, F.lag(name).over(well_window))
            for name in measures
        }
    )


def with_oil_history(
    panel: DataFrame, lags: Sequence[int], spans: Sequence[int]
) -> DataFrame:
    """Add oil production at the given monthly ``lags``, plus rolling counts and means over ``spans``.

    The range frames cover calendar months and exclude the current one, so a missing month is neither
    treated as zero nor replaced by an older one. All frames share one shuffle and one sort.
    """
    well_window = Window.partitionBy("idpozo").orderBy("month_number")
    features = {
        f"prod_pet_lag{lag}": F.max("prod_pet").over(
            well_window.rangeBetween(-lag, -lag)
        )
        for lag in lags
    }
    for span in spans:
        trailing_window = well_window.rangeBetween(-span, -1)
        features[f"months_{span}"] = (
            F.count("prod_pet").over(trailing_window).cast("int")
        )
        features[f"prod_pet_mean_{span}"] = F.avg("prod_pet").over(trailing_window)
    indexed_panel = panel.withColumn(
        "month_number", F.year("fecha") * 12 + F.month("fecha")
    )
    return indexed_panel.withColumns(features).drop("month_number")


def apply_filing_updates(filings: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed and return the training columns of the latest usable filing per well-month.

    Rows from the feed use a hash of ``update_id`` as their ``registro_id``.
    """
    require_training_columns(filings)
    existing = filter_usable_filings(filings).select("registro_id", *TRAINING_COLUMNS)
    updates = filter_usable_filings(feed).withColumn(
        "registro_id", F.xxhash64("update_id")
    )
    combined = existing.unionByName(
        updates.select(*existing.columns, *FEED_ORDER), allowMissingColumns=True
    )
    return get_latest_rows(combined, FILING_KEY, [*FEED_ORDER, "registro_id"]).select(
        existing.columns
    )


def is_prepared() -> Column:
    """Return a predicate for lagged panel rows that qualify as training examples."""
    return (F.col("prod_pet") >= 0) & F.col("prod_pet_lag1").isNotNull()


def select_prepared_rows(lagged_panel: DataFrame) -> DataFrame:
    """Select training examples from a lagged panel: the target, ten features and lineage columns."""
    return (
        lagged_panel.filter(is_prepared())
        .withColumns({"anio": F.year("fecha"), "mes": F.month("fecha")})
        .select(PREPARED_COLUMNS)
    )


def prepare(filings: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Build training examples from raw filings, repartitioning by well if ``num_partitions`` is set."""
    require_training_columns(filings)
    panel = build_panel(filings)
    return select_prepared_rows(
        with_lags(
            panel.repartition(num_partitions, "idpozo") if num_partitions else panel
        )
    )


def materialize_prepared(filings: DataFrame) -> DataFrame:
    """Materialize training examples as month-sorted Parquet for data skipping and column pruning.

    Each task buffers its rows in two sorts at once. The rows compress so well in a shuffle that
    Spark's byte-based sizing would assign millions per task, so large tables are sized by row count.
    """
    min_partitions = math.ceil(filings.count() / TASK_ROWS)
    parallelism = filings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min_partitions, parallelism) if min_partitions > 1 else None
    return materialize_to_parquet(
        prepare(filings, num_partitions).sortWithinPartitions("fecha"), "history"
    )


def build_next_month_features(panel: DataFrame) -> DataFrame:
    """Build features for the month after each panel row, using its measures as the lag values."""
    next_month = F.add_months("fecha", 1)
    return panel.select(
        "idpozo",
        next_month.alias("fecha"),
        F.month(next_month).alias("mes"),
        *[
            F.col(measure).alias(lag)
            for measure, lag in zip(LAGGED_MEASURES, LAG_COLUMNS)
        ],
        *CATEGORICAL_FEATURES,
    )


def find_duplicate_filings(filings: DataFrame) -> DataFrame:
    """Every usable filing whose well and month occur more than once, with the ``copies``."""
    usable_filings = filter_usable_filings(filings).select(
        "registro_id", *PANEL_KEY, "prod_pet"
    )
    key_counts = usable_filings.groupBy(PANEL_KEY).agg(F.count("*").alias("copies"))
    duplicates = materialize(key_counts.filter(F.col("copies") > 1))
    return lookup_join(usable_filings, duplicates, PANEL_KEY, "registro_id").select(
        *usable_filings.columns, "copies"
    )


def fail_on_duplicates(filings: DataFrame) -> None:
    """Raise :class:`DataError` with sample rows if any well-month has multiple usable filings."""
    fail_if_any(
        find_duplicate_filings(filings), "Some well-months were filed more than once"
    )


def build_preparation_funnel(filings: DataFrame) -> DataFrame:
    """Count each operator's filings by outcome: prepared for training, or the reason for exclusion.

    Every usable filing is initially counted as superseded. Each panel row then decrements that count
    and increments its own outcome, which avoids joining the panel back to the filings.
    """
    initial_outcome = (
        F.when(month_start().isNull(), "bad_date")
        .when(F.col("idpozo").isNull(), "no_well")
        .when(F.col("prod_pet").isNull(), "no_target")
        .otherwise("superseded")
    )
    panel_outcome = (
        F.when(F.col("prod_pet") < 0, "negative_target")
        .when(is_prepared(), "prepared")
        .otherwise("no_lag")
    )
    panel = with_lags(build_panel(filings, ["idempresa", "prod_pet"]), ["prod_pet"])
    count_deltas = F.create_map(F.lit("superseded"), F.lit(-1), panel_outcome, F.lit(1))
    return (
        filings.select(
            "idempresa", initial_outcome.alias("outcome"), F.lit(1).alias("change")
        )
        .unionByName(
            panel.select(
                "idempresa", F.explode(count_deltas).alias("outcome", "change")
            )
        )
        .groupBy("idempresa", "outcome")
        .agg(F.sum("change").alias("registros"))
        .filter(F.col("registros") > 0)
    )


def explode_adjacent_months(df: DataFrame) -> DataFrame:
    """Explode each row into (``idpozo``, ``fecha``) keys for the previous, current and next month."""
    months = F.array(*[F.add_months("fecha", offset) for offset in (-1, 0, 1)])
    return df.select("idpozo", F.explode(months).alias("fecha"))


def compute_prepared_changes(
    existing: DataFrame,
    updates: DataFrame,
    order: list[str],
    labels: list[str] = CATEGORICAL_FEATURES,
    by_well: bool = False,
) -> DataFrame:
    """Return the prepared rows that are ``inserted``, ``updated`` or ``deleted`` by new filings.

    Both inputs must contain usable filings, with only a few per well and month in ``existing``. The
    old version is the last one loaded in ``existing``; the new version is the latest across both
    inputs by ``order``. A row is updated if its oil production, a lag or a column in ``labels``
    changes. Deleted rows carry their old values.

    An update affects only its own month and the next, so only filings within one month of an update
    are processed. Old and new versions share a single aggregation and window. Set ``by_well`` when
    the inputs are co-partitioned by well to use a sort-merge join with no key shuffle or broadcast.
    """
    lookup_keys = explode_adjacent_months(updates)
    lookup_keys = lookup_keys.hint("merge") if by_well else lookup_keys.distinct()
    values = F.struct(*LAGGED_MEASURES, *labels)
    versions = (
        existing.join(lookup_keys, PANEL_KEY, "left_semi")
        .withColumn("earlier_id", F.col("registro_id"))
        .unionByName(updates, allowMissingColumns=True)
        .groupBy(PANEL_KEY)
        .agg(
            F.max_by(values, "earlier_id").alias("old"),
            F.max_by(values, F.struct(*order)).alias("new"),
        )
    )

    def build_prepared_row(version: str) -> Column:
        current = F.col(version)
        previous = F.col(f"{version}_lag1")
        fields = [
            current["prod_pet"].alias("prod_pet"),
            *[
                previous[measure].alias(lag)
                for measure, lag in zip(LAGGED_MEASURES, LAG_COLUMNS)
            ],
            *[current[label].alias(label) for label in labels],
        ]
        return F.when(
            (current["prod_pet"] >= 0) & previous.isNotNull(), F.struct(*fields)
        )

    old = build_prepared_row("old")
    new = build_prepared_row("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        with_lags(versions, ["old", "new"])
        .filter(~old.eqNullSafe(new))
        .select(
            *PANEL_KEY,
            change_type.alias("outcome"),
            F.coalesce(new, old).alias("shown"),
        )
        .select(*PANEL_KEY, "outcome", "shown.*")
    )


def compute_changes_by_well(
    panel: DataFrame, updates: DataFrame, order: list[str]
) -> DataFrame:
    """Materialize :func:`compute_prepared_changes` for a panel already partitioned by well.

    Only the updates are shuffled.
    """
    partitioned_updates = materialize_dealt(repartition_by_well(updates, order))
    # By default, Spark shuffles for a join on well and month even if both sides are partitioned by well.
    config_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with session_setting(panel.sparkSession, config_key, "false"):
        return materialize(
            compute_prepared_changes(panel, partitioned_updates, order, by_well=True)
        )


def split_upserts_and_deletes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into rows to upsert and keys to delete."""
    is_deleted = F.col("outcome") == "deleted"
    return changes.filter(~is_deleted).drop("outcome"), changes.filter(
        is_deleted
    ).select(PANEL_KEY)
