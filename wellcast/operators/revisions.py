"""Deduplicate revised filings and apply updates from the corrections feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.functions.rules import has_full_key
from wellcast.operators.skew import sparse_lookup_join
from wellcast.schema import FEED_ORDER, FILING_KEY
from wellcast.workspace import materialize

VOLUMES = ["prod_pet", "prod_gas", "prod_agua"]


def get_latest_rows(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Nulls sort first.

    Partial aggregation deduplicates within each task, so only its latest row per key is shuffled.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(keys).agg(latest).select(*keys, "latest.*").select(df.columns)


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the most recently loaded filing per well and month, with a ``versions`` count.

    Revisions are rare, so revised well-months are identified from the key columns alone and joined
    back. This avoids sorting and shuffling the wide rows of unrevised filings.
    """
    keyed_filings = filings.filter(has_full_key())
    revised_keys = (
        keyed_filings.groupBy(FILING_KEY)
        .agg(F.max("registro_id").alias("last_id"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    return (
        sparse_lookup_join(
            keyed_filings,
            materialize(revised_keys),
            FILING_KEY,
            spread_by="registro_id",
        )
        .filter(F.col("last_id").isNull() | (F.col("last_id") == F.col("registro_id")))
        .select(*filings.columns, F.coalesce("versions", F.lit(1)).alias("versions"))
    )


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Return the most recently sent update per well and month."""
    return get_latest_rows(feed.filter(has_full_key()), FILING_KEY, FEED_ORDER)


def get_effective_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change the target table, with an ``outcome`` of inserted or updated.

    Both inputs must have one row per key. Each target row records the update that wrote it, if
    any, so duplicate and out-of-order deliveries are ignored.
    """
    stored_versions = target.select(
        *FILING_KEY, F.struct(*FEED_ORDER).alias("stored_version")
    )
    is_new = F.col("stored_version").isNull()
    return (
        updates.join(stored_versions, FILING_KEY, "left")
        .filter(is_new | (F.struct(*FEED_ORDER) > F.col("stored_version")))
        .select(
            *updates.columns,
            F.when(is_new, "inserted").otherwise("updated").alias("outcome"),
        )
    )


def compute_restated_totals(filings: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute monthly well counts and volumes ``before`` and ``after`` applying the feed.

    ``is_touched`` flags months with updates. To avoid a join, filings and updates are unioned and
    a single aggregation by well and month selects the latest row from each side.
    """
    volumes = F.struct(*VOLUMES).alias("volumes")
    filing_volumes = filings.select(*FILING_KEY, volumes, "registro_id")
    update_volumes = feed.select(
        *FILING_KEY, volumes, F.struct(*FEED_ORDER).alias("sent")
    )
    well_months = (
        filing_volumes.unionByName(update_volumes, allowMissingColumns=True)
        .filter(has_full_key())
        .groupBy(FILING_KEY)
        .agg(
            F.max_by("volumes", "registro_id").alias("before"),
            F.max_by("volumes", "sent").alias("update"),
        )
        .withColumn("after", F.coalesce("update", "before"))
    )
    totals = [
        F.struct(
            F.count(snapshot).alias("pozos"),
            F.sum(f"{snapshot}.prod_pet").alias("produccion_petroleo"),
            F.sum(f"{snapshot}.prod_gas").alias("produccion_gas"),
            F.sum(f"{snapshot}.prod_agua").alias("produccion_agua"),
        ).alias(snapshot)
        for snapshot in ("before", "after")
    ]
    has_updates = (F.count("update") > 0).alias("is_touched")
    return well_months.groupBy("anio", "mes").agg(*totals, has_updates)
