"""Data quality checks for filings and scoring inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.rules import (
    failed_features,
    has_invalid_month,
    has_invalid_operating_days,
    holds,
)
from wellcast.operators.skew import broadcast_if_small
from wellcast.schema import FEATURES, FILING_KEY

MAX_ERROR_EXAMPLES = 5
DEFECTS = [
    "idpozo_faltante",
    "produccion_faltante",
    "produccion_negativa",
    "tef_fuera_de_rango",
]
AUDIT_COUNTS = [
    "cantidad_registros",
    "cantidad_pozos",
    *DEFECTS,
    "posibles_duplicados_pozo_mes",
]

# Sentinel for null well IDs. Duplicate counts treat null and this value as the same well.
NULL_WELL = "<NULL>"


def fail_if_any(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataError` with sample rows if ``violations`` is not empty."""
    if examples := violations.take(MAX_ERROR_EXAMPLES):
        formatted_examples = "".join(
            f"\n  {row.asDict(recursive=True)}" for row in examples
        )
        raise DataError(f"{message}. Examples:{formatted_examples}")


def find_constraint_violations(filings: DataFrame) -> DataFrame:
    """Return filings with an invalid month or negative operating days, with a flag for each check."""
    return filings.select(
        "registro_id",
        *FILING_KEY,
        "tef",
        holds(has_invalid_month()).alias("bad_mes"),
        holds(has_invalid_operating_days()).alias("bad_tef"),
    ).filter(has_invalid_month() | has_invalid_operating_days())


def count_defects(filings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count filings and each defect type per well and month, along with any extra aggregates."""
    return filings.groupBy(FILING_KEY).agg(
        F.count("*").alias("cantidad_registros"),
        F.count_if(~holds(F.trim("idpozo") != "")).alias("idpozo_faltante"),
        F.count_if(F.col("prod_pet").isNull()).alias("produccion_faltante"),
        F.count_if(F.col("prod_pet") < 0).alias("produccion_negativa"),
        F.count_if(~F.col("tef").between(0, 31)).alias("tef_fuera_de_rango"),
        *extra_aggs,
    )


def merge_defect_counts(defect_counts: DataFrame) -> DataFrame:
    """Merge defect counts computed from separate batches of filings."""
    count_columns = ["cantidad_registros", *DEFECTS]
    return defect_counts.groupBy(FILING_KEY).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def audit_months(defect_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up one row per well-month into monthly filing, well, defect and duplicate counts."""
    filing_count = F.sum("cantidad_registros")
    has_well_id = holds(F.col("idpozo") != NULL_WELL)
    has_period = F.col("anio").isNotNull() & F.col("mes").isNotNull()
    key_count = F.when(
        has_period, F.count_if(has_well_id) + F.max(~has_well_id).cast("long")
    ).otherwise(0)
    return defect_counts.groupBy("anio", "mes").agg(
        filing_count.alias("cantidad_registros"),
        F.count("idpozo").alias("cantidad_pozos"),
        *[F.sum(name).alias(name) for name in DEFECTS],
        (filing_count - key_count).alias("posibles_duplicados_pozo_mes"),
        *extra_aggs,
    )


def extended_audit(
    audit: DataFrame, existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Incrementally update the audit of ``existing_counts`` with the materialized ``new_counts``.

    All counts are additive across wells, so only the affected wells are audited, before and after.
    """
    well_id = F.coalesce("idpozo", F.lit(NULL_WELL))
    affected_keys = broadcast_if_small(
        new_counts.select(well_id.alias("well"), "anio", "mes")
    )
    is_affected = F.struct(well_id, "anio", "mes") == F.col("arrived")
    old_counts = existing_counts.join(
        affected_keys.select(F.struct("*").alias("arrived")), is_affected, "left_semi"
    )
    additions = audit_months(merge_defect_counts(old_counts.unionByName(new_counts)))
    retractions = audit_months(merge_defect_counts(old_counts)).withColumns(
        {n: -F.col(n) for n in AUDIT_COUNTS}
    )
    grouped_by_month = (
        audit.unionByName(additions).unionByName(retractions).groupBy("anio", "mes")
    )
    return grouped_by_month.agg(*[F.sum(name).alias(name) for name in AUDIT_COUNTS])


def monthly_quality(filings: DataFrame) -> DataFrame:
    """Count filings, wells, missing IDs, invalid volumes and operating days, and duplicates by month."""
    return audit_months(count_defects(filings))


def validate_features(df: DataFrame) -> DataFrame:
    """Validate scoring inputs, adding ``failed_fields`` and ``is_valid``."""
    validated = df.withColumn("failed_fields", failed_features(F.struct(*FEATURES)))
    return validated.withColumn("is_valid", F.size("failed_fields") == 0)


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated.filter("is_valid").drop("is_valid", "failed_fields")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their ``failed_fields``."""
    return validated.filter(~F.col("is_valid")).drop("is_valid")
