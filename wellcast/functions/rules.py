"""Validation rules for filings and scoring inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellcast.functions.numbers import is_finite
from wellcast.schema import FILING_KEY, CATEGORICAL_FEATURES

# Inclusive (min, max) range that scoring accepts for each numeric feature.
FEATURE_RANGES = {
    "mes": (1, 12),
    "prod_pet_lag1": (0, float("inf")),
    "iny_agua_lag1": (0, float("inf")),
    "iny_gas_lag1": (0, float("inf")),
    "tef_lag1": (0, 31),
}


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that are true, in the order given."""
    return F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )


def has_full_key() -> Column:
    """Return whether all filing key columns (well, year and month) are non-null."""
    has_well, has_year, has_month = (F.col(name).isNotNull() for name in FILING_KEY)
    return has_well & has_year & has_month


def has_invalid_month() -> Column:
    """Return whether ``mes`` is outside 1 to 12. As with a SQL CHECK constraint, null passes."""
    return ~F.col("mes").between(1, 12)


def has_invalid_operating_days() -> Column:
    """Return whether ``tef`` is negative. As with a SQL CHECK constraint, null passes."""
    return F.col("tef") < 0


def first_violated_constraint() -> Column:
    """Return the name of the first production table constraint a filing violates, or null."""
    return F.when(has_invalid_month(), "mes_range").when(
        has_invalid_operating_days(), "tef_negative"
    )


def failed_features(row: Column) -> Column:
    """Return the sorted names of the features in the struct ``row`` that fail validation."""
    checks = {feature: row[feature] != "" for feature in CATEGORICAL_FEATURES}
    for name, (min_value, max_value) in FEATURE_RANGES.items():
        checks[name] = row[name].between(min_value, max_value) & is_finite(
            row[name].cast("double")
        )
    return matching_condition_names(
        {name: ~holds(checks[name]) for name in sorted(checks)}
    )
