"""Impute and encode features using statistics computed from training data only."""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.operators.ordering import rank_rows
from wellcast.operators.quantiles import compute_exact_quantiles
from wellcast.operators.skew import lookup_join
from wellcast.workspace import materialize


def value_counts(train: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Compute and materialize the ``count`` of each ``value`` per numeric ``feature``."""
    values = train.unpivot([], numeric_cols, "feature", "value")
    return materialize(values.groupBy("feature", "value").count())


def medians(counts: DataFrame, numeric_cols: list[str]) -> dict[str, float | None]:
    """Return each feature's exact median from value counts, or ``None`` if it has no values."""
    quantiles = compute_exact_quantiles(
        counts, ["feature"], F.col("value"), parts=2, copies=F.col("count")
    )
    return dict.fromkeys(numeric_cols) | {
        row.feature: row.quantiles[1] for row in quantiles.collect()
    }


def label_counts(train: DataFrame, features: list[str]) -> DataFrame:
    """Compute the ``count`` of each non-null ``label`` per ``feature``."""
    labels = train.unpivot([], features, "feature", "label").filter(
        F.col("label").isNotNull()
    )
    return labels.groupBy("feature", "label").count()


def build_vocabulary(counts: DataFrame, features: list[str]) -> DataFrame:
    """Assign each label in ``counts`` a per-feature index (``code``) and a global index (``slot``).

    Both are zero-based and follow label sort order; slots are ordered by ``features`` first.
    The vocabulary remains a DataFrame, so it does not need to fit in driver memory.
    """
    feature_order = F.array_position(F.lit(features), F.col("feature"))
    ranked = rank_rows(counts, position=[feature_order, "label"])
    offsets = dict(ranked.groupBy("feature").agg(F.min("position")).collect())
    offset = F.get(
        F.lit([offsets.get(name, 0) for name in features]), feature_order - 1
    )
    return ranked.select(
        "feature",
        "label",
        "count",
        (F.col("position") - offset).alias("code"),
        (F.col("position") - 1).alias("slot"),
    )


def get_modes_and_cardinalities(
    vocabulary: DataFrame, features: list[str]
) -> tuple[dict[str, str | None], dict[str, int]]:
    """Return each feature's mode and cardinality. Ties for the mode go to the smallest label."""
    mode_expr = F.min_by("label", F.struct(-F.col("count"), "label"))
    modes = dict.fromkeys(features)
    cardinalities = dict.fromkeys(features, 0)
    for feature, mode, size in (
        vocabulary.groupBy("feature").agg(mode_expr, F.count("*")).collect()
    ):
        modes[feature], cardinalities[feature] = mode, size
    return modes, cardinalities


def with_codes(
    df: DataFrame, vocabulary: DataFrame, labels: dict[str, Column]
) -> DataFrame:
    """Label-encode each feature as ``<feature>_code``, using -1 for null or unseen labels."""
    row_struct = F.struct(*df.columns)
    for feature, label in labels.items():
        codes = vocabulary.filter(F.col("feature") == feature).select(
            F.col("label").alias("_label"), F.col("code").alias(f"{feature}_code")
        )
        df = lookup_join(
            df.withColumn("_label", label), codes, ["_label"], row_struct, "left"
        )
    return df.drop("_label").fillna(-1, [f"{feature}_code" for feature in labels])


def with_one_hot_slots(encoded: DataFrame, cardinalities: dict[str, int]) -> DataFrame:
    """Add ``slot_count`` and ``active_slots``, the ascending one-hot indices of known labels."""
    slots, slot_count = [], 0
    for feature, size in cardinalities.items():
        code = F.col(f"{feature}_code")
        slots.append(F.when(code >= 0, code + slot_count))
        slot_count += size
    active_slots = F.array_compact(F.array(*slots))
    return encoded.withColumns(
        {"slot_count": F.lit(slot_count), "active_slots": active_slots}
    )


def with_feature_vector(
    encoded: DataFrame, numeric_cols: list[str], cardinalities: dict[str, int]
) -> DataFrame:
    """Add the MLlib ``features`` vector: numeric columns followed by one-hot encoded labels."""
    code_sizes = {
        f"{feature}_code": size for feature, size in cardinalities.items() if size
    }
    indicator_cols = [f"{code}_indicators" for code in code_sizes]
    if code_sizes:
        encoded = with_categorical_metadata(encoded, code_sizes)
        encoder = OneHotEncoder(
            inputCols=list(code_sizes), outputCols=indicator_cols, handleInvalid="keep"
        )
        encoded = encoder.fit(encoded).transform(encoded)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *indicator_cols],
        outputCol="features",
        handleInvalid="keep",
    )
    return assembler.transform(encoded).drop(*indicator_cols)


def with_categorical_metadata(
    df: DataFrame, cardinalities: dict[str, int]
) -> DataFrame:
    """Mark columns as nominal with a known cardinality so MLlib does not need to scan them."""
    for column, size in cardinalities.items():
        df = df.withMetadata(column, {"ml_attr": {"type": "nominal", "num_vals": size}})
    return df
