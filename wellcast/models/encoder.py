"""Encode feature columns as a feature vector for MLlib tree models."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.numbers import is_finite
from wellcast.models.preprocessing import Preprocessing
from wellcast.operators.encoding import (
    with_categorical_metadata,
    value_counts,
    with_feature_vector,
)
from wellcast.operators.quantiles import compute_order_statistics
from wellcast.session import run_concurrently

GRID_STEPS = 128


@dataclass(frozen=True)
class FeatureEncoder:
    """Preprocessing and binning parameters fitted on a model's training data.

    ``cuts`` holds the candidate split thresholds for each numeric feature. MLlib would use evenly
    spaced sample quantiles, wasting most on zeros and putting all high-producing wells in one bin.
    These thresholds lie between exact quantiles that are denser in the upper tail, where prediction
    errors are concentrated.
    """

    preprocessing: Preprocessing
    cuts: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: list[str], categorical_cols: list[str]
    ) -> "FeatureEncoder":
        """Fit on stored or materialized data. Row order and partitioning do not affect the fit."""
        counts_df = value_counts(df, numeric_cols)
        return cls(
            *run_concurrently(
                df.sparkSession,
                lambda: Preprocessing.fit(
                    df, numeric_cols, categorical_cols, counts_df
                ),
                lambda: _compute_thresholds(counts_df, numeric_cols),
            )
        )

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return self.preprocessing.features

    def bins(self, one_hot: bool) -> int:
        """Return an upper bound on the number of distinct values in any feature vector slot."""
        cardinalities = [] if one_hot else self.preprocessing.sizes.values()
        return max([2 * GRID_STEPS, *cardinalities])

    def variables(self, one_hot: bool) -> list[str]:
        """Return the name of each feature vector slot."""
        if not one_hot:
            return self.features
        categories = self.preprocessing.label_lists
        return [
            *self.cuts,
            *[f"{name}={value}" for name in categories for value in categories[name]],
        ]

    def transform(self, df: DataFrame, one_hot: bool) -> DataFrame:
        """Add the ``features`` vector column, leaving the other columns unchanged.

        With ``one_hot``, each category gets an indicator and unseen categories encode as all zeros.
        Otherwise, each categorical feature is a single nominal slot, and unseen categories get a
        dedicated index that tree splits route with the majority of categories.
        """
        return self.assemble(self.levels(df), one_hot).select(*df.columns, "features")

    def assemble(self, encoded_df: DataFrame, one_hot: bool) -> DataFrame:
        """Add the ``features`` vector column to the output of :meth:`levels`."""
        numeric_cols = [f"{name}_level" for name in self.cuts]
        sizes = self.preprocessing.sizes
        if one_hot:
            return with_feature_vector(encoded_df, numeric_cols, sizes)
        code_sizes = {f"{name}_code": max(size, 2) for name, size in sizes.items()}
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *code_sizes], outputCol="features"
        )
        return assembler.transform(with_categorical_metadata(encoded_df, code_sizes))

    @property
    def level_counts(self) -> dict[str, int]:
        """The cardinality of each column added by :meth:`levels`."""
        bin_counts = {
            f"{name}_level": len(splits) + 1 for name, splits in self.cuts.items()
        }
        sizes = self.preprocessing.sizes
        return bin_counts | {
            f"{name}_code": max(size, 2) + 1 for name, size in sizes.items()
        }

    def levels(self, df: DataFrame) -> DataFrame:
        """Add a zero-based index column per feature. Unseen categories map to the last index."""
        cardinalities = self.level_counts
        code_cols = [f"{name}_code" for name in self.preprocessing.sizes]
        encoded_df = self._with_levels(self.preprocessing.with_codes(df))
        encoded_df = encoded_df.withColumns(
            {c: F.pmod(c, cardinalities[c]) for c in code_cols}
        )
        return encoded_df.select(*df.columns, *cardinalities)

    def _with_levels(self, df: DataFrame) -> DataFrame:
        imputed_cols = {
            f"{name}_filled": F.when(is_finite(name), F.col(name)).otherwise(
                median or 0.0
            )
            for name, median in self.preprocessing.medians.items()
        }
        bucketizer = Bucketizer(
            splitsArray=[
                [float("-inf"), *splits, float("inf")] for splits in self.cuts.values()
            ],
            inputCols=[f"{name}_filled" for name in self.cuts],
            outputCols=[f"{name}_bin" for name in self.cuts],
        )
        # The cast drops the metadata that would make MLlib treat the bins as unordered categories.
        level_cols = {
            f"{name}_level": F.col(f"{name}_bin").cast("int") for name in self.cuts
        }
        return bucketizer.transform(df.withColumns(imputed_cols)).withColumns(
            level_cols
        )


def _compute_thresholds(
    counts_df: DataFrame, numeric_cols: list[str]
) -> dict[str, list[float]]:
    """Compute split thresholds, collecting at most ``GRID_STEPS + 1`` values per numeric column."""

    def step_to_rank(step: Column) -> Column:
        return F.col("n") - F.floor((F.col("n") - 1) * F.pow(step / GRID_STEPS, 2))

    ranks = F.transform(F.sequence(F.lit(0), F.lit(GRID_STEPS)), step_to_rank)
    quantiles_df = compute_order_statistics(
        counts_df, ["feature"], F.col("value"), ranks, copies=F.col("count")
    )
    rows = quantiles_df.collect()
    quantiles = {
        name: {row.value for row in rows if row.feature == name}
        for name in numeric_cols
    }
    return {name: _midpoints(values) for name, values in quantiles.items()}


def _midpoints(values: set[float]) -> list[float]:
    """Return midpoints of adjacent sorted values, or ``[0.0]`` if none, as MLlib needs two bins."""
    return sorted({(low + high) / 2 for low, high in pairwise(sorted(values))}) or [0.0]
