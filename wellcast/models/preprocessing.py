"""Feature preprocessing fitted before model training: imputation and categorical encoding."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.errors import BundleError
from wellcast.functions.literals import complex_literal
from wellcast.functions.numbers import is_finite
from wellcast.operators import encoding
from wellcast.session import run_concurrently
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.published import PublishedTable

# Vocabularies up to this size are inlined as literals; larger ones are joined. Codes are identical.
INLINE_LABELS = 500


@dataclass(frozen=True)
class Preprocessing:
    """Exact medians of numeric features, plus the modes and vocabulary of categorical features.

    A feature with no values has a fill value of ``None``. ``vocabulary`` is an arbitrarily large
    table from :func:`encoding.build_vocabulary`, and ``sizes`` holds each feature's cardinality.
    """

    medians: dict[str, float | None]
    modes: dict[str, str | None]
    sizes: dict[str, int]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numbers: list[str],
        labels: list[str],
        counts_df: DataFrame | None = None,
    ) -> "Preprocessing":
        """Fit on a stored or materialized DataFrame, independently of row order and partitioning.

        Pass precomputed :func:`encoding.value_counts` as ``counts_df`` to avoid an extra scan.
        """

        def compute_medians() -> dict[str, float | None]:
            value_counts_df = (
                encoding.value_counts(df, numbers) if counts_df is None else counts_df
            )
            return encoding.medians(value_counts_df, numbers)

        def compute_category_stats() -> (
            tuple[dict[str, str | None], dict[str, int], DataFrame]
        ):
            vocabulary_df = encoding.build_vocabulary(
                encoding.label_counts(df, labels), labels
            )
            return (
                *encoding.get_modes_and_cardinalities(vocabulary_df, labels),
                vocabulary_df,
            )

        medians, category_stats = run_concurrently(
            df.sparkSession, compute_medians, compute_category_stats
        )
        return cls(medians, *category_stats)

    @property
    def features(self) -> list[str]:
        """The input column names."""
        return [*self.medians, *self.modes]

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null categories and null or non-finite numbers. Cast numeric features to double."""
        imputed_numeric = {
            name: F.when(is_finite(name), F.col(name)).otherwise(median).cast("double")
            for name, median in self.medians.items()
        }
        return df.withColumns(imputed_numeric | self._filled_labels())

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_code`` for each imputed categorical feature, using -1 for unseen values."""
        imputed_categorical = self._filled_labels()
        if sum(self.sizes.values()) > INLINE_LABELS:
            return encoding.with_codes(df, self.vocabulary, imputed_categorical)
        codes = {}
        for name, category in imputed_categorical.items():
            known_categories = complex_literal(self.label_lists[name], "array<string>")
            position = F.coalesce(
                F.array_position(known_categories, category), F.lit(0)
            )
            codes[f"{name}_code"] = (position - 1).cast("int")
        return df.withColumns(codes)

    @cached_property
    def label_lists(self) -> dict[str, list[str]]:
        """Each feature's categories, ordered by code and collected to the driver."""
        entries = sorted(self.vocabulary.select("slot", "feature", "label").collect())
        return {
            name: [row.label for row in entries if row.feature == name]
            for name in self.modes
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to ``path``. The previous version stays current until the write completes."""
        vocabulary_dir = f"vocabulary-{uuid.uuid4().hex[:12]}"
        PublishedTable(spark, f"{path}/{vocabulary_dir}").replace(self.vocabulary)
        stats = {"medians": self.medians, "modes": self.modes, "sizes": self.sizes}
        _fill_values_document(spark, path).publish(
            {**stats, "vocabulary": vocabulary_dir}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, required: Sequence[str] = ()
    ) -> "Preprocessing":
        """Load the state written by :meth:`save`. Raise if a ``required`` feature is missing."""
        if (metadata := _fill_values_document(spark, path).read()) is None:
            raise BundleError(f"No preprocessing is stored at {path}.")
        available = metadata["medians"].keys() | (
            metadata["modes"].keys() & metadata["sizes"].keys()
        )
        if missing := [name for name in required if name not in available]:
            raise BundleError(
                f"The preprocessing at {path} lacks: {', '.join(missing)}"
            )
        vocabulary_df = PublishedTable(spark, f"{path}/{metadata['vocabulary']}").read()
        return cls(**metadata | {"vocabulary": vocabulary_df})

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether fully saved preprocessing state exists at ``path``."""
        return _fill_values_document(spark, path).version() > 0

    def _filled_labels(self) -> dict[str, Column]:
        return {
            name: F.coalesce(name, F.lit(mode)) for name, mode in self.modes.items()
        }


def _fill_values_document(spark: SparkSession, path: str) -> PublishedDocument:
    return PublishedDocument(spark, f"{path}/fill_values")
