"""A fitted monthly oil production model bundled with its feature encoder."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.errors import BundleError, DataError
from wellcast.models.encoder import FeatureEncoder
from wellcast.models.large_forest import LargeForest
from wellcast.models.learners import TREES_PER_PART, Boosting, Forest, Learner
from wellcast.models.preprocessing import Preprocessing
from wellcast.models.tree_arrays import Growth
from wellcast.schema import CATEGORICAL_FEATURES, MODEL_NUMERIC_FEATURES
from wellcast.session import run_concurrently
from wellcast.sources.documents import PublishedDocument
from wellcast.workspace import materialize, materialize_to_parquet

# Target parallelism for training. More partitions are used only to stay within the row limit.
PARALLEL_FIT_PARTITIONS = 8
MAX_PARTITION_ROWS = 500_000

# Task launch overhead per partition and boosting tree level, as an equivalent number of cells
# (distinct binned feature vectors).
TASK_OVERHEAD_CELLS = 20_000

# Above this row count, all but the smallest ensembles aggregate rows with identical features.
LARGE_FIT_ROWS = 50_000

_LEARNER_CLASSES = {
    learner_cls.__name__: learner_cls for learner_cls in (Forest, Boosting)
}


@dataclass(frozen=True)
class Forecaster:
    """A feature encoder plus either fitted MLlib sub-models or a single ``LargeForest``."""

    learner: Learner
    encoder: FeatureEncoder
    parts: list[Model] | list[LargeForest]
    fitted_rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        learner: Learner,
        numbers: list[str] = MODEL_NUMERIC_FEATURES,
        encoder: FeatureEncoder | None = None,
    ) -> "Forecaster":
        """Fit ``prod_pet`` on the numeric features in ``numbers`` and the five categorical ones.

        ``df`` must be stored or materialized. It is partitioned and sorted by ``registro_id``, so
        bootstrap samples are deterministic regardless of storage layout or executor loss.
        Concurrent fits on the same data can share an ``encoder`` fitted on that data.
        """
        return next(cls.fit_each(df, [learner], numbers, encoder))

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        learners: Sequence[Learner],
        numbers: list[str] = MODEL_NUMERIC_FEATURES,
        encoder: FeatureEncoder | None = None,
    ) -> Iterator["Forecaster"]:
        """Fit the learners sequentially on the same data, sharing one encoder."""
        row_count = df.count()
        if row_count == 0:
            raise DataError("There are no rows to fit a model on.")
        encoder = encoder or FeatureEncoder.fit(df, numbers, CATEGORICAL_FEATURES)
        forest_cache: dict[Forest, LargeForest] = {}
        for learner in learners:
            target = F.log1p("prod_pet") if learner.log_target else F.col("prod_pet")
            labeled_df = df.withColumn("label", target)
            if row_count <= LARGE_FIT_ROWS or learner.trees <= TREES_PER_PART:
                models = _fit_by_row(labeled_df, row_count, encoder, learner)
            elif isinstance(learner, Boosting):
                models = _fit_boosting_by_cell(labeled_df, row_count, encoder, learner)
            else:
                covering_forest = _covering_forest(learner, learners)
                if covering_forest not in forest_cache:
                    forest_cache[covering_forest] = _fit_large_forest(
                        labeled_df, row_count, encoder, covering_forest
                    )
                models = [
                    forest_cache[covering_forest].cut(learner.trees, learner.depth)
                ]
            yield cls(learner, encoder, models, row_count)

    def predict(self, df: DataFrame, name: str = "predicha") -> DataFrame:
        """Add the unclipped prediction. Rows with missing values or unseen categories are kept."""
        if self._is_large_forest:
            feature_cols = list(self.encoder.level_counts)
            prediction = self.parts[0].forecast(feature_cols)
            scored_df = (
                self.encoder.levels(df).withColumn(name, prediction).drop(*feature_cols)
            )
        else:
            scored_df = self.encoder.transform(df, self.learner.one_hot).withColumn(
                name, F.lit(0.0)
            )
            for model, weight in self._weighted_parts():
                weighted_sum = F.col(name) + weight * F.col("prediction")
                scored_df = (
                    model.transform(scored_df)
                    .withColumn(name, weighted_sum)
                    .drop("prediction")
                )
            scored_df = scored_df.drop("features")
        return (
            scored_df.withColumn(name, F.expm1(name))
            if self.learner.log_target
            else scored_df
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, averaged over the trees."""
        feature_names = self.encoder.variables(self.learner.one_hot)
        if self._is_large_forest:
            by_feature = dict.fromkeys(feature_names, 0.0)
            for (feature, bin_index), importance in self.parts[0].shares().items():
                name = self.encoder.features[feature]
                if self.learner.one_hot and name not in self.encoder.cuts:
                    name = f"{name}={self.encoder.preprocessing.label_lists[name][bin_index]}"
                by_feature[name] += importance
            return by_feature
        weighted_importances = sum(
            weight * model.featureImportances.toArray()
            for model, weight in self._weighted_parts()
        )
        return dict(zip(feature_names, weighted_importances.tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last as the commit marker."""
        part_dirs = [f"part-{index}" for index in range(len(self.parts))]
        save_tasks = [
            partial(model.save, f"{path}/{name}")
            for model, name in zip(self.parts, part_dirs)
        ]
        run_concurrently(
            spark, partial(self.encoder.preprocessing.save, spark, path), *save_tasks
        )
        metadata = {
            "kind": type(self.learner).__name__,
            "learner": asdict(self.learner),
            "cuts": self.encoder.cuts,
            "parts": part_dirs,
            "is_large_forest": self._is_large_forest,
            "fitted_rows": self.fitted_rows,
        }
        _metadata_document(spark, path).publish(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a model written by :meth:`save`."""
        metadata = _metadata_document(spark, path).read()
        if metadata is None:
            raise BundleError(f"No model is stored at {path}.")
        learner = _LEARNER_CLASSES[metadata["kind"]](**metadata["learner"])
        encoder = FeatureEncoder(Preprocessing.load(spark, path), metadata["cuts"])
        load_model = learner.model_class.load
        if metadata.get("is_large_forest"):
            load_model = partial(
                LargeForest.load, spark, _build_tree_params(encoder, learner)
            )
        load_tasks = [
            partial(load_model, f"{path}/{name}") for name in metadata["parts"]
        ]
        return cls(
            learner,
            encoder,
            run_concurrently(spark, *load_tasks),
            metadata["fitted_rows"],
        )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a fully saved model exists at ``path``."""
        return _metadata_document(spark, path).version() > 0

    @property
    def _is_large_forest(self) -> bool:
        return isinstance(self.parts[0], LargeForest)

    def _weighted_parts(self) -> list[tuple[Model, float]]:
        return [(model, model.getNumTrees / self.learner.trees) for model in self.parts]


def _metadata_document(spark: SparkSession, path: str) -> PublishedDocument:
    return PublishedDocument(spark, f"{path}/forecaster")


def _fit_by_row(
    df: DataFrame, row_count: int, encoder: FeatureEncoder, learner: Learner
) -> list[Model]:
    partitioned_df = (
        encoder.levels(df)
        .select("registro_id", "label", *encoder.level_counts)
        .repartition(_partition_count(row_count, learner), "registro_id")
        .sortWithinPartitions("registro_id")
    )
    train_df = materialize(
        encoder.assemble(partitioned_df, learner.one_hot).select("features", "label")
    )
    estimators = learner.estimators(encoder.bins(learner.one_hot))
    return run_concurrently(
        df.sparkSession, *[partial(estimator.fit, train_df) for estimator in estimators]
    )


def _fit_boosting_by_cell(
    df: DataFrame, row_count: int, encoder: FeatureEncoder, learner: Boosting
) -> list[Model]:
    """Fit boosted trees on one weighted row per cell (distinct binned feature vector).

    Rows in a cell always reach the same leaf, so squared error needs only their count and mean.
    """
    feature_cols = list(encoder.level_counts)
    aggregates = [F.count("*").alias("weight"), F.avg("label").alias("label")]
    cells_df = materialize_to_parquet(
        encoder.levels(df).groupBy(feature_cols).agg(*aggregates), "cells"
    )
    partitioned_df = cells_df.repartition(
        _boosting_partition_count(cells_df.count()), *feature_cols
    )
    train_df = encoder.assemble(
        partitioned_df.sortWithinPartitions(feature_cols[::-1]), learner.one_hot
    )
    [estimator] = learner.estimators(encoder.bins(learner.one_hot))
    min_weight_fraction = min(
        (learner.min_leaf - 0.5) / row_count, math.nextafter(0.5, 0)
    )
    estimator.setParams(
        weightCol="weight",
        minInstancesPerNode=1,
        minWeightFractionPerNode=min_weight_fraction,
    )
    return [estimator.fit(materialize(train_df.select("features", "label", "weight")))]


def _fit_large_forest(
    df: DataFrame, row_count: int, encoder: FeatureEncoder, learner: Forest
) -> LargeForest:
    feature_cols = list(encoder.level_counts)
    tree_params = _build_tree_params(encoder, learner)
    binned_df = encoder.levels(df)
    return LargeForest.fit(
        binned_df, row_count, feature_cols, tree_params, learner.trees, learner.seed
    )


def _covering_forest(forest: Forest, learners: Sequence[Learner]) -> Forest:
    """Return ``forest`` with the maximum tree count and depth of otherwise identical learners."""
    size_params = {"trees": forest.trees, "depth": forest.depth}
    compatible = [
        learner for learner in learners if replace(learner, **size_params) == forest
    ]
    return replace(
        forest,
        **{
            name: max(getattr(other, name) for other in compatible)
            for name in size_params
        },
    )


def _build_tree_params(encoder: FeatureEncoder, learner: Forest) -> Growth:
    bin_counts = list(encoder.level_counts.values())
    return Growth(
        bin_counts, len(encoder.cuts), learner.depth, learner.min_leaf, learner.one_hot
    )


def _partition_count(row_count: int, learner: Learner) -> int:
    """Return a partition count that ignores core count, so fits are reproducible across clusters."""
    parallelism = min(
        PARALLEL_FIT_PARTITIONS, row_count // learner.least_partition_rows
    )
    return max(parallelism, math.ceil(row_count / MAX_PARTITION_ROWS))


def _boosting_partition_count(cell_count: int) -> int:
    """Return a partition count that balances task launch overhead against aggregation time.

    Each tree level runs as a Spark job, which is fastest when the two are equal.
    """
    optimal_count = round(math.sqrt(cell_count / TASK_OVERHEAD_CELLS))
    return max(optimal_count, math.ceil(cell_count / MAX_PARTITION_ROWS))
