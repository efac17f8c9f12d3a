"""Supported model types and their hyperparameter presets."""

import math
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)

from wellcast.functions.numbers import SEED

TREES_PER_PART = 19

# MLlib adds the partition index to the seed, so space sub-forest seeds widely to avoid collisions.
SEED_SPACING = 2**32


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that considers all features at every split.

    ``one_hot`` one-hot encodes categorical features, which is slower but gives per-category
    importances. ``log_target`` trains on ln(1 + oil production).
    """

    trees: int
    depth: int
    min_leaf: int = 1
    one_hot: bool = False
    log_target: bool = False
    seed: int = SEED

    model_class: ClassVar[type] = RandomForestRegressionModel

    @property
    def least_partition_rows(self) -> int:
        """Minimum rows per partition. Each holds per-node stats, so rows should outnumber nodes."""
        return max(15_000, 2 ** (self.depth + 1))

    def estimators(self, bins: int) -> list[RandomForestRegressor]:
        """Split the forest into sub-forest estimators, independently of the dataset size.

        MLlib keeps a histogram per open node in every partition, so adding partitions multiplies
        the cost of deep trees. Fitting sub-forests concurrently provides parallelism without that
        overhead. Each sub-forest trains on the full dataset.
        """
        num_parts = math.ceil(self.trees / TREES_PER_PART)
        return [
            RandomForestRegressor(
                numTrees=len(range(part_index, self.trees, num_parts)),
                maxDepth=self.depth,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy="all",
                maxBins=bins,
                maxMemoryInMB=256 // num_parts,
                cacheNodeIds=True,
                seed=self.seed + part_index * SEED_SPACING,
            )
            for part_index in range(num_parts)
        ]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with squared error loss and one tree per iteration."""

    trees: int
    depth: int
    rate: float
    min_leaf: int = 1
    one_hot: bool = False
    log_target: bool = False
    seed: int = SEED

    model_class: ClassVar[type] = GBTRegressionModel

    @property
    def least_partition_rows(self) -> int:
        """Minimum rows per partition.

        A task processes only one level of one tree, so launch overhead dominates on fewer rows.
        """
        return 30_000

    def estimators(self, bins: int) -> list[GBTRegressor]:
        """Return a single estimator, since each tree depends on the previous ones.

        MLlib gives the first tree full weight and fits later trees to twice the residual, so
        ``stepSize`` is half the learning rate.
        """
        return [
            GBTRegressor(
                maxIter=self.trees,
                maxDepth=self.depth,
                stepSize=self.rate / 2,
                minInstancesPerNode=self.min_leaf,
                lossType="squared",
                maxBins=bins,
                seed=self.seed,
            )
        ]


Learner = Forest | Boosting

RANDOM_FOREST = Forest(trees=150, depth=15, min_leaf=2)
INDICATOR_FOREST = replace(RANDOM_FOREST, one_hot=True)
EXPLORATORY_FOREST = Forest(trees=100, depth=15)

# MLlib grows trees level-wise; depth 5 approximates the 31 leaves typical for this method.
STANDARD_BOOSTING = Boosting(trees=200, depth=5, rate=0.1, min_leaf=20)
DEEP_BOOSTING = Boosting(trees=300, depth=8, rate=0.05)

# Close to the full models in accuracy at a fraction of their cost, for jobs that refit often.
COMPACT_FOREST = Forest(trees=12, depth=8, min_leaf=5)
COMPACT_BOOSTING = Boosting(trees=10, depth=6, rate=0.6, min_leaf=5)

# Candidate sets for model selection. Ties go to the candidate listed first.
_STANDARD_CANDIDATES = {
    "random_forest": RANDOM_FOREST,
    "hist_gradient_boosting": STANDARD_BOOSTING,
}
CANDIDATE_SETS: dict[str, dict[str, Learner]] = {
    "standard": _STANDARD_CANDIDATES,
    "extended": {**_STANDARD_CANDIDATES, "deep_boosting": DEEP_BOOSTING},
    "compact": {"compact_forest": COMPACT_FOREST, "compact_boosting": COMPACT_BOOSTING},
}
