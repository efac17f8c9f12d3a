"""Split data for training and testing.

Time-based splits count observed months, so a month with no rows never shortens a period. Only the
latest few months are collected to the driver; rows are then assigned by comparing to date literals.
"""

from dataclasses import astuple, dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.numbers import SEED, deterministic_rand

SPLITS = ["train", "validation", "calibration", "test"]


@dataclass(frozen=True)
class PeriodLengths:
    """Length in months of each holdout period, in chronological order."""

    validation: int = 3
    calibration: int = 3
    test: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"Every period needs at least one month: {self}")

    @property
    def reserved(self) -> int:
        """Total number of months held out from training."""
        return sum(astuple(self))


@dataclass(frozen=True)
class Cutoffs:
    """Start month of each holdout period."""

    validation: date
    calibration: date
    test: date

    def split(self) -> Column:
        """Return the name of the split that ``fecha`` falls in."""
        month = F.col("fecha")
        return (
            F.when(month < self.validation, "train")
            .when(month < self.calibration, "validation")
            .when(month < self.test, "calibration")
            .otherwise("test")
        )

    def during(self, *splits: str) -> Column:
        """Return a ``fecha`` filter for the given splits that supports predicate pushdown."""
        month = F.col("fecha")
        predicates = {
            "train": month < self.validation,
            "validation": (month >= self.validation) & (month < self.calibration),
            "calibration": (month >= self.calibration) & (month < self.test),
            "test": month >= self.test,
        }
        return reduce(or_, (predicates[split] for split in splits))

    def development(self) -> Column:
        """Return a ``fecha`` filter for train and validation, used to fit the final model."""
        return F.col("fecha") < self.calibration


def latest_months(rows: DataFrame, count: int) -> list[date]:
    """Return up to ``count`` of the latest distinct ``fecha`` values, in descending order."""
    months = rows.select("fecha").distinct().orderBy(F.desc("fecha"))
    return [row.fecha for row in months.take(count)]


def reserved_months(rows: DataFrame, count: int) -> list[date]:
    """Return the last ``count`` months, latest first. Raise if no month remains for training."""
    if count < 1:
        raise ValueError(f"At least one month must be set aside, not {count}.")
    months = latest_months(rows, count + 1)
    if len(months) <= count:
        raise DataError(
            f"Setting {count} months aside needs {count + 1} prepared months; found {len(months)}."
        )
    return months[:count]


def find_cutoffs(
    prepared: DataFrame,
    lengths: PeriodLengths = PeriodLengths(),
    allow_empty: bool = False,
) -> Cutoffs:
    """Find the start month of each holdout period.

    Insufficient history raises ``DataError`` unless ``allow_empty`` is set, in which case the
    available months are assigned backwards, starting with the test period.
    """
    find_months = latest_months if allow_empty else reserved_months
    months = find_months(prepared, lengths.reserved)

    def get_cutoff(num_months: int) -> date:
        return min(months[:num_months], default=date.max)

    return Cutoffs(
        validation=get_cutoff(lengths.reserved),
        calibration=get_cutoff(lengths.calibration + lengths.test),
        test=get_cutoff(lengths.test),
    )


def summarize_periods(prepared: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return the first month, last month, month count and row count of each split."""
    monthly_counts = prepared.groupBy("fecha").count()
    return monthly_counts.groupBy(cutoffs.split().alias("split")).agg(
        F.min("fecha").alias("first_month"),
        F.max("fecha").alias("last_month"),
        F.count("*").cast("int").alias("month_count"),
        F.sum("count").alias("registros"),
    )


def well_status(seen_in_training: Column) -> Column:
    """Return ``estado_pozo``: conocido (known) for wells seen in training, else nuevo (new)."""
    return F.when(seen_in_training, "conocido").otherwise("nuevo").alias("estado_pozo")


def get_holdout_wells(prepared: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return each well in the test period with its test and development row counts and status."""
    return (
        prepared.groupBy("idpozo")
        .agg(
            F.count_if(cutoffs.during("test")).alias("test_rows"),
            F.count_if(cutoffs.development()).alias("development_rows"),
        )
        .filter(F.col("test_rows") > 0)
        .select("*", well_status(F.col("development_rows") > 0))
    )


def random_split(test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Assign rows to train or test using a deterministic random value keyed on ``registro_id``."""
    return F.when(
        deterministic_rand("registro_id", seed) < test_fraction, "test"
    ).otherwise("train")


def last_quarter_split() -> Column:
    """Assign months 1-9 of every year to train and 10-12 to test. A null month returns null."""
    return F.when(F.col("mes") <= 9, "train").when(F.col("mes") >= 10, "test")
