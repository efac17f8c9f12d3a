"""Feature engineering jobs: data preparation, splitting, imputation and encoding."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.errors import DataError
from wellcast.functions.numbers import SEED
from wellcast.models.preprocessing import Preprocessing
from wellcast.operators import encoding, splits
from wellcast.operators.panel import (
    build_panel,
    fail_on_duplicates,
    select_filings_by_well,
    build_preparation_funnel,
    is_prepared,
    prepare,
    with_oil_history,
)
from wellcast.operators.profiling import filter_producing
from wellcast.operators.splits import PeriodLengths, find_cutoffs
from wellcast.schema import (
    FEATURES,
    CATEGORICAL_FEATURES,
    MODEL_NUMERIC_FEATURES,
    NUMERIC_FEATURES,
    PANEL_KEY,
)
from wellcast.session import run_concurrently
from wellcast.sources.published import publish
from wellcast.sources.tables import read_filings, read_table
from wellcast.workspace import materialize, resolve_output_dir

_CODE_COLUMNS = [f"{feature}_code" for feature in CATEGORICAL_FEATURES]


def prepare_training_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write well-months that have a previous-month filing to ``prepared``, with lag features.

    Deduplicates each well-month by keeping the last loaded filing; with ``strict``, duplicates
    raise an error. Fails without modifying the existing table if required columns are missing or
    the result is empty.
    """
    output_dir = resolve_output_dir(spark, output_dir, "panel")
    filings_df = read_filings(spark, data_dir)
    prepared_df = prepare(filings_df)
    if strict:
        fail_on_duplicates(filings_df)

    def fail_if_empty(written_df: DataFrame) -> None:
        if written_df.isEmpty():
            raise DataError("No well has usable filings for two consecutive months.")

    return publish(prepared_df, f"{output_dir}/prepared", check=fail_if_empty)


def rolling_production_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (2, 3),
    spans: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Write additional oil lags and rolling means for each prepared row to ``rolling_features``.

    ``lags`` and ``spans`` are in calendar months and cover only months before the current row.
    """
    if min([*lags, *spans], default=1) < 1:
        raise ValueError("Lags and spans must reach back at least one month.")
    output_dir = resolve_output_dir(spark, output_dir, "rolling-features")
    panel_df = build_panel(read_filings(spark, data_dir), ["prod_pet"]).drop(
        "registro_id"
    )
    features_df = with_oil_history(panel_df, [1, *lags], spans).filter(is_prepared())
    if 1 not in lags:
        features_df = features_df.drop("prod_pet_lag1")
    return publish(features_df, f"{output_dir}/rolling_features")


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings by operator and outcome: prepared for training, or the reason for exclusion."""
    return build_preparation_funnel(read_filings(spark, data_dir))


def split_future_holdout(
    spark: SparkSession, data_dir: str, test_months: int = 3
) -> DataFrame:
    """Assign prepared rows in the last observed months to test and all earlier rows to train."""
    prepared_df = _load_prepared(spark, data_dir, PANEL_KEY)
    cutoff = min(splits.reserved_months(prepared_df, test_months))
    split = F.when(F.col("fecha") >= cutoff, "test").otherwise("train")
    return prepared_df.withColumns({"split": split, "cutoff": F.lit(cutoff)})


def split_four_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_months: int = 3,
    calibration_months: int = 3,
    test_months: int = 3,
) -> DataFrame:
    """Write the prepared rows to ``train``, ``validation``, ``calibration`` and ``test`` splits.

    Returns the date ranges and sizes of these four consecutive periods.
    """
    period_lengths = PeriodLengths(validation_months, calibration_months, test_months)
    output_dir = resolve_output_dir(spark, output_dir, "splits")
    prepared_df = materialize(prepare(read_filings(spark, data_dir)))
    cutoffs = find_cutoffs(prepared_df, period_lengths)
    write_tasks = [
        partial(
            publish, prepared_df.filter(cutoffs.during(split)), f"{output_dir}/{split}"
        )
        for split in splits.SPLITS
    ]
    run_concurrently(spark, *write_tasks)
    return splits.summarize_periods(prepared_df, cutoffs)


def split_random(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign producing filings to train or test using a reproducible random split."""
    split = splits.random_split(test_share, seed)
    return filter_producing(read_filings(spark, data_dir)).select(
        "registro_id", split.alias("split")
    )


def split_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count producing filings by split and month, with October onward of any year as test."""
    producing_df = filter_producing(read_filings(spark, data_dir)).filter(
        F.col("mes").isNotNull()
    )
    split = splits.last_quarter_split().alias("split")
    return producing_df.groupBy(split, "mes").agg(F.count("*").alias("registros"))


def new_and_known_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test-period wells as known or new based on the final model's training data."""
    prepared_df = _load_prepared(spark, data_dir, PANEL_KEY)
    return splits.get_holdout_wells(
        prepared_df, find_cutoffs(prepared_df, allow_empty=True)
    )


def impute_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in all prepared rows with the training period's medians and modes.

    Saves the imputation values and category vocabulary to ``preprocessing`` for use on new rows.
    """
    output_dir = resolve_output_dir(spark, output_dir, "imputation")
    prepared_df, preprocessing = _fit_preprocessing(spark, data_dir, output_dir)
    imputed_df = preprocessing.fill(prepared_df).withColumn(
        "mes", F.col("mes").cast("int")
    )
    return imputed_df.select(*PANEL_KEY, *FEATURES)


def encode_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each category as its index in the training vocabulary, or -1 if unseen.

    Saves the imputation values and vocabulary to ``preprocessing`` for encoding new rows.
    """
    output_dir = resolve_output_dir(spark, output_dir, "ordinal")
    prepared_df, preprocessing = _fit_preprocessing(spark, data_dir, output_dir)
    return preprocessing.with_codes(prepared_df).select(*PANEL_KEY, *_CODE_COLUMNS)


def encode_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the prepared rows, with one slot per category in the training period.

    Writes the rows to ``model_input`` with the MLlib vector ``features``: the five imputed numeric
    features followed by the one-hot slots. The vocabulary in ``preprocessing`` maps each slot to
    its feature and category.
    """
    output_dir = resolve_output_dir(spark, output_dir, "one-hot")
    prepared_df, preprocessing = _fit_preprocessing(spark, data_dir, output_dir)
    model_input_df = _encode(prepared_df, preprocessing).select(
        *PANEL_KEY, "slot_count", "active_slots", "features"
    )
    return publish(model_input_df, f"{output_dir}/model_input").drop("features")


def apply_stored_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and encode the scoring rows, including invalid ones, and write them to ``encoded``.

    Reuses the output directory's ``preprocessing`` without refitting; the filings are read only to
    fit it if it does not exist. Fails if the saved preprocessing lacks any of the ten features.
    """
    output_dir = resolve_output_dir(spark, output_dir, "encoding")
    if not Preprocessing.is_stored(spark, f"{output_dir}/preprocessing"):
        _fit_preprocessing(spark, data_dir, output_dir)
    preprocessing = Preprocessing.load(
        spark, f"{output_dir}/preprocessing", required=FEATURES
    )
    scoring_df = (
        read_table(spark, data_dir, "score_rows").select("row_id", *FEATURES).distinct()
    )
    columns = [
        "row_id",
        *MODEL_NUMERIC_FEATURES,
        *_CODE_COLUMNS,
        "active_slots",
        "features",
    ]
    return publish(
        _encode(scoring_df, preprocessing).select(columns), f"{output_dir}/encoded"
    ).drop("features")


def _load_prepared(
    spark: SparkSession, data_dir: str, columns: list[str], by_well: bool = False
) -> DataFrame:
    filings_df = read_filings(spark, data_dir)
    return materialize(
        prepare(select_filings_by_well(filings_df) if by_well else filings_df).select(
            columns
        )
    )


def _fit_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, Preprocessing]:
    """Fit preprocessing on the training period, save it and return it with all prepared rows."""
    prepared_df = _load_prepared(spark, data_dir, [*PANEL_KEY, *FEATURES], by_well=True)
    train_df = prepared_df.filter(
        find_cutoffs(prepared_df, allow_empty=True).during("train")
    )
    preprocessing = Preprocessing.fit(train_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    preprocessing.save(spark, f"{output_dir}/preprocessing")
    return prepared_df, preprocessing


def _encode(df: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    one_hot_df = encoding.with_one_hot_slots(
        preprocessing.with_codes(preprocessing.fill(df)), preprocessing.sizes
    )
    return encoding.with_feature_vector(
        one_hot_df, NUMERIC_FEATURES, preprocessing.sizes
    )
