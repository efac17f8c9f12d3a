"""Document quality filtering with fixed base rules and a decision list learned from labels.

Statistics and rules are evaluated as built-in Spark expressions in one pass, without a shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.llm.corpus import sample_labelled_documents
from wellcast.llm.decision_list import DecisionList
from wellcast.llm.text_statistics import let, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_TRAINING_DOCUMENTS = 10_000

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT_COLUMNS = [*BASE_COUNTS, "base_failed", "kept", "rejected_by"]

# Features available to the rules in addition to the word count, as (numerator, denominator).
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DecisionList:
    """Fit a decision list that predicts label 0 on at most ``max_documents`` labelled documents.

    Null labels and labels with no matching document are ignored. Unless both classes are present,
    the list is empty and accepts every document.
    """

    def to_struct(counts: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for name, value in _build_feature_columns(counts).items()
            ]
        )

    sample_df = sample_labelled_documents(docs, labels, label_column, max_documents)
    features = let(text_statistics("text"), to_struct).alias("features")
    rows = sorted(sample_df.select("doc_id", "label", features).collect())
    feature_arrays = {
        name: np.array([row.features[name] for row in rows], float)
        for name in [*RATIOS, "n_words"]
    }
    return DecisionList.learn(
        feature_arrays, np.array([row.label == 0 for row in rows], bool)
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add the base count columns, ``base_failed``, ``kept`` and ``rejected_by`` to every row.

    A text fails the base rules if it has fewer than 20 words (including null and empty texts) or
    over 30% of its words are in repeated windows. It is kept if it passes the base rules and no
    learned rule rejects it. ``rejected_by`` is the first matching learned rule. Texts are never
    truncated, duplicate rows get the same result, and existing output columns are overwritten.
    """

    def evaluate_rules(counts: Column) -> Column:
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        rejected_by = rules.first_match(_build_feature_columns(counts))
        return F.struct(
            *[counts[name].alias(name) for name in BASE_COUNTS],
            base_failed.alias("base_failed"),
            (~base_failed & rejected_by.isNull()).alias("kept"),
            rejected_by.alias("rejected_by"),
        )

    result = F.transform(F.array(text_statistics(text_column)), evaluate_rules)
    return docs.drop(*RESULT_COLUMNS).select("*", F.inline_outer(result))


def _build_feature_columns(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {**ratios, "n_words": counts["n_words"]}
