"""Dictionary construction and random forest training for the secret scanner."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.numbers import SEED
from wellcast.llm.secret_candidates import (
    MAX_WORD_LENGTH,
    MIN_WORD_LENGTH,
    Describer,
    Finding,
)
from wellcast.llm.secret_examples import generate_synthetic_findings
from wellcast.llm.secret_scan import Forest, SecretModel
from wellcast.llm.secret_words import RARE_WORDS_COLUMN, with_rare_words
from wellcast.llm.shipping import ship_library
from wellcast.workspace import resolve_output_dir, materialize_to_parquet

# Number of words broadcast to every task. The remaining words are looked up with a join.
COMMON_WORD_COUNT = 50_000
MAX_TRAINING_FINDINGS = 100_000
NUM_TREES = 40
TREE_DEPTH = 10


def find_common_words(
    docs: DataFrame, count: int = COMMON_WORD_COUNT, text_column: str = "text"
) -> list[str]:
    """Return the top ``count`` words of 4 to 24 ASCII letters by document frequency, lowercased."""
    return _collect_top_words(_count_document_frequencies(docs, text_column), count)


def build_corpus_dictionary(
    docs: DataFrame, count: int = COMMON_WORD_COUNT, text_column: str = "text"
) -> tuple[list[str], DataFrame | None]:
    """Split recurring words into the top ``count`` and a materialized table of the rest, if any."""
    word_counts_df = materialize_to_parquet(
        _count_document_frequencies(docs, text_column), "word-counts"
    )
    common_words = _collect_top_words(word_counts_df, count)
    if word_counts_df.count() == len(common_words):
        return common_words, None
    common_df = docs.sparkSession.createDataFrame(
        pa.table({"word": pa.array(common_words, pa.string())})
    )
    rare_df = word_counts_df.select("word").join(
        F.broadcast(common_df), "word", "left_anti"
    )
    return common_words, materialize_to_parquet(rare_df, "rare-words")


def _count_document_frequencies(docs: DataFrame, text_column: str) -> DataFrame:
    pattern = F.lit(f"[A-Za-z]{{{MIN_WORD_LENGTH},{MAX_WORD_LENGTH}}}")
    words = F.explode(F.array_distinct(F.regexp_extract_all(text_column, pattern, 0)))
    word_counts_df = (
        docs.select(words.alias("word")).groupBy(F.lower("word").alias("word")).count()
    )
    return word_counts_df.filter(F.col("count") > 1)


def _collect_top_words(word_counts_df: DataFrame, count: int) -> list[str]:
    top_words_df = word_counts_df.orderBy(F.desc("count"), "word").limit(count)
    return sorted(top_words_df.toArrow()["word"].to_pylist())


def train_secret_model(
    spark: SparkSession,
    words: list[str],
    reviewed: DataFrame | None = None,
    max_findings: int = MAX_TRAINING_FINDINGS,
    rare_words: DataFrame | None = None,
) -> SecretModel:
    """Train the random forest on synthetic findings and any manually ``reviewed`` findings.

    ``reviewed`` has the string columns ``kind``, ``candidate``, ``before``, ``after`` and ``path``,
    where null is treated as empty, and the label ``is_secret``. Rows with a null label are ignored.
    At most ``max_findings`` findings are used, sampled by content hash. The dictionary consists of
    ``words``, also used to generate the synthetic findings, and the materialized ``rare_words``
    table.
    """

    def decode_candidates(texts: pa.Array) -> Iterator[tuple[int, str]]:
        return enumerate(text.decode(errors="replace") for text in texts.to_pylist())

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Describer(words)
        for batch in batches:
            rows = zip(*batch.select(Finding._fields).to_pydict().values())
            features = [
                np.array(
                    extractor.knowing(row_rare_words).features(Finding(*row)), float
                )
                for row, row_rare_words in zip(
                    rows, batch[RARE_WORDS_COLUMN].to_pylist()
                )
            ]
            yield pa.record_batch({"features": features, "label": batch["label"]})

    ship_library(spark)
    synthetic_rows = [
        {**finding._asdict(), "is_secret": label}
        for finding, label in generate_synthetic_findings(words)
    ]
    findings_df = spark.createDataFrame(pa.Table.from_pylist(synthetic_rows))
    if reviewed is not None:
        findings_df = findings_df.union(
            reviewed.select(findings_df.columns).dropna(subset="is_secret")
        )
    training_df = (
        with_rare_words(
            findings_df.fillna(""), "candidate", decode_candidates, rare_words
        )
        .orderBy(F.xxhash64(*findings_df.columns))
        .limit(max_findings)
        .withColumn("label", F.col("is_secret").cast("double"))
        .mapInArrow(extract_features, "features array<double>, label double")
        .withColumn("features", array_to_vector("features"))
        .persist()
    )
    try:
        classifier = RandomForestClassifier(
            numTrees=NUM_TREES,
            maxDepth=TREE_DEPTH,
            featureSubsetStrategy="onethird",
            seed=SEED,
        )
        return SecretModel(
            words, export_forest(spark, classifier.fit(training_df)), rare_words
        )
    finally:
        training_df.unpersist()


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a model to a :class:`Forest`. MLlib only exposes the nodes through a saved model."""
    model_dir = resolve_output_dir(spark, None, "secret-forest")
    model.save(model_dir)
    nodes_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    split = F.col("split")
    class_counts = F.col("impurityStats")
    secret_count = F.coalesce(F.get(class_counts, 1), F.lit(0.0))
    table = nodes_df.select(
        "treeID",
        "id",
        F.greatest("leftChild", "id"),
        F.greatest("rightChild", "id"),
        F.greatest(split["featureIndex"], F.lit(0)),
        F.coalesce(F.get(split["leftCategoriesOrThreshold"], 0), F.lit(0.0)),
        F.coalesce(
            F.try_divide(secret_count, class_counts[0] + secret_count), F.lit(0.0)
        ),
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, left, right, feature, threshold, secret_fraction = (
        column.to_numpy() for column in table.columns
    )
    roots = np.arange(len(node_ids)) - node_ids
    return Forest(
        np.unique(roots),
        feature,
        threshold,
        roots + np.stack([left, right]),
        secret_fraction,
    )
