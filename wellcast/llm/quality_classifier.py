"""Score document quality using attention pooling over all passages.

Only document-level labels are available. The model learns which passages matter, so a low-quality
section is not averaged out by the surrounding text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.arrays import to_binary_array, lengths_to_offsets, text_chunk_slices
from wellcast.llm.attention import AttentionModel, TrainingConfig
from wellcast.llm.corpus import sample_labelled_documents, text_bytes
from wellcast.llm.passages import FEATURE_COUNT, encode_passages
from wellcast.llm.shipping import ship_library
from wellcast.sources.documents import PublishedDocument
from wellcast.workspace import materialize

MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_PASSAGES = 100_000
CHUNK_BYTES = 2**19
THRESHOLD = 0.5


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    config: TrainingConfig = TrainingConfig(),
) -> AttentionModel:
    """Train the model on complete labelled documents, sampled by a hash of their ids.

    The sample is capped at ``max_documents`` documents and ``max_passages`` passages, and features
    come from the text only. Null labels and labels with no matching document are ignored. If there
    are no labelled documents, the model always scores 0.5.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                features, bag_sizes = encode_passages(batch["text"][chunk])
                features = features.astype("<f2")
                bags = to_binary_array(
                    features, lengths_to_offsets(bag_sizes) * features.strides[0]
                )
                columns = [
                    batch["doc_id"][chunk],
                    batch["label"][chunk],
                    bag_sizes,
                    bags,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "label", "passages", "features"]
                )

    ship_library(docs.sparkSession)
    bags = materialize(
        sample_labelled_documents(docs, labels, label_column, max_documents)
        .select("doc_id", "label", text_bytes("text").alias("text"))
        .mapInArrow(
            encode_batches, "doc_id long, label int, passages long, features binary"
        )
        .filter(F.col("passages") <= max_passages)
        .select(F.xxhash64("doc_id").alias("draw"), "label", "passages", "features")
    )
    bag_sizes = sorted(bags.select("draw", "passages").collect())
    cutoff = np.searchsorted(
        np.cumsum([bag.passages for bag in bag_sizes]), max_passages, "right"
    )
    if cutoff < len(bag_sizes):
        bags = bags.filter(F.col("draw") < bag_sizes[cutoff].draw)
    rows = sorted(bags.collect())
    instances = np.frombuffer(b"".join(row.features for row in rows), "<f2")
    return AttentionModel.fit(
        instances.reshape(-1, FEATURE_COUNT).astype(np.float32),
        np.array([row.passages for row in rows], np.int64),
        np.array([row.label for row in rows], np.float32),
        config,
    )


def score_quality(
    docs: DataFrame, model: AttentionModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

    All passages are used regardless of text length, in a single pass without a shuffle. A null or
    empty text is scored as one empty passage. Duplicate rows get the same score, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn(
        "score", _build_score_column(docs.sparkSession, model, text_column)
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AttentionModel, text_column: str = "text"
) -> DataFrame:
    """Keep the rows predicted to have label 1, leaving their columns unchanged."""
    return docs.filter(
        _build_score_column(docs.sparkSession, model, text_column) >= THRESHOLD
    )


def save_quality_model(
    spark: SparkSession, model: AttentionModel, model_dir: str
) -> None:
    """Save the model as a JSON document for scoring other corpora."""
    arrays = {"centre": model.centre, **model.weights}
    PublishedDocument(spark, model_dir).publish(
        {name: array.tolist() for name, array in arrays.items()}
    )


def load_quality_model(spark: SparkSession, model_dir: str) -> AttentionModel:
    """Load the most recently saved model from ``model_dir``."""
    if (stored := PublishedDocument(spark, model_dir).read()) is None:
        raise FileNotFoundError(f"{model_dir} holds no quality model.")
    arrays = {name: np.array(values, np.float32) for name, values in stored.items()}
    return AttentionModel(arrays.pop("centre"), arrays)


def _build_score_column(
    spark: SparkSession, model: AttentionModel, text_column: str
) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in text_chunk_slices(texts, CHUNK_BYTES):
            scores[chunk] = model.forward(*encode_passages(texts[chunk])).scores
        return pa.array(scores)

    ship_library(spark)
    return score(text_bytes(text_column))
