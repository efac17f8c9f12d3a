"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory, which provides the labels.
All stages except the last preserve the input schema. See each operator for how it handles null or
empty text, duplicate rows and extra columns. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.corpus import read_corpus_table, select_documents_by_id
from wellcast.llm.jobs import TRAINING_TOKENIZER, fit_quality_model, fit_secret_model
from wellcast.llm.mixing import MixTarget, mix_sources
from wellcast.llm.near_duplicates import drop_near_duplicates
from wellcast.llm.packing import tokenize_and_split_documents, pack_pieces
from wellcast.llm.quality_classifier import drop_low_quality
from wellcast.llm.secret_scan import redact_secrets
from wellcast.llm.tokenizing import Encoder
from wellcast.workspace import resolve_output_dir

# Upsampling would reintroduce duplicates, so rebalance only by downsampling large sources.
MIX_TARGET = MixTarget(max_epochs=1.0, budget=0.8, fill=True)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents, and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(
        docs, fit_secret_model(docs, sf_dir), path_column="source"
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources only as their weights require. A balanced corpus is unchanged."""
    token_count = Encoder.load(spark, TRAINING_TOKENIZER).count_tokens("text")
    return select_documents_by_id(
        docs,
        mix_sources(docs.select("doc_id", "source", "text"), token_count, MIX_TARGET),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into sequences of up to 1,024 tokens."""
    pieces_df = tokenize_and_split_documents(
        docs, Encoder.load(spark, TRAINING_TOKENIZER)
    )
    return pack_pieces(pieces_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    output_root = resolve_output_dir(spark, output_dir, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
