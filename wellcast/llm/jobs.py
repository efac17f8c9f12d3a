"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.llm.attention import AttentionModel
from wellcast.llm.corpus import deduplicate_by_id, read_corpus_table
from wellcast.llm.hamming_search import find_nearest_codes, sign_code
from wellcast.llm.minmax_hash import MinMaxHash
from wellcast.llm.mixing import MixTarget, mix_sources
from wellcast.llm.near_duplicates import find_near_duplicate_groups
from wellcast.llm.packing import (
    SEQUENCE_LENGTH,
    tokenize_and_split_documents,
    pack_pieces,
)
from wellcast.llm.quality_classifier import score_quality, train_quality_model
from wellcast.llm.quality_rules import (
    RESULT_COLUMNS,
    apply_quality_rules,
    learn_quality_rules,
)
from wellcast.llm.repeated_passages import MIN_LENGTH, remove_repeated_passages
from wellcast.llm.secret_scan import SecretModel, scan_secrets
from wellcast.llm.secret_training import build_corpus_dictionary, train_secret_model
from wellcast.llm.token_store import StorageLayout, TokenStore
from wellcast.llm.tokenizing import Encoder
from wellcast.llm.url_filter import (
    UrlRule,
    classify_urls,
    learn_url_templates,
    url_path,
)
from wellcast.operators.skew import lookup_join
from wellcast.sources.tables import has_table
from wellcast.workspace import resolve_output_dir

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
]


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Group documents with at least 80% shingle similarity, keeping the first of each group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Pack document pieces into training sequences, with a checksum of each piece's token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split_documents(
        docs, Encoder.load(spark, tokenizer), sequence_length
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = WORD_TOKENIZER,
    encoding: str = StorageLayout.encoding,
) -> DataFrame:
    """Write all token ids to Parquet, and read back each document's offset and checksum."""

    @F.arrow_udf("long")
    def crc32(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        offsets = ids.offsets.to_pylist()
        checksums = [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)]
        return pa.array(checksums, pa.int64())

    store = TokenStore.write(
        read_corpus_table(spark, data_dir, "documents"),
        Encoder.load(spark, tokenizer),
        resolve_output_dir(spark, output_dir, "token-store"),
        StorageLayout(encoding),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def filter_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and rules learned from the quality labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select("doc_id", *RESULT_COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove passages that already appear in an earlier document.

    Returns removal statistics and a SHA-256 digest of the remaining text for each document.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, min_length).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's candidate credentials, and redact those that the classifier confirms."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, fit_secret_model(docs, data_dir), path_column="source")
    num_candidates = F.size("findings").alias("n_candidates")
    return scanned.select(
        "doc_id", num_candidates, "n_secrets", "findings", "redacted_text"
    )


def search_nearest_codes(
    spark: SparkSession, data_dir: str, neighbours: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the nearest embeddings by Hamming distance between their sign codes.

    The queries are the embeddings whose ``vec_id`` is a multiple of ``query_every``.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code("embedding").alias("code"))
    return find_nearest_codes(
        codes.filter(F.col("vec_id") % query_every == 0), codes, neighbours
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's path templates.

    A page inherits the quality label of the document whose id is the last number in its path.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    path_numbers = F.regexp_extract_all(url_path("url"), F.lit("[0-9]+"), 0)
    keyed_pages = pages.withColumn(
        "doc_id", F.try_element_at(path_numbers, F.lit(-1)).try_cast("long")
    )
    labelled_pages = lookup_join(
        keyed_pages, deduplicate_by_id(labels, "doc_id"), ["doc_id"], "page_id", "left"
    )
    template_tree = learn_url_templates(labelled_pages, F.col("quality") == 0)
    return classify_urls(pages, template_tree, URL_RULES).drop("url")


def mix_by_temperature(
    spark: SparkSession,
    data_dir: str,
    entropy: float = MixTarget.entropy,
    max_epochs: float = MixTarget.max_epochs,
    budget: float = MixTarget.budget,
    tokenizer: str = TRAINING_TOKENIZER,
) -> DataFrame:
    """Rebalance token shares across sources, returning one row per sampled document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    token_count = Encoder.load(spark, tokenizer).count_tokens("text")
    return mix_sources(docs, token_count, MixTarget(entropy, max_epochs, budget))


def fit_quality_model(docs: DataFrame, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the ``labels`` table, excluding the held-out split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def fit_secret_model(docs: DataFrame, data_dir: str) -> SecretModel:
    """Train the secret classifier on the corpus vocabulary and, if present, ``secret_findings``."""
    spark, reviewed_findings = docs.sparkSession, None
    if has_table(spark, data_dir, "secret_findings"):
        reviewed_findings = read_corpus_table(spark, data_dir, "secret_findings")
    words, rare_words = build_corpus_dictionary(docs)
    return train_secret_model(spark, words, reviewed_findings, rare_words=rare_words)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
