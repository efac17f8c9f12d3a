"""Helpers for reading, deduplicating, filtering and sampling corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellcast.functions.numbers import SEED
from wellcast.operators.skew import broadcast_if_small, fits_broadcast
from wellcast.workspace import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row that sorts first for each id.

    Duplicates are detected from the id column alone. If the duplicate ids are small enough to
    broadcast, only their rows are shuffled. Unorderable columns, such as maps, compare as strings.
    """
    df = df.filter(F.col(id_column).isNotNull())
    id_counts = df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = id_counts.filter(F.col("count") > 1).select("id")
    if duplicate_ids.isEmpty():
        return df
    if not fits_broadcast(duplicate_ids := materialize(duplicate_ids)):
        return _keep_min_row_per_id(df, id_column)
    unique_rows, duplicate_rows = (
        df.join(F.broadcast(duplicate_ids), df[id_column] == duplicate_ids["id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(_keep_min_row_per_id(duplicate_rows, id_column))


def select_document_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per document, with its ``doc_id`` and its ``text`` as bytes."""
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    return deduplicate_by_id(texts, "doc_id")


def select_documents_by_id(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` appears in ``selected_ids``."""
    return semi_join_on_doc_id(deduplicate_by_id(docs, "doc_id"), selected_ids)


def semi_join_on_doc_id(df: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows whose integer ``doc_id`` appears in ``selected_ids``.

    The selected ids are packed into a bitmap of 64-bit words, so up to 32 million consecutive ids
    can be broadcast. The rows are shuffled only if the bitmap is too large to broadcast.
    """

    def get_bitmap_position(table: DataFrame) -> tuple[Column, Column]:
        doc_id = table["doc_id"].cast("long")
        return F.shiftright(doc_id, 6), doc_id.bitwiseAND(63).cast("int")

    word_index, bit_index = get_bitmap_position(selected_ids)
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = materialize(
        selected_ids.groupBy(word_index.alias("word")).agg(bitmask.alias("bits"))
    )
    word_index, bit_index = get_bitmap_position(df)
    is_selected = (word_index == bitmap["word"]) & (
        F.bit_get(bitmap["bits"], bit_index) == 1
    )
    return df.join(broadcast_if_small(bitmap), is_selected, "left_semi")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` documents labelled 0 or 1.

    Returns ``doc_id``, ``label`` and ``text``. Sampling uses a hash of the id, so it is independent
    of label values and partitioning. Conflicting labels resolve to the minimum label, and duplicate
    documents to the minimum text.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_column).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id")
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _keep_min_row_per_id(df: DataFrame, id_column: str) -> DataFrame:
    row = F.col("row")
    sort_keys = [
        row[name].cast("string") if "map<" in dtype or "variant" in dtype else row[name]
        for name, dtype in df.dtypes
    ]
    keyed_rows = df.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    # Filtering on row number 1 lets Spark drop duplicates within each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy(sort_keys))
    return (
        keyed_rows.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )
