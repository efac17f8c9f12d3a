"""Storage for token ids in Parquet list columns, optimized for selective reads.

A store consists of ``tokens/``, a directory of shards sorted by ascending ``doc_id``, and a small
``manifest/`` that is written last and records each shard's global token offset. Because rows are
sorted, row group statistics and page indexes let readers skip to the requested documents or token
positions. Column pruning avoids reading the token ids when only other columns are selected.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.functions.literals import complex_literal
from wellcast.llm.arrays import text_chunk_slices
from wellcast.llm.corpus import select_document_texts
from wellcast.llm.tokenizing import CHUNK_BYTES, Encoder
from wellcast.sources.documents import PublishedDocument

SHARD_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>, end_in_shard long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token id encoding (``dictionary`` or ``delta``) and seek granularity."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options for this layout.

        With dictionary encoding disabled, v2 pages store integers as bit-packed deltas.
        """
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by dictionary or delta, not by {self.encoding}."
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": min(self.page_rows, 16),
        }


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. ``starts`` holds each shard's token offset, then the total count."""

    spark: SparkSession
    folder: str
    starts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: Encoder,
        folder: str,
        layout: StorageLayout = StorageLayout(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "TokenStore":
        """Tokenize full documents into a new store. Fails if ``folder`` already contains one.

        Texts are range-partitioned and sorted before tokenization because they are smaller than
        their token ids. Each task encodes and writes one shard. A null or empty text produces only
        the EOS token. Rows with a null document id are dropped, the rest are deduplicated by id,
        and empty input produces an empty store.
        """

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
            tokens_written = 0
            for batch in batches:
                for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                    ids, offsets = encoder.encode(batch["text"][chunk])
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "shard": pa.repeat(shard, len(offsets) - 1),
                            "start_in_shard": tokens_written + offsets[:-1],
                            "n_tokens": offsets[1:] - offsets[:-1],
                            "ids": pa.ListArray.from_arrays(
                                pa.array(offsets, pa.int32()), ids
                            ),
                            "end_in_shard": tokens_written + offsets[1:],
                        }
                    )
                    tokens_written += len(ids)

        spark = docs.sparkSession
        texts_df = select_document_texts(docs, id_column, text_column)
        shards_df = texts_df.orderBy("doc_id").mapInArrow(encode_shard, SHARD_SCHEMA)
        shards_df.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")
        sizes = dict(
            _read_shards(spark, folder).groupBy("shard").sum("n_tokens").collect()
        )
        ordered_sizes = [
            sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)
        ]
        manifest = {
            "tokenizer": encoder.name,
            "end_id": encoder.end_id,
            "layout": asdict(layout),
            "starts": [0, *accumulate(ordered_sizes)],
        }
        PublishedDocument(spark, f"{folder}/manifest").publish(manifest)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Open a fully written store."""
        if (manifest := PublishedDocument(spark, f"{folder}/manifest").read()) is None:
            raise FileNotFoundError(f"{folder} holds no finished token store.")
        return cls(spark, folder, manifest["starts"])

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        Supports column pruning and predicate pushdown on ``doc_id`` and ``n_tokens``.
        """
        return self._with_start(_read_shards(self.spark, self.folder))

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the document slices that cover the global token range ``[start, end)``.

        Both bounds are compared with stored columns, so pages outside the range are skipped.
        """
        matching_shards = [
            shard
            for shard in range(len(self.starts) - 1)
            if max(start, self.starts[shard]) < min(end, self.starts[shard + 1])
        ] or [-1]
        shard = F.col("shard")
        first_shard = matching_shards[0]
        last_shard = matching_shards[-1]
        filtered_df = _read_shards(self.spark, self.folder).filter(
            shard.between(first_shard, last_shard)
            & (
                (shard > first_shard)
                | (F.col("end_in_shard") > start - self.starts[first_shard])
            )
            & (
                (shard < last_shard)
                | (F.col("start_in_shard") < end - self.starts[last_shard])
            )
        )
        slice_start = F.greatest("start", F.lit(start))
        count = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), count.cast("int")
        )
        return (
            self._with_start(filtered_df)
            .filter(count > 0)
            .select(
                "doc_id",
                slice_start.alias("start"),
                count.alias("n_tokens"),
                ids.alias("ids"),
            )
        )

    def _with_start(self, df: DataFrame) -> DataFrame:
        start = F.get(complex_literal(self.starts, "array<long>"), "shard") + F.col(
            "start_in_shard"
        )
        return df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/tokens")
