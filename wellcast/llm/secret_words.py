"""Dictionary lookup for secret candidates, using a substring join to support any dictionary size."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.llm.corpus import text_bytes
from wellcast.llm.secret_candidates import MAX_WORD_LENGTH, MIN_WORD_LENGTH
from wellcast.llm.shipping import ship_library
from wellcast.operators.skew import lookup_join
from wellcast.workspace import materialize_to_parquet

RARE_WORDS_COLUMN = "_rare_words"
SUBSTRINGS_PER_BATCH = 50_000

_JOIN_KEY = "_text_hash"
_SUBSTRING_PATTERN = re.compile(f"(?=([a-z]{{{MIN_WORD_LENGTH},{MAX_WORD_LENGTH}}}))")


def with_rare_words(
    df: DataFrame,
    text_column: str,
    extract_candidates: Callable[[pa.Array], Iterable[tuple[int, str]]],
    rare_words: DataFrame | None,
) -> DataFrame:
    """Add ``RARE_WORDS_COLUMN``, listing the rare words found in each row's candidates.

    ``rare_words`` is a materialized table with a ``word`` column. ``extract_candidates`` takes a
    batch of texts as bytes and yields ``(row_index, candidate)`` pairs. Matches are joined back on
    a hash of the text. Texts with colliding hashes also get each other's words, which does not
    affect dictionary coverage. Rows with no matches get null.
    """
    if rare_words is None:
        return df.withColumn(RARE_WORDS_COLUMN, F.lit(None).cast("array<string>"))

    def extract_letter_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the run of letters at each candidate offset, capped at ``MAX_WORD_LENGTH``."""
        for batch in batches:
            join_keys = batch[_JOIN_KEY].to_pylist()
            keyed_runs = (
                (join_keys[row_index], match[1])
                for row_index, candidate in extract_candidates(batch["text"])
                for match in _SUBSTRING_PATTERN.finditer(candidate.lower())
            )
            for chunk in batched(keyed_runs, SUBSTRINGS_PER_BATCH):
                chunk_keys, letters = zip(*dict.fromkeys(chunk))
                yield pa.record_batch(
                    {_JOIN_KEY: pa.array(chunk_keys, pa.int64()), "letters": letters}
                )

    ship_library(df.sparkSession)
    keyed_df = df.withColumn(_JOIN_KEY, F.xxhash64(text_bytes(text_column)))
    texts_df = keyed_df.select(_JOIN_KEY, text_bytes(text_column).alias("text"))
    runs_df = materialize_to_parquet(
        texts_df.mapInArrow(extract_letter_runs, f"{_JOIN_KEY} long, letters string"),
        "letters",
    )
    lengths = F.explode(F.sequence(F.lit(MIN_WORD_LENGTH), F.length("letters")))
    substrings_df = runs_df.withColumn("length", lengths).select(
        _JOIN_KEY, F.left("letters", "length").alias("word")
    )
    matched_df = lookup_join(substrings_df, rare_words, ["word"], _JOIN_KEY)
    words_df = materialize_to_parquet(
        matched_df.groupBy(_JOIN_KEY).agg(
            F.collect_set("word").alias(RARE_WORDS_COLUMN)
        ),
        "words",
    )
    serialized_row = F.struct("*").cast("string")
    return lookup_join(keyed_df, words_df, [_JOIN_KEY], serialized_row, "left").drop(
        _JOIN_KEY
    )
