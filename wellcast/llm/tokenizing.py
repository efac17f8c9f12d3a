"""Document tokenization with a ``tokenizers`` vocabulary and a word-level cache.

Byte-pair tokenizers never merge across word boundaries, so a text's token ids are the concatenation
of its words' ids. Each worker caches the ids of the words it has seen and calls the tokenizer only
on cache misses, which is several times faster than encoding every occurrence.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from wellcast.llm.arrays import (
    byte_lookup_table,
    to_binary_array,
    flatten_to_bytes,
    text_chunk_slices,
)
from wellcast.llm.corpus import text_bytes
from wellcast.llm.shipping import ship_library

EOS_TOKEN_ID = 2
CHUNK_BYTES = 1_500_000

# When a worker's cache exceeds the word or byte limit, the newest 25% of entries are evicted.
REMEMBERED_WORDS = 800_000
MAX_CACHE_BYTES = 16 * 2**20
WORDS_PER_CALL = 2_000

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_VISIBLE = byte_lookup_table(bytes(range(0x21, 0x7F)))
_IS_PUNCTUATION = byte_lookup_table(b".,;:!?")
# ASCII letters and digits, plus the UTF-8 lead bytes of U+00C0 to U+0FFF, which has no whitespace.
_STARTS_WORD = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(0xC3, 0xE1))
)

# Covers every type of boundary that `_find_word_starts` detects.
_PROBE_TEXT = "It's one of the words,  in a line.\nNext été: 12 345 ... (so)!\n\n New York; the end "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer for use in Spark tasks, with the EOS token id appended to every document."""

    definition: Broadcast
    name: str
    end_id: int = EOS_TOKEN_ID

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str,
        folder: str | None = None,
        end_id: int = EOS_TOKEN_ID,
    ) -> "Encoder":
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The definition is broadcast, so only the driver needs the file.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        ship_library(spark)
        return cls(
            spark.sparkContext.broadcast(path.read_text("utf-8")), path.name, end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets for UTF-8 texts, appending EOS to each text.

        Invalid UTF-8 bytes are decoded as U+FFFD.
        """
        ids, offsets = _get_caching_tokenizer(self.definition.value).encode(texts)
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def count_tokens(self, text: Column | str) -> Column:
        """Count the tokens in a text, including EOS. A null or empty text has a count of 1."""

        @F.arrow_udf("long")
        def count(texts: pa.Array) -> pa.Array:
            counts = np.zeros(len(texts), np.int64)
            for chunk in text_chunk_slices(texts, CHUNK_BYTES):
                counts[chunk] = np.diff(self.encode(texts[chunk])[1])
            return pa.array(counts)

        return count(text_bytes(text))


class CachingTokenizer:
    """A tokenizer with a bounded cache of token ids per word.

    Falls back to encoding whole texts if splitting a probe text into words changes its token ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        self.sorted_hashes = np.empty(0, np.uint64)
        self.places = np.empty(0, np.int32)
        self.cuts_words = True
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT.encode()]))
        self.cuts_words = (
            probe_ids.tolist() == self._ask([_PROBE_TEXT.encode()])[0].as_py()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_words:
            is_boundary[_find_word_starts(data, is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        word_ids = self._recall(to_binary_array(data, boundaries))
        id_offsets = word_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return word_ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, tokenizing and caching any misses.

        Entries are looked up by hash, then compared by bytes to guard against collisions.
        """
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        order = hashes.argsort()
        slots = np.searchsorted(self.sorted_hashes, hashes[order])
        cache_idx = np.zeros(len(distinct), np.int32)
        is_miss = np.ones(len(distinct), bool)
        if len(self.words):
            cache_idx[order] = self.places.take(slots, mode="clip")
            is_miss = np.array(
                pc.not_equal(self.words.take(cache_idx), encoded.dictionary)
            )[order]
        if len(misses := order[is_miss]):
            cache_idx[misses] = len(self.words) + np.arange(len(misses))
            self.sorted_hashes = np.insert(
                self.sorted_hashes, slots[is_miss], hashes[misses]
            )
            self.places = np.insert(self.places, slots[is_miss], cache_idx[misses])
            self.words = pa.concat_arrays([self.words, encoded.dictionary.take(misses)])
            id_batches = map(self._ask, batched(distinct[misses], WORDS_PER_CALL))
            self.ids = pa.concat_arrays([self.ids, *id_batches])
        ids = self.ids.take(cache_idx).take(encoded.indices)
        while len(self.words) > REMEMBERED_WORDS or self.words.nbytes > MAX_CACHE_BYTES:
            self._keep_first(len(self.words) * 3 // 4)
        return ids

    def _keep_first(self, count: int) -> None:
        keep_mask = self.places < count
        self.sorted_hashes, self.places = (
            self.sorted_hashes[keep_mask],
            self.places[keep_mask],
        )
        self.words, self.ids = self.words[:count], self.ids[:count]

    def _ask(self, words: list[bytes]) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _get_caching_tokenizer(definition: str) -> CachingTokenizer:
    """Return the shared caching tokenizer for this worker process.

    Tokenizer parallelism is disabled by default because Spark already runs one task per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(definition)


def _find_word_starts(data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to start a pre-token, regardless of context.

    These are spaces at the start or end of a whitespace run, punctuation after a letter, and words
    after a single newline.
    """
    inner = data[1:-1]
    spaces = np.flatnonzero(inner == ord(" ")) + 1
    is_run_start = _IS_VISIBLE[data[spaces - 1]]
    is_run_end = _STARTS_WORD[data[spaces + 1]] & ~is_text_start[spaces + 1]
    punct = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
    newlines = np.flatnonzero(inner == ord("\n")) + 1
    is_single = _IS_VISIBLE[data[newlines - 1]] & _STARTS_WORD[data[newlines + 1]]
    return np.concatenate(
        [
            spaces[is_run_start | is_run_end],
            punct[_IS_LETTER[data[punct - 1]]],
            newlines[is_single] + 1,
        ]
    )
