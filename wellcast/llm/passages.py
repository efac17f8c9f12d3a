"""Split texts into passages and extract a language-agnostic feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from wellcast.llm.arrays import (
    byte_lookup_table,
    changes,
    sliding_uint64,
    flatten_to_bytes,
    lengths_to_offsets,
    mix64,
)

PASSAGE_WORDS = 48
MAX_WORD_LENGTH = 16
WORD_BUCKETS = 64
REPEAT_DISTANCES = (1, 2, 3, 4)

# Bytes not listed here, notably those of non-ASCII characters, are classed as lowercase letters.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\v\f\r",
    "\n",
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
]
_NUM_BYTE_CLASSES = len(BYTE_CLASSES)
_BYTE_TO_CLASS = sum(
    class_id * byte_lookup_table(chars.encode())
    for class_id, chars in enumerate(BYTE_CLASSES)
)
_BYTE_TO_CLASS = _BYTE_TO_CLASS.astype(np.uint8)
_IS_SPACE = byte_lookup_table(string.whitespace.encode())

FEATURE_COUNT = (
    _NUM_BYTE_CLASSES**2 + MAX_WORD_LENGTH + WORD_BUCKETS + len(REPEAT_DISTANCES) + 2
)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per passage of the UTF-8 texts, and the passage count per text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text with no words
    yields one passage. Features are the square roots of the relative frequencies of byte-class
    bigrams, word lengths, hashed words, short-range word repeats and distinct words. The last
    feature is the square root of the passage's word count divided by ``PASSAGE_WORDS``.
    """
    data, offsets = flatten_to_bytes(texts)
    starts, ends = _word_bounds(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    words_per_text = np.diff(word_offsets)
    bag_sizes = np.maximum(-(-words_per_text // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(bag_sizes)
    num_passages = passage_offsets[-1]

    text_ids = np.repeat(np.arange(len(texts)), words_per_text)
    word_positions = np.arange(len(starts)) - word_offsets[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + word_positions * bag_sizes[text_ids] // words_per_text[text_ids]
    )
    boundaries = np.zeros(num_passages + 1, np.int64)
    boundaries[passage_ids[changes(passage_ids)]] = starts[changes(passage_ids)]
    boundaries[passage_offsets] = offsets

    def count_by_passage(
        ids: np.ndarray, values: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    byte_classes = _BYTE_TO_CLASS[data]
    prev_classes = np.append(_BYTE_TO_CLASS[ord("\n")], byte_classes)
    prev_classes[offsets] = _BYTE_TO_CLASS[ord("\n")]
    byte_counts = np.diff(boundaries)
    bigram_counts = count_by_passage(
        np.repeat(np.arange(num_passages), byte_counts),
        prev_classes[:-1] * _NUM_BYTE_CLASSES + byte_classes,
        _NUM_BYTE_CLASSES**2,
    )

    hashes = _word_hashes(data, starts, ends)
    word_keys = passage_ids << 32 | hashes
    sorted_keys = np.sort(word_keys)
    word_features = [
        count_by_passage(
            passage_ids, np.minimum(ends - starts, MAX_WORD_LENGTH) - 1, MAX_WORD_LENGTH
        ),
        count_by_passage(passage_ids, hashes % WORD_BUCKETS, WORD_BUCKETS),
        *[
            count_by_passage(passage_ids[lag:][word_keys[lag:] == word_keys[:-lag]])
            for lag in REPEAT_DISTANCES
        ],
        count_by_passage(sorted_keys[changes(sorted_keys)] >> 32),
    ]
    word_counts = count_by_passage(passage_ids)
    ratios = [
        bigram_counts / np.maximum(byte_counts, 1)[:, None],
        np.hstack(word_features) / np.maximum(word_counts, 1),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(ratios, dtype=np.float32)), bag_sizes


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = _IS_SPACE[data]
    after_boundary = np.append(True, is_space)
    before_boundary = np.append(is_space, True)
    after_boundary[offsets] = before_boundary[offsets] = True
    starts = np.flatnonzero(~is_space & after_boundary[:-1])
    return starts, np.flatnonzero(~is_space & before_boundary[1:]) + 1


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash from each word's first and last eight bytes."""
    windows = sliding_uint64(data)
    excess_bits = 8 * np.maximum(8 - (ends - starts), 0).astype(np.uint64)
    prefix = windows[starts] << excess_bits
    suffix = windows[np.maximum(starts, ends - 8)] << excess_bits
    return (mix64(mix64(prefix) + suffix) >> 32).astype(np.int64)
