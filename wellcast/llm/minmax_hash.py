"""Word shingles and their min-max hash signatures (Ji et al., "Min-max hash", 2013).

Under a random permutation, the minima of two sets match with a probability equal to their Jaccard
similarity, as do the maxima. Using both halves the number of permutations needed, and because one
element cannot be both, the estimate has lower variance than one from two independent minima.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from wellcast.functions.numbers import SEED
from wellcast.llm.arrays import GOLDEN_GAMMA, changes, mix64

# Permute shingles in chunks of this size so that the matrix fits in the CPU cache.
SHINGLES_PER_CHUNK = 1024

Size = int | np.ndarray | Column


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH banding scheme for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` %. A pair with similarity s collides in none of the
    ``bands`` with probability ``(1 - s ** band_size) ** bands``: by default 5e-7 at 0.8 and 2e-16
    at 0.9. Lower thresholds need shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    band_size: int = 6
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.bands % 2
            or min(self.shingle_words, self.percent, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "All settings must be positive, and the number of bands even."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word n-grams. A text with too few words yields a single shingle."""
        words = split_words(text)
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        hashes = word_hashes
        for shift in range(1, min(self.shingle_words, len(words))):
            hashes = mix64(hashes[:-1]) + word_hashes[shift:]
        hashes = np.sort(hashes)
        return hashes[changes(hashes)]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash under each permutation, followed by the maximum under each."""
        multipliers = self._multipliers
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        max_hashes = np.zeros(len(multipliers), np.uint32)
        values = hashes.astype(np.uint32)
        for start in range(0, len(values), SHINGLES_PER_CHUNK):
            permuted = multipliers * values[start : start + SHINGLES_PER_CHUNK]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
            np.maximum(max_hashes, permuted.max(axis=1), out=max_hashes)
        return np.concatenate([min_hashes, max_hashes])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band.

        No band contains both the minimum and the maximum of the same permutation.
        """
        bands = signatures.reshape(-1, self.bands, self.band_size)
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for position in range(self.band_size):
            keys = mix64(keys + bands[:, :, position])
        return keys.view(np.int64)

    def is_similar(
        self, intersection_size: Size, union_size: Size
    ) -> bool | np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        return 100 * intersection_size >= self.percent * union_size

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each of which defines a permutation of the 32-bit integers."""
        shape = (self.bands * self.band_size // 2, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()
