"""NumPy views of Arrow batches, for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from contiguous data and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always true."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group items by offset into slices of about ``chunk_size``, without splitting any item."""
    starts = np.flatnonzero(changes(offsets[:-1] // chunk_size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(offsets) - 1]))


def text_chunk_slices(texts: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``chunk_size`` bytes to bound task memory."""
    return chunk_slices(flatten_to_bytes(texts)[1], chunk_size)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))
