"""Test repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    make_dirty_documents,
)
from tests.support import read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.repeated_passages import PartitioningConfig, remove_repeated_passages
from wellcast.llm.suffix_arrays import longest_previous_factors


def brute_force_deduplicate(texts, window_size):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


@pytest.mark.parametrize("seed", range(5))
def test_longest_previous_factors_match_brute_force(seed):
    rng, depth = np.random.default_rng(seed), 9
    data = rng.choice(np.array([0, 255], np.uint8), 200)
    ranks = rng.integers(12, size=192)
    prefixes = [data[start : start + depth].tobytes() for start in range(192)]
    expected = []
    for prefix, rank in zip(prefixes, ranks):
        earlier = [
            other for other, other_rank in zip(prefixes, ranks) if other_rank < rank
        ]
        lcp_lengths = [len(os.path.commonprefix([prefix, other])) for other in earlier]
        expected.append(max(lcp_lengths, default=0))
    assert (
        longest_previous_factors(data, np.arange(192), ranks, depth).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "sizing"),
    [
        (50, PartitioningConfig()),
        (
            50,
            PartitioningConfig(
                shard_bytes=30_000, fan_out=3, probe_fraction=1.0, hot_windows=40
            ),
        ),
        (
            11,
            PartitioningConfig(probe_fraction=0.5, hot_windows=30, max_hot_anchors=20),
        ),
    ],
)
def test_removed_passages_match_brute_force(spark, length, sizing):
    rng = random.Random(1)
    passage = make_prose(1, 70)
    digits = "".join(map(str, range(100, 140)))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            make_prose(seed, 20) + passage + make_prose(-seed, seed % 7)
            for seed in range(2, 80)
        ],
        *[make_prose(90, 40)] * 50,
        *[
            f"{marker}{digits[10 : 10 + size]}{marker}"
            for marker, size in zip("abcd", (49, 50, 51, 49))
        ],
        *[digits[70:95], digits[95:], digits[70:], make_prose(91, 30) * 3],
        *[
            "-" * 100_000,
            "-" * 49,
            "ab" * 90,
            "é" * 40,
            "©" + "é" * 40,
            "\0" * 60,
            "\0" * 55,
        ],
        *[make_prose(92, 30_000), make_prose(92, 30_000)[50_000:90_000]],
        *["".join(rng.choices("aaaaaaaaaaaaaaab", k=300)) for _ in range(30)],
    ]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs_df = make_dirty_documents(
        documents(spark, texts_by_id), "start", "content", "kept"
    )
    deduplicated_df = remove_repeated_passages(docs_df, length, sizing=sizing)
    assert collect_tuples(deduplicated_df) == brute_force_deduplicate(
        texts_by_id, length
    )


def test_job_hashes_deduplicated_text(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_deduplicate(texts, 50)
    ]
    assert collect_tuples(jobs.cut_repeated_passages(spark, sample_dir)) == expected


def test_texts_shorter_than_window_are_preserved(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [None, "", "short", "short"])
    )
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (0, b""),
        (1, b""),
        (2, b"short"),
        (3, b"short"),
    ]
