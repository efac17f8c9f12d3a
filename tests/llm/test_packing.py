"""Test that packing places each token once, without gaps, in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    make_dirty_documents,
)
from tests.support import create_df, read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack_pieces,
)
from wellcast.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    fit_repeat_counts,
    plan_packing,
)


def check_contiguous_packing(placements, capacity):
    """Assert that (sequence, offset, length) placements are contiguous; return sequence lengths."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return sequence_lengths


@pytest.mark.parametrize("seed", range(12))
def test_packing_plan_assigns_every_piece(seed):
    rng = np.random.default_rng(seed)
    histogram = np.bincount(
        rng.integers(1, 5 * seed + 2, size=3 * seed**3), minlength=65
    )
    runs, num_sequences = plan_packing(histogram)
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + slot * run.length,
            run.length,
        )
        for run in runs
        for sequence_index, slot in (
            divmod(piece_index, run.per_sequence) for piece_index in range(run.pieces)
        )
    ]
    assert sorted(check_contiguous_packing(placements, 64)) == list(
        range(num_sequences)
    )
    assert Counter(length for *_, length in placements) == Counter(
        dict(enumerate(histogram))
    )


def test_fitted_patterns_use_fewer_sequences_than_best_fit_decreasing():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 10**9
    assert plan_packing(histogram)[1] < best_fit_decreasing(histogram, 0)[1]
    assert plan_packing(np.bincount([45, 33, 22], minlength=101) * 10**9)[1] == 10**9


def test_repeat_counts_are_a_least_squares_optimum():
    histogram = np.bincount(
        np.random.default_rng(1).integers(1, 48, size=5000), minlength=49
    )
    patterns = enumerate_exact_patterns(histogram)
    assert set(patterns.sum(axis=1)) == {48}
    matrix = np.array(
        [np.bincount(pattern, minlength=49)[1:] for pattern in patterns]
    ).T
    repeat_counts = fit_repeat_counts(patterns, histogram)
    negative_gradient = matrix.T @ (histogram[1:] - matrix @ repeat_counts)
    assert repeat_counts.min() >= 0 and np.count_nonzero(repeat_counts) <= 48
    assert (
        negative_gradient.max() < 0.011
        and np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-6
    )


def test_documents_round_trip_through_packed_sequences(spark, encoder, plain_ids):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, make_prose(0, 20_000)]
    texts += [make_prose(seed % 50, seed % 50) for seed in range(150)]
    pieces_df = tokenize_and_split_documents(
        documents(spark, texts), encoder, 64
    ).selectExpr("*", "1 as number")
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    check_contiguous_packing(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), 64
    )
    unpacked_ids = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert (row.start, row.number) == (len(unpacked_ids[row.doc_id]), 1)
        assert row.piece == 0 or row.length == 64
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        unpacked_ids[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    assert list(unpacked_ids.values()) == plain_ids(texts)


def test_packs_duplicate_rows_and_null_ids(spark, encoder):
    docs = make_dirty_documents(
        documents(spark, ["a", None]), "ids", "length", "offset"
    )
    packed_df = pack_pieces(tokenize_and_split_documents(docs, encoder))
    assert collect_tuples(packed_df, "doc_id", "sequence_id") == [
        (None, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (1, 0),
    ]


def test_rejects_piece_longer_than_sequence(spark):
    with pytest.raises(ValueError, match="9 ids"):
        pack_pieces(
            create_df(spark, [{"doc_id": 1, "length": 9}], "doc_id long, length long"),
            8,
        )


def test_packing_job_is_within_one_percent_of_lower_bound(spark, sample_dir, plain_ids):
    rows = read_table_rows(sample_dir, "documents")
    token_ids_by_doc = dict(
        zip([row["doc_id"] for row in rows], plain_ids([row["text"] for row in rows]))
    )
    packed_rows = jobs.pack_documents(spark, sample_dir).collect()
    for row in packed_rows:
        piece = token_ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(piece, "<u4"))
    sequence_lengths = check_contiguous_packing(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 1024
    )
    assert sequence_lengths.total() == sum(map(len, token_ids_by_doc.values()))
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 1024)
