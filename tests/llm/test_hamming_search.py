"""Test that multi-index hashing returns the same nearest neighbours as brute-force search."""

import random

import numpy as np
import pytest

from tests.support import assert_matches_sql, create_df, collect_tuples
from wellcast.llm import hamming_search, jobs, jobs_sql
from wellcast.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code


def create_codes_df(spark, codes):
    rows = [
        {"vec_id": vec_id, "code": code, "rank": "x"} for vec_id, code in codes.items()
    ]
    return create_df(spark, rows, "vec_id long, code binary, rank string, shard string")


def brute_force_knn(queries, codes, k):
    def to_int(code):
        return int.from_bytes(code, "little")

    def find_nearest(query_code):
        distances = [
            ((to_int(query_code) ^ to_int(code)).bit_count(), vec_id)
            for vec_id, code in codes.items()
        ]
        return sorted(distances)[:k]

    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id, query_code in queries.items()
        for rank, (distance, vec_id) in enumerate(find_nearest(query_code), start=1)
    )


@pytest.mark.parametrize(
    ("size", "width", "k"), [(1, 1, 3), (7, 3, 7), (3000, 8, 10), (500, 17, 4)]
)
def test_index_search_matches_brute_force(monkeypatch, size, width, k):
    monkeypatch.setattr(hamming_search, "PROBES_PER_STEP", 500)
    rng = np.random.default_rng(size)
    codes, queries = (
        rng.integers(256, size=(n, width), dtype=np.uint8) for n in (size, 40)
    )
    codes[: size // 3, 0] = 0
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    actual_distances, actual_indices = MultiIndex(codes).search(queries, k)
    assert np.array_equal(actual_indices, distances.argsort(kind="stable")[:, :k])
    assert np.array_equal(actual_distances, np.sort(distances)[:, :k])


def test_search_verifies_few_candidates_for_close_neighbours(monkeypatch):
    codes = np.random.default_rng(0).integers(256, size=(50_000, 8), dtype=np.uint8)
    original_verify = MultiIndex._verify
    candidate_counts = []

    def verify_spy(index, best, words, query_indices, candidates):
        candidate_counts.append(len(candidates))
        original_verify(index, best, words, query_indices, candidates)

    monkeypatch.setattr(MultiIndex, "_verify", verify_spy)
    assert MultiIndex(codes).search(codes[9:10] ^ np.uint8(1), 1)[1].tolist() == [[9]]
    assert sum(candidate_counts) < 500


@pytest.mark.parametrize("codes_per_shard", [40, 10_000])
def test_sharded_search_handles_ties_duplicates_and_nulls(spark, codes_per_shard):
    rng = random.Random(1)
    codes = {
        vec_id: rng.randbytes(2) if vec_id % 3 else b"\xf0\x0f"
        for vec_id in range(-50, 250)
    }
    codes |= {300: b"", 301: b"\xf0", 302: b"\xf0\x0f\x01"}
    queries = {vec_id: codes[vec_id] for vec_id in (*range(0, 250, 20), 300, 302)}
    codes_df = create_codes_df(spark, {**codes, None: b"\0", 400: None})
    queries_df = create_codes_df(spark, {**queries, 400: None})
    neighbours_df = find_nearest_codes(
        queries_df.union(queries_df),
        codes_df.union(codes_df),
        5,
        codes_per_shard=codes_per_shard,
    )
    assert collect_tuples(neighbours_df) == brute_force_knn(queries, codes, 5)


def test_empty_queries_or_codes_return_no_rows(spark):
    codes_df = create_codes_df(spark, {1: b"a"})
    empty_df = create_codes_df(spark, {})
    assert (
        find_nearest_codes(codes_df, empty_df).isEmpty()
        and find_nearest_codes(empty_df, codes_df).isEmpty()
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -0.0, 3.0]]
    df = create_df(spark, [{"x": vector} for vector in vectors], "x array<float>")
    assert collect_tuples(df.select(sign_code("x"))) == [
        (None,),
        (b"\0",),
        (b"\x86\x80",),
    ]


def test_search_job_matches_reference_sql(spark, sample_dir):
    neighbours_df = jobs.search_nearest_codes(spark, sample_dir)
    assert_matches_sql(neighbours_df, jobs_sql.NEAREST_CODES, sample_dir)
