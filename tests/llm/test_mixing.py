"""Test that source mixing meets the entropy target or epoch limit, and per-source token budgets."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import create_df, read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.mixing import MixTarget, mix_sources, solve_exponent

SIZES = np.array([1e3, 1e5, 1e8])
SOURCES = np.array([3.0, 2.0, 1.0])
SCHEMA = "doc_id long, source string, size long, block string, weight string"
ROWS = [
    {"doc_id": doc_id, "source": source, "size": 1 + doc_id * 7 % 40, "block": "x"}
    for doc_id, source in enumerate(
        ["web"] * 1500 + ["books"] * 300 + [None] * 150 + [""] * 150
    )
]


def weights(exponent):
    return np.repeat(SIZES**exponent / (SOURCES @ SIZES**exponent), SOURCES.astype(int))


def test_exponent_meets_entropy_target():
    source_weights = weights(
        solve_exponent(SIZES, SOURCES, MixTarget(0.7, max_epochs=1e9))
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(0.7 * math.log(6))


def test_max_epochs_takes_precedence_over_entropy_target():
    source_weights = weights(
        solve_exponent(SIZES, SOURCES, MixTarget(0.7, max_epochs=4, budget=2))
    )
    assert source_weights[0] * 2 * (SOURCES @ SIZES) / SIZES[0] == pytest.approx(4)


def test_exponent_is_one_when_entropy_target_is_already_met():
    assert solve_exponent(SIZES, SOURCES, MixTarget(entropy=0.0)) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)


@pytest.mark.parametrize(
    "target", [MixTarget(0.95), MixTarget(1.0, max_epochs=1, budget=0.5)]
)
def test_samples_documents_evenly_within_source_budgets(spark, target):
    invalid_rows = [
        {"source": "web", "size": 5},
        {"doc_id": -1},
        {"doc_id": -2, "size": 0},
    ]
    docs = create_df(spark, ROWS + ROWS[:9] + invalid_rows, SCHEMA)
    mixed_df = mix_sources(docs, "size", target)
    samples = mixed_df.collect()
    total_tokens = sum(row["size"] for row in ROWS)
    weight_by_source = {sample.source: sample.weight for sample in samples}
    assert (
        sum(weight_by_source.values()) == pytest.approx(1)
        and len(weight_by_source) == 4
    )
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    counts = Counter(sample.doc_id for sample in samples)
    for source, weight in weight_by_source.items():
        source_samples = [sample for sample in samples if sample.source == source]
        sampled_tokens = sum(sample.n_tokens for sample in source_samples)
        assert -1 <= weight * target.budget * total_tokens - sampled_tokens < 41
        first_half_tokens = sum(
            sample.n_tokens for sample in source_samples if sample.position < 0.5
        )
        assert first_half_tokens / sampled_tokens == pytest.approx(0.5, abs=0.15)
        repeat_counts = [
            counts[row["doc_id"]] for row in ROWS if row["source"] == source
        ]
        assert (
            max(repeat_counts) - min(repeat_counts) <= 1
            and max(repeat_counts) <= target.max_epochs
        )
    assert collect_tuples(
        mix_sources(docs.repartition(5), "size", target)
    ) == collect_tuples(mixed_df)


@pytest.mark.parametrize(("books", "least", "most"), [(450, 900, 999), (1, 800, 800)])
def test_fill_retains_small_source_and_meets_minimum_budget(spark, books, least, most):
    docs = spark.range(1000).selectExpr(
        "id as doc_id", f"if(id < {books}, 'books', 'web') as source", "1 as size"
    )
    samples = mix_sources(
        docs, "size", MixTarget(max_epochs=1, budget=0.8, fill=True)
    ).collect()
    assert Counter(sample.source for sample in samples)["books"] == books
    assert least <= len({sample.doc_id for sample in samples}) == len(samples) <= most
    [weight] = {sample.weight for sample in samples if sample.source == "books"}
    assert books / weight == pytest.approx(len(samples), abs=1)


def test_blocks_are_reshuffled_each_epoch(spark):
    mixed_df = mix_sources(
        create_df(spark, ROWS[:400], SCHEMA), "size", MixTarget(budget=2)
    )
    block_positions = collect_tuples(
        mixed_df.select("epoch", "position", "block").distinct()
    )
    block_positions.sort()
    first_order, second_order = (
        [block for block_epoch, _, block in block_positions if block_epoch == epoch]
        for epoch in (0, 1)
    )
    assert mixed_df.count() == 800
    assert (
        sorted(first_order) == sorted(second_order) == list(range(20))
        and first_order != second_order
    )


def test_mixing_job_token_counts_match_tokenizer(spark, sample_dir, plain_ids):
    rows = read_table_rows(sample_dir, "documents")
    encoded_texts = plain_ids([row["text"] for row in rows])
    token_counts = {
        row["doc_id"]: len(token_ids) for row, token_ids in zip(rows, encoded_texts)
    }
    samples = jobs.mix_by_temperature(spark, sample_dir).collect()
    assert all(sample.n_tokens == token_counts[sample.doc_id] for sample in samples)
    assert (
        0.95
        < sum(sample.n_tokens for sample in samples) / sum(token_counts.values())
        <= 1
    )
    source_weights = np.array(
        list({sample.source: sample.weight for sample in samples}.values())
    )
    assert -source_weights @ np.log(source_weights) == pytest.approx(
        0.999 * math.log(len(source_weights))
    )
