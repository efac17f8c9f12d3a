"""Test the corpus pipeline end to end, and check that every job handles empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_low_quality_text,
    make_prose,
    save_table,
)
from tests.support import create_df, collect_tuples
from wellcast.cli import find_jobs, main
from wellcast.llm import jobs

# Dummy token for testing, not a real credential.
FAKE_SECRET = "9f2c41d07be3a85561c0fe74d92ab3860e15c7fa"


def test_pipeline_end_to_end(spark, data_dir, output_dir, plain_ids):
    clean = {doc_id: make_prose(doc_id, 40 + doc_id * 3) for doc_id in range(200)}
    clean[0] += f' token = "{FAKE_SECRET}"'
    low_quality = {
        doc_id: make_low_quality_text(doc_id, 120) for doc_id in range(200, 260)
    }
    duplicates = {
        300: clean[150],
        301: f"{clean[150]} More.",
        302: clean[160].replace(" ", "  ", 1),
    }
    texts = clean | low_quality | duplicates | dict(enumerate(EDGE_CASE_TEXTS, 400))
    rows = [
        {**row, "score": "x"}
        for row in make_document_rows(texts, ["books", "web", "web", None])
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean)}
        for doc_id in clean | low_quality
    ]
    extra_fields = "score string, id int, `meta.rank` int, tags map<string, string>"
    save_table(
        data_dir, "documents", rows + rows[:5], f"{DOCUMENTS_SCHEMA}, {extra_fields}"
    )
    save_table(data_dir, "labels", labels, LABELS_SCHEMA)

    packed_rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    assert {doc_id for doc_id in filtered if doc_id < 400} == {*clean, *duplicates}
    assert set(deduplicated) == set(filtered) - set(duplicates) and stage_dfs[
        1
    ].count() == len(deduplicated)
    assert redacted == deduplicated | {0: clean[0].replace(FAKE_SECRET, "[SECRET]")}
    assert mixed.items() < redacted.items()
    counts_before, counts_after = (
        dict(df.groupBy("source").count().collect()) for df in stage_dfs[2:]
    )
    assert (
        counts_after["web"] / counts_before["web"]
        < 0.8
        < counts_after["books"] / counts_before["books"]
    )
    token_counts = Counter()
    for piece in packed_rows:
        token_counts[piece.doc_id] += len(piece.ids) // 4
    assert token_counts == dict(zip(mixed, map(len, plain_ids(mixed.values()))))


@pytest.mark.parametrize("sources", [["web"], ["books", "web", None]])
def test_mix_leaves_balanced_corpus_unchanged(spark, data_dir, sources):
    rows = make_document_rows([make_prose(seed, 60) for seed in range(150)], sources)
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    assert collect_tuples(corpus_pipeline.mix(spark, docs, data_dir)) == collect_tuples(
        docs
    )


@pytest.mark.parametrize(
    "job",
    [*find_jobs([jobs]).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_jobs_return_no_rows_for_empty_tables(spark, data_dir, job):
    save_table(data_dir, "documents", [], DOCUMENTS_SCHEMA)
    save_table(data_dir, "labels", [], LABELS_SCHEMA)
    save_table(data_dir, "pages", [], "page_id long, url string")
    save_table(data_dir, "embeddings", [], "vec_id long, embedding array<float>")
    assert job(spark, data_dir).collect() == []


def test_jobs_run_from_the_command_line(spark, data_dir, capsys):
    save_table(
        data_dir,
        "documents",
        make_document_rows(["a" * 12, "a" * 12]),
        DOCUMENTS_SCHEMA,
    )
    main(
        ["cut_repeated_passages", "--data-dir", data_dir, "--min-length", "10"], [jobs]
    )
    assert "|1|12|12|1|" in capsys.readouterr().out.replace(" ", "")
