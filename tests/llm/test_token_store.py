"""Test Parquet round trips and partial reads of stored token ids."""

import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_prose,
    make_dirty_documents,
)
from tests.support import get_physical_plan, read_table_rows, collect_tuples
from wellcast.llm import jobs
from wellcast.llm.token_store import StorageLayout, TokenStore
from wellcast.session import session_setting

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_prose(0, 40_000),
    *[make_prose(seed, 150) for seed in range(600)],
]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_round_trip(spark, encoder, plain_ids, output_dir, encoding, stored_as):
    doc_ids = [3 * i - 10 for i in range(len(TEXTS))]
    docs_df = make_dirty_documents(
        documents(spark, dict(zip(doc_ids, TEXTS))), "ids", "shard"
    ).repartition(3)
    layout = StorageLayout(encoding, row_group_bytes=2**15, page_bytes=2**13)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        TokenStore.write(docs_df, encoder, output_dir, layout)

    store = TokenStore.open(spark, output_dir)
    ids = plain_ids(TEXTS)
    offsets = [0, *accumulate(map(len, ids))]
    assert collect_tuples(store.documents()) == list(
        zip(doc_ids, offsets, map(len, ids), ids)
    )
    flat_ids = list(chain.from_iterable(ids))
    for start, end in [
        (0, 1),
        (5, 5),
        (store.starts[1] - 7, store.starts[3] + 2),
        (9, 10**9),
    ]:
        chunks = collect_tuples(store.token_range(start, end), "start", "ids")
        assert (
            list(chain.from_iterable(chunk for _, chunk in chunks))
            == flat_ids[start:end]
        )

    files = [
        pq.ParquetFile(path)
        for path in sorted(Path(output_dir, "tokens").glob("*.parquet"))
    ]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == doc_ids
    column = files[-1].metadata.row_group(0).column(4)
    assert (
        stored_as in column.encodings
        and column.has_column_index
        and column.has_offset_index
    )
    assert sum(file.num_row_groups for file in files) > len(files) > 1


def test_metadata_query_prunes_ids_column(spark, encoder, output_dir):
    store = TokenStore.write(documents(spark, ["a b", "c"]), encoder, output_dir)
    plan = get_physical_plan(store.documents().filter("doc_id = 1").select("n_tokens"))
    assert (
        "EqualTo(doc_id,1)" in plan and "struct<doc_id:bigint,n_tokens:bigint>" in plan
    )


def test_token_range_pushes_down_both_bounds(spark, encoder, output_dir):
    store = TokenStore.write(
        documents(spark, ["a b", "c d", "e f"]), encoder, output_dir
    )
    range_df = store.token_range(3, 6)
    plan = get_physical_plan(range_df)
    assert (
        "GreaterThan(end_in_shard,3)" in plan and "LessThan(start_in_shard,6)" in plan
    )
    assert collect_tuples(range_df, "doc_id", "start", "n_tokens") == [(1, 3, 3)]


def test_opening_incomplete_store_or_overwriting_raises(spark, encoder, output_dir):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, output_dir)
    assert (
        TokenStore.write(documents(spark, []), encoder, output_dir)
        .token_range(0, 9)
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(documents(spark, ["a"]), encoder, output_dir)


def test_job_reports_stored_offsets_counts_and_checksums(spark, sample_dir, plain_ids):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    doc_ids, texts = zip(*rows)
    ids = plain_ids(texts, jobs.WORD_TOKENIZER)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(doc_ids, [0, *accumulate(map(len, ids))], map(len, ids), checksums)
    assert collect_tuples(jobs.store_token_ids(spark, sample_dir)) == list(expected)
