"""Test that writes to published tables and documents are atomic and affect only targeted data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples, count_written_rows
from wellcast.errors import ConcurrentWriteError
from wellcast.sources import published
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.published import PublishedTable, publish
from wellcast.workspace import get_shared_dir

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    def build_df(*values):
        records = [dict(zip(["key", "month", "x"], row)) for row in values]
        return create_df(spark, records, "key string, month date, x int")

    return build_df


@pytest.fixture
def open_table(spark, output_dir):
    return lambda: PublishedTable(spark, output_dir, F.col("month"))


def test_failed_write_preserves_existing_rows(rows, open_table):
    open_table().replace(rows(("a", JANUARY, 1)))
    error_expr = F.raise_error("key").cast("int")
    failing_df = rows(("b", JANUARY, 2)).repartition(2).withColumn("x", error_expr)
    with pytest.raises(PySparkException):
        open_table().replace(failing_df)
    assert collect_tuples(open_table().read()) == [("a", JANUARY, 1)]


def test_reads_have_snapshot_isolation(rows, open_table):
    table = open_table()
    table.replace(rows(("a", None, 1)))
    snapshot_df, [old_dir] = table.read(), table.folders()
    table.replace(rows(("b", MARCH, 2)))
    assert table.superseded_folders() == [str(Path(old_dir).parent)]
    table.replace(rows())
    assert collect_tuples(snapshot_df) == [("a", None, 1)]
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(rows, open_table):
    table = open_table()
    table.replace(
        rows(("a", JANUARY, 1), ("a", FEBRUARY, 2), ("b", FEBRUARY, 3), ("a", MARCH, 4))
    )
    january_dirs = table.folders(["2024-01-01"])
    changes_df = rows(("a", FEBRUARY, 20), ("c", FEBRUARY, 5))
    table.upsert(changes_df, ["key", "month"], deleting=rows(("a", MARCH, None)))
    assert collect_tuples(open_table().read(), "key", "x") == [
        ("a", 1),
        ("a", 20),
        ("b", 3),
        ("c", 5),
    ]
    assert table.folders(["2024-01-01"]) == january_dirs


def test_sparse_upserts_write_only_changed_rows_until_compaction(
    spark, rows, open_table, output_dir, monkeypatch
):
    keys = ["key", "month"]
    months = [JANUARY, FEBRUARY, MARCH]
    history_df = spark.range(5000).select(
        F.col("id").cast("string").alias("key"), F.explode(F.lit(months)), F.hash("id")
    )
    open_table().replace(history_df.toDF("key", "month", "x"))
    open_table().upsert(rows(*[("7", month, 1) for month in months]), keys)
    open_table().upsert(
        rows(("7", JANUARY, 2)), keys, deleting=rows(("7", MARCH, None))
    )
    expected = [("7", JANUARY, 2), ("7", FEBRUARY, 1)]
    assert collect_tuples(open_table().read().filter("key = '7'")) == expected
    assert count_written_rows(output_dir, "") == 15_000 + 5

    monkeypatch.setattr(published, "MAX_CHANGED_SHARE", 0.01)
    open_table().upsert(rows(("new", MARCH, 3)), keys)
    assert (
        len(open_table().folders([str(MARCH)]))
        == 1
        < len(open_table().folders([str(JANUARY)]))
    )
    assert collect_tuples(open_table().read().filter("key = '7'")) == expected
    assert open_table().read().count() == 15_000


def test_compaction_skips_large_directory(spark, output_dir, monkeypatch):
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PERIOD", 2)
    table = PublishedTable(spark, output_dir)
    for batch_id, size in enumerate((50_000, 1, 1)):
        table.append(spark.range(size).coalesce(1), batch_id)
    assert (len(table.folders()), table.read().count()) == (2, 50_002)
    assert count_written_rows(output_dir, "") == 50_004


def test_overwrite_rejects_rows_outside_target_partitions(rows, open_table):
    with pytest.raises(ValueError, match="2024-02-01"):
        open_table().replace_periods(rows(("a", FEBRUARY, 1)), ["2024-01-01"])


def test_append_skips_replayed_batches_and_compacts_small_batches(
    rows, open_table, monkeypatch
):
    monkeypatch.setattr(published, "MAX_FOLDERS_PER_PERIOD", 2)
    for batch_id in (0, 0, 1, 2, 2):
        open_table().append(rows(("a", JANUARY, batch_id)), batch_id)
    assert collect_tuples(open_table().read(), "x") == [(0,), (1,), (2,)]
    assert len(open_table().folders()) == 1


def test_stale_writer_raises_concurrent_write_error(rows, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.replace(rows(("a", JANUARY, 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(rows(("b", JANUARY, 2)))
    assert collect_tuples(open_table().read(), "key") == [("a",)]


def test_read_raises_for_missing_table(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_csv_round_trip_preserves_strings(rows, output_dir):
    input_df = rows(
        *[(text, JANUARY, 1) for text in (" padded ", 'a,"b"\nc', "", None)]
    )
    assert collect_tuples(publish(input_df, output_dir, "csv")) == collect_tuples(
        input_df
    )


def test_documents_retain_previous_versions(spark, output_dir):
    document = PublishedDocument(spark, output_dir)
    assert document.read() is None
    document.publish({"año": JANUARY})
    document.publish({"año": None})
    assert (document.read(1), document.read()) == ({"año": "2024-01-01"}, {"año": None})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("settings", [{}, {"spark.checkpoint.dir": "hdfs:///shared"}])
def test_local_mode_falls_back_only_if_checkpoint_dir_is_unset(settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(SimpleNamespace(sparkContext=context, conf=settings))
    assert checkpoint_dirs == [shared_dir]
    assert shared_dir == "hdfs:///shared" if settings else Path(shared_dir).is_dir()
