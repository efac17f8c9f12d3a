"""Tests for CSV ingestion and for file and table fingerprints."""

import gzip
import hashlib
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    make_filing,
    create_df,
    with_record_ids,
    get_physical_plan,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import DataError
from wellcast.operators.fingerprints import compute_table_fingerprints
from wellcast.plans import analytics, ingest, ingest_sql
from wellcast.session import session_setting
from wellcast.sources.csv_files import MULTI_LINE_SETTING, read_csv_lines
from wellcast.sources.documents import PublishedDocument
from wellcast.sources.tables import read_filings


def test_loads_csv_files_into_table_for_downstream_jobs(spark, data_dir, output_dir):
    # Synthetic input files with one out-of-range month and one non-numeric volume.
    crlf_csv = "mes,anio,idpozo,prod_pet\r\n2,2024,007,4.5\r\n13,2024,8,1\r\n"
    different_schema_csv = "idpozo,anio,prod_pet\n9,2023,2\n9,2023,mucho\n"
    Path(data_dir, "b.csv").write_text(crlf_csv)
    Path(data_dir, "a.csv").write_text(different_schema_csv, "utf-8-sig")
    expected = [(1, "a.csv", 2, "9", None), (2, "b.csv", 2, "007", 2)]
    columns = ["registro_id", "file_name", "line_no", "idpozo", "mes"]

    assert (
        collect_tuples(
            ingest.load_production_table(spark, data_dir, output_dir), *columns
        )
        == expected
    )
    assert collect_tuples(
        read_output_rows(spark, output_dir, "quarantine"), "reason", "line_text"
    ) == [
        ("bad_value", "9,2023,mucho"),
        ("mes_range", "13,2024,8,1"),
    ]
    summary = PublishedDocument(spark, f"{output_dir}/summary").read()
    assert summary == {"stored_rows": 2, "quarantined_rows": 2}
    assert collect_tuples(
        spark.sql("SELECT cantidad_pozos FROM vw_produccion_cuenca")
    ) == [(2,)]
    yearly_df = analytics.production_by_year(spark, output_dir)
    assert collect_tuples(yearly_df) == [(2023, 2.0, None), (2024, 4.5, None)]

    with pytest.raises(DataError, match="mucho"):
        ingest.load_production_table(spark, data_dir, output_dir, strict=True)
    assert (
        collect_tuples(read_output_rows(spark, output_dir, "produccion"), *columns)
        == expected
    )

    Path(data_dir, "a.csv").write_text("idpozo\n")
    assert collect_tuples(
        ingest.load_production_table(spark, data_dir, output_dir), "idpozo"
    ) == [("007",)]


def test_load_fails_when_directory_has_no_csv_files(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        ingest.load_production_table(spark, data_dir)


def test_line_numbers_are_preserved_across_file_splits(spark, data_dir):
    for name in ("a.csv", "b.csv"):
        Path(data_dir, name).write_text("".join(f"{name} {n}\n" for n in range(1, 501)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        lines = collect_tuples(read_csv_lines(spark, data_dir))
    assert lines == [
        (name, n, f"{name} {n}") for name in ("a.csv", "b.csv") for n in range(1, 501)
    ]


def test_multiline_csv_fields_are_parsed_only_when_enabled(spark, data_dir):
    Path(data_dir, "produccion.csv").write_text(
        "observaciones,mes,idpozo,tef,fecha_data\n"
        '"a ""b""\nc",3.0,01,1e1,2024-03-31\n'
        "NA,13,,inf,x\n"
    )
    with pytest.raises(DataError, match=MULTI_LINE_SETTING):
        read_filings(spark, data_dir)
    multiline_session = spark.newSession()
    multiline_session.conf.set(MULTI_LINE_SETTING, "true")
    assert collect_tuples(read_filings(multiline_session, data_dir)) == [
        (1, 3, "01", 10.0, 'a "b"\nc', date(2024, 3, 31)),
        (2, 13, None, None, None, None),
    ]


def test_large_csv_is_read_into_multiple_partitions(spark, data_dir, caplog):
    lines = [f'{n},"{n if n % 100 else "many"}"\n' for n in range(1, 501)]
    Path(data_dir, "produccion.csv").write_text("".join(["idpozo,prod_pet\n", *lines]))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        filings_df = read_filings(spark, data_dir)
    assert filings_df.rdd.getNumPartitions() > 5
    assert collect_tuples(filings_df) == [
        (n, str(n), n if n % 100 else None) for n in range(1, 501)
    ]
    assert "{'prod_pet': 5}" in caplog.text


def test_parsed_csv_supports_column_pruning_and_predicate_pushdown(spark, data_dir):
    Path(data_dir, "produccion.csv").write_text(
        "idpozo,mes,observaciones\na,1,x\nb,2,y\n"
    )
    february_df = (
        read_filings(spark, data_dir).filter("mes = 2").select("registro_id", "idpozo")
    )
    plan = get_physical_plan(february_df)
    assert "EqualTo(mes,2)" in plan and "observaciones" not in plan
    assert collect_tuples(february_df) == [(2, "b")]


def test_every_input_file_is_loaded_or_reported_as_skipped(spark, tmp_path, output_dir):
    input_dir = tmp_path / "in box"
    content = b"idpozo\nw\n"
    csv_names = ["B.CSV", "c d+é%41.csv", "day=1/p.csv", "day=2/p.csv", "f.csv.gz"]
    for name in [*csv_names, "notes.txt"]:
        (input_dir / name).parent.mkdir(exist_ok=True)
        (input_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    with pytest.raises(DataError, match="notes.txt"):
        ingest.load_production_table(spark, str(input_dir), output_dir, strict=True)
    loaded_df = ingest.load_production_table(spark, str(input_dir), output_dir)
    assert collect_tuples(loaded_df, "registro_id", "file_name") == list(
        enumerate(csv_names, 1)
    )
    assert collect_tuples(read_output_rows(spark, output_dir, "unread_files")) == [
        ("notes.txt", len(content))
    ]


def test_file_fingerprints_hash_raw_bytes(spark, data_dir, monkeypatch):
    monkeypatch.setattr("wellcast.sources.files.WHOLE_FILE_BYTES", 100)
    contents = {
        "a.csv": b"x\n1\n",
        "b.csv": b"x\r\n1\r\n",
        "c.csv": b"\xef\xbb\xbfx\n1\n",
        "d.csv": b"x\n1\n",
        "large one.csv": b"x\r\n" * 500_000,
    }
    for name, content in contents.items():
        Path(data_dir, name).write_bytes(content)
    fingerprints_df = ingest.fingerprint_csv_files(spark, data_dir)
    assert collect_tuples(fingerprints_df.drop("first_copy")) == [
        (name, data.count(b"\n"), len(data), hashlib.sha256(data).hexdigest())
        for name, data in contents.items()
    ]
    duplicates_df = fingerprints_df.filter("first_copy != file_name")
    assert collect_tuples(duplicates_df, "file_name", "first_copy") == [
        ("d.csv", "a.csv")
    ]


def test_strict_constraints_allow_nulls_and_tef_above_month_length(spark, data_dir):
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, None, 1.0, tef=40.0)]),
    )
    assert ingest.check_constraint_violations(spark, data_dir, strict=True).isEmpty()
    write_table(
        data_dir,
        "produccion",
        with_record_ids([make_filing("a", 2024, 13, 1.0)], first_id=2),
    )
    with pytest.raises(DataError, match="'mes': 13"):
        ingest.check_constraint_violations(spark, data_dir, strict=True)


def test_large_files_are_hashed_block_by_block(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("wellcast.operators.fingerprints.WHOLE_FILE_BYTES", 500)
    fingerprints_df = ingest.fingerprint_csv_files(spark, awkward_dir)
    assert_matches_sql(fingerprints_df, ingest_sql.FILE_FINGERPRINTS, awkward_dir)


def test_table_fingerprint_depends_only_on_content(spark):
    filing_a = make_filing("a", 2024, 1, 1.0, sigla="x")
    filing_b = make_filing("b", 2024, 1, 2.0)

    def compute_fingerprints(*january_filings):
        df = create_df(
            spark,
            with_record_ids([*january_filings, make_filing("a", None, None, 1.0)]),
            "produccion",
        )
        monthly_df = compute_table_fingerprints(
            df.repartition(len(january_filings)), ["anio", "mes"]
        )
        return [
            fingerprint
            for _, fingerprint in collect_tuples(monthly_df, "mes", "fingerprint")
        ]

    undated_hash, january_hash = compute_fingerprints(filing_a, filing_b)
    assert compute_fingerprints(filing_b, filing_a) == [undated_hash, january_hash]
    variants = [
        compute_fingerprints(filing_a, filing_b, filing_a, filing_a),
        compute_fingerprints(filing_a, {**filing_b, "sigla": ""}),
        compute_fingerprints({**filing_a, "sigla": "X"}, filing_b),
        compute_fingerprints({**filing_a, "sigla": None, "formprod": "x"}, filing_b),
        compute_fingerprints(
            {**filing_a, "prod_pet": 2.0}, {**filing_b, "prod_pet": 1.0}
        ),
    ]
    assert {variant[0] for variant in variants} == {undated_hash}
    assert (
        len({undated_hash, january_hash, *(variant[1] for variant in variants)})
        == len(variants) + 2
    )


def test_month_fingerprints_cover_the_dataset(spark, awkward_dir):
    month_rows = ingest.fingerprint_table_months(spark, awkward_dir).collect()
    [dataset_row] = ingest.fingerprint_dataset(spark, awkward_dir).collect()
    assert sum(row.registros for row in month_rows) == dataset_row.registros
    digests = {bytes.fromhex(row.fingerprint) for row in [dataset_row, *month_rows]}
    assert [len(digest) for digest in digests] == [32] * (len(month_rows) + 1)
