"""Test that CSV and JSON parsing matches Python's standard library parsers.

All inputs are synthetic: either randomly generated text or randomly corrupted valid text.
"""

import csv
import io
import json
import random
import re

from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_feature_row, create_df, collect_tuples
from wellcast.functions.csv_text import parse_csv_fields
from wellcast.operators.metric_audit import audit_reports
from wellcast.operators.requests import explode_request_items, parse_requests


def parse_csv_lines(spark, lines):
    numbered_lines = [{"n": n, "line": line} for n, line in enumerate(lines)]
    lines_df = create_df(spark, numbered_lines, "n int, line string")
    return [
        fields
        for _, fields in collect_tuples(lines_df, "n", parse_csv_fields(F.col("line")))
    ]


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(5)
    alphabet = 'ab,,"" \\\t\r\0#\N{LINE SEPARATOR}\N{OIL DRUM}'
    records = [
        [
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        for _ in range(3000)
    ]
    records += [['x"' * 200_000, ","], ['"'] * 50_000]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    assert parse_csv_lines(spark, lines) == records


def test_malformed_csv_quoting_returns_null(spark):
    lines = ['"', 'a,"b', 'a"b,c', '"a"b', '"a" ,b', ' "a"', '"a""', '"""']
    assert parse_csv_lines(spark, lines) == [None] * len(lines)


def test_fuzzed_payload_parsing_matches_json_module(spark):
    rng = random.Random(6)
    valid_json = json.dumps(
        [make_feature_row(tef_lag1="30.5"), {"cuenca": "a", "tef_lag1": 12}, 3]
    )
    payloads = []
    for _ in range(4000):
        offset = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ \n\t0-.e/'])
        payloads.append(
            valid_json[:offset] + inserted + valid_json[offset + rng.randrange(3) :]
        )

    def parse_number(value):
        is_decimal_string = isinstance(value, str) and re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)", value
        )
        return (
            float(value) if is_decimal_string or type(value) in (int, float) else None
        )

    expected = []
    for request_id, payload in enumerate(payloads):
        try:
            batch = json.loads(payload)
        except ValueError:
            continue
        for item_no, item in enumerate(batch, 1):
            fields = item if isinstance(item, dict) else {}
            basin = (
                fields.get("cuenca") if isinstance(fields.get("cuenca"), str) else None
            )
            expected.append(
                (request_id, item_no, parse_number(fields.get("tef_lag1")), basin)
            )

    requests = [
        {"request_id": request_id, "endpoint": "/predict/batch", "payload": payload}
        for request_id, payload in enumerate(payloads)
    ]
    items_df = explode_request_items(
        parse_requests(create_df(spark, requests, "score_requests"))
    )
    assert_same_rows(
        collect_tuples(items_df, "request_id", "item_no", "tef_lag1", "cuenca"),
        expected,
    )


def test_extracts_last_complete_metrics_from_long_log(spark):
    log = ["epoch done\n" * 50_000, "MAE: 1 RMSE: 2 R²: 0.5"]
    log += ["\n" * 50_000, "MAE: 8 RMSE: 9\n" * 50_000]
    cells_df = create_df(
        spark, [{"notebook_id": 1, "cell_index": 0, "fragments": log}], "notebook_cells"
    )
    report = {"report_id": 1, "notebook_id": 1, "source_cells": {"with_lag1": 0}}
    audit_df = audit_reports(create_df(spark, [report], "published_metrics"), cells_df)
    assert audit_df.filter("section = 'with_lag1'").first().observed == [1, 2, 0.5]
