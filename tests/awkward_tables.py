"""Generate a small edge-case dataset with many nulls, ties, duplicates and malformed strings.

All data is synthetic, including the corrupted lines and payloads.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import make_feature_row, make_filing, with_record_ids, write_table
from wellcast.schema import FEATURES, CATEGORICAL_FEATURES, LAG_COLUMNS, SOURCE_COLUMNS

WELL_IDS = [
    "123",
    "0123",
    "123 ",
    "",
    "  ",
    "\t",
    "<NULL>",
    None,
    *(f"w{n}" for n in range(16)),
]
MONTHS = [
    (year, month) for year in (2023, 2024) for month in range(1, 13) if month != 8
]
INVALID_MONTHS = [
    (None, 3),
    (2024, None),
    (2024, 0),
    (2024, 13),
    (24, 5),
    (2**31 - 1, 12),
    (999, 12),
]

# Labels that differ only in case, padding or Unicode form, or sort differently in UTF-16.
TEXTS = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    " ",
    "<NA>",
    "nan",
    "\xe9",
    "e\N{COMBINING ACUTE ACCENT}",
]
TEXTS += ["\N{FULLWIDTH LATIN SMALL LETTER A}", "\N{OIL DRUM}", 'b,"c"', None]

MODELS = ["random_forest", "hist_gradient_boosting", "persistencia", "Random_Forest"]
MONDAY = datetime(2026, 1, 5)


def write_edge_case_tables(data_dir, seed=7):
    """Write all edge-case tables to ``data_dir`` and return its path."""
    rng = random.Random(seed)
    filings = [_random_filing(rng, MONTHS) for _ in range(900)]
    cells, reports = _generate_notebooks_and_reports(rng)
    tables = {
        "produccion": with_record_ids(filings + filings[:20]),
        "monthly_updates": _generate_updates(rng),
        "csv_lines": _generate_csv_lines(rng),
        "forecast_log": _generate_forecasts(rng),
        "model_bundles": [_random_bundle(rng, bundle_id) for bundle_id in range(40)],
        "score_rows": _generate_score_rows(rng),
        "score_requests": _generate_requests(rng),
        "notebook_cells": cells,
        "published_metrics": reports,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(data_dir, name, rows[part::2])
    return str(data_dir)


def _random_volume(rng):
    typical_volume = round(rng.expovariate(1 / 200), 2)
    return rng.choice(
        [
            None,
            -3.5,
            0.0,
            0.0,
            10.0,
            100.0,
            500.0,
            5000.0,
            7000.0,
            *[typical_volume] * 12,
        ]
    )


def _random_filing(rng, months):
    year, month = rng.choice(months if rng.random() < 0.95 else INVALID_MONTHS)
    string_columns = [
        *CATEGORICAL_FEATURES,
        "idempresa",
        "empresa",
        "formacion",
        "tipo_de_recurso",
        "observaciones",
    ]
    return make_filing(
        rng.choice(WELL_IDS),
        year,
        month,
        _random_volume(rng),
        tef=rng.choice([None, -1.0, 0.0, 12.5, 30.0, 31.0, 31.0, 45.0]),
        iny_gas=rng.choice([None, 0.0]),
        profundidad=rng.choice([None, 0.0, 1500.0]),
        fechaingreso=rng.choice([None, date(2024, 2, 29)]),
        **{name: _random_volume(rng) for name in ("prod_gas", "prod_agua", "iny_agua")},
        **{name: rng.choice(TEXTS) for name in string_columns},
    )


def _generate_updates(rng):
    months = [*MONTHS[-6:], (2024, 8), (2025, 1)]
    updates = [
        {
            **_random_filing(rng, months),
            "update_id": n,
            "sent_at": MONDAY + timedelta(rng.randrange(3)),
        }
        for n in range(250)
    ]
    return updates + updates[:30]


def _format_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_csv_lines(rng):
    def generate_file_lines(header):
        filings = [_random_filing(rng, MONTHS) for _ in range(25)]
        return [
            _format_csv_line(header),
            *(_format_csv_line(map(row.get, header)) for row in filings),
        ]

    float_cases = ["1e3", '"1,5"', " 1", "1 ", "+2.50", ".5", "5.", "-", "inf", "1d"]
    float_cases += ["NA", '"NA"', "na"]
    integer_cases = ["3.0", "+3", "03", "2147483648", "0", "marzo", "null"]
    date_cases = [
        "2023-02-29",
        "2024-02-29",
        "2024-2-9",
        "0000-01-01",
        "2024-02-29 ",
        "None",
    ]
    quoting_cases = ['"open', 'mid"dle', '"a"b', '""', '""""', '"a,""b"""', "x,y"]
    files = {
        "plain.csv": generate_file_lines(SOURCE_COLUMNS),
        "Reversed.csv": generate_file_lines(SOURCE_COLUMNS[::-1]),
        "odd_names.csv": generate_file_lines(
            ["mes", "IDPOZO", "mes", "x,y", " tef", "prod_pet"]
        ),
        "header_only.csv": [",".join(SOURCE_COLUMNS)],
        "no_header.csv": ["", "a", "a,b", ""],
        "values.csv": [
            "\N{BYTE ORDER MARK}" + '"prod_pet",mes,fecha_data,sigla',
            "prod_pet,mes,fecha_data,sigla",
            "",
            "1,2",
            *(f"{text},1,," for text in float_cases),
            *(f"1,{text},," for text in integer_cases),
            *(f"1,1,{text}," for text in date_cases),
            *(f"1,1,,{text}" for text in quoting_cases),
        ],
    }
    files["again.csv"] = files["plain.csv"]
    return [
        {"file_name": name, "line_no": 7 * index - 10, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_forecasts(rng):
    forecasts = []
    for forecast_id in range(5000):
        year, month = rng.choice([*MONTHS[-11:], (2024, 13), (24, 5)])
        prediction = rng.gauss(150, 200)
        forecasts.append(
            {
                "forecast_id": forecast_id,
                "issued_at": MONDAY,
                "modelo": (
                    rng.choice(MODELS) if forecast_id > 3 else f"rare_{forecast_id}"
                ),
                "bundle_id": rng.choice([None, *range(42)]),
                "idpozo": rng.choice(WELL_IDS),
                "anio": year,
                "mes": month,
                "prod_pet_lag1": rng.choice([nan, inf, *[_random_volume(rng)] * 18]),
                "predicha": rng.choice(
                    [None, nan, -inf, 0.125, 0.375, *[prediction] * 25]
                ),
            }
        )
    return forecasts


def _random_bundle(rng, bundle_id):
    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def make_lag_group():
        edges = [None, 0.0, 10.0, 100.0]
        bounds = {"lower_lag": rng.choice(edges), "upper_lag": rng.choice(edges)}
        return maybe_null(
            {**bounds, "radius": maybe_null(float(rng.randrange(300))), "records": 100}
        )

    interval = {
        "method_name": maybe_null("conformal"),
        "coverage_target": maybe_null(0.9),
        "global_radius": maybe_null(250.0),
        "lag_groups": maybe_null([make_lag_group() for _ in range(rng.randrange(5))]),
    }
    trained_until = rng.choice([None, date(2023, 1, 1), date(2023, 2, 15)])
    return {
        "bundle_id": bundle_id,
        "is_bare": bundle_id % 8 == 0,
        "artifact_schema_version": maybe_null(rng.choice([1, 1, 1, 2])),
        "model_path": maybe_null(rng.choice(["", "models/m"])),
        "can_predict": maybe_null(rng.random() < 0.9),
        "features": maybe_null(rng.choice([[], FEATURES])),
        "metadata": maybe_null(
            {"selected_model": maybe_null("m"), "trained_until": trained_until}
        ),
        "prediction_interval": rng.choice([None, interval, interval]),
        "residual_quantiles": rng.choice(
            [None, {"lower_q": maybe_null(-4.0), "upper_q": maybe_null(6.0)}]
        ),
    }


def _generate_score_rows(rng):
    rows = []
    for row_id in range(300):
        row = make_feature_row(
            **{name: rng.choice(TEXTS[:5]) for name in CATEGORICAL_FEATURES}
        )
        row["prod_pet_lag1"] = _random_volume(rng)
        if row_id % 2:
            row[rng.choice(LAG_COLUMNS)] = rng.choice(
                [None, nan, inf, -inf, -0.0, -0.01, 31.0, 31.01]
            )
            row[rng.choice(CATEGORICAL_FEATURES)] = rng.choice(TEXTS)
            row["mes"] = rng.choice([None, 0, 1, 12, 13])
        sent_at = MONDAY + timedelta(
            weeks=rng.randrange(3), microseconds=rng.choice([-1, 0])
        )
        rows.append({"row_id": row_id, "sent_at": sent_at, **row})
    return [*rows, *rows[:40], {"row_id": -1, "sent_at": datetime(2026, 6, 3)}]


def _generate_requests(rng):
    edge_values = [
        None,
        True,
        "",
        " ",
        "7",
        "7.0",
        "-1",
        "1e1",
        7.0,
        7.5,
        2**40,
        -1,
        [7],
        {"n": 7},
    ]
    items = [
        make_feature_row(**{name: value})
        for name in FEATURES[::2]
        for value in edge_values
    ]
    items += [
        make_feature_row(extra=1),
        {},
        {"MES": 3},
        5,
        None,
        [],
        json.dumps(make_feature_row()),
    ]
    valid_json = json.dumps(make_feature_row(cuenca='\xd1 "x"\n'), indent=1)
    payloads = [
        None,
        "",
        valid_json,
        valid_json[:-5],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        "{'mes': 1}",
    ]
    requests = [("/predict", json.dumps(item)) for item in items]
    requests += [
        ("/predict/batch", json.dumps([make_feature_row(), item])) for item in items
    ]
    requests += [
        (path, payload)
        for payload in payloads
        for path in ("/predict", "/predict/batch", "/Predict")
    ]
    max_size_batch = [make_feature_row()] * 1000
    for batch in (
        [],
        max_size_batch,
        [*max_size_batch, make_feature_row()],
        [{}, *max_size_batch],
    ):
        requests.append(("/predict/batch", json.dumps(batch)))
    rng.shuffle(requests)
    return [
        {
            "request_id": request_id,
            "sent_at": MONDAY,
            "endpoint": path,
            "payload": payload,
        }
        for request_id, (path, payload) in enumerate(requests)
    ]


def _generate_notebooks_and_reports(rng):
    summary = "MAE:  1.50\nRMSE: 2.\nR²:   .25\n"
    monthly_lines = [f"{month}   30.0  1.5  2.5  0.75\n" for month in (10, 11, 12)]
    outputs = [
        None,
        [],
        [summary[:7], None, summary[7:]],
        ["MAE: 9 RMSE: 9 R²: 9", summary, "MAE: 8 RMSE: 8"],
        ["MAE: 1.5 MAE: 7 RMSE: x RMSE: 2 R²: -1 R²: 0.25"],
        [summary, "MAE: 1.2.3 RMSE: 2 R²: 0.25"],
        [summary.lower()],
        ["mes\n\n", *monthly_lines],
        [line.replace("\n", " \r\n") for line in monthly_lines],
        [line.replace("\n", "\r") for line in monthly_lines],
        monthly_lines[::-1],
        monthly_lines[:2],
        [*monthly_lines, monthly_lines[0]],
        [*monthly_lines[:2], "12 30.0 . 2.5 0.75"],
        [*monthly_lines[:2], "12 30.0\n1.5 2.5 0.75"],
    ]
    cells = [
        {"notebook_id": 1, "cell_index": index, "fragments": fragments}
        for index, fragments in enumerate(outputs)
    ]
    summary_metrics = {"mae": 1.5, "rmse": 2.0, "r2": 0.25}
    monthly_metrics = {"records": 30, "mae": 1.5, "rmse": 2.5, "r2": 0.75}
    monthly_rows = [{"month_no": month, **monthly_metrics} for month in (10, 11, 12)]
    cell_indexes = [None, *range(len(outputs) + 1)]
    sections = ["without_history", "with_lag1", "by_month"]
    reports = [
        {
            "report_id": report_id,
            "notebook_id": rng.choice([None, 2, *[1] * 10]),
            "source_cells": (
                {name: rng.choice(cell_indexes) for name in sections}
                if report_id
                else None
            ),
            "without_history": summary_metrics,
            "with_lag1": rng.choice(
                [None, summary_metrics, {**summary_metrics, "r2": None}]
            ),
            "by_month": rng.choice(
                [
                    None,
                    [],
                    monthly_rows,
                    monthly_rows,
                    monthly_rows[::-1],
                    [*monthly_rows, None],
                ]
            ),
        }
        for report_id in range(200)
    ]
    return cells, reports
