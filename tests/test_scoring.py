"""Test that a saved bundle scores batch rows, JSON requests, streams and stored wells consistently."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_matches_sql,
    make_feature_row,
    make_filing,
    create_df,
    with_record_ids,
    read_output_rows,
    collect_tuples,
    write_table,
)
from wellcast.errors import BundleError
from wellcast.models.bundle import Bundle, get_manifest
from wellcast.plans import forecasting, governance, ingest, scoring, scoring_sql
from wellcast.plans.shared_sql import PERIODS_CTE, PREPARED_CTE
from wellcast.schema import PREDICTION_COLUMNS, CATEGORICAL_FEATURES
from wellcast.sources.published import PublishedTable
from wellcast.streaming.forecasts import stream_score_rows, train_and_stream_scores
from wellcast.streaming.runner import Pace


@pytest.fixture(scope="module")
def bundle_dir(spark, sample_dir, tmp_path_factory):
    return scoring.ensure_bundle(
        spark, sample_dir, str(tmp_path_factory.mktemp("model"))
    )


def write_score_requests(data_dir, *requests):
    rows = [
        {
            "request_id": request_id,
            "sent_at": datetime(2026, 1, 5),
            "endpoint": endpoint,
            "payload": payload,
        }
        for request_id, (endpoint, payload) in enumerate(requests)
    ]
    write_table(data_dir, "score_requests", rows)


def assert_valid_responses(responses_df):
    for forecast, lower, upper in collect_tuples(responses_df, *PREDICTION_COLUMNS):
        assert 0 <= lower <= forecast <= upper
        assert [round(x, 2) for x in (forecast, lower, upper)] == [
            forecast,
            lower,
            upper,
        ]


def test_scoring_requires_trained_model(spark, awkward_dir, output_dir):
    with pytest.raises(BundleError, match="train a model first"):
        scoring.score_feature_rows(spark, awkward_dir, output_dir)


def test_describe_saved_bundle_returns_metadata(spark, sample_dir, bundle_dir):
    metadata_df = governance.describe_saved_bundle(spark, "unread", bundle_dir)
    fingerprint = ingest.fingerprint_dataset(spark, sample_dir).first().fingerprint
    expected_sql = f"""
        with {PERIODS_CTE}
        select 'bundle' as artifact_format, 1 as artifact_schema_version, true as can_predict,
               ['mes', 'iny_agua_lag1', 'iny_gas_lag1', 'tef_lag1', 'prod_pet_lag1'] || {CATEGORICAL_FEATURES}
                   as features,
               'compact_forest' as selected_model, '{fingerprint}' as dataset_sha256,
               min(fecha) filter (age = 7) as trained_until,
               min(fecha) filter (age = 9) as validation_from,
               min(fecha) filter (age = 6) as calibration_from,
               min(fecha) filter (age = 3) as test_from,
               'mondrian_split_conformal_absolute_residual' as interval_method,
               'prod_pet_lag1' as conditional_feature, 0.9::double as coverage_target,
               count(*) filter (split = 'calibration') as calibration_records
        from periods"""
    assert_matches_sql(
        metadata_df.drop("prediction_semantics"), expected_sql, sample_dir
    )
    assert metadata_df.first().prediction_semantics.startswith(
        "one_step_ahead_monthly_forecast"
    )
    versions_df = governance.list_bundle_versions(spark, bundle_dir)
    assert collect_tuples(versions_df.drop("bundle_id")) == collect_tuples(metadata_df)


def test_existing_bundle_is_not_retrained_on_new_filings(spark, data_dir, output_dir):
    jobs = [
        scoring.train_and_score_rows,
        scoring.train_and_answer_requests,
        train_and_stream_scores,
        forecasting.train_and_forecast_next_month,
    ]
    write_score_requests(data_dir, ("/predict", json.dumps(make_feature_row())))
    predictions = set()
    for year, scale in ((2023, 1.0), (2024, 50.0)):
        filings = [
            make_filing(well, year, m, scale * m) for well in "ab" for m in range(1, 13)
        ]
        write_table(
            data_dir, "produccion", with_record_ids(filings, first_id=year * 100)
        )
        row = make_feature_row(row_id=year, sent_at=datetime(2026, 1, 5))
        write_table(data_dir, "score_rows", [row])
        results = [job(spark, data_dir, output_dir) for job in jobs]
        predictions.update(
            *[collect_tuples(df, *PREDICTION_COLUMNS) for df in results[:3]]
        )
    manifest = get_manifest(spark, f"{output_dir}/bundle")
    assert (manifest.version(), len(predictions)) == (1, 1)

    manifest.publish(manifest.read() | {"artifact_schema_version": 2})
    for job in jobs:
        with pytest.raises(BundleError, match="version 2"):
            job(spark, data_dir, output_dir)


def test_valid_and_rejected_rows_are_written_to_separate_tables(
    spark, awkward_dir, output_dir
):
    validated_df = scoring.validate_score_rows(spark, awkward_dir, output_dir)
    valid_df, rejected_df = (
        read_output_rows(spark, output_dir, name) for name in ("valid", "quarantine")
    )
    assert collect_tuples(valid_df, "row_id") == collect_tuples(
        validated_df.filter("is_valid"), "row_id"
    )
    assert collect_tuples(rejected_df, "row_id", "failed_fields") == collect_tuples(
        validated_df.filter("not is_valid"), "row_id", "failed_fields"
    )


def test_batch_and_streaming_results_match(spark, awkward_dir, bundle_dir, output_dir):
    batch_df = scoring.score_feature_rows(
        spark, awkward_dir, bundle_dir, f"{output_dir}/batch"
    )
    options = Pace(files_per_batch=1)
    stream_df = stream_score_rows(
        spark, awkward_dir, bundle_dir, f"{output_dir}/stream", options
    )

    validity_sql = f"select row_id, is_valid from ({scoring_sql.ROW_VALIDITY})"
    assert_matches_sql(
        stream_df.select("row_id", "is_valid"), validity_sql, awkward_dir
    )
    assert collect_tuples(stream_df.dropna().drop("is_valid")) == collect_tuples(
        batch_df
    )
    assert_valid_responses(batch_df)
    batch_rejects, stream_rejects = (
        collect_tuples(
            read_output_rows(spark, output_dir, f"{mode}/quarantine"),
            "row_id",
            "failed_fields",
        )
        for mode in ("batch", "stream")
    )
    assert batch_rejects == stream_rejects != []


def test_requests_are_fully_scored_or_rejected(spark, awkward_dir, bundle_dir):
    responses_df = scoring.process_score_requests(spark, awkward_dir, bundle_dir)
    assert_matches_sql(
        responses_df.drop(*PREDICTION_COLUMNS), scoring_sql.CALL_STATUS, awkward_dir
    )
    assert_valid_responses(responses_df.filter("status = 200"))
    rejected_df = (
        responses_df.filter("status != 200")
        .select("status", *PREDICTION_COLUMNS)
        .distinct()
    )
    assert collect_tuples(rejected_df) == [
        (413, None, None, None),
        (422, None, None, None),
    ]


def test_responses_list_forecasts_in_request_order(
    spark, data_dir, bundle_dir, output_dir
):
    rows = [make_feature_row(prod_pet_lag1=lag) for lag in (900.0, 3.0, 200.0)]
    write_score_requests(
        data_dir,
        ("/predict/batch", json.dumps(rows)),
        ("/predict", json.dumps(rows[1])),
        ("/predict", json.dumps(make_feature_row(mes="abril", cuenca=""))),
    )
    scoring.process_score_requests(spark, data_dir, bundle_dir, output_dir)

    [responses_dir] = PublishedTable(spark, f"{output_dir}/responses").folders()
    files = Path(urlparse(responses_dir).path).glob("*.json")
    lines = [line for file in files for line in file.read_text().splitlines()]
    bodies = {
        response["request_id"]: response["body"] for response in map(json.loads, lines)
    }
    scored_df = Bundle.load(spark, bundle_dir).score(
        create_df(spark, rows, "score_rows")
    )
    expected = [
        {
            "produccion_predicha": forecast,
            "intervalo_prediccion_90": {"inferior": lower, "superior": upper},
        }
        for forecast, lower, upper in scored_df.select(PREDICTION_COLUMNS).collect()
    ]
    assert bodies == {
        0: {"predicciones": expected},
        1: expected[1],
        2: {
            "detail": {"reason": "invalid_features", "failed_fields": ["cuenca", "mes"]}
        },
    }


def test_payloads_are_parsed_strictly_or_quarantined(spark, data_dir, output_dir):
    # Synthetic payloads: one with a duplicate, escaped key, then three that cannot be parsed.
    escaped_key = "\\" + "u006des"
    write_score_requests(
        data_dir,
        (
            "/predict",
            f'{{"mes": 1, "cuenca": 5, "{escaped_key}": "2.0", "tef_lag1": true}}',
        ),
        ("/predict", None),
        ("/predict", '{"mes": 1} {"mes": 2}'),
        ("/predict/batch", "{}"),
        ("/health", "?"),
    )
    items_df = scoring.flatten_score_requests(spark, data_dir, output_dir)
    assert collect_tuples(items_df, "mes", "cuenca", "tef_lag1") == [(2, None, None)]
    reasons = collect_tuples(
        read_output_rows(spark, output_dir, "quarantine"), "request_id", "reason"
    )
    assert reasons == [(1, "no_payload"), (2, "broken_json"), (3, "wrong_shape")]


def test_next_month_is_forecast_once_per_well(
    spark, sample_dir, bundle_dir, output_dir
):
    for _ in range(2):
        forecasts_df = forecasting.forecast_next_month(
            spark, sample_dir, bundle_dir, output_dir
        )
    expected_sql = f"""
        with {PREPARED_CTE}
        select idpozo, (fecha + interval 1 month)::date as fecha, prod_pet as prod_pet_lag1
        from panel where panel.fecha = (select max(fecha) from panel)"""
    assert_matches_sql(forecasts_df.drop(*PREDICTION_COLUMNS), expected_sql, sample_dir)
    assert_valid_responses(forecasts_df)
    assert forecasts_df.corr("produccion_predicha", "prod_pet_lag1") > 0.9
    assert collect_tuples(
        read_output_rows(spark, output_dir, "forecasts")
    ) == collect_tuples(forecasts_df)
