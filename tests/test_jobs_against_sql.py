"""Tests that each job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from tests.support import assert_matches_sql
from wellcast.models import preprocessing
from wellcast.operators import ordering, quantiles, skew
from wellcast.plans import (
    accuracy,
    accuracy_sql,
    analytics,
    analytics_sql,
    drift,
    drift_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    governance,
    governance_sql,
    ingest,
    ingest_sql,
    intervals,
    intervals_sql,
    scoring,
    scoring_sql,
    updates,
    updates_sql,
)
from wellcast.session import session_setting
from wellcast.streaming import filings, filings_sql, forecasts, forecasts_sql

SQL_BY_JOB = {
    ingest.load_production_table: ingest_sql.LOADED_FILINGS,
    ingest.check_csv_headers: ingest_sql.HEADER_REPORT,
    ingest.quarantine_csv_records: ingest_sql.REJECTED_RECORDS,
    ingest.check_constraint_violations: ingest_sql.CONSTRAINT_VIOLATIONS,
    ingest.fingerprint_csv_files: ingest_sql.FILE_FINGERPRINTS,
    updates.duplicate_well_months: updates_sql.DUPLICATE_FILINGS,
    updates.resolve_revisions: updates_sql.CURRENT_FILINGS,
    updates.merge_monthly_updates: updates_sql.MERGED_FILINGS,
    updates.refresh_monthly_totals: updates_sql.RESTATED_TOTALS,
    updates.refresh_training_panel: updates_sql.PREPARED_CHANGES,
    analytics.publish_analytics_views: analytics_sql.VIEW_CONTROL_TOTALS,
    analytics.monthly_view: analytics_sql.MONTHLY_VIEW,
    analytics.province_view: analytics_sql.PROVINCE_VIEW,
    analytics.basin_view: analytics_sql.BASIN_VIEW,
    analytics.company_view: analytics_sql.COMPANY_VIEW,
    analytics.extraction_view: analytics_sql.EXTRACTION_VIEW,
    analytics.resource_view: analytics_sql.RESOURCE_VIEW,
    analytics.well_view: analytics_sql.WELL_VIEW,
    analytics.quality_view: analytics_sql.QUALITY_VIEW,
    analytics.production_and_injection_totals: analytics_sql.GRAND_TOTALS,
    analytics.production_by_year: analytics_sql.YEARLY_PRODUCTION,
    analytics.province_ranking: analytics_sql.PROVINCE_RANKING,
    analytics.basin_ranking: analytics_sql.BASIN_RANKING,
    analytics.production_by_well_type: analytics_sql.WELL_TYPE_RANKING,
    analytics.production_by_extraction: analytics_sql.EXTRACTION_RANKING,
    analytics.production_by_resource: analytics_sql.RESOURCE_RANKING,
    analytics.production_by_formation: analytics_sql.FORMATION_RANKING,
    analytics.top_companies: analytics_sql.TOP_COMPANIES,
    analytics.top_wells: analytics_sql.TOP_WELLS,
    analytics.deepest_wells: analytics_sql.DEEPEST_WELLS,
    analytics.top_provinces: analytics_sql.TOP_PROVINCES,
    exploration.preview_filings: exploration_sql.FIRST_FILINGS,
    exploration.profile_overview: exploration_sql.OVERVIEW,
    exploration.profile_columns: exploration_sql.COLUMN_PROFILE,
    exploration.profile_model_inputs: exploration_sql.MODEL_INPUT_PROFILE,
    exploration.profile_measures: exploration_sql.VOLUME_STATISTICS,
    exploration.calendar_month_profile: exploration_sql.SEASONAL_PROFILE,
    exploration.well_averages: exploration_sql.WELL_AVERAGES,
    exploration.well_history: exploration_sql.PRODUCING_HISTORY,
    exploration.history_depth_summary: exploration_sql.HISTORY_DEPTH,
    exploration.naive_lag_audit: exploration_sql.NAIVE_LAGS,
    features.prepare_training_panel: features_sql.PREPARED_ROWS,
    features.preparation_funnel: features_sql.FUNNEL,
    features.split_future_holdout: features_sql.FUTURE_HOLDOUT,
    features.split_four_periods: features_sql.PERIOD_SUMMARY,
    features.split_last_quarter: features_sql.LAST_QUARTER_SPLIT,
    features.new_and_known_wells: features_sql.HOLDOUT_WELLS,
    features.impute_features: features_sql.IMPUTED_FEATURES,
    features.encode_ordinal: features_sql.ORDINAL_CODES,
    features.encode_one_hot: features_sql.ONE_HOT_SLOTS,
    features.apply_stored_preprocessing: features_sql.ENCODED_SCORE_ROWS,
    features.rolling_production_features: features_sql.ROLLING_FEATURES,
    accuracy.baseline_metrics: accuracy_sql.BASELINE_ACCURACY,
    accuracy.metrics_by_model: accuracy_sql.ACCURACY_BY_MODEL,
    accuracy.metrics_by_segment: accuracy_sql.ACCURACY_BY_SEGMENT,
    accuracy.metrics_new_vs_known: accuracy_sql.ACCURACY_BY_WELL_STATUS,
    accuracy.monthly_forecast_review: accuracy_sql.ACCURACY_BY_MONTH,
    accuracy.error_by_range: accuracy_sql.BIAS_BY_RANGE,
    accuracy.select_model: accuracy_sql.MODEL_SELECTION,
    intervals.calibrate_intervals: intervals_sql.CALIBRATED_GROUPS,
    intervals.apply_bundle_intervals: intervals_sql.SERVED_FORECASTS,
    intervals.interval_coverage: intervals_sql.BUNDLE_COVERAGE,
    intervals.persistence_interval_backtest: intervals_sql.PERSISTENCE_BACKTEST,
    drift.drift_numeric_psi: drift_sql.NUMERIC_DRIFT,
    drift.drift_categorical_tv: drift_sql.LABEL_DRIFT,
    drift.serving_drift_psi: drift_sql.WEEKLY_NUMERIC_DRIFT,
    governance.validate_model_bundles: governance_sql.BUNDLE_STATUS,
    governance.model_lineage: governance_sql.LINEAGE,
    governance.audit_published_metrics: governance_sql.METRIC_AUDIT,
    scoring.validate_score_rows: scoring_sql.ROW_VALIDITY,
    scoring.flatten_score_requests: scoring_sql.REQUEST_ITEMS,
    filings.stream_ingest_csv_files: filings_sql.INGESTED_FILES,
    filings.stream_upsert_updates: filings_sql.CURRENT_UPDATES,
    filings.stream_quality_monitor: analytics_sql.QUALITY_VIEW,
    filings.stream_lag_features: filings_sql.LAG_FEATURES,
    forecasts.stream_forecast_errors: forecasts_sql.MONTHLY_ERRORS,
    forecasts.stream_category_drift: forecasts_sql.WEEKLY_LABEL_DRIFT,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), SQL_BY_JOB[job], sample_dir)


@parametrize_jobs
def test_matches_sql_on_edge_case_data(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_production_table,
        updates.merge_monthly_updates,
        analytics.basin_ranking,
        exploration.naive_lag_audit,
        features.encode_ordinal,
        accuracy.metrics_new_vs_known,
        intervals.calibrate_intervals,
        governance.audit_published_metrics,
    ],
)
def test_matches_sql_on_large_table_code_paths(spark, awkward_dir, monkeypatch, job):
    skew_overrides = {
        "BROADCAST_BYTES": 0,
        "HOT_KEY_ROWS": 3,
        "PIECE_ROWS": 2,
        "PROBE_FRACTION": 1.0,
    }
    for name, value in {**skew_overrides, "MAX_HOT_KEYS": 10}.items():
        monkeypatch.setattr(skew, name, value)
    monkeypatch.setattr(preprocessing, "INLINE_LABELS", 3)
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", 3)
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", 500)
    with session_setting(spark, "spark.sql.ansi.enabled", "false"):
        assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)
