"""DuckDB SQL equivalents of the governance jobs."""

from wellcast.plans.shared_sql import render_per_column, build_union_query

_METADATA_FIELDS = [
    "selected_model",
    "dataset_sha256",
    "trained_until",
    "validation_from",
    "calibration_from",
    "test_from",
]

# Patterns for notebook output: a model's three summary metrics, and one row of its monthly table.
_SUMMARY_METRICS_PATTERN = r"(?s)MAE:\s+([0-9.]+).*?RMSE:\s+([0-9.]+).*?R²:\s+([0-9.]+)"
_MONTHLY_METRICS_PATTERN = (
    r"(?m)^\s*(10|11|12)\s+([0-9]+)\.0\s+([0-9.]+)\s+([0-9.]+)\s+([0-9.]+)\s*$"
)

_REPORT_CELL_JOIN = """
    published_metrics report
    left join cells on cells.notebook_id = report.notebook_id and cell_index = source_cells.{0}"""

_SUMMARY_SECTION_TEMPLATE = f"""
    select report_id, '{{0}}' as section, printed,
           [{{0}}.mae, {{0}}.rmse, {{0}}.r2] as published,
           [regexp_extract_all(printed, '{_SUMMARY_METRICS_PATTERN}', n)[-1] for n in [1, 2, 3]] as taken
    from {_REPORT_CELL_JOIN}"""

BUNDLE_STATUS = """
    with inspected as (
        select *, [absent for absent in [
                       if(artifact_schema_version is null, 'artifact_schema_version', null),
                       if(features is null, 'features', null),
                       if(metadata is null, 'metadata', null),
                       if(model_path is null, 'model', null)]
                   if absent is not null and not is_bare] as missing_fields
        from model_bundles)
    select bundle_id,
           case when is_bare then 'legacy' when len(missing_fields) > 0 then 'missing_fields'
                when artifact_schema_version <> 1 then 'unsupported_version'
                when can_predict is not true then 'cannot_predict' else 'ok' end as status,
           missing_fields, status in ('legacy', 'ok') as is_loadable
    from inspected"""

LINEAGE = f"""
    with loadable as (
        select bundle_id, 'legacy' as artifact_format from model_bundles where is_bare
        union all by name
        select bundle_id, 'bundle' as artifact_format, features,
               {render_per_column("metadata.{0} as {0}", _METADATA_FIELDS)},
               prediction_interval.method_name as interval_method
        from model_bundles
        where not is_bare and artifact_schema_version = 1 and can_predict
          and model_path is not null and features is not null and metadata is not null)
    select *, (select count(*) from forecast_log where bundle_id = loadable.bundle_id) as forecasts
    from loadable"""

METRIC_AUDIT = f"""
    with cells as (
        select notebook_id, cell_index, coalesce(array_to_string(fragments, ''), '') as printed
        from notebook_cells),
    sections as (
        {build_union_query(_SUMMARY_SECTION_TEMPLATE, ["without_history", "with_lag1"])}
        union all
        select report_id, 'by_month', printed,
               flatten([[m.month_no, m.records, m.mae, m.rmse, m.r2] for m in by_month]),
               if(len(regexp_extract_all(printed, '{_MONTHLY_METRICS_PATTERN}')) = 3,
                  [regexp_extract_all(printed, '{_MONTHLY_METRICS_PATTERN}', (i % 5 + 1)::int)[i // 5 + 1]
                   for i in range(15)], [null])
        from {_REPORT_CELL_JOIN.format("by_month")}),
    parsed as (select *, [try_cast(t as double) for t in taken] as numbers from sections)
    select report_id, section,
           case when printed is null then 'no_cell'
                when list_count(numbers) < len(numbers) then 'unreadable'
                when numbers is not distinct from published then 'ok' else 'mismatch' end as status,
           if(status in ('ok', 'mismatch'), numbers, null) as observed
    from parsed"""
