"""DuckDB SQL reference queries for the model-independent outputs of the scoring jobs."""

from wellcast.plans.shared_sql import (
    CATEGORICAL_FEATURES_SQL,
    LAG_COLUMNS_SQL,
    SCORE_ROWS_CTE,
    render_per_column,
)
from wellcast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_JSON_NUMBER_TEMPLATE = """
    if(json_type(item, '$.{0}') in ('BIGINT', 'UBIGINT', 'DOUBLE')
       or json_type(item, '$.{0}') = 'VARCHAR'
          and regexp_full_match(item ->> '$.{0}', '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'),
       try_cast(item ->> '$.{0}' as double), null) as {0}"""
_JSON_STRING_TEMPLATE = (
    "if(json_type(item, '$.{0}') = 'VARCHAR', item ->> '$.{0}', null) as {0}"
)

_VOLUME_RULE_TEMPLATE = "if({0} >= 0 and isfinite({0}), null, '{0}')"
_FAILED_FIELDS = f"""list_sort(list_distinct([
    if(mes between 1 and 12, null, 'mes'), if(tef_lag1 between 0 and 31, null, 'tef_lag1'),
    {render_per_column(_VOLUME_RULE_TEMPLATE, ["prod_pet_lag1", "iny_agua_lag1", "iny_gas_lag1"])},
    {render_per_column("if(length({0}) > 0, null, '{0}')", CATEGORICAL_FEATURES)}]))"""

ROW_VALIDITY = f"""
    with {SCORE_ROWS_CTE}
    select row_id, len(failed_fields) = 0 as is_valid, failed_fields
    from (select row_id, {_FAILED_FIELDS} as failed_fields from sent)"""

REQUEST_ITEMS = f"""
    with readable as materialized (select * from score_requests where json_valid(payload)),
    calls as (
        select request_id, if(endpoint = '/predict', [payload::json], payload -> '$[*]') as items
        from readable
        where endpoint = '/predict' and json_type(payload) = 'OBJECT'
           or endpoint = '/predict/batch' and json_type(payload) = 'ARRAY'),
    elements as (
        select request_id, generate_subscripts(items, 1)::int as item_no, unnest(items) as item
        from calls),
    typed as (
        select request_id, item_no, {render_per_column(_JSON_NUMBER_TEMPLATE, NUMERIC_FEATURES)}, {render_per_column(_JSON_STRING_TEMPLATE, CATEGORICAL_FEATURES)} from elements)
    select request_id, item_no, if(mes = floor(mes), try_cast(mes as int), null) as mes,
           {LAG_COLUMNS_SQL}, {CATEGORICAL_FEATURES_SQL}
    from typed"""

CALL_STATUS = f"""
    with items as ({REQUEST_ITEMS}),
    checked as (
        select request_id, count(*) as item_count, max(len({_FAILED_FIELDS})) as failures
        from items group by request_id),
    calls as (
        select request_id, item_count,
               case when failures is distinct from 0 then 422
                    when item_count > 1000 then 413 else 200 end as status
        from score_requests left join checked using (request_id)
        where endpoint in ('/predict', '/predict/batch'))
    select request_id, unnest(if(status = 200, range(1, item_count + 1), [0]))::int as item_no,
           status
    from calls"""
