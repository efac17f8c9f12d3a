"""DuckDB SQL equivalents of the revision and update feed jobs."""

from wellcast.operators.panel import PREPARED_VALUES
from wellcast.plans.shared_sql import (
    HAS_KEY,
    IS_USABLE,
    PREPARED_CTE,
    SOURCE_COLUMNS_SQL,
    render_per_column,
    build_dedup_query,
    build_latest_update_query,
    build_lag_join,
)

_MERGED_CTE = f"""
    on_file as ({build_dedup_query("produccion", HAS_KEY)}),
    feed as ({build_latest_update_query(HAS_KEY)}),
    merged as (
        select {SOURCE_COLUMNS_SQL}, null::bigint as update_id, 'kept' as outcome
        from on_file anti join feed using (idpozo, anio, mes)
        union all
        select {SOURCE_COLUMNS_SQL}, update_id, 'updated'
        from feed semi join on_file using (idpozo, anio, mes)
        union all
        select {SOURCE_COLUMNS_SQL}, update_id, 'inserted'
        from feed anti join on_file using (idpozo, anio, mes))"""

DUPLICATE_FILINGS = f"""
    select registro_id, idpozo, make_date(anio, mes, 1) as fecha, prod_pet,
           count(*) over (partition by idpozo, anio, mes) as copies
    from produccion where {IS_USABLE} qualify copies > 1"""

CURRENT_FILINGS = f"""
    select registro_id, {SOURCE_COLUMNS_SQL}, count(*) over well_month as versions
    from produccion where {HAS_KEY}
    window well_month as (partition by idpozo, anio, mes)
    qualify registro_id = max(registro_id) over well_month"""

MERGED_FILINGS = f"with {_MERGED_CTE} select * from merged"

RESTATED_TOTALS = f"""
    with {_MERGED_CTE},
    earlier as (select anio, mes, count(*) as wells, sum(prod_pet) as oil from on_file group by all)
    select anio, mes, coalesce(any_value(wells), 0) as pozos_before, count(*) as pozos_after,
           any_value(oil) as petroleo_before, sum(prod_pet) as produccion_petroleo,
           sum(prod_gas) as produccion_gas, sum(prod_agua) as produccion_agua
    from merged left join earlier using (anio, mes)
    group by anio, mes having count(update_id) > 0"""

PREPARED_CHANGES = f"""
    with {PREPARED_CTE},
    feed as (select *, make_date(anio, mes, 1) as fecha from ({build_latest_update_query(IS_USABLE)})),
    new_panel as (
        select * from panel anti join feed using (idpozo, fecha)
        union all by name select * from feed),
    refreshed as ({build_lag_join("new_panel")})
    select idpozo, fecha,
           case when was.prod_pet is null then 'inserted'
                when fresh.prod_pet is null then 'deleted' else 'updated' end as outcome,
           {render_per_column("if(fresh.prod_pet is null, was.{0}, fresh.{0}) as {0}", PREPARED_VALUES)}
    from prepared was full join refreshed fresh using (idpozo, fecha)
    where {render_per_column("was.{0} is distinct from fresh.{0}", PREPARED_VALUES, " or ")}"""
