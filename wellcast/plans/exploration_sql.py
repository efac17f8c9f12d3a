"""DuckDB SQL equivalents of the exploration jobs."""

from wellcast.plans.exploration import PROFILED_VOLUMES
from wellcast.plans.shared_sql import SOURCE_COLUMNS_SQL, build_union_query
from wellcast.schema import CATEGORICAL_FEATURES, LAGGED_MEASURES, SOURCE_COLUMNS

_STATISTICS_TEMPLATE = """
    count({0}) as n, avg({0}) as mean, stddev_samp({0}) as std, min({0})::double as minimum,
    quantile_cont({0}, 0.25) as p25, quantile_cont({0}, 0.5) as p50,
    quantile_cont({0}, 0.75) as p75, max({0})::double as maximum"""


def _column_profile_sql(columns: list[str], condition: str) -> str:
    column_template = f"""
        select '{{0}}' as column_name,
               replace(replace(lower(typeof(max({{0}}))), 'varchar', 'string'), 'integer', 'int')
                   as data_type,
               count({{0}}) as non_null_count, count(*) filter ({{0}} is null) as null_count
        from produccion where {condition}"""
    return f"""
        select *, (row_number() over (order by null_count desc, column_name))::int as puesto
        from ({build_union_query(column_template, columns)})"""


FIRST_FILINGS = "select * from produccion order by registro_id limit 5"

OVERVIEW = f"""
    select count(*) as row_count, {len(SOURCE_COLUMNS)} as column_count,
           count(*) - (select count(*) from (select distinct {SOURCE_COLUMNS_SQL} from produccion))
               as duplicate_rows,
           count(distinct idpozo) as wells, count(distinct empresa) as companies,
           count(distinct provincia) as provinces, count(distinct cuenca) as basins,
           coalesce(list_sort(list_distinct(list(mes))), []) as month_values
    from produccion"""

COLUMN_PROFILE = _column_profile_sql(SOURCE_COLUMNS, "true")
MODEL_INPUT_PROFILE = _column_profile_sql(
    ["mes", *LAGGED_MEASURES, *CATEGORICAL_FEATURES], "prod_pet > 0"
)

_VOLUME_STATISTICS_TEMPLATE = (
    f"select '{{0}}' as measure, {_STATISTICS_TEMPLATE} from volumes"
)

VOLUME_STATISTICS = f"""
    with volumes as (
        select *, if(prod_pet > 0, prod_pet, null) as prod_pet_positive from produccion)
    {build_union_query(_VOLUME_STATISTICS_TEMPLATE, [*PROFILED_VOLUMES, "prod_pet_positive"])}"""

SEASONAL_PROFILE = """
    select mes, coalesce(sum(prod_pet), 0) as produccion_petroleo,
           count(*) filter (prod_pet > 0) as producing_rows
    from produccion where mes is not null group by all"""

WELL_AVERAGES = """
    select idpozo, avg(prod_pet) as promedio_petroleo, avg(prod_gas) as promedio_gas
    from produccion group by all"""

PRODUCING_HISTORY = """
    select idpozo, count(*) as registros, avg(prod_pet) as produccion_media,
           max(prod_pet) as produccion_max
    from produccion where idpozo is not null and prod_pet > 0 group by all"""

HISTORY_DEPTH = (
    f"select {_STATISTICS_TEMPLATE.format('registros')} from ({PRODUCING_HISTORY})"
)

NAIVE_LAGS = """
    select registro_id, idpozo, anio, mes, prod_pet, lag(prod_pet) over well as naive_lag,
           case when naive_lag is null then 'no_lag'
                when mes between 1 and 12 and lag(mes) over well between 1 and 12
                     and (anio::bigint - lag(anio) over well) * 12 + mes - lag(mes) over well = 1
                     then 'consecutive'
                else 'false_lag' end as status
    from produccion where idpozo is not null
    window well as (partition by idpozo order by mes nulls last, registro_id)"""
