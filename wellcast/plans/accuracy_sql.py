"""DuckDB reference queries for the accuracy jobs."""

from wellcast.plans.shared_sql import (
    ACCURACY_METRICS,
    HAS_VALID_MONTH,
    FORECAST_ACTUALS_CTE,
    PERIODS_CTE,
)


def _two_decimal_mean(expr: str) -> str:
    return f"round_even(round(avg({expr}) * 100, 7), 0) / 100"


BASELINE_ACCURACY = f"""
    with {PERIODS_CTE},
    pairs as (
        select split, 'persistencia' as modelo, prod_pet as "real", prod_pet_lag1 as predicha
        from periods where split in ('validation', 'test')
        union all
        select split, 'media', prod_pet, (select avg(prod_pet) from periods where age > 9)
        from periods where split = 'validation'
        union all
        select split, 'media', prod_pet, (select avg(prod_pet) from periods where age > 6)
        from periods where split = 'test')
    select split, modelo, {ACCURACY_METRICS} from pairs group by all"""

ACCURACY_BY_MODEL = f"with {FORECAST_ACTUALS_CTE} select modelo, {ACCURACY_METRICS} from pairs group by all"

ACCURACY_BY_SEGMENT = f"""
    with {FORECAST_ACTUALS_CTE},
    segmented as (
        select *, 'provincia' as dimension, coalesce(provincia, 'nan') as segment from pairs
        union all
        select *, 'cuenca', coalesce(cuenca, 'nan') from pairs
        union all
        select *, 'rango_produccion',
               case when "real" > 500 then '>500' when "real" > 100 then '100–500'
                    when "real" > 10 then '10–100' else '0–10' end
        from pairs)
    select modelo, dimension, segment, {ACCURACY_METRICS} from segmented group by all"""

ACCURACY_BY_WELL_STATUS = f"""
    with {FORECAST_ACTUALS_CTE},
    dated as materialized (
        select idpozo, make_date(anio, mes, 1) as fecha from produccion where {HAS_VALID_MONTH}),
    marked as (
        select pairs.*,
               if(exists (select 1 from dated
                          where dated.idpozo = pairs.idpozo
                            and fecha <= bundle.metadata.trained_until),
                  'conocido', 'nuevo') as estado_pozo
        from pairs join model_bundles bundle using (bundle_id)
        where bundle.metadata.trained_until is not null)
    select modelo, estado_pozo, {ACCURACY_METRICS} from marked group by all"""

ACCURACY_BY_MONTH = f"""
    with {FORECAST_ACTUALS_CTE}
    select modelo, anio, mes, {ACCURACY_METRICS}, sum("real") as total_real, sum(predicha) as total_predicha
    from pairs group by all"""

BIAS_BY_RANGE = f"""
    with {FORECAST_ACTUALS_CTE}
    select modelo,
           case when "real" > 5000 then '>5000' when "real" > 1000 then '1000-5000'
                when "real" > 500 then '500-1000' when "real" > 100 then '100-500'
                else '0-100' end as rango,
           count(*) as registros, {_two_decimal_mean('"real"')} as produccion_media,
           {_two_decimal_mean("predicha")} as prediccion_media,
           {_two_decimal_mean('abs("real" - predicha)')} as mae
    from pairs group by all"""

MODEL_SELECTION = f"""
    with {FORECAST_ACTUALS_CTE},
    validation as (
        select * from pairs
        qualify dense_rank() over (order by anio desc, mes desc) between 7 and 9),
    errors as (
        select modelo, count(*) as registros, avg(abs("real" - predicha)) as mae,
               modelo in ('persistencia', 'media') as is_baseline
        from validation group by modelo)
    select *, not is_baseline and row_number() over (
                  order by is_baseline, mae, modelo <> 'random_forest',
                           modelo <> 'hist_gradient_boosting', modelo) = 1 as is_selected
    from errors"""
