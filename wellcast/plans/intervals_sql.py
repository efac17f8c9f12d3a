"""DuckDB SQL reference queries for the prediction interval jobs."""

from wellcast.plans.shared_sql import (
    FORECAST_ACTUALS_CTE,
    PERIODS_CTE,
    distinct_quantiles_expr,
    conformal_radius_expr,
)


def _build_radius_cte(forecast_table: str) -> str:
    """Build CTEs that left join forecasts to non-bare bundles and look up the interval radius."""
    return f"""
    matched as (
        select *, [g for g in prediction_interval.lag_groups
                   if g is not null and isfinite(prod_pet_lag1)
                      and prod_pet_lag1 > coalesce(g.lower_lag, '-inf'::double)
                      and prod_pet_lag1 <= coalesce(g.upper_lag, 'inf'::double)] as matches
        from {forecast_table}
        left join (select * from model_bundles where not is_bare) using (bundle_id)),
    served as (
        select *, if(len(matches) > 0, matches[1].radius, prediction_interval.global_radius) as r
        from matched)"""


def _interval_bound_expr(sign: str, offset: str) -> str:
    bound = f"if(interval_kind = 'conformal', predicha {sign} r, predicha + {offset})"
    return f"if({bound} < 0, 0, round_even({bound}, 2))"


CALIBRATED_GROUPS = f"""
    with {FORECAST_ACTUALS_CTE},
    errors as (
        select modelo, prod_pet_lag1 as last_oil, abs("real" - predicha) as miss
        from pairs where isfinite(prod_pet_lag1)),
    lags as (select modelo, list(last_oil order by last_oil) as oils from errors group by all),
    quartiles as (select modelo, {distinct_quantiles_expr("oils", 4)} as edges from lags),
    numbered as (select *, unnest(range(len(edges)))::int as group_no from quartiles),
    bounds as (
        select modelo, group_no, if(group_no > 1, edges[group_no], null) as lower_lag,
               if(group_no between 1 and len(edges) - 2, edges[group_no + 1], null) as upper_lag
        from numbered)
    select modelo, group_no, lower_lag, upper_lag, {conformal_radius_expr("miss")} as radius,
           count(*) as records
    from bounds join errors using (modelo)
    where (last_oil > lower_lag) is not false and (last_oil <= upper_lag) is not false
    group by modelo, group_no, lower_lag, upper_lag having group_no = 0 or records >= 100"""

SERVED_FORECASTS = f"""
    with {_build_radius_cte("forecast_log")}
    select forecast_id,
           case when prediction_interval is not null then 'conformal'
                when residual_quantiles is not null then 'legacy' else 'none' end as interval_kind,
           round_even(greatest(predicha, 0), 2) as produccion_predicha,
           {_interval_bound_expr("-", "residual_quantiles.lower_q")} as inferior,
           {_interval_bound_expr("+", "residual_quantiles.upper_q")} as superior
    from served where isfinite(predicha)"""

BUNDLE_COVERAGE = f"""
    with {FORECAST_ACTUALS_CTE}, {_build_radius_cte("pairs")}
    select bundle_id, count(*) as registros,
           count(*) filter ("real" between greatest(predicha - r, 0) and predicha + r) as covered,
           covered / registros as coverage,
           any_value(prediction_interval.coverage_target) as coverage_target
    from served where r is not null group by bundle_id"""

PERSISTENCE_BACKTEST = f"""
    with {PERIODS_CTE},
    errors as (select fecha, age, abs(prod_pet - prod_pet_lag1) as miss from periods),
    radii as (
        select tested.age, count(*) as calibration_records, {conformal_radius_expr("miss")} as radius
        from (select distinct age from errors) tested
        join errors on errors.age between tested.age + 1 and tested.age + 3
        group by tested.age having count(distinct fecha) = 3)
    select fecha, calibration_records, radius, count(*) as registros, avg(miss) as mae,
           avg((miss <= radius)::int) as coverage
    from errors join radii using (age) group by all"""
