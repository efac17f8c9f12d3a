"""CTEs and SQL fragments shared by the DuckDB reference queries."""

from wellcast.schema import (
    CATEGORICAL_FEATURES,
    LAGGED_MEASURES,
    LAG_COLUMNS,
    SOURCE_COLUMNS,
)

SOURCE_COLUMNS_SQL = ", ".join(SOURCE_COLUMNS)
CATEGORICAL_FEATURES_SQL = ", ".join(CATEGORICAL_FEATURES)
LAG_COLUMNS_SQL = ", ".join(LAG_COLUMNS)

HAS_KEY = "idpozo is not null and anio is not null and mes is not null"
HAS_VALID_MONTH = "anio between 1000 and 9999 and mes between 1 and 12"
IS_USABLE = f"idpozo is not null and prod_pet is not null and {HAS_VALID_MONTH}"


def render_per_column(template: str, columns: list[str], separator: str = ", ") -> str:
    """Substitute each column name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(column) for column in columns)


def build_union_query(template: str, columns: list[str]) -> str:
    """Render a query template for each column and combine the queries with UNION ALL."""
    return render_per_column(f"({template})", columns, " union all ")


def build_dedup_query(
    table: str, condition: str, order_by: str = "registro_id desc"
) -> str:
    """Build a query that filters rows and keeps the first per well and month by ``order_by``."""
    return f"""
        select * from {table} where {condition}
        qualify row_number() over (partition by idpozo, anio, mes order by {order_by}) = 1"""


def build_latest_update_query(condition: str) -> str:
    """Build a query that filters updates and keeps the latest per well and month."""
    return build_dedup_query(
        "monthly_updates", condition, "sent_at desc, update_id desc"
    )


def build_lag_join(panel_table: str) -> str:
    """Build a self-join that adds the previous month's measures to the panel as lag features."""
    return f"""
        select this.idpozo, this.fecha, this.registro_id, this.anio, this.mes, this.prod_pet,
               {render_per_column("earlier.{0} as {0}_lag1", LAGGED_MEASURES)}, {render_per_column("this.{0}", CATEGORICAL_FEATURES)}
        from {panel_table} this
        join {panel_table} earlier
          on earlier.idpozo = this.idpozo and earlier.fecha + interval 1 month = this.fecha
        where this.prod_pet >= 0"""


def place(score: str, *tiebreakers: str) -> str:
    """Return an expression for the 1-based rank by descending score, then by the tiebreakers."""
    tiebreak_order = render_per_column("{0} nulls last", list(tiebreakers))
    return f"(row_number() over (order by round({score}, 6) desc nulls last, {tiebreak_order}))::int"


def distinct_quantiles_expr(sorted_values: str, num_bins: int) -> str:
    """Return an expression for a sorted list's distinct quantiles, from min to max inclusive."""
    position = f"step * (len({sorted_values}) - 1)"
    low = f"{sorted_values}[{position} // {num_bins} + 1]"
    high = f"coalesce({sorted_values}[{position} // {num_bins} + 2], {low})"
    quantile = f"{low} + ({high} - {low}) * ({position} % {num_bins} / {num_bins})"
    return f"list_sort(list_distinct([{quantile} for step in range({num_bins + 1})]))"


def conformal_radius_expr(error: str) -> str:
    """Return an aggregate expression for a group's 90% conformal radius."""
    return f"list({error} order by {error})[least(count(*), (9 * (count(*) + 1) + 9) // 10)]"


PREPARED_CTE = f"""
    panel as (select *, make_date(anio, mes, 1) as fecha from ({build_dedup_query("produccion", IS_USABLE)})),
    prepared as ({build_lag_join("panel")})"""

PERIODS_CTE = f"""{PREPARED_CTE},
    periods as (
        select *, dense_rank() over (order by fecha desc) as age,
               case when age <= 3 then 'test' when age <= 6 then 'calibration'
                    when age <= 9 then 'validation' else 'train' end as split
        from prepared)"""

FORECAST_ACTUALS_CTE = f"""
    pairs as (
        select forecast_log.*, filed.prod_pet as "real", filed.provincia, filed.cuenca
        from forecast_log
        join ({build_dedup_query("produccion", "prod_pet is not null")}) filed using (idpozo, anio, mes)
        where isfinite(predicha) and filed.prod_pet >= 0)"""

ERROR_METRICS = """
    count(*) as registros, avg(abs("real" - predicha)) as mae,
    sqrt(avg(("real" - predicha) ** 2)) as rmse"""

ACCURACY_METRICS = f"""{ERROR_METRICS},
    case when count(*) = 1 then null
         when count(distinct "real") = 1 then bool_and("real" = predicha)::double
         else 1 - avg(("real" - predicha) ** 2) / var_pop("real") end as r2"""

SCORE_ROWS_CTE = """
    sent as (select distinct *, date_trunc('week', sent_at)::date as week_start from score_rows)"""
