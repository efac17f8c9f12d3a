"""DuckDB reference queries for the dashboard views, totals and rankings."""

from wellcast.plans.shared_sql import render_per_column, place

_WELL_COUNT = "count(distinct idpozo) as cantidad_pozos"
_OIL_SUM = "sum(prod_pet) as produccion_petroleo"
_OIL_AND_GAS_SUMS = f"{_OIL_SUM}, sum(prod_gas) as produccion_gas"
_PRODUCTION_SUMS = f"{_OIL_AND_GAS_SUMS}, sum(prod_agua) as produccion_agua"
_MEANS = "avg(prod_pet) as promedio_petroleo, avg(prod_gas) as promedio_gas"


def _injection_sums(*fluids: str) -> str:
    return render_per_column("sum(iny_{0}) as inyeccion_{0}", list(fluids))


def _group_by_sql(keys: str, *agg_exprs: str, where: str = "true") -> str:
    return f"select {keys}, {', '.join(agg_exprs)} from produccion where {where} group by {keys}"


def _rank_by_oil_sql(key: str, where: str = "true") -> str:
    return _group_by_sql(
        key, _OIL_AND_GAS_SUMS, f"{place('sum(prod_pet)', key)} as puesto", where=where
    )


def _top_ten_sql(subquery: str, score: str, *tiebreakers: str) -> str:
    return f"select {place(score, *tiebreakers)} as puesto, * from ({subquery}) qualify puesto <= 10"


def _control_totals_sql(
    view_name: str, view_sql: str, oil: bool = True, wells: bool = True
) -> str:
    return f"""
        select '{view_name}' as view_name, count(*) as row_count,
               {"sum(produccion_petroleo)" if oil else "null"}::double as total_petroleo,
               {"sum(cantidad_pozos)" if wells else "null"}::bigint as total_pozos
        from ({view_sql})"""


MONTHLY_VIEW = _group_by_sql(
    "anio, mes", _PRODUCTION_SUMS, _injection_sums("agua", "gas")
)
PROVINCE_VIEW = _group_by_sql("provincia", _WELL_COUNT, _PRODUCTION_SUMS, _MEANS)
BASIN_VIEW = _group_by_sql("cuenca", _WELL_COUNT, _PRODUCTION_SUMS)
COMPANY_VIEW = _group_by_sql("empresa", _WELL_COUNT, _OIL_AND_GAS_SUMS, _MEANS)
EXTRACTION_VIEW = _group_by_sql("tipoextraccion", _WELL_COUNT, _OIL_AND_GAS_SUMS)
RESOURCE_VIEW = _group_by_sql("tipo_de_recurso", _WELL_COUNT, _OIL_AND_GAS_SUMS)
WELL_VIEW = _group_by_sql(
    "idpozo, provincia, cuenca, empresa, tipopozo, tipoextraccion",
    "max(profundidad) as profundidad",
    _OIL_AND_GAS_SUMS,
    "avg(tef) as tef_promedio",
)
QUALITY_VIEW = _group_by_sql(
    "anio, mes",
    "count(*) as cantidad_registros",
    _WELL_COUNT,
    "count(*) filter (regexp_full_match(coalesce(idpozo, ''), ' *')) as idpozo_faltante",
    "count(*) - count(prod_pet) as produccion_faltante",
    "count(*) filter (prod_pet < 0) as produccion_negativa",
    "count(*) filter (tef not between 0 and 31) as tef_fuera_de_rango",
    """count(*) - if(anio is null or mes is null, 0, count(distinct coalesce(idpozo, '<NULL>')))
       as posibles_duplicados_pozo_mes""",
)

VIEW_CONTROL_TOTALS = " union all ".join(
    [
        _control_totals_sql("vw_produccion_mensual", MONTHLY_VIEW, wells=False),
        _control_totals_sql("vw_produccion_provincia", PROVINCE_VIEW),
        _control_totals_sql("vw_produccion_cuenca", BASIN_VIEW),
        _control_totals_sql("vw_produccion_empresa", COMPANY_VIEW),
        _control_totals_sql("vw_tipo_extraccion", EXTRACTION_VIEW),
        _control_totals_sql("vw_tipo_recurso", RESOURCE_VIEW),
        _control_totals_sql("vw_produccion_pozo", WELL_VIEW, wells=False),
        _control_totals_sql("vw_calidad_datos_mensual", QUALITY_VIEW, oil=False),
    ]
)

GRAND_TOTALS = f"""
    select count(*) as registros, sum(prod_pet) as produccion_total_petroleo,
           {render_per_column("sum(prod_{0}) as produccion_total_{0}", ["gas", "agua"])},
           {_injection_sums("agua", "gas", "co2", "otro")}
    from produccion"""

YEARLY_PRODUCTION = _group_by_sql("anio", _OIL_AND_GAS_SUMS)

PROVINCE_RANKING = _group_by_sql(
    "provincia",
    _OIL_SUM,
    _MEANS,
    _WELL_COUNT,
    f"{place('sum(prod_pet)', 'provincia')} as puesto_total",
    f"{place('avg(prod_pet)', 'provincia')} as puesto_promedio",
    f"{place('count(distinct idpozo)', 'provincia')} as puesto_pozos",
)
BASIN_RANKING = _group_by_sql(
    "cuenca",
    _OIL_AND_GAS_SUMS,
    f"{place('sum(prod_pet)', 'cuenca')} as puesto_petroleo",
    f"{place('sum(prod_gas)', 'cuenca')} as puesto_gas",
)
WELL_TYPE_RANKING = _rank_by_oil_sql("tipopozo")
EXTRACTION_RANKING = _rank_by_oil_sql("tipoextraccion")
RESOURCE_RANKING = _rank_by_oil_sql("tipo_de_recurso")
FORMATION_RANKING = _rank_by_oil_sql("formacion", where="formacion is not null")

TOP_COMPANIES = _top_ten_sql(
    _group_by_sql("empresa", _OIL_SUM), "produccion_petroleo", "empresa"
)
TOP_WELLS = _top_ten_sql(
    _group_by_sql("idpozo, provincia, cuenca", _OIL_SUM),
    "produccion_petroleo",
    "idpozo",
    "provincia",
    "cuenca",
)
DEEPEST_WELLS = _top_ten_sql(
    _group_by_sql(
        "idpozo",
        "avg(profundidad) as profundidad_promedio",
        where="profundidad is not null",
    ),
    "profundidad_promedio",
    "idpozo",
)
TOP_PROVINCES = _top_ten_sql(
    _group_by_sql(
        "provincia",
        "coalesce(sum(prod_pet), 0) as produccion_petroleo",
        where="provincia is not null",
    ),
    "produccion_petroleo",
    "provincia",
)
