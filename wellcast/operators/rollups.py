"""Production rollups and dashboard views. Revised filings are not deduplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcast.operators.quality import audit_months, count_defects, monthly_quality

OIL = "produccion_petroleo"
GAS = "produccion_gas"
WATER = "produccion_agua"
MEAN_OIL = "promedio_petroleo"
MEAN_GAS = "promedio_gas"
WELLS = "cantidad_pozos"

# Measure name -> (aggregate function, source column). Defined once to keep rollups consistent.
MEASURES = {
    "registros": ("count", "*"),
    WELLS: ("count_distinct", "idpozo"),
    OIL: ("sum", "prod_pet"),
    GAS: ("sum", "prod_gas"),
    WATER: ("sum", "prod_agua"),
    MEAN_OIL: ("avg", "prod_pet"),
    MEAN_GAS: ("avg", "prod_gas"),
    "inyeccion_agua": ("sum", "iny_agua"),
    "inyeccion_gas": ("sum", "iny_gas"),
    "inyeccion_co2": ("sum", "iny_co2"),
    "inyeccion_otro": ("sum", "iny_otro"),
    "profundidad": ("max", "profundidad"),
    "profundidad_promedio": ("avg", "profundidad"),
    "tef_promedio": ("avg", "tef"),
}


def rollup(filings: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Aggregate the given :data:`MEASURES` by ``keys``. Null keys form their own groups."""
    measure_specs = {name: MEASURES[name] for name in measures}
    return filings.groupBy(keys).agg(
        *[
            getattr(F, func)(column).alias(name)
            for name, (func, column) in measure_specs.items()
        ]
    )


MONTHLY_VIEW = "vw_produccion_mensual"
QUALITY_VIEW = "vw_calidad_datos_mensual"
MONTHLY_MEASURES = [OIL, GAS, WATER, "inyeccion_agua", "inyeccion_gas"]

# Grouping keys and measures for each view that can be derived from per-well totals.
WELL_VIEWS = {
    "vw_produccion_provincia": (
        ["provincia"],
        [WELLS, OIL, GAS, WATER, MEAN_OIL, MEAN_GAS],
    ),
    "vw_produccion_cuenca": (["cuenca"], [WELLS, OIL, GAS, WATER]),
    "vw_produccion_empresa": (["empresa"], [WELLS, OIL, GAS, MEAN_OIL, MEAN_GAS]),
    "vw_tipo_extraccion": (["tipoextraccion"], [WELLS, OIL, GAS]),
    "vw_tipo_recurso": (["tipo_de_recurso"], [WELLS, OIL, GAS]),
    "vw_produccion_pozo": (
        ["idpozo", "provincia", "cuenca", "empresa", "tipopozo", "tipoextraccion"],
        ["profundidad", OIL, GAS, "tef_promedio"],
    ),
}

VIEWS = {
    MONTHLY_VIEW: partial(rollup, keys=["anio", "mes"], measures=MONTHLY_MEASURES),
    **{
        name: partial(rollup, keys=keys, measures=measures)
        for name, (keys, measures) in WELL_VIEWS.items()
    },
    QUALITY_VIEW: monthly_quality,
}

# Aggregate function -> (partial aggregates stored per well, SQL template that merges them).
_PARTIAL_AGGREGATES = {
    "sum": (["sum"], "sum({0}_sum)"),
    "max": (["max"], "max({0}_max)"),
    "avg": (["sum", "count"], "try_divide(sum({0}_sum), sum({0}_count))"),
    "count_distinct": ([], "count(DISTINCT {0})"),
}


def well_totals(filings: DataFrame) -> DataFrame:
    """Pre-aggregate filings by well and its dimensions, as the base for all :data:`WELL_VIEWS`."""
    keys = sorted({key for view_keys, _ in WELL_VIEWS.values() for key in view_keys})
    measure_specs = {
        MEASURES[name] for _, measures in WELL_VIEWS.values() for name in measures
    }
    partial_aggs = sorted(
        {
            (column, agg)
            for func, column in measure_specs
            for agg in _PARTIAL_AGGREGATES[func][0]
        }
    )
    return filings.groupBy(keys).agg(
        *[
            getattr(F, agg)(column).alias(f"{column}_{agg}")
            for column, agg in partial_aggs
        ]
    )


def well_view_sql(view_name: str, totals_table: str) -> str:
    """Build the SQL query for a view over a :func:`well_totals` table."""
    keys, measures = WELL_VIEWS[view_name]
    measure_specs = [(name, *MEASURES[name]) for name in measures]
    agg_exprs = [
        f"{_PARTIAL_AGGREGATES[func][1].format(column)} AS {name}"
        for name, func, column in measure_specs
    ]
    return f"SELECT {', '.join(keys + agg_exprs)} FROM {totals_table} GROUP BY {', '.join(keys)}"


def month_totals(filings: DataFrame) -> DataFrame:
    """Compute the columns of both the quality view and the monthly view in a single scan."""
    partial_sums = [F.sum(MEASURES[name][1]).alias(name) for name in MONTHLY_MEASURES]
    final_sums = [F.sum(name).alias(name) for name in MONTHLY_MEASURES]
    return audit_months(count_defects(filings, *partial_sums), *final_sums)


def estimate_distinct_wells(
    filings: DataFrame, dimensions: list[str], relative_error: float
) -> DataFrame:
    """Count filings and estimate distinct wells per segment of each dimension, and in ``total``.

    A single scan builds a fixed-size HyperLogLog sketch per segment, so no well IDs are shuffled.
    """
    return (
        filings.withColumn("total", F.lit(None).cast("string"))
        .unpivot("idpozo", [*dimensions, "total"], "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("registros"),
            F.approx_count_distinct("idpozo", relative_error).alias("approx_pozos"),
        )
    )
