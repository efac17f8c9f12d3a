"""Dashboard views, totals and rankings. Revised filings are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcast.operators.ordering import order_by_score_desc, rank_rows, get_top_rows
from wellcast.operators.rollups import (
    GAS,
    MEAN_GAS,
    MEAN_OIL,
    OIL,
    VIEWS,
    WATER,
    WELLS,
    estimate_distinct_wells,
    rollup,
)
from wellcast.sources.tables import read_filings
from wellcast.sources.views import create_views, publish_views, reconcile_views
from wellcast.workspace import resolve_output_dir


def publish_analytics_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the eight dashboard views and return control totals to reconcile with the source.

    The views read pre-aggregated totals stored under ``output_dir``. If ``database`` is set, they
    are registered in that catalog database for dashboards; otherwise they are temporary views.
    Republishing replaces them.
    """
    output_dir = resolve_output_dir(spark, output_dir, "views")
    publish_views(read_filings(spark, data_dir), output_dir, database)
    return reconcile_views(spark, database)


def open_analytics_views(spark: SparkSession, views_dir: str) -> DataFrame:
    """Register the views published to ``views_dir`` in this session and return control totals."""
    create_views(spark, views_dir)
    return reconcile_views(spark)


def monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil, gas and water production and water and gas injection by month."""
    return VIEWS["vw_produccion_mensual"](read_filings(spark, data_dir))


def province_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well count, total production and mean production per filing by province."""
    return VIEWS["vw_produccion_provincia"](read_filings(spark, data_dir))


def basin_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well count and total production by basin."""
    return VIEWS["vw_produccion_cuenca"](read_filings(spark, data_dir))


def company_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well count and total and mean production by company.

    A well is counted for every company that has operated it.
    """
    return VIEWS["vw_produccion_empresa"](read_filings(spark, data_dir))


def extraction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well count and production by extraction method."""
    return VIEWS["vw_tipo_extraccion"](read_filings(spark, data_dir))


def resource_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well count and production by resource type."""
    return VIEWS["vw_tipo_recurso"](read_filings(spark, data_dir))


def well_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return depth, production and mean operating days by well and attribute combination."""
    return VIEWS["vw_produccion_pozo"](read_filings(spark, data_dir))


def quality_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs, invalid volumes and operating days, and duplicate well-months by month."""
    return VIEWS["vw_calidad_datos_mensual"](read_filings(spark, data_dir))


def production_and_injection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the filing count and total production and injection volumes."""
    injection_measures = [
        f"inyeccion_{fluid}" for fluid in ("agua", "gas", "co2", "otro")
    ]
    totals = rollup(
        read_filings(spark, data_dir),
        [],
        ["registros", OIL, GAS, WATER, *injection_measures],
    )
    return totals.withColumnsRenamed(
        {
            name: name.replace("produccion", "produccion_total")
            for name in (OIL, GAS, WATER)
        }
    )


def production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil and gas production by year."""
    return rollup(read_filings(spark, data_dir), ["anio"], [OIL, GAS]).orderBy("anio")


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by total oil production, by mean oil per filing and by well count."""
    return rank_rows(
        rollup(
            read_filings(spark, data_dir),
            ["provincia"],
            [OIL, MEAN_OIL, MEAN_GAS, WELLS],
        ),
        puesto_total=order_by_score_desc(OIL, "provincia"),
        puesto_promedio=order_by_score_desc(MEAN_OIL, "provincia"),
        puesto_pozos=order_by_score_desc(WELLS, "provincia"),
    )


def basin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank basins by oil production and by gas production."""
    return rank_rows(
        rollup(read_filings(spark, data_dir), ["cuenca"], [OIL, GAS]),
        puesto_petroleo=order_by_score_desc(OIL, "cuenca"),
        puesto_gas=order_by_score_desc(GAS, "cuenca"),
    )


def production_by_well_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil and gas production by well type, ranked by oil."""
    return _rank_by_oil(read_filings(spark, data_dir), "tipopozo")


def production_by_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil and gas production by extraction method, ranked by oil."""
    return _rank_by_oil(read_filings(spark, data_dir), "tipoextraccion")


def production_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil and gas production by resource type, ranked by oil."""
    return _rank_by_oil(read_filings(spark, data_dir), "tipo_de_recurso")


def production_by_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oil and gas production by non-null rock formation, ranked by oil."""
    filings = read_filings(spark, data_dir).filter(F.col("formacion").isNotNull())
    return _rank_by_oil(filings, "formacion")


def top_companies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top operators by oil production."""
    companies = rollup(read_filings(spark, data_dir), ["empresa"], [OIL])
    return get_top_rows(companies, order_by_score_desc(OIL, "empresa"), count)


def top_wells(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top wells by oil production, with their province and basin."""
    group_keys = ["idpozo", "provincia", "cuenca"]
    wells = rollup(read_filings(spark, data_dir), group_keys, [OIL])
    return get_top_rows(wells, order_by_score_desc(OIL, *group_keys), count)


def deepest_wells(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top wells by mean reported depth."""
    filings = read_filings(spark, data_dir).filter(F.col("profundidad").isNotNull())
    wells = rollup(filings, ["idpozo"], ["profundidad_promedio"])
    return get_top_rows(
        wells, order_by_score_desc("profundidad_promedio", "idpozo"), count
    )


def top_provinces(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top non-null provinces by oil production, treating null totals as zero."""
    filings = read_filings(spark, data_dir).filter(F.col("provincia").isNotNull())
    provinces = rollup(filings, ["provincia"], [OIL]).fillna(0.0, [OIL])
    return get_top_rows(provinces, order_by_score_desc(OIL, "provincia"), count)


def approx_distinct_wells(
    spark: SparkSession, data_dir: str, relative_error: float = 0.015
) -> DataFrame:
    """Estimate distinct wells by province, basin and operator, and overall, in a single scan."""
    dimensions = ["provincia", "cuenca", "empresa"]
    return estimate_distinct_wells(
        read_filings(spark, data_dir), dimensions, relative_error
    )


def _rank_by_oil(filings: DataFrame, key: str) -> DataFrame:
    return rank_rows(
        rollup(filings, [key], [OIL, GAS]), puesto=order_by_score_desc(OIL, key)
    )
