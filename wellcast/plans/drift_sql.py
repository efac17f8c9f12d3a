"""DuckDB reference queries for the drift jobs."""

from wellcast.plans.shared_sql import (
    PERIODS_CTE,
    PREPARED_CTE,
    SCORE_ROWS_CTE,
    distinct_quantiles_expr,
    build_union_query,
)
from wellcast.schema import CATEGORICAL_FEATURES, LAG_COLUMNS, NUMERIC_FEATURES

# Each comparison defines three CTEs: ``baseline``, ``later`` and ``weeks`` (the weeks in ``later``).
_DEVELOPMENT_AND_TEST_CTES = f"""{PERIODS_CTE},
    baseline as (select * from periods where age > 6),
    later as (select *, 0 as week_start from periods where age <= 3),
    weeks as (select 0 as week_start)"""

HISTORY_AND_TRAFFIC_CTES = f"""{PREPARED_CTE}, {SCORE_ROWS_CTE},
    baseline as (select * from prepared),
    later as (select * from sent),
    weeks as (select distinct week_start from sent)"""


def _bin_share_sql(list_col: str) -> str:
    in_bin = (
        "(bin = 1 or x > edges[bin]) and (bin = len(edges) - 1 or x <= edges[bin + 1])"
    )
    return f"greatest(len([x for x in {list_col} if {in_bin}]) / len({list_col}), 0.000001)"


_PSI_TEMPLATE = f"""
    with sides as (
        select week_start,
               (select list({{0}}::double order by {{0}}) from baseline
                where {{0}} is not null) as olds,
               (select list({{0}}::double) from later
                where later.week_start = weeks.week_start and isfinite({{0}}::double)) as news
        from weeks),
    binned as (select *, {distinct_quantiles_expr("olds", 10)} as edges from sides),
    shares as (
        select *, [[{_bin_share_sql("olds")}, {_bin_share_sql("news")}] for bin in range(1, len(edges))] as bins
        from binned)
    select week_start, '{{0}}' as feature, coalesce(len(news), 0) as registros,
           if(len(olds) > 0 and len(news) > 0,
              coalesce(list_sum([(b[2] - b[1]) * ln(b[2] / b[1]) for b in bins]), 0), null) as psi
    from shares"""

_TOTAL_VARIATION_TEMPLATE = """
    with signed as (
        select week_start, coalesce({0}, '<NA>') as category, 1 as is_later,
               1 / count(*) over (partition by week_start) as weight
        from later
        union all
        select unnest((select list(week_start) from weeks)), coalesce({0}, '<NA>'), 0,
               -1 / (select count(*) from baseline)
        from baseline),
    differences as (
        select week_start, category, sum(is_later) as later_rows, count(*) as all_rows,
               abs(fsum(weight)) as difference
        from signed group by all)
    select week_start, '{0}' as feature, sum(later_rows)::bigint as registros,
           if(registros between 1 and sum(all_rows) - 1, sum(difference) / 2, null)
               as total_variation
    from weeks left join differences using (week_start) group by week_start"""

LABEL_VARIATION = f"select * from ({build_union_query(_TOTAL_VARIATION_TEMPLATE, CATEGORICAL_FEATURES)})"

NUMERIC_DRIFT = f"""
    with {_DEVELOPMENT_AND_TEST_CTES} select feature, psi from ({build_union_query(_PSI_TEMPLATE, NUMERIC_FEATURES)})"""

LABEL_DRIFT = f"""
    with {_DEVELOPMENT_AND_TEST_CTES} select feature, total_variation from ({LABEL_VARIATION})"""

WEEKLY_NUMERIC_DRIFT = f"with {HISTORY_AND_TRAFFIC_CTES} select * from ({build_union_query(_PSI_TEMPLATE, LAG_COLUMNS)})"
