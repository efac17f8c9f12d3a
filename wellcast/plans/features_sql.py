"""DuckDB SQL equivalents of the preparation, split and encoding jobs."""

from wellcast.plans.shared_sql import (
    HAS_VALID_MONTH,
    CATEGORICAL_FEATURES_SQL,
    LAG_COLUMNS_SQL,
    PERIODS_CTE,
    PREPARED_CTE,
    render_per_column,
)
from wellcast.schema import CATEGORICAL_FEATURES, LAG_COLUMNS, MODEL_NUMERIC_FEATURES

_IMPUTE_MEDIAN = "coalesce({0}, (select median({0}) from train)) as {0}"
_IMPUTE_MODE = """coalesce({0}, (select {0} from train where {0} is not null
                          group by all order by count(*) desc, {0} limit 1)) as {0}"""
_KNOWN_LABELS = (
    "(select coalesce(list_sort(list_distinct(list({0}))), []) from train) as known_{0}"
)

_IMPUTED_CTES = f"""{PERIODS_CTE},
    train as (select * from periods where split = 'train'),
    filled as (
        select idpozo, fecha, mes, {render_per_column(_IMPUTE_MEDIAN, LAG_COLUMNS)}, {render_per_column(_IMPUTE_MODE, CATEGORICAL_FEATURES)},
               {render_per_column(_KNOWN_LABELS, CATEGORICAL_FEATURES)}
        from periods)"""

PREPARED_ROWS = f"with {PREPARED_CTE} select * from prepared"

FUNNEL = f"""
    with {PREPARED_CTE}
    select idempresa,
           case when ({HAS_VALID_MONTH}) is not true then 'bad_date'
                when idpozo is null then 'no_well'
                when prod_pet is null then 'no_target'
                when registro_id not in (select registro_id from panel) then 'superseded'
                when prod_pet < 0 then 'negative_target'
                when registro_id not in (select registro_id from prepared) then 'no_lag'
                else 'prepared' end as outcome,
           count(*) as registros
    from produccion group by 1, 2"""

FUTURE_HOLDOUT = f"""
    with {PERIODS_CTE}
    select idpozo, fecha, if(age <= 3, 'test', 'train') as split,
           (select min(fecha) from periods where age <= 3) as cutoff
    from periods"""

PERIOD_SUMMARY = f"""
    with {PERIODS_CTE}
    select split, min(fecha) as first_month, max(fecha) as last_month,
           count(distinct fecha)::int as month_count, count(*) as registros
    from periods group by all"""

LAST_QUARTER_SPLIT = """
    select if(mes < 10, 'train', 'test') as split, mes, count(*) as registros
    from produccion where prod_pet > 0 and mes is not null group by all"""

HOLDOUT_WELLS = f"""
    with {PERIODS_CTE}
    select idpozo, count(*) filter (age <= 3) as test_rows,
           count(*) filter (age > 6) as development_rows,
           if(development_rows > 0, 'conocido', 'nuevo') as estado_pozo
    from periods group by idpozo having test_rows > 0"""

IMPUTED_FEATURES = f"with {_IMPUTED_CTES} select idpozo, fecha, mes, {LAG_COLUMNS_SQL}, {CATEGORICAL_FEATURES_SQL} from filled"

_CODES = render_per_column(
    "coalesce(list_position(known_{0}, {0}) - 1, -1)::int as {0}_code",
    CATEGORICAL_FEATURES,
)

ORDINAL_CODES = f"with {_IMPUTED_CTES} select idpozo, fecha, {_CODES} from filled"

_SLOT_NAMES = render_per_column(
    "['{0}=' || known for known in known_{0}]", CATEGORICAL_FEATURES, " || "
)
_ACTIVE_SLOTS = f"""
    [(slot - 1)::int for slot in [{render_per_column("list_position(slots, '{0}=' || {0})", CATEGORICAL_FEATURES)}]
     if slot is not null] as active_slots"""

ONE_HOT_SLOTS = f"""
    with {_IMPUTED_CTES},
    slotted as (select *, {_SLOT_NAMES} as slots from filled)
    select idpozo, fecha, len(slots)::int as slot_count, {_ACTIVE_SLOTS} from slotted"""

_FINITE_OR_MEDIAN = (
    "if(isfinite({0}::double), {0}, (select median({0}) from train))::double as {0}"
)

ENCODED_SCORE_ROWS = f"""
    with {PERIODS_CTE},
    train as (select * from periods where split = 'train'),
    filled as (
        select row_id, {render_per_column(_FINITE_OR_MEDIAN, MODEL_NUMERIC_FEATURES)}, {render_per_column(_IMPUTE_MODE, CATEGORICAL_FEATURES)},
               {render_per_column(_KNOWN_LABELS, CATEGORICAL_FEATURES)}
        from (select distinct * from score_rows)),
    slotted as (select *, {_SLOT_NAMES} as slots from filled)
    select row_id, {", ".join(MODEL_NUMERIC_FEATURES)}, {_CODES}, {_ACTIVE_SLOTS} from slotted"""

_OIL_LAG_TEMPLATE = "max(earlier) filter (gap = {0}) as prod_pet_lag{0}"
_ROLLING_WINDOW_TEMPLATE = """(count(*) filter (gap <= {0}))::int as months_{0},
                   avg(earlier) filter (gap <= {0}) as prod_pet_mean_{0}"""

ROLLING_FEATURES = f"""
    with {PREPARED_CTE},
    paired as (
        select idpozo, prepared.fecha, prepared.prod_pet, panel.prod_pet as earlier,
               date_diff('month', panel.fecha, prepared.fecha) as gap
        from prepared join panel using (idpozo))
    select idpozo, fecha, prod_pet, {render_per_column(_OIL_LAG_TEMPLATE, ["2", "3"])},
           {render_per_column(_ROLLING_WINDOW_TEMPLATE, ["3", "6", "12"])}
    from paired where gap > 0 group by idpozo, fecha, prod_pet"""
