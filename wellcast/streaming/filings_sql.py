"""DuckDB SQL for the expected output of the filing streams after all input is processed."""

from wellcast.plans.ingest_sql import VALIDATED_RECORDS_CTE
from wellcast.plans.shared_sql import (
    HAS_KEY,
    LAG_COLUMNS_SQL,
    PREPARED_CTE,
    SOURCE_COLUMNS_SQL,
    build_latest_update_query,
)

INGESTED_FILES = f"""
    with {VALIDATED_RECORDS_CTE}
    select file_name, count(line_no) - count(reason) as accepted, count(reason) as rejected,
           sum(prod_pet) filter (reason is null) as produccion_petroleo
    from (select file_name from headers) left join checked using (file_name) group by all"""

CURRENT_UPDATES = f"""
    select update_id, {SOURCE_COLUMNS_SQL}
    from ({build_latest_update_query(f"{HAS_KEY} and mes between 1 and 12 and (tef < 0) is not true")})"""

LAG_FEATURES = f"with {PREPARED_CTE} select idpozo, fecha, prod_pet, {LAG_COLUMNS_SQL} from prepared"
