"""DuckDB SQL for the expected output of the forecast streams after all input is processed."""

from wellcast.plans.drift_sql import HISTORY_AND_TRAFFIC_CTES, LABEL_VARIATION
from wellcast.plans.shared_sql import ERROR_METRICS, FORECAST_ACTUALS_CTE

MONTHLY_ERRORS = f"with {FORECAST_ACTUALS_CTE} select modelo, anio, mes, {ERROR_METRICS} from pairs group by all"

WEEKLY_LABEL_DRIFT = f"with {HISTORY_AND_TRAFFIC_CTES} {LABEL_VARIATION}"
