"""Column names and table schemas. Column names follow the source filings, which are in Spanish."""

# The 38 columns of a filing, in file order, with their types.
SOURCE_TYPES = {
    "idempresa": "string",
    "anio": "int",
    "mes": "int",
    "idpozo": "string",
    "prod_pet": "double",
    "prod_gas": "double",
    "prod_agua": "double",
    "iny_agua": "double",
    "iny_gas": "double",
    "iny_co2": "double",
    "iny_otro": "double",
    "tef": "double",
    "vida_util": "double",
    "tipoextraccion": "string",
    "tipoestado": "string",
    "tipopozo": "string",
    "observaciones": "string",
    "fechaingreso": "date",
    "rectificado": "string",
    "habilitado": "string",
    "idusuario": "string",
    "empresa": "string",
    "sigla": "string",
    "formprod": "string",
    "profundidad": "double",
    "formacion": "string",
    "idareapermisoconcesion": "string",
    "areapermisoconcesion": "string",
    "idareayacimiento": "string",
    "areayacimiento": "string",
    "cuenca": "string",
    "provincia": "string",
    "tipo_de_recurso": "string",
    "proyecto": "string",
    "clasificacion": "string",
    "subclasificacion": "string",
    "sub_tipo_recurso": "string",
    "fecha_data": "date",
}
SOURCE_COLUMNS = list(SOURCE_TYPES)

# The well-month key in the filings and in the panel (fecha is the first day of the month).
FILING_KEY = ["idpozo", "anio", "mes"]
PANEL_KEY = ["idpozo", "fecha"]

# Sort order for updates to the same well-month; the last one takes precedence.
FEED_ORDER = ["sent_at", "update_id"]

# Oil, injected water and gas, and days in operation. Forecasts may only use prior-month values.
LAGGED_MEASURES = ["prod_pet", "iny_agua", "iny_gas", "tef"]
LAG_COLUMNS = [f"{measure}_lag1" for measure in LAGGED_MEASURES]

# The ten forecast features, and the source columns needed to derive them and the target.
NUMERIC_FEATURES = ["mes", *LAG_COLUMNS]
CATEGORICAL_FEATURES = [
    "tipoextraccion",
    "tipoestado",
    "tipopozo",
    "provincia",
    "cuenca",
]
FEATURES = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
TRAINING_COLUMNS = [*FILING_KEY, *LAGGED_MEASURES, *CATEGORICAL_FEATURES]

# The same features, in the order that callers send and models expect.
MODEL_NUMERIC_FEATURES = [
    "mes",
    "iny_agua_lag1",
    "iny_gas_lag1",
    "tef_lag1",
    "prod_pet_lag1",
]
MODEL_FEATURES = [*MODEL_NUMERIC_FEATURES, *CATEGORICAL_FEATURES]

# The served point forecast and its prediction interval bounds.
PREDICTION_COLUMNS = ["produccion_predicha", "inferior", "superior"]

INTERVAL_TYPE = """struct<
    method_name string, coverage_target double, global_radius double, calibration_records bigint,
    lag_groups array<struct<lower_lag double, upper_lag double, radius double, records bigint>>>"""
RESIDUAL_QUANTILES_TYPE = "struct<lower_q double, upper_q double>"

_SOURCE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items())

TABLE_SCHEMAS = {
    "produccion": f"registro_id bigint, {_SOURCE_FIELDS}",
    "monthly_updates": f"update_id bigint, sent_at timestamp_ntz, {_SOURCE_FIELDS}",
    "csv_lines": "file_name string, line_no int, line_text string",
    "forecast_log": """
        forecast_id bigint, issued_at timestamp_ntz, modelo string, bundle_id bigint,
        idpozo string, anio int, mes int, prod_pet_lag1 double, predicha double""",
    "model_bundles": f"""
        bundle_id bigint, is_bare boolean, artifact_schema_version int, model_path string,
        can_predict boolean, features array<string>,
        metadata struct<
            selected_model string, dataset_sha256 string, trained_until date,
            validation_from date, calibration_from date, test_from date>,
        prediction_interval {INTERVAL_TYPE}, residual_quantiles {RESIDUAL_QUANTILES_TYPE}""",
    "score_rows": """
        row_id bigint, sent_at timestamp_ntz, mes int, iny_agua_lag1 double, iny_gas_lag1 double,
        tef_lag1 double, prod_pet_lag1 double, tipoextraccion string, tipoestado string,
        tipopozo string, provincia string, cuenca string""",
    "score_requests": "request_id bigint, sent_at timestamp_ntz, endpoint string, payload string",
    "notebook_cells": "notebook_id bigint, cell_index int, fragments array<string>",
    "published_metrics": """
        report_id bigint, notebook_id bigint,
        source_cells struct<without_history int, with_lag1 int, by_month int>,
        without_history struct<mae double, rmse double, r2 double>,
        with_lag1 struct<mae double, rmse double, r2 double>,
        by_month array<struct<month_no int, records bigint, mae double, rmse double, r2 double>>""",
}
