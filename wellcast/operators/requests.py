"""Parse and validate raw JSON requests to the forecast service, and build the responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.json_values import is_object, json_number, json_text
from wellcast.functions.numbers import to_exact_int
from wellcast.functions.rules import failed_features, holds
from wellcast.schema import FEATURES, CATEGORICAL_FEATURES, LAG_COLUMNS
from wellcast.session import session_setting
from wellcast.workspace import materialize

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
ACCEPTED, TOO_LARGE, INVALID = 200, 413, 422
MAX_BATCH_ITEMS = 1_000


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each scoring request into ``items``, an array of typed feature structs, and materialize.

    Malformed requests get a ``reason`` (``no_payload``, ``broken_json`` or ``wrong_shape``) and
    retain their ``payload``. JSON keys must match exactly; for duplicate keys, the last value is used.
    """
    with session_setting(
        requests.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(_read_payloads(requests))


def get_malformed_requests(parsed_requests: DataFrame) -> DataFrame:
    """Return the requests that failed to parse, with their original payload and failure reason."""
    return parsed_requests.filter(F.col("reason").isNotNull()).drop("items")


def explode_request_items(parsed_requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per item: ``request_id``, 1-based ``item_no``, ten features and ``extra_columns``."""
    items = parsed_requests.select(
        "request_id", *extra_columns, F.posexplode("items").alias("index", "item")
    )
    return items.select(
        "request_id", (F.col("index") + 1).alias("item_no"), "item.*", *extra_columns
    )


def validate_parsed_requests(parsed_requests: DataFrame) -> DataFrame:
    """Add an HTTP ``status`` to each request, plus ``reason`` and ``failed_fields`` if it is rejected.

    Each request is accepted or rejected as a whole.
    """
    failed_fields = F.array_sort(
        F.array_distinct(F.flatten(F.transform("items", failed_features)))
    )
    reason = (
        F.when(F.col("items").isNull(), F.col("reason"))
        .when(F.size("items") == 0, "empty_batch")
        .when(F.size("failed_fields") > 0, "invalid_features")
        .when(F.size("items") > MAX_BATCH_ITEMS, "too_many_items")
    )
    status = (
        F.when(F.col("reason").isNull(), ACCEPTED)
        .when(F.col("reason") == "too_many_items", TOO_LARGE)
        .otherwise(INVALID)
    )
    return (
        parsed_requests.withColumn("failed_fields", failed_fields)
        .withColumn("reason", reason)
        .withColumn("status", status)
    )


def build_responses(predictions: DataFrame, rejected_requests: DataFrame) -> DataFrame:
    """Build a JSON ``body`` for each request, with its predictions in item order or the error details.

    Only accepted requests are aggregated, so each group has at most :data:`MAX_BATCH_ITEMS` items.
    """
    bounds = F.when(F.col("inferior").isNotNull(), F.struct("inferior", "superior"))
    prediction = F.struct(
        "produccion_predicha", bounds.alias("intervalo_prediccion_90")
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("item_no", prediction.alias("answer")))
    )["answer"]
    success_body = F.when(
        F.col("endpoint") == SINGLE_ENDPOINT, F.to_json(sorted_items[0])
    ).otherwise(F.to_json(F.struct(sorted_items.alias("predicciones"))))
    error_body = F.to_json(
        F.struct(F.struct("reason", "failed_fields").alias("detail"))
    )
    request_columns = ["request_id", "endpoint", "status"]
    return (
        predictions.groupBy(request_columns)
        .agg(success_body.alias("body"))
        .unionByName(
            rejected_requests.select(*request_columns, error_body.alias("body"))
        )
        .withColumn("body", F.parse_json("body"))
    )


def _read_payloads(requests: DataFrame) -> DataFrame:
    # Spark stops parsing after the first JSON value. To detect trailing text, wrap the payload in an
    # array with its hash as a sentinel, then check that the second element equals that hash.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), sentinel, F.lit("]"))
    )
    is_valid_json = holds(F.try_variant_get("sealed", "$[1]", "string") == sentinel)
    body = F.col("body")
    elements = F.when(
        F.col("endpoint") == BATCH_ENDPOINT, body.try_cast("array<variant>")
    ).when(is_object(body), F.array(body))
    item_schema = f"struct<{', '.join(f'{name} variant' for name in FEATURES)}>"
    raw_items = F.transform(elements, lambda element: element.try_cast(item_schema))
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(body.isNull(), "broken_json")
        .when(F.col("items").isNull(), "wrong_shape")
    )
    return (
        requests.filter(F.col("endpoint").isin(SINGLE_ENDPOINT, BATCH_ENDPOINT))
        .withColumn("sealed", wrapped_payload)
        .withColumn(
            "body",
            F.when(is_valid_json, F.try_variant_get("sealed", "$[0]", "variant")),
        )
        .withColumn("items", F.transform(raw_items, _parse_features))
        .select(
            "request_id",
            "sent_at",
            "endpoint",
            "items",
            reason.alias("reason"),
            F.when(F.col("items").isNull(), F.col("payload")).alias("payload"),
        )
    )


def _parse_features(fields: Column) -> Column:
    return F.struct(
        to_exact_int(json_number(fields["mes"])).alias("mes"),
        *[json_number(fields[name]).alias(name) for name in LAG_COLUMNS],
        *[json_text(fields[name]).alias(name) for name in CATEGORICAL_FEATURES],
    )
