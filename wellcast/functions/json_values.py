"""Extract typed values from parsed JSON (``VARIANT``) without the implicit coercions of a cast."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellcast.functions.numbers import parse_decimal


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.try_cast("map<string, variant>").isNotNull()


def json_text(value: Column) -> Column:
    """Extract a JSON string; return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Extract a JSON number or plain decimal string as a double; return null otherwise."""
    data_type = F.schema_of_variant(value)
    return F.when(data_type == "STRING", parse_decimal(value.cast("string"))).when(
        data_type != "BOOLEAN", value.try_cast("double")
    )
