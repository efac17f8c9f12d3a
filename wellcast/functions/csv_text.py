"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting, pads short records and applies one column order to
all files. Reporting why a record was rejected requires the raw fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellcast.functions.numbers import parse_decimal, parse_integer

# Markers that source files use for a missing value.
NULL_VALUES = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def parse_csv_header(line: Column) -> Column:
    """Parse column names from a header line. Malformed quotes are kept as part of the names."""
    header = F.regexp_replace(line, _BYTE_ORDER_MARK, "")
    return F.coalesce(parse_csv_fields(header), F.split(header, ","))


def null_if_missing(field: Column) -> Column:
    """Replace the missing-value markers in ``NULL_VALUES`` with null."""
    return F.when(~field.isin(NULL_VALUES), field)


def try_cast_field(field: Column, data_type: str) -> Column:
    """Cast the field to ``string``, ``double``, ``int`` or ``date``; return null if invalid."""
    if data_type == "double":
        return parse_decimal(field)
    if data_type == "int":
        return parse_integer(field)
    if data_type == "date":
        return F.when(field.rlike(_ISO_DATE), field.try_cast("date"))
    return field


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
