"""DuckDB SQL reference queries for the ingest jobs."""

from wellcast.functions.csv_text import NULL_VALUES
from wellcast.plans.shared_sql import SOURCE_COLUMNS_SQL, render_per_column
from wellcast.schema import SOURCE_COLUMNS, SOURCE_TYPES, TRAINING_COLUMNS

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^,"]*)'
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)",
    "date": "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}",
    "string": "(?s).*",
}


def _fields(line_column: str) -> str:
    raw_fields = f"regexp_extract_all({line_column} || ',', '{_CSV_FIELD_PATTERN},', 1)"
    return (
        f"""[if(f like '"%', replace(f[2:-2], '""', '"'), f) for f in {raw_fields}]"""
    )


_HEADERS_CTE = f"""
    first_lines as (
        select file_name, min(line_no) as header_line,
               regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') as header
        from csv_lines group by all),
    headers as (select *, {_fields("header")} as header_names from first_lines)"""

_TYPED_COLUMNS = ", ".join(
    f"if(regexp_full_match(text_{name}, '{_TYPE_PATTERNS[data_type]}') and text_{name} not in "
    f"{NULL_VALUES}, try_cast(text_{name} as {data_type}), null) as {name}"
    for name, data_type in SOURCE_TYPES.items()
)
_HAS_CAST_FAILURE = render_per_column(
    f"({{0}} is null and text_{{0}} not in {NULL_VALUES})", SOURCE_COLUMNS, " or "
)

VALIDATED_RECORDS_CTE = f"""{_HEADERS_CTE},
    records as materialized (
        select *, {_fields("line_text")} as fields
        from csv_lines join headers using (file_name)
        where line_no > header_line and line_text <> ''),
    named as materialized (
        select *, {render_per_column("fields[list_position(header_names, '{0}')] as text_{0}", SOURCE_COLUMNS)}
        from records),
    typed as materialized (select *, {_TYPED_COLUMNS} from named),
    checked as (
        select *, case when not regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                            or len(fields) <> len(header_names) then 'malformed'
                       when {_HAS_CAST_FAILURE} then 'bad_value'
                       when mes < 1 or mes > 12 then 'mes_range'
                       when tef < 0 then 'tef_negative' end as reason
        from typed)"""

LOADED_FILINGS = f"""
    with {VALIDATED_RECORDS_CTE}
    select row_number() over (order by file_name, line_no) as registro_id, file_name, line_no,
           {SOURCE_COLUMNS_SQL}
    from checked where reason is null"""

REJECTED_RECORDS = f"""
    with {VALIDATED_RECORDS_CTE}
    select file_name, line_no, reason, line_text from checked where reason is not null"""

HEADER_REPORT = f"""
    with {_HEADERS_CTE}
    select file_name, len(header_names)::int as column_count,
           (select count(*) from csv_lines line
            where line.file_name = headers.file_name and line_no > header_line
              and line_text <> '') as record_count,
           [needed for needed in {sorted(TRAINING_COLUMNS)}
            if not list_contains(header_names, needed)] as missing_columns,
           list_has_all(header_names, {TRAINING_COLUMNS}) as is_usable
    from headers"""

CONSTRAINT_VIOLATIONS = """
    select registro_id, idpozo, anio, mes, tef,
           (mes < 1 or mes > 12) is true as bad_mes, (tef < 0) is true as bad_tef
    from produccion where bad_mes or bad_tef"""

FILE_FINGERPRINTS = """
    with files as (
        select file_name, count(*) as line_count,
               string_agg(line_text || chr(10), '' order by line_no) as whole
        from csv_lines group by all)
    select file_name, line_count, strlen(whole) as byte_count, sha256(whole) as sha256,
           min(file_name) over (partition by whole) as first_copy
    from files"""
