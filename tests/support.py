"""Helpers for building small test tables and comparing results."""

import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellcast.schema import CATEGORICAL_FEATURES, TABLE_SCHEMAS
from wellcast.sources.published import PublishedTable

_SPARK_TYPES = {"integer": "int", "varchar": "string"}


def make_filing(well_id, year, month, oil, **extra_columns):
    """Build a filing row keyed by source column name. Omitted columns load as null."""
    return {
        "idpozo": well_id,
        "anio": year,
        "mes": month,
        "prod_pet": oil,
        **extra_columns,
    }


def with_record_ids(filings, first_id=1):
    """Assign sequential record ids to filings in input order."""
    return [
        {**row, "registro_id": record_id}
        for record_id, row in enumerate(filings, first_id)
    ]


def make_feature_row(**changes):
    """Build a row of ten features valid for scoring, then apply any overrides in ``changes``."""
    numeric_features = {
        "mes": 4,
        "prod_pet_lag1": 80.0,
        "iny_agua_lag1": 0.0,
        "iny_gas_lag1": 0.0,
    }
    return {
        **numeric_features,
        "tef_lag1": 30.0,
        **dict.fromkeys(CATEGORICAL_FEATURES, "x"),
        **changes,
    }


def create_arrow_table(rows, schema):
    """Create an Arrow table from dicts. ``schema`` is a table name or a DDL string."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_table(data_dir, table_name, rows):
    """Append one Parquet file to a table atomically, so streams never read a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(create_arrow_table(rows, table_name), staging_path)
    staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_table_rows(data_dir, table_name):
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_output_rows(spark, output_dir, table_name):
    """Read the current snapshot of an output table as a DataFrame."""
    return PublishedTable(spark, f"{output_dir}/{table_name}").read()


def count_written_rows(output_dir, table_name):
    """Count the rows in all Parquet files written for an output table, including superseded ones."""
    files = Path(output_dir, table_name).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_physical_plan(df):
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(query, data_dir):
    """Run a query in DuckDB and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        relation = connection.sql(query)
        return (
            list(zip(relation.columns, map(_to_spark_type, relation.types))),
            relation.fetchall(),
        )


def assert_matches_sql(df, query, data_dir):
    """Assert that the schema and rows match a DuckDB query, tolerating float rounding in sums."""
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(collect_tuples(df), expected_rows)


def assert_same_rows(actual, expected):
    """Assert that two lists contain the same rows, ignoring order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _to_spark_type(kind):
    type_name = str(kind).lower()
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _SPARK_TYPES.get(type_name, type_name)


def _sort_key(row):
    """Build a sort key that uses floats only as tie-breakers, since their last digits may differ."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
