"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from importlib import import_module
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keymend.sources.schemas import SCHEMAS
from keymend.sources.tables import extract_path


def arrow_table(schema, rows):
    """Build an Arrow table from dict or tuple rows, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_table(spark, schema, rows):
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or an extract name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def add_file(folder, name, rows):
    """Append rows to an extract as a new Parquet file."""
    path = Path(extract_path(str(folder), name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[name], rows), path / f"{uuid4().hex}.parquet")


def write_extracts(folder, tables):
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def _as_arrow(result):
    return result.toArrow() if isinstance(result, DataFrame) else result


def row_multiset(result):
    """Return a Counter of the rows in a DataFrame, Arrow table or list, for unordered comparison."""
    result = _as_arrow(result)
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return Counter(tuple(row) for row in result)


def run_sql(folder, sql):
    """Run a DuckDB query against a folder of extracts."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(extract_path(folder, name))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def expected_sql(query):
    """Return the reference SQL for a query, or None if its result is approximate or model-based."""
    package = query.__module__.rpartition(".")[0]
    return getattr(
        import_module(f"{package}.expected_sql"), query.__name__.upper(), None
    )


def assert_matches_sql(result, folder, sql):
    result = _as_arrow(result)
    expected = run_sql(folder, sql)
    assert result.column_names == expected.column_names
    actual_rows = row_multiset(result)
    expected_rows = row_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def executed_plan(df):
    """Return the physical plan as a string. After an action, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
