"""Helpers shared by the tests."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmine.operators import lines, matrix
from shelfmine.sources.library import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

LINE_SCHEMA = "book_id long, line_no long, text string"
COUNT_SCHEMA = "document string, term string, n long"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples and a DDL schema of primitive columns."""
    columns = [
        column.split() for column in schema.replace("long", "bigint").split(", ")
    ]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples via Arrow, so that reading it needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path, table_name, rows):
    """Write tuples as one Parquet file with the schema of an input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in a directory and return an Arrow table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return sort_rows(tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist())


def collect_rows(df, *columns):
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    """Sort rows by their non-float columns, so that rounding errors cannot change the order."""
    return sorted(
        rows,
        key=lambda row: [
            (1, 0) if x is None or isinstance(x, float) else (0, x) for x in row
        ],
    )


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == tuple(
            pytest.approx(x, rel=1e-9, abs=1e-12) if isinstance(x, float) else x
            for x in expected_row
        )


def collect_schema_and_rows(df):
    """Return a DataFrame's schema, as (name, Arrow type) pairs, and its sorted rows."""
    return [(name, ARROW_TYPES[dtype]) for name, dtype in df.dtypes], collect_rows(df)


def assert_matches_sql(actual, data_dir, sql):
    (columns, rows), expected = actual, run_sql(data_dir, sql)
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert_same_rows(rows, [tuple(row.values()) for row in expected.to_pylist()])


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
