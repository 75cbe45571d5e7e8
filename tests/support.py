"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridtide.sources.tables import TABLE_SCHEMAS, table_path

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return START_TIME + timedelta(seconds=seconds)


def to_epoch_millis(seconds):
    return round(at(seconds).timestamp() * 1000)


def make_arrow_table(rows, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(data_dir, name)
        )
    return str(data_dir)


def append_table_file(data_dir, name, rows):
    """Append a Parquet part file to a table directory, simulating an upstream producer."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), path)


def collect_tuples(df):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _sorted_rows(df.toArrow())


def document(chunks):
    return json.loads("".join(chunks))


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def collect_sql_tuples(sql, data_dir):
    return _sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(df, sql, data_dir):
    """Assert that the columns and rows match the DuckDB query result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_tuples(df), _sorted_rows(expected))
    return expected.num_rows


def assert_same_rows(actual, expected):
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def get_physical_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _sorted_rows(table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    if value is None or isinstance(value, dict | list):
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(a)
            and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()))
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
