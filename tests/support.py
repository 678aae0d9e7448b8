"""Helpers for building small DataFrames and for comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from closebook.sources.schemas import SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts, coercing ISO timestamps and numeric or string decimals."""

    def coerce(value, data_type):
        if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
            return datetime.fromisoformat(value)
        if isinstance(data_type, DecimalType) and value is not None:
            return Decimal(str(value))
        return value

    assert all(set(row) <= set(schema.names) for row in rows)
    columns = {
        f.name: [coerce(row.get(f.name), f.dataType) for row in rows] for f in schema
    }
    return pa.table(columns, to_arrow_schema(schema))


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    table = make_arrow_table([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema)


def collect_tuples(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return _arrow_to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    """Collect a DataFrame as a Counter of row tuples."""
    return Counter(collect_tuples(df, *columns))


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each source table in `folder`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def assert_result(df, expected_ddl, expected_rows, among_others=False):
    """Assert that column names, types and rows match, ignoring row order.

    If `among_others` is true, only the columns in `expected_ddl` are compared.
    """
    schema = StructType.fromDDL(expected_ddl)
    df = df.select(schema.names) if among_others else df
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schema
    ]
    assert collect_multiset(df) == Counter(expected_rows)


def assert_matches_sql(df, sql, folder):
    """Assert that `df` matches the DuckDB query result, and return the row count.

    Compares column names, type families and rows (including duplicates), ignoring row order.
    """
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_family, actual.schema.types)) == list(
        map(_get_type_family, expected.schema.types)
    )
    actual = _normalize_rows(actual)
    expected = _normalize_rows(expected)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    return actual.total()


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Return the number of shuffle records written by the last action on `df`."""

    def count_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(count_records, children)
        )

    return count_records(df._jdf.queryExecution().executedPlan())


def _arrow_to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _get_type_family(arrow_type):
    """Describe the type without width or precision, as Spark and DuckDB widen sums differently."""
    if pa.types.is_integer(arrow_type) or pa.types.is_decimal(arrow_type):
        return f"number with {getattr(arrow_type, 'scale', 0)} decimals"
    return str(arrow_type)


def _normalize_rows(table):
    return Counter(
        tuple(f"{value:.11g}" if isinstance(value, float) else value for value in row)
        for row in _arrow_to_tuples(table)
    )
