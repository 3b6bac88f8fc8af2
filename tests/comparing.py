"""Test helpers for building DataFrames and comparing rows regardless of order."""

import math
from contextlib import contextmanager

import pyarrow as pa

POINTS_SCHEMA = "devname string, sensorname string, metric string, unit string, ts timestamp, value double"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples and a flat schema. Timestamps are given in epoch microseconds."""
    fields = enumerate(column.split() for column in schema.split(", "))
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in fields
    }
    return pa.table(columns)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def timestamps_to_micros(table):
    """Cast the timestamp columns of an Arrow table to epoch microseconds."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def collect_rows(df):
    table = timestamps_to_micros(df if isinstance(df, pa.Table) else df.toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    def sort_key(row):
        non_float_key = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(a, b):
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual, expected = (
        sorted(
            map(tuple, collect_rows(rows) if hasattr(rows, "columns") else rows),
            key=sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} rows for {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows for {len(expected)}"


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    yield plans
    plans += [
        status_store.execution(i + 1).get().physicalPlanDescription()
        for i in range(previous_id, get_latest_execution_id())
    ]
