"""Tests that the core plans match their reference SQL queries, run in DuckDB on the sample data."""

import duckdb
import pyarrow as pa
import pytest

from fleetring.plans import all_plans, sql
from fleetring.schemas import INPUT_TABLE_SCHEMAS
from tests.comparing import assert_same_rows

PLANS = all_plans()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize("name", [name for name in sql.names() if name in PLANS])
def test_plan_matches_reference_sql(spark, data_dir, database, name):
    expected = pa.table(database.sql(sql.build_query(name)))
    actual = PLANS[name](spark, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected, tolerance=0)
