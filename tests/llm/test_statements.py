"""Compare the deduplication plans with their reference SQL, run in DuckDB on the sample data."""

import duckdb
import pytest

from fleetring.llm import plans
from fleetring.llm.statements import load_sql
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize("plan", [plans.near_duplicate_groups, plans.repeated_passages])
def test_plan_matches_reference_sql(spark, data_root, plan):
    data_dir = data_root / "sf0.001"
    actual = plan(spark, data_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.sql(load_sql(plan.__name__))
        assert actual.columns == expected.columns
        assert sort_rows(actual.collect()) == sort_rows(expected.fetchall())
