"""Helpers for comparing results with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from picmill.queries.dataset import location


def collect_rows(df):
    return df.toArrow().to_pylist()


def read_rows(folder, table_name):
    return pq.read_table(location(folder, table_name)).to_pylist()


def run_sql(folder, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            if table_path.stem in sql:
                conn.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(conn.sql(sql))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(spark, action):
    """Run ``action`` and return the final physical plan of each query it executes, including table writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def _approx_sort_key(value):
    """Return a sort key that tolerates small floating-point differences."""
    if isinstance(value, list):
        return str([_approx_sort_key(item) for item in value[:4]])
    return f"{value + 0.0:.4g}" if isinstance(value, float) else str(value)


def _is_approx_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, dict) and isinstance(right, dict):
        return all(
            _is_approx_equal(value, right[key], tolerance)
            for key, value in left.items()
        )
    return left == right


def assert_same_rows(df, expected, tolerance=1e-7):
    """Assert that rows match in any order. ``expected`` has one dict per row, with at least the columns of ``df``."""
    columns = df.columns
    actual, expected = (
        sorted(
            rows, key=lambda row: [_approx_sort_key(row[column]) for column in columns]
        )
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in columns
            if not _is_approx_equal(actual_row[c], expected_row[c], tolerance)
        }
        assert (
            not mismatches
        ), f"{str(mismatches)[:600]} in the row of {actual_row[columns[0]]!r}"
    assert len(actual) == len(expected)
