"""Helpers for comparing results with DuckDB or plain Python references, ignoring row order."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskfeeds.plans import sql
from riskfeeds.providers.feeds import FEEDS

TABLE_NAMES = (*FEEDS, "report_archive", "manual_responses")


def run_sql(query: str, tables_dir: str) -> pa.Table:
    """Run a query in DuckDB, with a view for each landing table in ``tables_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_NAMES:
            conn.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(query))


def query_duckdb(query: str, tables_dir: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared relations and return its rows."""
    return collect_rows(run_sql(sql.with_shared_relations(query), tables_dir))


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result's rows as plain tuples."""
    if isinstance(result, DataFrame):
        return [tuple(row) for row in result.collect()]
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same multiset of rows. Floats may differ by ``tolerance``."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual = Counter(collect_rows(actual))
    expected = Counter(collect_rows(expected))
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan, or its final adaptive plan if it has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _non_float_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
