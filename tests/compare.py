"""Helpers for comparing a DataFrame with a DuckDB query over the same tables and inspecting query plans."""

import inspect
import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearpass.queries import dataset
from nearpass.queries.listing import all_queries

QUERIES = all_queries()
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            inspect.getmodule(query), f"{name.removesuffix('_sql').upper()}_SQL", None
        )
    )
}

# These columns are floating-point sums or quotients, so their last digits depend on evaluation order.
_APPROXIMATE_COLUMNS = {"avg_velocity_kmh", "score", "est_diameter_max_km"}


def run_duckdb_query(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in dataset.TABLES:
            path = dataset.path(data_dir, table)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows (unordered, with duplicates) match DuckDB. Return the row count."""
    actual = df.toArrow()
    expected = run_duckdb_query(statement, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as formatted by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with every plan executed in the block, including writes and collects."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    start_id, plans = get_next_execution_id(), []
    yield plans
    executions = map(store.execution, range(start_id, get_next_execution_id()))
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: list(map(_sort_key, row)),
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    return (1,) if _is_nan(value) else (0, value)


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(column: str, one: object, other: object) -> bool:
    if one == other or (_is_nan(one) and _is_nan(other)):
        return True
    return (
        column in _APPROXIMATE_COLUMNS
        and None not in (one, other)
        and math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-12)
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]
