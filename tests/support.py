"""Helpers for comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnscore.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against copies of the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(
                name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and using a relative tolerance for doubles."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def to_indexed_pandas(df: DataFrame, key: str | list[str] = "txn_id") -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by `key`."""
    return df.toArrow().to_pandas().set_index(key).sort_index()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[list]:
    """Sort rows by non-float columns first so that floating-point error can't reorder them."""
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = [list(row) for row in zip(*(column.to_pylist() for column in table.columns))]
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9e}"))
    return 1, [_sort_key(item) for item in value] if isinstance(value, list) else value


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-4
        )
    return actual == expected
