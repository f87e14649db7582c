"""Helpers for small DataFrames with an enforced row limit: models, per-column statistics and search results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# This many narrow rows take tens of megabytes of executor memory.
MAX_BROADCAST_ROWS = 500_000


class TooManyRows(ValueError):
    """Raised when a DataFrame exceeds the row limit for collecting it into memory."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples. The data is embedded in the plan, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_as_arrow(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect all rows as an Arrow table, raising if they exceed `max_rows`. `description` names them in the error."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooManyRows(f"more than {max_rows:,} {description}")
    return table


def materialise(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialise a small DataFrame on the driver, so that every later use sees identical values."""
    return df.sparkSession.createDataFrame(
        collect_as_arrow(df, max_rows, "rows to keep in memory"), df.schema
    )


def materialise_if_small(df: DataFrame, max_rows: int) -> DataFrame | None:
    """Like `materialise`, but return None if the DataFrame exceeds `max_rows`."""
    try:
        return materialise(df, max_rows)
    except TooManyRows:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialise and broadcast a join input if it is within `max_rows`; otherwise leave it for a shuffle join."""
    materialised_df = materialise_if_small(df, max_rows)
    return df if materialised_df is None else broadcast(materialised_df)
