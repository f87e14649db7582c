"""Validate raw CSV lines and split them into accepted and quarantined records."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txnscore.concurrency import run_concurrently
from txnscore.operators.csv_checks import validate_records
from txnscore.schema import CSV_LINE_SCHEMA
from txnscore.sources.tables import overwrite_parquet, read_parquet


class QuarantineResult(NamedTuple):
    """Accepted and quarantined tables. Every record is in exactly one of the two."""

    accepted: DataFrame
    quarantined: DataFrame


def run_quarantine(
    spark: SparkSession, lines_path: str, output_dir: str
) -> QuarantineResult:
    """Overwrite `accepted` with valid, typed records and `quarantine` with invalid lines and their errors."""
    tables = zip(
        ("accepted", "quarantine"),
        validate_records(read_parquet(spark, lines_path, CSV_LINE_SCHEMA)),
    )
    write_tasks = (
        partial(overwrite_parquet, df, f"{output_dir}/{name}") for name, df in tables
    )
    return QuarantineResult(*run_concurrently(spark, write_tasks))
