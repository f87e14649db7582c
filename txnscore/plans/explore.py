"""Jobs that ingest raw CSV files into the `explored` table and profile it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.distributions import (
    amount_time_grid,
    density_curves,
    histograms,
)
from txnscore.operators.numbering import read_numbered_records
from txnscore.operators.prepare import flag_fraud
from txnscore.operators.quartiles import profile_columns
from txnscore.operators.summaries import audit_missing, means_by_class
from txnscore.operators.trend import trend_bands, trend_lines
from txnscore.plans.common import JobResult, publish_reports
from txnscore.schema import (
    AMOUNT,
    CSV_LINE_SCHEMA,
    KEY,
    LABEL,
    MEASURES,
    RECORD_COLUMNS,
    TIME,
)
from txnscore.sources.csv_files import land_files
from txnscore.sources.tables import overwrite_parquet, read_parquet


def run_land(
    spark: SparkSession, lines_path: str, csv_dir: str, separator: str = ","
) -> None:
    """Write a Parquet table of CSV lines to a new directory of CSV files using the given separator."""
    land_files(
        read_parquet(spark, lines_path, CSV_LINE_SCHEMA), csv_dir, separator=separator
    )


def run_ingest(
    spark: SparkSession, csv_dir: str, output_dir: str, separator: str = ","
) -> DataFrame:
    """Overwrite `transactions` with every input record, its source, and an ID that is stable across clusters."""
    return overwrite_parquet(
        read_numbered_records(spark, csv_dir, separator), f"{output_dir}/transactions"
    )


def publish_explored(
    spark: SparkSession, csv_dir: str, explored_path: str, separator: str = ","
) -> DataFrame:
    """Overwrite the explored table with all CSV records, including incomplete ones, adding an ID and a fraud flag."""
    records_df = read_numbered_records(spark, csv_dir, separator).select(
        KEY, *RECORD_COLUMNS
    )
    return overwrite_parquet(flag_fraud(records_df), explored_path)


def publish_profile_reports(
    explored_df: DataFrame, output_dir: str, charts: bool = False
) -> dict[str, DataFrame]:
    """Write reports that profile the data and show which features separate the classes.

    If `charts` is set, also write the data for the density curves, scatter plot and trend band.
    """
    reports = {
        "missing_values": partial(audit_missing, explored_df, [TIME, AMOUNT, LABEL]),
        "quartiles": partial(profile_columns, explored_df, RECORD_COLUMNS),
        "class_means": partial(means_by_class, explored_df),
        "histograms": partial(histograms, explored_df, MEASURES),
        "amount_trend": partial(trend_lines, explored_df),
    }
    if charts:
        reports["densities"] = partial(density_curves, explored_df, MEASURES)
        reports["amount_grid"] = partial(amount_time_grid, explored_df)
        reports["amount_trend_band"] = partial(trend_bands, explored_df)
    return publish_reports(explored_df.sparkSession, output_dir, reports)


def run_explore(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    charts: bool = False,
    separator: str = ",",
) -> JobResult:
    """Publish `explored` and profile it. The CSV files are parsed once; every report reads the Parquet copy."""
    explored_df = publish_explored(spark, csv_dir, f"{output_dir}/explored", separator)
    return JobResult(
        explored_df, publish_profile_reports(explored_df, output_dir, charts)
    )
