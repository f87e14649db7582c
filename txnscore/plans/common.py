"""Shared job steps: loading transactions, quarantining rejected rows and publishing reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from txnscore.concurrency import run_concurrently
from txnscore.operators.numbering import assign_txn_ids
from txnscore.operators.prepare import (
    validate_features,
    select_model_columns,
    filter_untrainable,
)
from txnscore.operators.splits import Split
from txnscore.operators.summaries import describe
from txnscore.schema import KEY, LABEL, MODEL_FEATURES, TIME
from txnscore.sources.tables import overwrite_parquet

Reports = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its published reports, keyed by name."""

    table: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)


def read_transactions(
    spark: SparkSession, path: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Read transactions from Parquet and select the key, time, feature and label columns.

    The original CSV column names are also accepted. If the key column is missing, deterministic IDs are assigned.
    """
    features = validate_features(features)
    df = spark.read.parquet(path)
    keyed_df = df if KEY in df.columns else assign_txn_ids(df)
    return select_model_columns(
        keyed_df.withColumnsRenamed({"Time": TIME, "Class": LABEL}), features
    )


def publish_reports(
    spark: SparkSession, output_dir: str, reports: Reports
) -> dict[str, DataFrame]:
    """Compute the reports concurrently, write each to `reports/<name>` and return the written tables by name."""

    def write_report(name: str) -> DataFrame:
        return overwrite_parquet(reports[name](), f"{output_dir}/reports/{name}")

    return dict(
        zip(
            reports,
            run_concurrently(spark, (partial(write_report, name) for name in reports)),
        )
    )


def set_aside(rejected_df: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine rejected rows under `set_aside` and return their count as a single-row DataFrame."""
    return overwrite_parquet(rejected_df, f"{output_dir}/set_aside").agg(
        count("*").alias("n_rows")
    )


def build_split_reports(
    transactions_df: DataFrame, split: Split, output_dir: str, features: Sequence[str]
) -> Reports:
    """Build a training job's input reports: the quarantined row count and train/test summary statistics."""
    return {
        "set_aside": lambda: set_aside(
            filter_untrainable(transactions_df, features), output_dir
        ),
        "split_statistics": lambda: describe(
            split.rows, [features[0], LABEL], ["side"]
        ),
    }
