"""Build and publish the feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnscore.concurrency import run_concurrently
from txnscore.functions.numeric import all_finite
from txnscore.operators.prepare import select_model_columns, with_feature_vector
from txnscore.plans.common import (
    JobResult,
    publish_reports,
    read_transactions,
    set_aside,
)
from txnscore.schema import MODEL_FEATURES
from txnscore.sources.tables import overwrite_parquet


def publish_features(
    transactions_df: DataFrame, path: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Overwrite the feature table (key, time, features, label, vector) with the rows whose features are all finite."""
    valid_df = select_model_columns(transactions_df, features).filter(
        all_finite(features)
    )
    return overwrite_parquet(with_feature_vector(valid_df, features), path)


def run_features(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
) -> JobResult:
    """Publish `features`, and quarantine and count the rows with a null, NaN or infinite feature."""
    transactions_df = read_transactions(spark, transactions_path, features)
    reports = {
        "set_aside": lambda: set_aside(
            transactions_df.filter(~all_finite(features)), output_dir
        )
    }
    features_df, published_reports = run_concurrently(
        spark,
        [
            lambda: publish_features(
                transactions_df, f"{output_dir}/features", features
            ),
            lambda: publish_reports(spark, output_dir, reports),
        ],
    )
    return JobResult(features_df, published_reports)
