"""Batch-score a table of requests with a saved random forest."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.forest import answer_requests
from txnscore.models.forest_store import SERVING_MODEL, load_forest
from txnscore.schema import REQUEST_SCHEMA
from txnscore.sources.tables import overwrite_parquet, read_parquet


def run_predict(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output_dir: str,
    model_name: str = SERVING_MODEL,
) -> DataFrame:
    """Overwrite `responses` with one prediction or error per request. Fails before writing if the model is missing."""
    forest = load_forest(spark, model_path, model_name)
    requests_df = read_parquet(spark, requests_path, REQUEST_SCHEMA)
    return overwrite_parquet(
        answer_requests(requests_df, forest), f"{output_dir}/responses"
    )
