"""Read and write Parquet and catalog tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnscore import schema
from txnscore.sources import files

logger = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "card_transactions": schema.TRANSACTION_SCHEMA,
    "csv_lines": schema.CSV_LINE_SCHEMA,
    "score_requests": schema.REQUEST_SCHEMA,
    "past_scores": schema.PAST_SCORE_SCHEMA,
    "run_metrics": schema.RUN_METRIC_SCHEMA,
    "forest_nodes": schema.FOREST_NODE_SCHEMA,
    "logistic_models": schema.LOGISTIC_MODEL_SCHEMA,
}

# The typical size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(table_schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table from `data_dir`, applying `repartition_if_few_row_groups` if `spread` is set."""
    path = table_path(data_dir, name)
    rows = read_parquet(spark, path, TABLE_SCHEMAS[name])
    return repartition_if_few_row_groups(rows, path) if spread else rows


def repartition_if_few_row_groups(rows: DataFrame, path: str) -> DataFrame:
    """Increase the parallelism of a DataFrame read from `path` ahead of expensive per-row processing.

    A table with too few row groups to occupy half the cores is repartitioned across all of them. A larger table
    is never shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    threshold = parallelism // 2
    if (
        len(rows.inputFiles()) < threshold
        and files.size_in_bytes(rows.sparkSession, path) < threshold * _ROW_GROUP_BYTES
    ):
        return rows.repartition(parallelism)
    return rows


def overwrite_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory with `rows` and return a DataFrame that reads the result."""
    rows.write.mode("overwrite").parquet(path)
    logger.info("wrote %s", path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_table(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite a catalog table with `rows` and return a DataFrame that reads the result.

    The table is external, because a managed table can't be replaced when it is missing from the session's
    catalog but its files are still in the warehouse.
    """
    # The catalog would resolve a relative path against the warehouse directory.
    location = files.qualify_path(rows.sparkSession, path)
    rows.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(
        name
    )
    logger.info("wrote table %s to %s", name, path)
    return rows.sparkSession.table(name)
