"""An append-only Parquet log of experiment metrics."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from txnscore.schema import RUN_METRIC_SCHEMA
from txnscore.sources import files
from txnscore.sources.small import create_local_df

# The metric columns, plus optional run metadata.
LOG_SCHEMA = StructType(
    [
        *RUN_METRIC_SCHEMA,
        StructField("sweep", StringType()),
        StructField("attempt", IntegerType()),
        StructField("n_train", LongType()),
        StructField("n_test", LongType()),
        StructField("test_frauds", LongType()),
    ]
)


@dataclass(frozen=True)
class RunLog:
    """A run log stored under `path`. Each append writes its own subdirectory, so runs can log concurrently."""

    spark: SparkSession
    path: str

    def append(self, entries_df: DataFrame) -> None:
        """Append entries that have some or all of the columns in `LOG_SCHEMA`."""
        if unknown_columns := set(entries_df.columns) - set(LOG_SCHEMA.names):
            raise ValueError(f"the run log has no columns {sorted(unknown_columns)}")
        entries_df.to(LOG_SCHEMA).write.parquet(f"{self.path}/{uuid.uuid4().hex}")

    def entries(self) -> DataFrame:
        """Return all log entries, or an empty DataFrame if the log doesn't exist yet."""
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], LOG_SCHEMA.toDDL())
        return (
            self.spark.read.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )
