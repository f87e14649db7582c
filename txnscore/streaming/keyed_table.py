"""A Parquet table for streaming upserts, with one current row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from txnscore.sources import files
from txnscore.sources.small import create_local_df

_COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each batch writes its changed rows to `batch=<id>`, and reads merge them by key.

    Rewriting the table for every batch would make each batch's cost scale with the table size. Instead, every
    8th batch compacts the previous 7, every 64th the previous 63, and so on. Each row is therefore rewritten only
    a few times, and a read scans only a few partitions. Committed partitions are immutable, so neither a crash
    nor a replay can corrupt the table, and reads are safe while the stream runs.

    `merge` reduces rows to one per key and must be associative: the result can't depend on how rows were grouped
    in earlier merges. By default, the row from the latest batch is kept.
    """

    spark: SparkSession
    path: str
    columns: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Idempotent: replaying a committed batch changes nothing."""
        if self._is_finished(batch_id):
            # A stateful stream commits its state only if the replayed batch is computed.
            df.write.format("noop").mode("overwrite").save()
            return
        if ids_to_compact := _get_covering_batch_ids(
            batch_id - _count_batches_in_partition(batch_id) + 1, batch_id - 1
        ):
            df = self._merged(
                self._stored(ids_to_compact).unionByName(
                    df.withColumn("batch", lit(batch_id))
                )
            )
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        df.write.mode("overwrite").options(**write_options).parquet(
            self._folder(batch_id)
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        batch_ids = self.current_batches()
        if not batch_ids:
            return create_local_df(self.spark, [], self.columns.toDDL())
        stored_df = self._stored(batch_ids)
        return (
            self._merged(stored_df) if len(batch_ids) > 1 else stored_df.drop("batch")
        )

    def current_batches(self) -> list[int]:
        """Return the batch IDs of the active partitions. Superseded partitions are left to a retention policy."""
        batch_ids = (
            int(name.removeprefix("batch="))
            for name in files.list_names(self.spark, self.path, "batch=")
        )
        return _get_covering_batch_ids(
            0, next(filter(self._is_finished, sorted(batch_ids, reverse=True)), -1)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _is_finished(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _stored(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.columns, StructField("batch", LongType())])
        )
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, batch_ids)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(df).select(*self.columns.names)
        latest = max_by(struct(*self.columns.names), "batch")
        return df.groupBy(*self.keys).agg(latest.alias("latest")).select("latest.*")


def _count_batches_in_partition(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's partition, including the batch itself."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * _COMPACTION_INTERVAL) == 0:
        num_batches *= _COMPACTION_INTERVAL
    return num_batches


def _get_covering_batch_ids(first_id: int, last_id: int) -> list[int]:
    """Return the batch IDs whose partitions cover each batch from `first_id` through `last_id` exactly once."""
    batch_ids = []
    while last_id >= first_id:
        batch_ids.append(last_id)
        last_id -= _count_batches_in_partition(last_id)
    return batch_ids
