"""Base classes for streaming jobs with an input directory, an output table and a checkpoint."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnscore.sources import files
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_parquet
from txnscore.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class FileStreamJob(ABC):
    """A streaming job that processes files arriving under `inbox` and keeps `table` in `output_dir` up to date.

    Files must appear atomically, for example by a rename. The checkpoint is stored next to the table, and the two
    must be kept together. `max_bytes_per_batch` limits the micro-batch size when there is a backlog.
    """

    spark: SparkSession
    inbox: str
    output_dir: str
    max_bytes_per_batch: int | None = field(default=None, kw_only=True)

    columns: ClassVar[str]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` (e.g. '1 minute') if given, else stop when caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = replace(
            self, spark=_get_session_with_overrides(self.spark, self._settings())
        )._writer()
        return (
            writer.option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    @abstractmethod
    def _rows(self) -> DataFrame:
        """Return the streaming DataFrame to write to the table."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer for `_rows`."""

    def _settings(self) -> dict[str, str]:
        """Return the session config overrides for this stream."""
        return {}

    @property
    def _table_path(self) -> str:
        return f"{self.output_dir}/table"

    def _reader(self) -> DataStreamReader:
        # By default, Spark ignores files modified over a week before the newest one, even if they just arrived.
        reader = self.spark.readStream.options(
            recursiveFileLookup="true", maxFileAge="36500d"
        )
        return (
            reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
            if self.max_bytes_per_batch
            else reader
        )

    def _arriving(self, schema: StructType) -> DataFrame:
        return self._reader().schema(schema).parquet(self.inbox)


class AppendingStream(FileStreamJob):
    """A stream that appends to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self._table_path):
            return create_local_df(self.spark, [], self.columns)
        return read_parquet(
            self.spark, self._table_path, StructType.fromDDL(self.columns)
        )

    def _writer(self) -> DataStreamWriter:
        return (
            self._rows().writeStream.format("parquet").option("path", self._table_path)
        )


class UpsertingStream(FileStreamJob):
    """A stream that upserts the changed rows of every batch into a table with one row per key."""

    keys: ClassVar[tuple[str, ...]]

    def read(self) -> DataFrame:
        return self.table().read()

    @classmethod
    def table_in(cls, spark: SparkSession, output_dir: str) -> KeyedTable:
        """Return the table that this stream class maintains under `output_dir`."""
        return KeyedTable(
            spark, f"{output_dir}/table", StructType.fromDDL(cls.columns), cls.keys
        )

    def table(self) -> KeyedTable:
        """Return this stream's output table."""
        return self.table_in(self.spark, self.output_dir)

    def _writer(self) -> DataStreamWriter:
        return (
            self._rows()
            .writeStream.outputMode("update")
            .foreachBatch(self.table().upsert)
        )


@dataclass(frozen=True)
class AggregatingStream(UpsertingStream):
    """A streaming aggregation over low-cardinality keys.

    Partial aggregation means the state store receives only a few rows per task. The stream uses `state_partitions`
    instead of the session's shuffle partition count, because each partition writes a state file for every batch.
    """

    state_partitions: int = field(default=2, kw_only=True)

    def _settings(self) -> dict[str, str]:
        return {"spark.sql.shuffle.partitions": str(self.state_partitions)}


def _get_session_with_overrides(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Return a new session with the caller's config plus `overrides`, or `spark` itself if there are none."""
    if not overrides:
        return spark
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | overrides).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session
