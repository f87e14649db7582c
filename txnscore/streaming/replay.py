"""Backfill a stream from a stored table.

The table is partitioned into deliveries, which are moved to the stream's input directory one at a time. The stream
is started for each and stops once caught up, so a backfill uses the same code path as live data and resumes from
the checkpoint each time.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from txnscore.sources import files
from txnscore.sources.csv_files import land_files
from txnscore.sources.scratch import new_scratch_path
from txnscore.streaming.base import FileStreamJob

NUM_REPLAY_BATCHES = 3


def replay_rows(
    df: DataFrame, stream: FileStreamJob, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay all rows through the stream as Parquet files and return its output table."""
    staging_dir = new_scratch_path(stream.spark, "replay")
    delivery = pmod(xxhash64(*df.columns), lit(deliveries))
    df.withColumn("delivery", delivery).write.partitionBy("delivery").parquet(
        staging_dir
    )
    return _replay_staged_files(staging_dir, stream)


def replay_csv_lines(
    lines_df: DataFrame, stream: FileStreamJob, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay a table of CSV lines through the stream as complete files and return its output table."""
    staging_dir = new_scratch_path(stream.spark, "replay")
    land_files(lines_df, staging_dir, deliveries=deliveries)
    return _replay_staged_files(staging_dir, stream)


def _replay_staged_files(staging_dir: str, stream: FileStreamJob) -> DataFrame:
    spark = stream.spark
    landing_dir = f"{stream.inbox}/{staging_dir.rpartition('/')[2]}"
    files.make_dirs(spark, landing_dir)
    for partition in files.list_names(spark, staging_dir, "delivery="):
        files.move(spark, f"{staging_dir}/{partition}", f"{landing_dir}/{partition}")
        stream.catch_up()
    return stream.read()
