"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnscore.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="txnscore-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(f"file:{temp_dir}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is smaller and allows column pruning in later scans."""
    return _written(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that stages a job's intermediate DataFrames as Parquet. The files are deleted on exit."""
    with files.temporary_folder(spark, get_scratch_root(spark), purpose) as staging_dir:
        yield lambda rows: _written(rows, f"{staging_dir}/{uuid.uuid4().hex}")


def clean_up_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of executors' shuffle files, which Spark deletes only after their plans are garbage collected."""
    # The most recent job stays referenced briefly, so run a trivial job to replace it.
    spark.range(0, 1, 1, 1).collect()
    spark._jvm.System.gc()


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
