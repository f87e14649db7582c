"""Deterministic surrogate IDs, derived from each record's source file and its position in that file.

The IDs, and therefore every seeded split and forest, are reproducible across clusters and runs. Records are
never sorted: only one row per file block is ranked, and its offset is added to the positions of the block's records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    monotonically_increasing_id,
)

from txnscore.operators.running import get_rows_per_range, with_running_totals
from txnscore.schema import KEY, RECORD_COLUMNS
from txnscore.sources.csv_files import file_sort_keys, read_lines, parse_record
from txnscore.sources.scratch import checkpoint, checkpoint_to_parquet
from txnscore.sources.small import materialise_if_small


def read_numbered_records(
    spark: SparkSession, folder: str, separator: str = ","
) -> DataFrame:
    """Read a folder of CSV files, adding `file_name`, a per-file `record_no` and a global `txn_id` (both 1-based).

    Files are ordered by the UTF-8 bytes of their names.
    """
    lines = read_lines(spark.read, folder, separator).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        # A single task reads each block sequentially, so these IDs are consecutive within a block.
        monotonically_increasing_id().alias("place"),
        "line_text",
    )
    records = checkpoint_to_parquet(
        lines.select(
            "*", inline(array(parse_record(col("line_text"), separator)))
        ).drop("line_text"),
        "records",
    )
    block_aggs = F.min("place").alias("first_place"), count("*").alias("n")
    blocks = (
        records.groupBy("file_path", "file_block_start")
        .agg(*block_aggs)
        .select("*", *file_sort_keys(col("file_path")))
    )
    block_order = ["part_no", "file_path", "file_block_start"]
    offsets = _with_block_offsets(
        blocks,
        in_file=(["file_name"], block_order),
        in_all=([], ["file_name", *block_order]),
    )
    block_row_no = col("place") - col("first_place") + 1
    return records.join(offsets, ["file_path", "file_block_start"]).select(
        (col("in_all") + block_row_no).alias(KEY),
        "file_name",
        (col("in_file") + block_row_no).alias("record_no"),
        *RECORD_COLUMNS,
    )


def assign_txn_ids(df: DataFrame) -> DataFrame:
    """Add a 1-based `txn_id`, ordered by file path and row index, to a DataFrame read directly from Parquet."""
    indexed = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    offsets = _with_block_offsets(
        indexed.groupBy("_file").agg(count("*").alias("n")), _before=([], ["_file"])
    )
    joined = indexed.join(offsets.drop("n"), "_file")
    return joined.withColumn(KEY, col("_before") + col("_row") + 1).drop(
        "_file", "_row", "_before"
    )


def _with_block_offsets(
    blocks: DataFrame, **offset_specs: tuple[Sequence[str], Sequence[str]]
) -> DataFrame:
    """Add one offset column per named (grouping, ordering) spec: the sum of `n` over the preceding blocks.

    The result is marked for broadcast if the number of blocks is small.
    """
    max_rows = get_rows_per_range(blocks.sparkSession)
    materialised = materialise_if_small(blocks, max_rows)
    blocks = checkpoint(blocks) if materialised is None else materialised.coalesce(1)
    hints = {"source": blocks} if materialised is None else {"max_group_rows": max_rows}
    for name, (by, order) in offset_specs.items():
        totals = with_running_totals(blocks, by, order, ["n"], **hints)
        blocks = totals.select(*blocks.columns, (col("n_upto") - col("n")).alias(name))
    return blocks if materialised is None else broadcast(blocks)
