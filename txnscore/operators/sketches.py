"""Quantile sketches for multiple columns in a single scan.

Each task sorts its rows as arrays, one chunk at a time, which is much faster than feeding `percentile_approx`
value by value. Sketches are merged in two stages, so no single task receives a sketch from every input partition
(potentially a million) or from every chunk of a large partition.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from txnscore.functions.batches import as_double_array, chunks, finite_by_class
from txnscore.functions.sketch import SKETCH_SCHEMA, merge_sketches, sketch_values
from txnscore.schema import CLASSES, NORMAL

# A k-quantile sketch has a rank error of at most this value / k: 0.5 / k from the map stage and each merge stage.
RANK_ERROR_STEPS = 1.5

_PARTITIONS_PER_MERGE = 1000
# Number of salt values (`lane`) assigned round-robin to a partition's chunks. The first stage merges each separately.
_LANES = 32


def merge_block_id() -> Column:
    """Return the ID of the block of input partitions whose sketches are merged in the first stage."""
    return floor(spark_partition_id() / _PARTITIONS_PER_MERGE)


def sketch_columns(
    df: DataFrame, columns: Sequence[Column | str], size: int, label: str | None = None
) -> DataFrame:
    """Compute exact summary statistics and `size` evenly spaced `quantiles` for each `column_no` with finite values.

    If `label` is given, it must be 0 or 1 in every row, and each class is sketched separately.
    """
    schema = f"column_no bigint, class_no bigint, {SKETCH_SCHEMA}"

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_no, chunk in enumerate(chunks(batches)):
            sketches = [
                {
                    "lane": chunk_no % _LANES,
                    "column_no": column_no,
                    "class_no": class_no,
                    **sketch_values(values, size),
                }
                for column_no, *values_by_class in finite_by_class(chunk)
                for class_no, values in zip(CLASSES, values_by_class)
                if len(values)
            ]
            if sketches:
                yield pa.RecordBatch.from_pylist(sketches)

    def merge_group(sketches: pa.Table, n_quantiles: int) -> pa.Table:
        group_key = (
            sketches.select(["column_no", "class_no"]).slice(0, 1).to_pylist()[0]
        )
        return pa.Table.from_pylist([group_key | merge_sketches(sketches, n_quantiles)])

    merged_df = (
        df.select(as_double_array([label or lit(NORMAL), *columns]))
        .mapInArrow(sketch_partition, f"lane bigint, {schema}")
        .withColumn("block", merge_block_id())
        .groupBy("column_no", "class_no", "block", "lane")
        .applyInArrow(
            lambda block: merge_group(block, min(size, block["n"].to_numpy().sum())),
            schema,
        )
        .groupBy("column_no", "class_no")
        .applyInArrow(lambda blocks: merge_group(blocks, size), schema)
    )
    sum_sq_deviations = when(
        col("max_value") > col("min_value"), col("squares")
    ).otherwise(0.0)
    return merged_df.select(
        col("column_no").cast("int"),
        *([col("class_no").cast("int").alias(label)] if label else []),
        "n",
        "mean",
        sqrt(try_divide(sum_sq_deviations, col("n") - 1)).alias("stddev"),
        "min_value",
        "max_value",
        "quantiles",
    )
