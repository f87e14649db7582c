"""Exact running totals over groups of any size.

A window function sorts each partition in a single task, which fails when the partition is a whole class, model
or table. This module range-partitions large groups by sort key, computes a running total within each range and
adds the totals of the preceding ranges as an offset.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from txnscore.operators.reshape import with_columns_no_pushdown
from txnscore.sources.scratch import checkpoint
from txnscore.sources.small import MAX_BROADCAST_ROWS, materialise

ROWS_PER_RANGE_CONF = "spark.txnscore.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 100_000
MAX_RANGES = 1 << 17
SAMPLES_PER_RANGE = 16


def get_rows_per_range(spark: SparkSession) -> int:
    """Return the row count above which a group is range-partitioned."""
    return int(spark.conf.get(ROWS_PER_RANGE_CONF, str(DEFAULT_ROWS_PER_RANGE)))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    *,
    source: DataFrame | None = None,
    max_group_rows: float | None = None,
) -> DataFrame:
    """Add an inclusive running total `<col>_upto` and a group total `<col>_total` for each of `count_cols`.

    The `order_by` columns sort ascending, nulls first, and must uniquely identify each row within its group.

    Choosing range bounds requires scanning the data, so `df` is checkpointed to avoid recomputation. Two hints
    can skip the checkpoint. `source` is a cheap-to-scan DataFrame containing every `group_by` and `order_by` value
    in `df`, such as its pre-aggregation input. `max_group_rows` is a known upper bound on the group size.
    """
    rows_per_range = get_rows_per_range(df.sparkSession)
    if max_group_rows is not None and max_group_rows <= rows_per_range:
        return _with_window_totals(df, group_by, order_by, count_cols)
    if source is None:
        df = source = checkpoint(df)
    group_stats_df = (
        source.groupBy(*group_by)
        .count()
        .agg(count("*"), F.sum("count"), F.max("count"))
    )
    n_groups, n_rows, largest_group_size = group_stats_df.collect()[0]
    if (largest_group_size or 0) <= rows_per_range:
        return _with_window_totals(df, group_by, order_by, count_cols)

    sort_key = struct(*group_by, *order_by)
    bounds_df = _sample_range_bounds(
        source, sort_key, n_rows, min(math.ceil(n_rows / rows_per_range), MAX_RANGES)
    )
    n_bounds = bounds_df.select(size("edges")).collect()[0][0]
    ranged_df = with_search_position(
        df, "_range", bounds_df.scalar(), n_bounds, sort_key
    )

    offsets_df = _compute_range_offsets(ranged_df, group_by, count_cols)
    if n_groups + n_bounds <= MAX_BROADCAST_ROWS:
        offsets_df = broadcast(offsets_df)
    range_window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    output_cols = df.columns + [
        f"{name}_{suffix}" for suffix in ("upto", "total") for name in count_cols
    ]
    return (
        ranged_df.withColumns(
            {f"{name}_upto": F.sum(name).over(range_window) for name in count_cols}
        )
        .join(
            offsets_df,
            [
                col(name).eqNullSafe(col(f"_of_{name}"))
                for name in ("_range", *group_by)
            ],
        )
        .withColumns(
            {
                f"{name}_upto": col(f"{name}_upto") + col(f"{name}_before")
                for name in count_cols
            }
        )
        .select(*output_cols)
    )


def with_search_position(
    df: DataFrame, name: str, bounds: Column, max_bounds: int, value: Column
) -> DataFrame:
    """Add the number of elements in the sorted array `bounds` that are less than `value`, using binary search."""
    position = col("_below")
    search_df = df.withColumn("_below", lit(0))
    for bit in reversed(range(max_bounds.bit_length())):
        step = 1 << bit
        increment = when(get(bounds, position + (step - 1)) < value, step).otherwise(0)
        search_df = search_df.withColumn("_below", position + increment)
    return with_columns_no_pushdown(search_df, **{name: position}).drop("_below")


def _with_window_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add running and group totals using plain window functions. Only suitable for small groups."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    frames = {
        "upto": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for suffix, frame in frames.items()
            for name in count_cols
        }
    )


def _sample_range_bounds(
    source: DataFrame, sort_key: Column, n_rows: int, n_ranges: int
) -> DataFrame:
    """Return one row whose `edges` array holds the sorted bounds of about `n_ranges` similarly sized ranges.

    The bounds come from a sample of limited size. They affect only load balancing, never the results.
    """
    stride = min(SAMPLES_PER_RANGE, n_rows // n_ranges)
    sample_df = source.sample(fraction=stride * n_ranges / n_rows, seed=1)
    bounds = F.filter(
        sort_array(collect_list(sort_key)),
        lambda _, index: index % stride == stride - 1,
    )
    return materialise(sample_df.agg(bounds.alias("edges")), max_rows=1)


def _compute_range_offsets(
    ranged_df: DataFrame, group_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Compute the total of the preceding ranges and the group total for each group and range."""
    subtotals_df = ranged_df.groupBy("_range", *group_by).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return _with_window_totals(subtotals_df, group_by, ["_range"], count_cols).select(
        *(col(name).alias(f"_of_{name}") for name in ("_range", *group_by)),
        *(
            (col(f"{name}_upto") - col(name)).alias(f"{name}_before")
            for name in count_cols
        ),
        *(f"{name}_total" for name in count_cols),
    )
