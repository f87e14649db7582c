"""Per-class aggregates for distribution charts: histograms, density curves and scatter grids.

Each takes two scans. The first computes the axes, one row per column and class, which are broadcast to the
second. Only partial sums per bin or point are shuffled, and their totals have no more rows than the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from txnscore.functions.numeric import all_finite, bin_index
from txnscore.operators.prepare import filter_labelled
from txnscore.operators.reshape import column_name, unpivot_finite_values
from txnscore.operators.summaries import summary_aggs
from txnscore.schema import AMOUNT, CLASSES, LABEL, TIME
from txnscore.sources.small import materialise

NUM_BINS = 50
CURVE_POINTS = 100
DENSITY_FLOOR = 1e-12

# Kernel tails below this density are lost to floating-point rounding, even in the smallest reported density.
_NEGLIGIBLE_DENSITY = DENSITY_FLOOR * 2.0**-53
# Number of bandwidths by which the grid extends beyond the minimum and maximum values.
_GRID_PADDING = 3


def histograms(
    rows: DataFrame, columns: Sequence[str], bins: int = NUM_BINS, label: str = LABEL
) -> DataFrame:
    """Compute density histograms over each class's own range, including empty bins. Constant data gets one bin."""
    keys = ["column_no", label]
    values = unpivot_finite_values(filter_labelled(rows, label), columns, [label])
    axes = values.groupBy(*keys).agg(
        F.min("value").alias("low"),
        ((F.max("value") - F.min("value")) / bins).alias("width"),
    )
    low = col("low")
    width = col("width")
    bin_no = col("bin_no")
    bin_counts = (
        values.join(broadcast(axes), keys)
        .groupBy(*keys, bin_index(col("value"), low, width, bins).alias("bin_no"))
        .agg(
            count("*").alias("n"), first(low).alias("low"), first(width).alias("width")
        )
        .groupBy(*keys, low, width)
        .agg(
            F.sum("n").alias("total"),
            map_from_entries(collect_list(struct(bin_no, "n"))).alias("n_by_bin"),
        )
    )
    n = coalesce(col("n_by_bin")[bin_no], lit(0))
    last_bin = when(width > 0, bins - 1).otherwise(0)
    return bin_counts.withColumn("bin_no", explode(sequence(lit(0), last_bin))).select(
        column_name(columns).alias("column_name"),
        label,
        bin_no,
        (low + bin_no * width).alias("lo"),
        (low + (bin_no + 1) * width).alias("hi"),
        n.alias("n"),
        try_divide(n, col("total") * width).alias("density"),
    )


def density_curves(
    rows: DataFrame,
    columns: Sequence[str],
    points: int = CURVE_POINTS,
    label: str = LABEL,
) -> DataFrame:
    """Compute exact Gaussian KDEs with Scott's bandwidth, over the data range padded by 3 bandwidths on each side.

    A value contributes only to the grid points it can affect in double precision. The bandwidth shrinks as the
    data grow, so on a large table that is about one point per value. Densities below `DENSITY_FLOOR` are set to 0.
    """
    values, axes = _prepare_kde_inputs(rows, columns, points, label)
    kernel_peak = 1 / (col("bandwidth") * math.sqrt(2 * math.pi))
    kernel_radius = sqrt(
        2 * greatest(log(kernel_peak) - math.log(_NEGLIGIBLE_DENSITY), lit(0.0))
    )
    curves = _sum_kernels(
        values, axes.withColumn("reach", kernel_radius), columns, points, label
    )
    return curves.withColumn(
        "density", when(col("density") < DENSITY_FLOOR, 0.0).otherwise(col("density"))
    )


def estimate_density_curves(
    rows: DataFrame,
    columns: Sequence[str],
    tolerance: float = 0.01,
    points: int = CURVE_POINTS,
    label: str = LABEL,
) -> DataFrame:
    """Approximate `density_curves` to within `tolerance` times each curve's peak, using a much smaller kernel radius.

    Kernels are truncated where they fall below that fraction of a lower bound on the peak. There are two such bounds:
    every value is within half a step of a grid point, and the minimum is `_GRID_PADDING` bandwidths from the first.
    """
    values, axes = _prepare_kde_inputs(rows, columns, points, label)
    half_step = col("step") / col("bandwidth") / 2
    log_min_peak = greatest(
        -half_step * half_step / 2 - math.log(points),
        -(_GRID_PADDING**2) / 2 - log("n"),
    )
    kernel_radius = sqrt(-2 * (log_min_peak + math.log(tolerance)))
    return _sum_kernels(
        values, axes.withColumn("reach", kernel_radius), columns, points, label
    )


def amount_time_grid(
    rows: DataFrame, bins: int = NUM_BINS, label: str = LABEL
) -> DataFrame:
    """Count rows per class in the non-empty cells of a time-by-amount grid shared by both classes."""
    points = filter_labelled(rows, label).filter(all_finite([TIME, AMOUNT]))
    axes = {"time": TIME, "amount": AMOUNT}
    bounds = points.agg(
        *(array(F.min(name), F.max(name)) for name in axes.values())
    ).collect()[0]
    bin_cols, edge_cols = [], []
    for (axis, name), (low, high) in zip(axes.items(), bounds):
        low = lit(low).cast("double")
        width = (lit(high) - low) / bins
        bin_cols.append(bin_index(col(name), low, width, bins).alias(f"{axis}_bin"))
        edge_cols.append((low + col(f"{axis}_bin") * width).alias(f"{axis}_lo"))
    counts = points.groupBy(label, *bin_cols).agg(count("*").alias("n"))
    return counts.select(label, "time_bin", "amount_bin", *edge_cols, "n")


def _prepare_kde_inputs(
    rows: DataFrame, columns: Sequence[str], points: int, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the unpivoted finite values, and the bandwidth and grid of each non-constant column and class."""
    values = unpivot_finite_values(filter_labelled(rows, label), columns, [label])
    bandwidth = col("stddev") * F.pow("n", -0.2)
    start = col("min_value") - _GRID_PADDING * bandwidth
    end = col("max_value") + _GRID_PADDING * bandwidth
    axes = (
        values.groupBy("column_no", label)
        .agg(*summary_aggs("value"))
        .filter((col("max_value") > col("min_value")) & (bandwidth > 0))
        .select(
            "column_no",
            label,
            "n",
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (points - 1)).alias("step"),
        )
    )
    return values, materialise(axes, len(columns) * len(CLASSES))


def _sum_kernels(
    values: DataFrame, axes: DataFrame, columns: Sequence[str], points: int, label: str
) -> DataFrame:
    """Sum the kernel contributions at the grid points within `reach` bandwidths of each value."""
    keys = ["column_no", label]
    value = col("value")
    bandwidth = col("bandwidth")
    x = col("start") + col("point_no") * col("step")

    def grid_position(direction: int) -> Column:
        return (value + direction * col("reach") * bandwidth - col("start")) / col(
            "step"
        )

    first_point = greatest(ceil(grid_position(-1)), lit(0)).cast("int")
    last_point = least(floor(grid_position(1)), lit(points - 1)).cast("int")
    distance = (x - value) / bandwidth
    kernel_sums = (
        values.join(broadcast(axes), keys)
        .withColumns({"first": first_point, "last": last_point})
        .withColumn(
            "point_no",
            explode(when(col("first") <= col("last"), sequence("first", "last"))),
        )
        .groupBy(*keys, "point_no")
        .agg(F.sum(exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = coalesce("mass", lit(0.0)) / (
        col("n") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        axes.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .join(broadcast(kernel_sums), [*keys, "point_no"], "left")
        .select(
            column_name(columns).alias("column_name"),
            label,
            "point_no",
            x.alias("x"),
            density.alias("density"),
        )
    )
