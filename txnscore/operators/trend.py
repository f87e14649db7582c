"""Per-class simple linear regression with bootstrap confidence bands."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    percentile,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    try_divide,
    when,
)

from txnscore.functions.draws import random_bits
from txnscore.functions.numeric import all_finite
from txnscore.functions.resampling import bootstrap_sums
from txnscore.operators.prepare import filter_labelled
from txnscore.schema import AMOUNT, CLASSES, KEY, LABEL, TIME
from txnscore.sources.small import materialise

BOOTSTRAP_SEED = 12345
_SUM_COLUMNS = ("n", "sx", "sy", "sxx", "sxy")


def trend_lines(
    rows: DataFrame, x: str = TIME, y: str = AMOUNT, label: str = LABEL
) -> DataFrame:
    """Fit a least-squares line of `y` on `x` for each class.

    Returns `n`, `slope`, `intercept`, the correlation `r` and the slope's standard error `slope_se`.
    """
    # Detect constant columns with min/max, since rounding can leave their merged variance slightly above zero.
    x_varies = F.max(x) > F.min(x)
    y_varies = F.max(y) > F.min(y)
    sums_df = (
        filter_labelled(rows, label)
        .filter(all_finite([x, y]))
        .groupBy(label)
        .agg(
            count("*").alias("n"),
            avg(x).alias("x_mean"),
            avg(y).alias("y_mean"),
            when(x_varies, regr_sxx(y, x)).alias("sxx"),
            when(y_varies, regr_syy(y, x)).otherwise(0.0).alias("syy"),
            when(y_varies, regr_sxy(y, x)).otherwise(0.0).alias("sxy"),
        )
    )
    n, sxx, syy, sxy = (col(name) for name in ("n", "sxx", "syy", "sxy"))
    slope = try_divide(sxy, sxx)
    residual_sum_squares = greatest(syy - slope * sxy, lit(0.0))
    return sums_df.select(
        label,
        n,
        slope.alias("slope"),
        (col("y_mean") - slope * col("x_mean")).alias("intercept"),
        try_divide(sxy, sqrt(sxx) * sqrt(syy)).alias("r"),
        when(n > 2, sqrt(try_divide(residual_sum_squares / (n - 2), sxx))).alias(
            "slope_se"
        ),
    )


def trend_bands(
    rows: DataFrame,
    x: str = TIME,
    y: str = AMOUNT,
    *,
    resamples: int = 1000,
    confidence: float = 0.95,
    points: int = 100,
    seed: int = BOOTSTRAP_SEED,
    key: str = KEY,
    label: str = LABEL,
) -> DataFrame:
    """Evaluate each class's `fitted` line and percentile bootstrap band at evenly spaced points in its x range.

    Uses a Poisson bootstrap, with row weights derived from the seed and the row's key. Each task pre-aggregates
    its partition and shuffles only one row per class and resample. Classes with constant x are omitted.
    """
    observations_df = (
        filter_labelled(rows, label)
        .filter(all_finite([x, y]))
        .select(label, x, y, random_bits(seed, key))
    )
    range_aggs = F.min(x).alias("x_low"), F.max(x).alias("x_high")
    ranges_df = materialise(
        observations_df.groupBy(label).agg(*range_aggs).filter("x_high > x_low"),
        len(CLASSES),
    )
    lines_df = _fit_bootstrap_lines(
        observations_df,
        {row[label]: row.x_low for row in ranges_df.collect()},
        resamples,
    )
    lines_df = lines_df.join(broadcast(ranges_df), label)
    x_grid = col("x_low") + col("point_no") * (col("x_high") - col("x_low")) / (
        points - 1
    )
    y_pred = col("y_centre") + col("slope") * (col(x) - col("x_low") - col("x_centre"))
    is_resample = col("resample_no") > 0
    tail_prob = (1 - confidence) / 2
    return (
        lines_df.withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn(x, x_grid)
        .groupBy(label, "point_no", x)
        .agg(
            F.max(when(~is_resample, y_pred)).alias("fitted"),
            percentile(when(is_resample, y_pred), [tail_prob, 1 - tail_prob]).alias(
                "band"
            ),
            count_if(is_resample).alias("n_resamples"),
        )
        .withColumns({"band_low": get("band", 0), "band_high": get("band", 1)})
        .select(label, "point_no", x, "fitted", "band_low", "band_high", "n_resamples")
    )


def _fit_bootstrap_lines(
    points: DataFrame, x_origins: Mapping[int, float], resamples: int
) -> DataFrame:
    """Fit a line per class and resample, dropping fits with an undefined slope.

    `points` must have label, x, y and seed columns, in that order. x is measured from the class's origin.
    """
    label = points.columns[0]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_class = {
            class_no: np.zeros((resamples + 1, len(_SUM_COLUMNS)))
            for class_no in x_origins
        }
        for batch in batches:
            labels, xs, ys, seeds = (column.to_numpy() for column in batch.columns)
            for class_no, x_origin in x_origins.items():
                x = xs[labels == class_no] - float(x_origin)
                y = ys[labels == class_no]
                terms = np.column_stack([np.ones(len(x)), x, y, x * x, x * y])
                sums_by_class[class_no] += bootstrap_sums(
                    seeds[labels == class_no], terms, resamples
                )
        for class_no, sums in sums_by_class.items():
            resample_ids = np.arange(len(sums), dtype=np.int32)
            yield pa.record_batch(
                [np.full_like(resample_ids, class_no), resample_ids, *sums.T],
                [label, "resample_no", *_SUM_COLUMNS],
            )

    partial_sums_df = points.mapInArrow(
        compute_partial_sums,
        f"{label} int, resample_no int, "
        + ", ".join(f"{s} double" for s in _SUM_COLUMNS),
    )
    totals_df = partial_sums_df.groupBy(label, "resample_no").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    # Use a tolerance: rounding errors can give a resample with only one distinct x a nonzero variance.
    return totals_df.filter("n * sxx - sx * sx > 1e-12 * n * sxx").selectExpr(
        label,
        "resample_no",
        "sx / n AS x_centre",
        "sy / n AS y_centre",
        "(n * sxy - sx * sy) / (n * sxx - sx * sx) AS slope",
    )
