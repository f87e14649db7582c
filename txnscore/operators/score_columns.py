"""Exact ranking metrics for multiple score columns of one DataFrame.

Unpivoting the scores would multiply the number of rows to sort by the number of columns. Instead, each task sorts
every column locally, aggregates duplicate values and splits the result at shared range bounds. Spark shuffles
these sorted runs as arrays, and each range of each column is merged in its own task.

The number of runs a task emits per column is capped, so the shuffled row count grows linearly with the input.
When there are more ranges than this fan-out, runs are first shuffled into coarser ranges and then split again.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, when

from txnscore.functions.batches import as_double_array, chunks, finite_by_class
from txnscore.functions.numeric import double_array
from txnscore.functions.sorted_runs import (
    CORNER_SCHEMA,
    RUN_SCHEMA,
    split_into_runs,
    merge_runs,
    merge_and_split_runs,
)
from txnscore.operators.curves import curve_area_aggs, has_curve
from txnscore.operators.prepare import filter_labelled
from txnscore.operators.reshape import fill_missing_column_stats
from txnscore.operators.running import MAX_RANGES, SAMPLES_PER_RANGE, get_rows_per_range
from txnscore.operators.sketches import sketch_columns
from txnscore.schema import LABEL
from txnscore.sources.small import collect_as_arrow

# Merging a range of this many values takes about 200 MB.
_VALUES_PER_RANGE = 4_000_000
# Large enough to reach MAX_RANGES in two shuffles.
FAN_OUT = 400


def roc_corner_counts(
    df: DataFrame,
    scores: Sequence[Column | str],
    label: str = LABEL,
    *,
    cutoffs: Sequence[float] = (),
    n_rows: int | None = None,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Compute `threshold_counts` at the ROC curve corners for the finite scores of each `column_no`.

    The thresholds are the scores of fraud rows and the minimum score of each segment of normal rows between
    them; other thresholds do not affect any curve, area or distance. Segments never span a cutoff.
    `fraud_sum` and `normal_sum` are the sums of the scores grouped under each threshold.
    Pass an approximate row count as `n_rows` to skip the count action.
    """
    df = filter_labelled(df, label)
    bounds = [
        np.union1d(col_bounds, cutoffs)
        for col_bounds in _sample_range_bounds(
            df, scores, df.count() if n_rows is None else n_rows
        )
    ]
    strides = [1]
    while strides[0] * fan_out <= max(map(len, bounds), default=0):
        strides.insert(0, strides[0] * fan_out)

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for salt, chunk in enumerate(chunks(batches), TaskContext.get().partitionId()):
            for column_no, normal, fraud in finite_by_class(chunk):
                yield split_into_runs(
                    column_no, normal, fraud, bounds[column_no], strides[0], salt
                )

    def repartition_runs(
        runs_df: DataFrame, stride: int, next_stride: int
    ) -> DataFrame:
        """Merge the runs of each coarse range and split them at `next_stride`.

        A coarse range spans `stride` ranges and is salted with as many `lane` values, so each task still receives
        about one range of data.
        """
        return runs_df.groupBy("column_no", "range_no", "lane").applyInArrow(
            lambda runs: merge_and_split_runs(
                runs, bounds[runs["column_no"][0].as_py()], stride, next_stride
            ),
            RUN_SCHEMA,
        )

    runs_df = df.select(as_double_array([label, *scores])).mapInArrow(
        build_sorted_runs, RUN_SCHEMA
    )
    for stride_pair in pairwise(strides):
        runs_df = repartition_runs(runs_df, *stride_pair)
    return runs_df.groupBy("column_no", "range_no").applyInArrow(
        merge_runs, CORNER_SCHEMA
    )


def evaluate_scores(
    df: DataFrame,
    scores: Sequence[Column | str],
    cutoffs: Sequence[float],
    label: str = LABEL,
    *,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute the `quality` metrics for each score column, predicting fraud above that column's cutoff."""
    return quality(
        roc_corner_counts(df, scores, label, cutoffs=cutoffs, n_rows=n_rows), cutoffs
    )


def quality(corners_df: DataFrame, cutoffs: Sequence[float]) -> DataFrame:
    """Compute `n_fraud`, `n_normal`, `area_roc`, `area_pr` and `misclassified` (at the cutoff) per `column_no`."""
    predicted_fraud = col("threshold") > get(double_array(cutoffs), "column_no")
    n_misclassified = F.sum(
        when(predicted_fraud, col("normal")).otherwise(col("fraud"))
    )
    metrics_df = corners_df.groupBy("column_no").agg(
        *curve_area_aggs(), n_misclassified.alias("misclassified")
    )
    return fill_missing_column_stats(
        metrics_df, cutoffs, ["n_fraud", "n_normal", "misclassified"]
    )


def roc_corners(corners_df: DataFrame) -> DataFrame:
    """Return the exact ROC curve corners for each `column_no` with both classes; (0, 0) has a null `threshold`."""
    corner = "struct(threshold, normal_upto / normal_total AS fpr, fraud_upto / fraud_total AS tpr)"
    origin = "struct(double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    is_first = "fraud_upto = fraud AND normal_upto = normal"
    points = f"inline(if({is_first}, array({origin}, {corner}), array({corner})))"
    return corners_df.filter(has_curve()).selectExpr("column_no", points)


def _sample_range_bounds(
    df: DataFrame, scores: Sequence[Column | str], n_rows: int
) -> list[np.ndarray]:
    """Choose bounds for each score so that every range fits in a task and there are enough to use all cores.

    The bounds come from a few sampled rows per range. They affect only load balancing, never the results.
    """
    spark = df.sparkSession
    min_ranges = min(
        4 * spark.sparkContext.defaultParallelism / (len(scores) or 1),
        n_rows / get_rows_per_range(spark),
    )
    n_ranges = min(math.ceil(max(n_rows / _VALUES_PER_RANGE, min_ranges)), MAX_RANGES)
    bounds = [np.empty(0)] * len(scores)
    if n_ranges > 1:
        sample_df = df.sample(
            fraction=min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), seed=1
        )
        sketches = collect_as_arrow(
            sketch_columns(sample_df, scores, n_ranges), len(scores), "sketches"
        )
        for column_no, quantiles in zip(
            sketches["column_no"].to_pylist(), sketches["quantiles"]
        ):
            bounds[column_no] = quantiles.values.to_numpy()
    return bounds
