"""Pairwise Pearson correlations, each computed over the rows where both values are finite."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)

from txnscore.functions.batches import as_double_array, iter_matrices
from txnscore.functions.pair_moments import merge_pair_moments, pair_moments
from txnscore.sources.small import create_local_df

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation `r` of each column pair over the `n` rows where both values are finite.

    `r` is null if either column is constant on those rows. Each task uses matrix products to reduce its partition
    to one row of moments per pair. Spark merges these into one row per pair, and only that result is broadcast.
    """

    def pooled_mean(side: str) -> Column:
        pair_window = Window.partitionBy("pair_no")
        return F.sum(col("n") * col(f"mean_{side}")).over(pair_window) / F.sum(
            "n"
        ).over(pair_window)

    def centered_norm(side: str) -> Column:
        sum_squares = F.sum(
            col(f"squares_{side}") + col("n") * col(f"shift_{side}") ** 2
        )
        return when(F.max(f"high_{side}") > F.min(f"low_{side}"), sqrt(sum_squares))

    sum_products = F.sum(col("products") + col("n") * col("shift_a") * col("shift_b"))
    correlations = (
        _compute_partition_moments(df, columns)
        .filter(col("n") > 0)
        .withColumns(
            {f"shift_{side}": col(f"mean_{side}") - pooled_mean(side) for side in "ab"}
        )
        .groupBy("pair_no")
        .agg(
            F.sum("n").alias("n"),
            try_divide(sum_products, centered_norm("a") * centered_norm("b")).alias(
                "r"
            ),
        )
    )
    pairs = create_local_df(
        df.sparkSession,
        ((pair_no, *pair) for pair_no, pair in enumerate(combinations(columns, 2))),
        "pair_no bigint, column_a string, column_b string",
    )
    r = col("r")
    return pairs.join(broadcast(correlations), "pair_no", "left").select(
        "column_a",
        "column_b",
        coalesce("n", lit(0)).alias("n"),
        when(F.abs(r) > 1, signum(r)).otherwise(r).alias("r"),
    )


def _compute_partition_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of moments per partition and column pair (a, b), numbered in `combinations` order."""
    a, b = np.triu_indices(len(columns), 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_moments = pair_moments(np.empty((len(columns), 0)))
        moments = reduce(
            merge_pair_moments, map(pair_moments, iter_matrices(batches)), empty_moments
        )
        fields = {
            "pair_no": np.arange(len(a)),
            "n": moments.n[a, b].astype(np.int64),
            "products": moments.products[a, b],
        }
        for name in _PER_COLUMN_STATS:
            fields |= {
                f"{name}_a": getattr(moments, name)[a, b],
                f"{name}_b": getattr(moments, name)[b, a],
            }
        yield pa.RecordBatch.from_pydict(fields)

    stats_schema = ", ".join(
        f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in "ab"
    )
    arrays_df = df.select(as_double_array(columns))
    return arrays_df.mapInArrow(
        aggregate_partition,
        f"pair_no bigint, n bigint, products double, {stats_schema}",
    )
