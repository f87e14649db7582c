"""Metrics that compare each feature's distribution between two groups of rows.

The exact metrics treat every feature as a score column, so all features share one scan and one shuffle. They use
integer arithmetic, so features are ranked by exact fractions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, try_divide, when

from txnscore.functions.numeric import fraction_sort_key, as_decimal38
from txnscore.operators.prepare import union_by_name, filter_labelled
from txnscore.operators.reshape import (
    column_name,
    fill_missing_column_stats,
    take_top_n,
)
from txnscore.operators.score_columns import roc_corner_counts
from txnscore.operators.sketches import RANK_ERROR_STEPS, sketch_columns
from txnscore.schema import PCA_COMPONENTS, FRAUD, LABEL, MODEL_FEATURES, NORMAL

_CLASS_COUNT_COLUMNS = ("n_fraud", "n_normal")


def rank_by_ks(
    df: DataFrame,
    features: Sequence[str] = PCA_COMPONENTS,
    top_n: int = len(MODEL_FEATURES),
    label: str = LABEL,
) -> DataFrame:
    """Rank features by exact Kolmogorov-Smirnov distance between the classes and flag the `top_n` as `selected`."""
    ks_df = _compute_ks_distances(df, features, label)
    return _select_top_features(
        ks_df, features, fraction_sort_key(col("gap"), _pair_count()), top_n
    )


def rank_by_estimated_ks(
    df: DataFrame,
    features: Sequence[str] = PCA_COMPONENTS,
    top_n: int = len(MODEL_FEATURES),
    max_error: float = 0.005,
    label: str = LABEL,
) -> DataFrame:
    """Approximate `rank_by_ks` within absolute error `max_error`, in one scan that shuffles only quantile sketches."""
    n_quantiles = math.ceil(2 * RANK_ERROR_STEPS / max_error) + 1
    is_fraud = col(label) == FRAUD
    scaled_cdf_diff = F.sum(when(is_fraud, 1).otherwise(-1)).over(
        Window.partitionBy("column_no").orderBy("value")
    )
    ks_df = (
        sketch_columns(filter_labelled(df, label), features, n_quantiles, label)
        .select("column_no", label, "n", explode("quantiles").alias("value"))
        .withColumn("lead", scaled_cdf_diff)
        .groupBy("column_no")
        .agg(
            F.max(when(is_fraud, col("n"))).alias("n_fraud"),
            F.max(when(~is_fraud, col("n"))).alias("n_normal"),
            (F.max(F.abs("lead")) / n_quantiles).alias("gap"),
        )
    )
    ks_df = fill_missing_column_stats(ks_df, features, _CLASS_COUNT_COLUMNS).withColumn(
        "ks", when(_pair_count() > 0, col("gap"))
    )
    return _select_top_features(ks_df, features, col("ks"), top_n)


def rank_by_roc_area(
    df: DataFrame, features: Sequence[str] = PCA_COMPONENTS, label: str = LABEL
) -> DataFrame:
    """Compute each feature's exact univariate ROC AUC and rank by `strength`, defined as max(AUC, 1 - AUC)."""
    # Each corner's contribution to the Mann-Whitney U statistic, doubled so that ties count as integers.
    doubled_u = as_decimal38("fraud") * (
        2 * (col("normal_total") - col("normal_upto")) + col("normal")
    )
    u_stats_df = _aggregate_by_feature(
        df, features, label, F.sum(doubled_u).alias("half_wins")
    ).withColumn(
        "best_half_wins", greatest("half_wins", 2 * _pair_count() - col("half_wins"))
    )
    exact_strength = fraction_sort_key(col("best_half_wins"), 2 * _pair_count())
    return take_top_n(
        u_stats_df,
        [exact_strength.desc_nulls_last(), "column_no"],
        len(features),
        "strength_rank",
    ).select(
        column_name(features).alias("feature"),
        *_CLASS_COUNT_COLUMNS,
        (_fraction_of_pairs("half_wins") / 2).alias("area_roc"),
        (_fraction_of_pairs("best_half_wins") / 2).alias("strength"),
        "strength_rank",
    )


def compare_distributions(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's finite values across two DataFrames by count, mean and exact `ks` distance."""
    dfs_by_label = {NORMAL: baseline_df, FRAUD: current_df}
    combined_df = union_by_name(
        df.select(*features, lit(label).alias("table"))
        for label, df in dfs_by_label.items()
    )
    return _compute_ks_distances(combined_df, features, "table").select(
        column_name(features).alias("feature"),
        col("n_normal").alias("n_baseline"),
        try_divide("normal_sum", "n_normal").alias("baseline_mean"),
        col("n_fraud").alias("n_current"),
        try_divide("fraud_sum", "n_fraud").alias("current_mean"),
        "ks",
    )


def _compute_ks_distances(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's Kolmogorov-Smirnov distance `ks` and its numerator `gap` (ks * n_fraud * n_normal)."""
    scaled_cdf_diff = as_decimal38("fraud_upto") * col("normal_total") - as_decimal38(
        "normal_upto"
    ) * col("fraud_total")
    ks_df = _aggregate_by_feature(
        df, features, label, F.max(F.abs(scaled_cdf_diff)).alias("gap")
    )
    return ks_df.withColumn("ks", _fraction_of_pairs("gap"))


def _aggregate_by_feature(
    df: DataFrame, features: Sequence[str], label: str, agg_expr: Column
) -> DataFrame:
    """Aggregate the ROC corner counts to one row per feature with class counts, class sums and `agg_expr`."""
    count_aggs = F.max("fraud_total").alias("n_fraud"), F.max("normal_total").alias(
        "n_normal"
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("fraud_sum", "normal_sum"))
    stats_df = (
        roc_corner_counts(df, features, label)
        .groupBy("column_no")
        .agg(*count_aggs, *sum_aggs, agg_expr)
    )
    return fill_missing_column_stats(stats_df, features, _CLASS_COUNT_COLUMNS)


def _select_top_features(
    ks_df: DataFrame, features: Sequence[str], sort_key: Column, top_n: int
) -> DataFrame:
    return take_top_n(
        ks_df, [sort_key.desc_nulls_last(), "column_no"], len(features), "ks_rank"
    ).select(
        column_name(features).alias("feature"),
        *_CLASS_COUNT_COLUMNS,
        "ks",
        "ks_rank",
        ((col("ks_rank") <= top_n) & col("ks").isNotNull()).alias("selected"),
    )


def _pair_count() -> Column:
    return as_decimal38("n_fraud") * col("n_normal")


def _fraction_of_pairs(count_col: str) -> Column:
    return try_divide(col(count_col).cast("double"), _pair_count().cast("double"))
