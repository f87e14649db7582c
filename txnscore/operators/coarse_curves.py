"""Approximate ROC and precision-recall curves with bounded size and AUC error, without shuffling the scored rows.

A quantile sketch of each group's fraud scores gives cut points at evenly spaced recall levels. Rows are then
counted per bin: one bin for each cut point, which isolates heavily tied scores, and one for each interval between
cut points. Every bin becomes a threshold with exact counts. No interval holds more than about 0.2% of the fraud
rows, so the error is below 0.001 for ROC AUC and below 0.01 for PR AUC, regardless of the scale of the scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from txnscore.functions.numeric import double_array
from txnscore.operators.curves import (
    accumulate_bin_counts,
    class_count_aggs,
    prepare_ranking_rows,
)
from txnscore.operators.running import with_search_position
from txnscore.operators.sketches import merge_block_id
from txnscore.schema import LABEL
from txnscore.sources.scratch import checkpoint
from txnscore.sources.small import materialise_if_small

RECALL_STEPS = 999
MAX_THRESHOLDS = 2000
MAX_EXACT_THRESHOLDS = 1000

# The cut points of this many groups take about 32 MB.
MAX_BROADCAST_GROUPS = 4000

_SKETCH_ACCURACY = 4 * RECALL_STEPS
# HyperLogLog precision for counting distinct scores, giving a standard error of 2.3%.
_DISTINCT_COUNT_BITS = 11


def coarse_threshold_counts(
    scored: DataFrame,
    by: Sequence[str],
    score: str,
    label: str = LABEL,
    *,
    max_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Compute `threshold_counts` for at most `MAX_THRESHOLDS` scores per group, including the lowest score.

    A group with at most `MAX_EXACT_THRESHOLDS` distinct scores keeps them all. With more than `max_groups` groups,
    the cut points use a shuffle join instead of a broadcast join, which doesn't change the result.
    """
    ranking_df = prepare_ranking_rows(scored, by, score, label)
    cuts_df = _sketch_cut_points(ranking_df, by)
    materialised_df = materialise_if_small(cuts_df, max_groups)
    cuts_df = (
        checkpoint(cuts_df)
        if materialised_df is None
        else broadcast(materialised_df) if by else materialised_df
    )
    return accumulate_bin_counts(
        _bin_by_cut_points(ranking_df, by, cuts_df), by, MAX_THRESHOLDS + 1
    )


def _sketch_cut_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ascending `cuts` per group, or null if the group has few enough distinct scores to keep them all.

    Blocks of input partitions are sketched separately, so no single task merges sketches from every partition.
    """
    sketch_levels = double_array(
        (step + 0.5) / _SKETCH_ACCURACY for step in range(_SKETCH_ACCURACY)
    )
    fraud_score = when(col("is_fraud"), col("score"))
    sketches_df = (
        df.withColumn("_block", merge_block_id())
        .groupBy(*by, "_block")
        .agg(
            percentile_approx(fraud_score, sketch_levels, _SKETCH_ACCURACY).alias(
                "quantiles"
            ),
            count(fraud_score).alias("weight"),
            hll_sketch_agg(xxhash64("score"), _DISTINCT_COUNT_BITS).alias("scores"),
        )
    )
    quantiles_df = sketches_df.select(
        *by, "weight", "scores", posexplode_outer("quantiles").alias("step", "quantile")
    )
    cut_levels = double_array(step / RECALL_STEPS for step in range(1, RECALL_STEPS))
    cuts = coalesce(
        array_distinct(percentile("quantile", cut_levels, col("weight"))), array()
    )
    n_distinct_scores = hll_sketch_estimate(
        hll_union_agg(expr("if(coalesce(step, 0) = 0, scores, NULL)"))
    )
    # The estimate would have to be off by more than twelve standard errors to violate either size limit.
    needs_binning = n_distinct_scores > (MAX_EXACT_THRESHOLDS * MAX_THRESHOLDS) ** 0.5
    return quantiles_df.groupBy(*by).agg(when(needs_binning, cuts).alias("cuts"))


def _bin_by_cut_points(
    df: DataFrame, by: Sequence[str], cuts_df: DataFrame
) -> DataFrame:
    score = col("score")
    cuts = col("cuts")
    cuts_below = col("cuts_below")
    if by:
        cuts_df = broadcast(
            cuts_df.withColumnsRenamed({name: f"_of_{name}" for name in by})
        )
        df = df.join(cuts_df, [col(name).eqNullSafe(col(f"_of_{name}")) for name in by])
    else:
        df = df.withColumn("cuts", cuts_df.scalar())
    is_singleton_bin = cuts.isNull() | (get(cuts, cuts_below) == score)
    return (
        with_search_position(df, "cuts_below", cuts, RECALL_STEPS, score)
        .groupBy(*by, cuts_below, when(is_singleton_bin, score))
        .agg(F.min(score).alias("threshold"), *class_count_aggs())
    )
