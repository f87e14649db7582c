"""Exact ROC and precision-recall curves, their AUCs and the best threshold, for any score and grouping.

All metrics derive from `threshold_counts`. Tied scores are aggregated before the shuffle, so a score shared by
most rows causes no skew, and large groups are ranked across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from txnscore.functions.numeric import is_finite
from txnscore.operators.running import with_running_totals
from txnscore.schema import CLASSES, FRAUD, LABEL, NORMAL


def prepare_ranking_rows(
    scored: DataFrame, by: Sequence[str], score: str, label: str = LABEL
) -> DataFrame:
    """Select the grouping columns, the `score` and the `is_fraud` and `is_normal` flags.

    Rows with an invalid label or a non-finite score get a null score and neither flag. They are kept only so
    that their group still appears in the output.
    """
    is_valid = col(label).isin(*CLASSES) & is_finite(score)
    return scored.select(
        *by,
        when(is_valid, col(score).cast("double")).alias("score"),
        (is_valid & (col(label) == FRAUD)).alias("is_fraud"),
        (is_valid & (col(label) == NORMAL)).alias("is_normal"),
    )


def class_count_aggs() -> list[Column]:
    """Return aggregates that count the fraud and normal rows in the output of `prepare_ranking_rows`."""
    return [count_if("is_fraud").alias("fraud"), count_if("is_normal").alias("normal")]


def threshold_counts(
    scored: DataFrame,
    by: Sequence[str],
    score: str,
    label: str = LABEL,
    *,
    rescan: bool = True,
) -> DataFrame:
    """Return class counts per group and distinct score (`threshold`), with its descending rank as `point_upto`.

    `fraud` and `normal` count the rows with that score, `fraud_upto` and `normal_upto` those at or above it,
    and `fraud_total` and `normal_total` those of the group. Rows with an invalid label or score are grouped
    under a null threshold, which sorts last.

    Pass `rescan=False` if `scored` is expensive to compute: the counts are then checkpointed instead of scanning
    it again.
    """
    ranking_df = prepare_ranking_rows(scored, by, score, label).withColumn(
        "descent", _descending_sort_key("score")
    )
    counts = ranking_df.groupBy(*by, "descent").agg(*class_count_aggs())
    return _accumulate_counts(counts, by, source=ranking_df if rescan else None)


def accumulate_bin_counts(
    bin_counts: DataFrame, by: Sequence[str], max_group_rows: int
) -> DataFrame:
    """Build `threshold_counts` output from a bounded table of `threshold`, `fraud` and `normal` per group."""
    counts = bin_counts.select(
        *by, _descending_sort_key("threshold").alias("descent"), "fraud", "normal"
    )
    return _accumulate_counts(counts, by, max_group_rows=max_group_rows)


def has_curve() -> Column:
    """Return a predicate matching the `threshold_counts` rows of groups that contain both classes."""
    return (col("fraud_total") > 0) & (col("normal_total") > 0)


def roc_points(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ROC curve of each group with both classes, starting at (0, 0) as `point_no` 0."""
    rates = {
        "fpr": col("normal_upto") / col("normal_total"),
        "tpr": col("fraud_upto") / col("fraud_total"),
    }
    return _build_curve(counts, by, rates, origin={"fpr": lit(0.0), "tpr": lit(0.0)})


def precision_recall_points(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve of each group with both classes, extended horizontally to recall 0."""
    true_pos = col("fraud_upto")
    rates = {
        "fraud_recall": true_pos / col("fraud_total"),
        "fraud_precision": true_pos / (true_pos + col("normal_upto")),
    }
    return _build_curve(counts, by, rates, origin={**rates, "fraud_recall": lit(0.0)})


def curve_area_aggs() -> list[Column]:
    """Return aggregates over a group's threshold counts for its class sizes and trapezoidal ROC and PR AUCs.

    The AUCs are null unless the group contains both classes.
    """
    normals_below = "(normal_total - normal_upto + normal / 2)"
    precision = "try_divide(fraud_upto, fraud_upto + normal_upto)"
    prev_precision = f"coalesce(try_divide(fraud_upto - fraud, fraud_upto - fraud + normal_upto - normal), {precision})"
    has_both_classes = "max(fraud_total) > 0 AND max(normal_total) > 0"
    metrics = {
        "n_fraud": "max(fraud_total)",
        "n_normal": "max(normal_total)",
        "area_roc": f"if({has_both_classes}, sum(fraud * {normals_below}) / max(fraud_total) / max(normal_total), NULL)",
        "area_pr": f"if({has_both_classes}, sum(fraud * ({prev_precision} + {precision}) / 2) / max(fraud_total), NULL)",
    }
    return [F.expr(f"{expr} AS {name}") for name, expr in metrics.items()]


def curve_areas(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `n_fraud`, `n_normal`, `area_roc` and `area_pr` for each group."""
    return counts.groupBy(*by).agg(*curve_area_aggs())


def best_f1_thresholds(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold with the highest F1, and its counts, for each group with both classes.

    Ties go to the higher threshold.
    """
    true_pos = col("fraud_upto")
    false_pos = col("normal_upto")
    fraud_total = col("fraud_total")
    candidate = struct(
        (2 * true_pos / (true_pos + false_pos + fraud_total)).alias("f1"),
        "threshold",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (fraud_total - true_pos).alias("false_neg"),
    )
    return (
        counts.filter(has_curve() & (col("fraud") > 0))
        .groupBy(*by)
        .agg(F.max(candidate).alias("best"))
        .select(
            *by,
            "best.threshold",
            "best.true_pos",
            "best.false_pos",
            "best.false_neg",
            "best.f1",
        )
    )


def _descending_sort_key(score: str) -> Column:
    """Return a sort key that orders scores descending, with nulls last."""
    return coalesce(0.0 - col(score), lit(float("inf")))


def _accumulate_counts(counts: DataFrame, by: Sequence[str], **hints) -> DataFrame:
    points = counts.withColumn("point", lit(1))
    totals = with_running_totals(
        points, by, ["descent"], ["fraud", "normal", "point"], **hints
    )
    return totals.withColumn(
        "threshold", when(is_finite("descent"), 0.0 - col("descent"))
    ).drop("descent")


def _build_curve(
    counts: DataFrame,
    by: Sequence[str],
    rates: Mapping[str, Column],
    origin: Mapping[str, Column],
) -> DataFrame:
    """Return one point per threshold. Each group's first threshold also emits the origin, to avoid a second pass."""

    def build_point(
        point_no: Column, threshold: Column, values: Mapping[str, Column]
    ) -> Column:
        fields = (value.alias(name) for name, value in values.items())
        return struct(
            point_no.cast("bigint").alias("point_no"),
            threshold.cast("double").alias("threshold"),
            *fields,
        )

    current_point = build_point(col("point_upto"), col("threshold"), rates)
    with_origin = array(build_point(lit(0), lit(None), origin), current_point)
    points = when(col("point_upto") == 1, with_origin).otherwise(array(current_point))
    return counts.filter(has_curve() & (col("fraud") + col("normal") > 0)).select(
        *by, inline(points)
    )
