"""Classification outcomes (true and false positives and negatives), by count and by transaction amount."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from txnscore.functions.numeric import hour_index, is_finite
from txnscore.operators.curves import curve_areas, threshold_counts
from txnscore.operators.joins import look_up
from txnscore.operators.prepare import filter_labelled
from txnscore.schema import AMOUNT, FRAUD, KEY, LABEL, NORMAL, TIME

PREDICTION = "prediction"

# Maps each outcome to its (label, prediction) pair.
OUTCOMES = {
    "true_pos": (FRAUD, FRAUD),
    "false_pos": (NORMAL, FRAUD),
    "false_neg": (FRAUD, NORMAL),
    "true_neg": (NORMAL, NORMAL),
}


def misclassified(
    scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Return the rows whose label and prediction are both non-null and numerically different."""
    return scored.filter(col(label) != col(prediction))


def count_errors(
    scored: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Count each group's rows, rows with both a label and a prediction, misclassified rows and the four outcomes."""
    is_misclassified = col(label) != col(prediction)
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(is_misclassified).alias("n_judged"),
        count_if(is_misclassified).alias("misclassified"),
        *_outcome_count_aggs(label, prediction),
    )


def confusion(
    scored: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Compute each group's confusion matrix, count of remaining rows, precision and recall. Supports streaming."""
    counts = scored.groupBy(*by).agg(
        count("*").alias("n_rows"), *_outcome_count_aggs(label, prediction)
    )
    true_pos = col("true_pos")
    return counts.select(
        *by,
        *OUTCOMES,
        (col("n_rows") - sum(map(col, OUTCOMES))).alias("n_other"),
        try_divide(true_pos, true_pos + col("false_pos")).alias("fraud_precision"),
        try_divide(true_pos, true_pos + col("false_neg")).alias("fraud_recall"),
    )


def amounts_by_outcome(
    scored: DataFrame,
    transactions: DataFrame,
    by: Sequence[str],
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Count distinct transactions per group and outcome, with the count, sum and maximum of their finite amounts.

    Rows are deduplicated before the join, so a transaction that was scored many times doesn't skew it.
    """
    outcome = coalesce(
        *(when(_has_outcome(name, label, prediction), name) for name in OUTCOMES)
    )
    txn_outcomes = (
        scored.select(*by, outcome.alias("outcome"), KEY)
        .dropna(subset=["outcome", KEY])
        .distinct()
    )
    amounts = transactions.filter(is_finite(AMOUNT)).select(KEY, AMOUNT)
    return (
        txn_outcomes.join(amounts, KEY, "left")
        .groupBy(*by, "outcome")
        .agg(
            count("*").alias("n_transactions"),
            count(AMOUNT).alias("n_priced"),
            coalesce(F.sum(AMOUNT), lit(0.0)).alias("total_amount"),
            F.max(AMOUNT).alias("max_amount"),
        )
    )


def areas_by_hour(
    scored: DataFrame,
    transactions: DataFrame,
    by: Sequence[str],
    score: str,
    label: str = LABEL,
) -> DataFrame:
    """Compute exact AUCs per group and transaction hour (`hour_no`), dropping scores with no matching transaction."""
    hours = transactions.filter(is_finite(TIME)).select(
        KEY, hour_index(TIME).alias("hour_no")
    )
    joined = look_up(
        filter_labelled(scored, label)
        .filter(is_finite(score))
        .select(*by, KEY, label, score),
        hours,
        KEY,
    )
    group_cols = [*by, "hour_no"]
    return curve_areas(
        threshold_counts(joined, group_cols, score, label, rescan=False), group_cols
    )


def _has_outcome(name: str, label: str, prediction: str) -> Column:
    actual, predicted = OUTCOMES[name]
    return (col(label) == actual) & (col(prediction) == predicted)


def _outcome_count_aggs(label: str, prediction: str) -> list[Column]:
    return [
        count_if(_has_outcome(name, label, prediction)).alias(name) for name in OUTCOMES
    ]
