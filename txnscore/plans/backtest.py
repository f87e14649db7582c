"""Walk-forward backtest that simulates periodic retraining and evaluates each model on later transactions."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscore.concurrency import run_concurrently
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.score_columns import evaluate_scores
from txnscore.operators.splits import TEST, TRAIN, split_by_time
from txnscore.plans.common import read_transactions
from txnscore.plans.training import train_logistic_on_split
from txnscore.schema import FRAUD, MODEL_FEATURES, TIME
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import overwrite_parquet

# Every six hours of the second day.
CUTOFFS = (86_400, 108_000, 129_600, 151_200)

_RESULT_SCHEMA = (
    "cutoff_s bigint, n_train bigint, n_test bigint, test_frauds bigint, intercept double, "
    "coefficients array<double>, train_log_loss double, area_roc double, area_pr double"
)


def run_backtest(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    cutoffs: Sequence[int] = CUTOFFS,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """At each cutoff, fit a logistic regression on all earlier transactions and test it on those up to the next cutoff.

    Overwrites the `backtest` table with each model's parameters, row counts, training loss and ROC/PR AUC. The last
    model is tested on all remaining transactions. The AUCs are null if either subset lacks a class; if the training
    set does, the model columns are null too.
    """
    if not cutoffs:
        raise ValueError("a backtest needs at least one cutoff")
    trainable_df = filter_trainable(
        read_transactions(spark, transactions_path, features), features
    )

    def evaluate_period(start: int, end: float) -> tuple:
        split = split_by_time(trainable_df.filter(col(TIME) < end), start)
        split_stats = (
            start,
            split.size(TRAIN),
            split.size(TEST),
            split.counts[TEST, FRAUD],
        )
        model = train_logistic_on_split(split, features)
        if model is None:
            return *split_stats, *[None] * 5
        (metrics,) = evaluate_scores(
            split.part(TEST), [model.margin()], [0.0], n_rows=split.size(TEST)
        ).collect()
        return (
            *split_stats,
            model.intercept,
            model.weights,
            model.losses[-1],
            metrics.area_roc,
            metrics.area_pr,
        )

    tasks = (
        partial(evaluate_period, *bounds)
        for bounds in pairwise([*sorted(set(cutoffs)), math.inf])
    )
    return overwrite_parquet(
        create_local_df(spark, run_concurrently(spark, tasks), _RESULT_SCHEMA),
        f"{output_dir}/backtest",
    )
