"""Random forest experiments that log test ROC AUC to the run log: single runs and resumable sweeps."""

import secrets
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from txnscore.models.forest import score_forest
from txnscore.models.forest_store import as_forest
from txnscore.models.forest_training import (
    ForestSettings,
    checked_tree_count,
    forest_trainer,
)
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.splits import TEST, TRAIN, Split, split_by_class
from txnscore.plans.common import read_transactions
from txnscore.plans.training import compute_test_metrics
from txnscore.schema import FRAUD, MODEL_FEATURES
from txnscore.sources import files
from txnscore.sources.run_log import LOG_SCHEMA, RunLog
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_parquet

METRIC = "auroc"


def evaluate_tree_counts(
    split: Split, tree_counts: Sequence[int], features: Sequence[str] = MODEL_FEATURES
) -> Iterator[float | None]:
    """Train a forest per tree count and yield its test ROC AUC, or None if the training or test set lacks a class."""
    if not split.has_both_classes(TRAIN, TEST):
        yield from (None for _ in tree_counts)
        return
    with forest_trainer(split.part(TRAIN), features, n_rows=split.size(TRAIN)) as fit:
        for num_trees in tree_counts:
            scored_df = score_forest(
                split.part(TEST),
                as_forest(split.rows.sparkSession, fit(ForestSettings(num_trees))),
            )
            yield compute_test_metrics(scored_df, split).collect()[0].area_roc


def run_experiment(
    spark: SparkSession,
    transactions_path: str,
    log_path: str,
    num_trees: int,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Run one experiment, append it to the run log, and return the persisted entry."""
    num_trees = checked_tree_count(num_trees)
    log = RunLog(spark, log_path)
    (run_id,) = _run_and_log(transactions_path, features, [num_trees], log)
    return log.entries().filter(col("run_id") == run_id)


def run_sweep(
    spark: SparkSession,
    transactions_path: str,
    log_path: str,
    tree_counts: Sequence[int],
    sweep: str = "tree_count",
    max_runs: int | None = None,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Run an experiment for each tree count not yet logged for the sweep, and return the sweep's log entries.

    Each run is logged on completion, so a sweep that failed or stopped after `max_runs` resumes with the next
    `attempt` number when rerun. The train/test split is derived from the row keys and is deterministic.
    """
    requested_counts = list(dict.fromkeys(map(checked_tree_count, tree_counts)))
    log = RunLog(spark, log_path)
    sweep_filter = (col("sweep") == sweep) & (col("metric_name") == METRIC)
    completed_expr = collect_set(
        when(col("num_trees").isin(requested_counts), col("num_trees"))
    )
    completed_counts, last_attempt = (
        log.entries()
        .filter(sweep_filter)
        .agg(completed_expr, F.max("attempt"))
        .collect()[0]
    )
    if pending_counts := [
        num_trees for num_trees in requested_counts if num_trees not in completed_counts
    ][:max_runs]:
        _run_and_log(
            transactions_path,
            features,
            pending_counts,
            log,
            sweep,
            (last_attempt or 0) + 1,
        )
    return log.entries().filter(sweep_filter)


def import_metrics(metrics_df: DataFrame, log_path: str) -> DataFrame:
    """Append externally tracked metrics to the run log one calendar day at a time, and return the full log.

    The metrics are first staged in daily partitions to avoid a full scan for each day.
    """
    spark = metrics_df.sparkSession
    log = RunLog(spark, log_path)
    staging_path = new_scratch_path(spark, "metrics")
    metrics_df.withColumn("day", col("logged_at").cast("date")).write.partitionBy(
        "day"
    ).parquet(staging_path)
    for partition_dir in files.list_names(spark, staging_path, "day="):
        log.append(
            read_parquet(spark, f"{staging_path}/{partition_dir}", metrics_df.schema)
        )
    return log.entries()


def _run_and_log(
    transactions_path: str,
    features: Sequence[str],
    tree_counts: Sequence[int],
    log: RunLog,
    sweep: str | None = None,
    attempt: int = 1,
) -> list[int]:
    """Run and log the experiments on a shared split. Run IDs are random to avoid collisions across sessions."""
    split = split_by_class(
        filter_trainable(
            read_transactions(log.spark, transactions_path, features), features
        )
    )
    row_counts = (split.size(TRAIN), split.size(TEST), split.counts[TEST, FRAUD])
    run_ids = [secrets.randbits(63) for _ in tree_counts]
    for roc_auc, run_id, num_trees in zip(
        evaluate_tree_counts(split, tree_counts, features), run_ids, tree_counts
    ):
        logged_at = datetime.now(timezone.utc).replace(tzinfo=None)
        entry = (
            run_id,
            logged_at,
            num_trees,
            METRIC,
            roc_auc,
            sweep,
            attempt,
            *row_counts,
        )
        log.append(create_local_df(log.spark, [entry], LOG_SCHEMA.toDDL()))
    return run_ids
