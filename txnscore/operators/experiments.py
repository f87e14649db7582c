"""Queries over the experiment metrics log, in which later entries supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, struct

from txnscore.functions.numeric import is_finite


def get_latest_metrics(metrics_log: DataFrame) -> DataFrame:
    """Return the latest entry and the entry count for each run and metric.

    Ties are broken by highest value and then by most trees, so the result is independent of arrival order.
    """
    latest = F.max(struct("logged_at", "metric_value", "num_trees"))
    return (
        metrics_log.groupBy("run_id", "metric_name")
        .agg(count("*").alias("n_entries"), latest.alias("current"))
        .select(
            "run_id",
            "metric_name",
            "n_entries",
            "current.logged_at",
            "current.num_trees",
            "current.metric_value",
        )
    )


def build_leaderboard(metrics_log: DataFrame, metric: str = "auroc") -> DataFrame:
    """Return the metric's summary statistics and the best run for each tree count.

    Only runs whose latest value is finite are included. Ties go to the lowest run ID.
    """
    runs = get_latest_metrics(metrics_log.filter(col("metric_name") == metric)).filter(
        is_finite("metric_value")
    )
    return runs.groupBy("num_trees").agg(
        count("*").alias("n_runs"),
        avg("metric_value").alias(f"mean_{metric}"),
        stddev_samp("metric_value").alias(f"stddev_{metric}"),
        F.max("metric_value").alias(f"best_{metric}"),
        F.min(struct(-col("metric_value"), "run_id"))["run_id"].alias("best_run_id"),
    )
