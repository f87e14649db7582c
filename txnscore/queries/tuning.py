"""Queries that tune the forest's tree count and track experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscore.models.forest import node_table
from txnscore.models.forest_training import DEFAULT_TREES
from txnscore.models.tuning import (
    AREA_ROC,
    TREE_COUNTS,
    search_by_cross_validation,
    search_by_holdout,
)
from txnscore.operators.experiments import get_latest_metrics, build_leaderboard
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.splits import TRAIN, Split, split_by_class
from txnscore.plans.experiment import (
    METRIC,
    import_metrics,
    evaluate_tree_counts,
    run_experiment,
    run_sweep,
)
from txnscore.plans.tuning import (
    TuningResult,
    evaluate_best_model,
    run_grid_search,
    run_tuning,
)
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path


def _split_transactions(spark: SparkSession, data_dir: str) -> Split:
    return split_by_class(
        filter_trainable(read_table(spark, data_dir, "card_transactions"))
    )


def _tune_forest(spark: SparkSession, data_dir: str) -> TuningResult:
    output_dir = new_scratch_path(spark, "tuning")
    return run_tuning(
        spark,
        table_path(data_dir, "card_transactions"),
        output_dir,
        f"{output_dir}/model",
    )


def holdout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the holdout search over 5, 10, 20 and 30 trees without refitting or replacing any model."""
    return search_by_holdout(_split_transactions(spark, data_dir).part(TRAIN)).results


def tuning_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout PR AUC for tree counts from 1 to 50, to plot where performance plateaus."""
    search = search_by_holdout(
        _split_transactions(spark, data_dir).part(TRAIN), (1, 2, *TREE_COUNTS, 50)
    )
    return search.results.select("num_trees", "area_pr", "is_best")


def tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tuning job, which saves the best model, and return the holdout PR AUC for each tree count."""
    return _tune_forest(spark, data_dir).search


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per node of the forest that the tuning job saves for serving."""
    return node_table(spark, _tune_forest(spark, data_dir).winner())


def best_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trainable row with its split, scoring the held-out test rows with the refitted best model."""
    return evaluate_best_model(
        _tune_forest(spark, data_dir), new_scratch_path(spark, "winner")
    ).table


def forest_kfold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree count by 3-fold cross-validation, for when a single holdout has too few frauds to be reliable."""
    return search_by_cross_validation(
        filter_trainable(read_table(spark, data_dir, "card_transactions"))
    ).results


def grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search tree count and depth by ROC AUC; return every trainable row with candidate or best-model scores."""
    grid = [
        {"num_trees": num_trees, "max_depth": max_depth}
        for num_trees in (10, 20)
        for max_depth in (5, 8)
    ]
    transactions_path = table_path(data_dir, "card_transactions")
    output_dir = new_scratch_path(spark, "grid")
    result = run_grid_search(
        spark, transactions_path, output_dir, f"{output_dir}/model", grid, AREA_ROC
    )
    return result.table.drop("max_bins", "min_leaf_rows")


def forest_experiment(
    spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Return the test ROC AUC of a forest with `num_trees` trees, without writing to the run log."""
    (roc_auc,) = evaluate_tree_counts(_split_transactions(spark, data_dir), [num_trees])
    return create_local_df(
        spark, [(num_trees, roc_auc)], f"num_trees int, {METRIC} double"
    )


def experiment_job(
    spark: SparkSession, data_dir: str, num_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Run one forest experiment and return its tree count, row counts and test ROC AUC from the run log."""
    entry = run_experiment(
        spark,
        table_path(data_dir, "card_transactions"),
        new_scratch_path(spark, "runs"),
        num_trees,
    )
    return entry.select(
        "num_trees",
        "n_train",
        "n_test",
        "test_frauds",
        col("metric_value").alias(METRIC),
    )


def experiment_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log of a sweep over 5, 10, 20 and 30 trees that is stopped after two runs and then resumed."""
    sweep_args = (
        spark,
        table_path(data_dir, "card_transactions"),
        new_scratch_path(spark, "runs"),
        TREE_COUNTS,
    )
    run_sweep(*sweep_args, max_runs=2)
    log_df = run_sweep(*sweep_args)
    return log_df.select(
        "num_trees", "attempt", "n_train", "n_test", col("metric_value").alias(METRIC)
    )


def experiment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tracked metrics to a run log in daily batches and return the latest values for each run."""
    return get_latest_metrics(
        import_metrics(
            read_table(spark, data_dir, "run_metrics"), new_scratch_path(spark, "runs")
        )
    )


CURRENT_METRICS_SQL = """
SELECT run_id, metric_name, count(*) OVER (PARTITION BY run_id, metric_name) AS n_entries,
       logged_at, num_trees, metric_value
FROM run_metrics
QUALIFY row_number() OVER (
    PARTITION BY run_id, metric_name
    ORDER BY logged_at DESC, metric_value DESC NULLS LAST, num_trees DESC NULLS LAST
) = 1
"""


def experiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree counts across all tracked experiments by test ROC AUC, including the best run for each."""
    return build_leaderboard(read_table(spark, data_dir, "run_metrics"), METRIC)


EXPERIMENT_LEADERBOARD_SQL = f"""
SELECT num_trees, count(*) AS n_runs, avg(metric_value) AS mean_auroc, stddev_samp(metric_value) AS stddev_auroc,
       max(metric_value) AS best_auroc, first(run_id ORDER BY metric_value DESC, run_id) AS best_run_id
FROM ({CURRENT_METRICS_SQL}) WHERE metric_name = 'auroc' AND isfinite(metric_value) GROUP BY num_trees
"""
