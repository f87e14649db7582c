"""End-to-end pipeline from raw CSV files to scored transactions and scoring responses, in resumable stages."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnscore.concurrency import run_concurrently
from txnscore.functions.numeric import all_finite
from txnscore.models.forest import answer_requests, score_forest
from txnscore.models.forest_store import load_forest
from txnscore.models.tuning import TREE_COUNTS
from txnscore.operators.splits import TRAIN
from txnscore.plans.explore import publish_profile_reports, publish_explored, run_land
from txnscore.plans.stages import StageRunner
from txnscore.plans.tuning import run_tuning
from txnscore.schema import KEY, MODEL_FEATURES, REQUEST_SCHEMA, TRANSACTION_SCHEMA
from txnscore.sources.tables import overwrite_parquet, read_parquet


def run_all(
    spark: SparkSession,
    transactions_path: str,
    requests_path: str,
    output_dir: str,
    csv_dir: str | None = None,
    lines_path: str | None = None,
    tree_counts: Sequence[int] = TREE_COUNTS,
    profile: bool = False,
    features: Sequence[str] = MODEL_FEATURES,
    separator: str = ",",
) -> DataFrame:
    """Run the explore, tune and predict stages, and return the persisted scored transactions.

    Labelled transactions come from a directory of CSV files, or from a table of CSV lines that is first landed in
    `csv`. Intermediate outputs are `explored` and `model`; final outputs are `scored` and `responses`. A rerun with
    the same arguments resumes at the first incomplete stage, so use a new output directory for new data.
    If `profile` is set, the explore stage also writes its profiling reports.
    """
    if (csv_dir is None) == (lines_path is None):
        raise ValueError("give either a folder of CSV files or a table of CSV lines")
    runner = StageRunner(spark, f"{output_dir}/stages")
    if lines_path:
        csv_dir = runner.run(
            "land",
            partial(_run_landing_stage, spark, output_dir),
            lines_path,
            separator,
        )
    runner.run(
        "explore",
        partial(_run_explore_stage, spark, output_dir),
        csv_dir,
        profile,
        separator,
    )
    n_train, num_trees = runner.run(
        "tune",
        partial(_run_tuning_stage, spark, output_dir),
        list(tree_counts),
        list(features),
    )
    predict_stage = partial(_run_prediction_stage, spark, output_dir, features)
    runner.run(
        "predict", predict_stage, transactions_path, requests_path, n_train, num_trees
    )
    return spark.read.parquet(f"{output_dir}/scored")


def _run_landing_stage(
    spark: SparkSession, output_dir: str, lines_path: str, separator: str
) -> str:
    """Land the CSV files in a unique directory so that files from earlier attempts are never read."""
    csv_dir = f"{output_dir}/csv/{uuid.uuid4().hex}"
    run_land(spark, lines_path, csv_dir, separator)
    return csv_dir


def _run_explore_stage(
    spark: SparkSession, output_dir: str, csv_dir: str, profile: bool, separator: str
) -> None:
    explored_df = publish_explored(spark, csv_dir, f"{output_dir}/explored", separator)
    if profile:
        publish_profile_reports(explored_df, output_dir)


def _run_tuning_stage(
    spark: SparkSession,
    output_dir: str,
    tree_counts: Sequence[int],
    features: Sequence[str],
) -> tuple[int, int | None]:
    tuning_result = run_tuning(
        spark,
        f"{output_dir}/explored",
        output_dir,
        f"{output_dir}/model",
        tree_counts,
        features,
    )
    return tuning_result.split.size(TRAIN), tuning_result.num_trees


def _run_prediction_stage(
    spark: SparkSession,
    output_dir: str,
    features: Sequence[str],
    transactions_path: str,
    requests_path: str,
    n_train: int,
    num_trees: int | None,
) -> None:
    # If tuning selected no model, don't fall back to a stale one from an earlier run.
    forest = None if num_trees is None else load_forest(spark, f"{output_dir}/model")
    transactions_df = read_parquet(spark, transactions_path, TRANSACTION_SCHEMA).filter(
        all_finite(features)
    )
    metadata_cols = lit(n_train).cast("bigint").alias("n_train"), lit(num_trees).cast(
        "int"
    ).alias("num_trees")
    outputs = {
        "scored": score_forest(transactions_df, forest).select(
            KEY, *metadata_cols, "probability", "prediction"
        ),
        "responses": answer_requests(
            read_parquet(spark, requests_path, REQUEST_SCHEMA), forest
        ),
    }
    run_concurrently(
        spark,
        (
            partial(overwrite_parquet, df, f"{output_dir}/{name}")
            for name, df in outputs.items()
        ),
    )
