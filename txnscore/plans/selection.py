"""Train a random forest on an explicit feature list or on automatically selected features."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, when

from txnscore.models.forest import score_forest, with_class_vectors
from txnscore.models.forest_store import load_forest
from txnscore.models.forest_training import (
    DEFAULT_TREES,
    ForestSettings,
    checked_tree_count,
)
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.score_columns import evaluate_scores
from txnscore.operators.separation import rank_by_ks
from txnscore.operators.splits import TEST, TRAIN, split_by_class
from txnscore.plans.common import JobResult, publish_reports, read_transactions
from txnscore.plans.tuning import train_and_save_forest
from txnscore.schema import PCA_COMPONENTS, KEY, LABEL
from txnscore.sources.tables import overwrite_parquet


def select_top_features(
    spark: SparkSession, transactions_path: str, num_features: int
) -> list[str]:
    """Return the PCA components with the highest KS statistic between fraud and normal rows, best first."""
    if not 1 <= num_features <= len(PCA_COMPONENTS):
        raise ValueError(
            f"between 1 and {len(PCA_COMPONENTS)} features can be picked, not {num_features}"
        )
    ranking_df = rank_by_ks(
        read_transactions(spark, transactions_path, PCA_COMPONENTS)
    ).select("ks_rank", "feature")
    return [name for _, name in sorted(ranking_df.collect())[:num_features]]


def run_selection(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    model_path: str,
    features: Sequence[str] | None = None,
    pick: int | None = None,
    num_trees: int = DEFAULT_TREES,
) -> JobResult:
    """Train and save a forest on `features` or the top `pick` features, and publish `scored` in Spark ML format.

    All valid rows are scored with the reloaded model, which records its `features`. `rawPrediction` and `probability`
    are per-class vectors. If the training set lacks a class, they are null and the saved model is left unchanged.
    """
    if (features is None) == (pick is None):
        raise ValueError("give either a list of features or how many to pick")
    settings = ForestSettings(checked_tree_count(num_trees))
    if features is None:
        features = select_top_features(spark, transactions_path, pick)
    split = split_by_class(
        filter_trainable(
            read_transactions(spark, transactions_path, features), features
        )
    )
    forest = None
    if split.has_both_classes(TRAIN):
        train_and_save_forest(split, settings, features, model_path)
        forest = load_forest(spark, model_path)

    feature_names_col = lit(list(forest.features if forest else features)).alias(
        "features"
    )
    predictions_df = with_class_vectors(
        score_forest(split.rows, forest), forest, "probability"
    )
    output_df = predictions_df.select(
        KEY,
        LABEL,
        "side",
        feature_names_col,
        "rawPrediction",
        "probability",
        "prediction",
    )
    scored_df = overwrite_parquet(output_df, f"{output_dir}/scored")
    test_votes = when(
        (col("side") == TEST) & col("rawPrediction").isNotNull(),
        vector_to_array("rawPrediction")[1],
    )
    reports = {
        "quality": lambda: evaluate_scores(
            scored_df, [test_votes], [num_trees / 2], n_rows=split.size()
        ).drop("column_no")
    }
    return JobResult(scored_df, publish_reports(spark, output_dir, reports))
