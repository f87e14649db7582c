"""Training jobs: make a stratified split of the valid transactions, fit on the training set, score and evaluate.

If the training set lacks a class, no model is fitted. The jobs still publish their tables, with null scores.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from txnscore.concurrency import run_concurrently
from txnscore.models.forest import Forest, score_forest, with_class_vectors
from txnscore.models.forest_training import (
    DEFAULT_TREES,
    checked_tree_count,
    fit_forest,
)
from txnscore.models.logistic import (
    LogisticModel,
    fit_logistic,
    build_loss_table,
    score_logistic,
    build_weight_table,
)
from txnscore.operators.outcomes import misclassified
from txnscore.operators.prepare import filter_trainable, with_feature_vector
from txnscore.operators.reshape import column_name, take_top_n
from txnscore.operators.score_columns import (
    roc_corner_counts,
    evaluate_scores,
    quality,
    roc_corners,
)
from txnscore.operators.splits import SPLIT_NAMES, TEST, TRAIN, Split, split_by_class
from txnscore.plans.common import (
    JobResult,
    Reports,
    publish_reports,
    read_transactions,
    build_split_reports,
)
from txnscore.plans.features import publish_features
from txnscore.schema import FRAUD, KEY, LABEL, MODEL_FEATURES
from txnscore.sources.scratch import checkpoint
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import overwrite_parquet, replace_table

SCORED_TABLE = "fraud_scored"


def train_logistic_on_split(
    split: Split, features: Sequence[str] = MODEL_FEATURES
) -> LogisticModel | None:
    """Fit a logistic regression on the training set, or return None if the set lacks a class."""
    return (
        fit_logistic(split.part(TRAIN), features)
        if split.has_both_classes(TRAIN)
        else None
    )


def train_forest_on_split(
    split: Split, num_trees: int, features: Sequence[str]
) -> Forest | None:
    """Fit a random forest on the training set, or return None if the set lacks a class."""
    if not split.has_both_classes(TRAIN):
        return None
    return fit_forest(
        split.part(TRAIN), num_trees, features=features, n_rows=split.size(TRAIN)
    )


def compute_test_metrics(scored_df: DataFrame, split: Split) -> DataFrame:
    """Return one row of metrics for the scored test rows: class counts, ROC AUC, PR AUC and `misclassified` count."""
    return evaluate_scores(
        scored_df, ["probability"], [0.5], n_rows=split.size(TEST)
    ).drop("column_no")


def evaluate_logistic(
    split: Split, model: LogisticModel | None, output_dir: str
) -> JobResult:
    """Write all rows and their scores to `scored`, and publish model reports and train/test metrics."""
    spark = split.rows.sparkSession
    predictions_df = score_logistic(split.rows, model).select(
        KEY, LABEL, "side", "margin", "probability", "prediction"
    )
    scored_df = overwrite_parquet(predictions_df, f"{output_dir}/scored")
    margin_cols = [
        when(col("side") == split_name, col("margin")) for split_name in SPLIT_NAMES
    ]
    roc_counts_df = checkpoint(
        roc_corner_counts(scored_df, margin_cols, cutoffs=[0.0], n_rows=split.size())
    )
    reports: Reports = {
        "weights": lambda: build_weight_table(spark, model),
        "loss_history": lambda: build_loss_table(spark, model),
        "roc_curves": lambda: roc_corners(roc_counts_df).select(
            column_name(SPLIT_NAMES).alias("side"), "threshold", "fpr", "tpr"
        ),
        "quality": lambda: _metrics_by_split(
            split, roc_counts_df, fitted=model is not None
        ),
        "misclassified": lambda: misclassified(scored_df.filter(col("side") == TEST)),
    }
    return JobResult(scored_df, publish_reports(spark, output_dir, reports))


def run_logistic(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
) -> JobResult:
    """Publish `features`, fit a logistic regression, and publish `scored` with the reports."""
    transactions_df = read_transactions(spark, transactions_path, features)
    split = split_by_class(filter_trainable(transactions_df, features))
    evaluation, input_reports, _ = run_concurrently(
        spark,
        [
            lambda: evaluate_logistic(
                split, train_logistic_on_split(split, features), output_dir
            ),
            lambda: publish_reports(
                spark,
                output_dir,
                build_split_reports(transactions_df, split, output_dir, features),
            ),
            lambda: publish_features(
                transactions_df, f"{output_dir}/features", features
            ),
        ],
    )
    return JobResult(evaluation.table, {**input_reports, **evaluation.reports})


def publish_scored_table(
    df: DataFrame,
    forest: Forest | None,
    table: str,
    path: str,
    features: Sequence[str] = MODEL_FEATURES,
) -> DataFrame:
    """Replace a catalog table with the input rows, their feature vectors and the forest's scores.

    `rawPrediction` and `probabilities` are per-class vectors compatible with Spark ML evaluators.
    """
    scored_df = with_class_vectors(score_forest(df, forest), forest, "probabilities")
    return replace_table(with_feature_vector(scored_df, features), table, path)


def run_forest(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    num_trees: int = DEFAULT_TREES,
    table: str = SCORED_TABLE,
    features: Sequence[str] = MODEL_FEATURES,
) -> JobResult:
    """Fit a random forest, replace the catalog table with the scored test rows, and publish the reports.

    The result includes every valid row; test scores are read back from the table.
    """
    checked_tree_count(num_trees)
    transactions_df = read_transactions(spark, transactions_path, features)
    split = split_by_class(filter_trainable(transactions_df, features))
    forest, input_reports = run_concurrently(
        spark,
        [
            lambda: train_forest_on_split(split, num_trees, features),
            lambda: publish_reports(
                spark,
                output_dir,
                build_split_reports(transactions_df, split, output_dir, features),
            ),
        ],
    )
    scored_df = publish_scored_table(
        split.part(TEST), forest, table, f"{output_dir}/scored", features
    )
    reports: Reports = {
        "quality": lambda: compute_test_metrics(scored_df, split),
        "misclassified": lambda: misclassified(scored_df),
    }
    result_df = scored_df.select(
        KEY, LABEL, "side", "votes", "probability", "prediction"
    ).unionByName(
        split.part(TRAIN).select(KEY, LABEL, "side"), allowMissingColumns=True
    )
    return JobResult(
        result_df, {**input_reports, **publish_reports(spark, output_dir, reports)}
    )


def run_comparison(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    num_trees: int = DEFAULT_TREES,
    features: Sequence[str] = MODEL_FEATURES,
) -> JobResult:
    """Fit both model types on the same split, write their probabilities to `scored`, and report the better model."""
    checked_tree_count(num_trees)
    split = split_by_class(
        filter_trainable(
            read_transactions(spark, transactions_path, features), features
        )
    )
    fit_tasks = [
        lambda: train_logistic_on_split(split, features),
        lambda: train_forest_on_split(split, num_trees, features),
    ]
    models = dict(zip(("logistic", "forest"), run_concurrently(spark, fit_tasks)))
    probability_cols = [
        (model.probability() if model else lit(None).cast("double")).alias(
            f"{model_name}_probability"
        )
        for model_name, model in models.items()
    ]
    scored_df = overwrite_parquet(
        split.rows.select(KEY, LABEL, "side", *probability_cols), f"{output_dir}/scored"
    )
    reports: Reports = {
        "quality": lambda: _metrics_by_model(scored_df, list(models), split)
    }
    return JobResult(scored_df, publish_reports(spark, output_dir, reports))


def _metrics_by_split(
    split: Split, roc_counts_df: DataFrame, fitted: bool
) -> DataFrame:
    """Return row counts for each non-empty split, plus AUCs and misclassification counts if a model was fitted."""
    metric_rows = sorted(quality(roc_counts_df, [0.0] * len(SPLIT_NAMES)).collect())
    return create_local_df(
        roc_counts_df.sparkSession,
        [
            (
                name,
                n_rows,
                split.counts[name, FRAUD],
                row.area_roc,
                row.area_pr,
                row.misclassified if fitted else None,
            )
            for name, row in zip(SPLIT_NAMES, metric_rows)
            if (n_rows := split.size(name))
        ],
        "side string, n_rows bigint, n_fraud bigint, area_roc double, area_pr double, misclassified bigint",
    )


def _metrics_by_model(
    scored_df: DataFrame, model_names: list[str], split: Split
) -> DataFrame:
    """Return test metrics per model. `is_better` flags the highest PR AUC, with ties going to the first model."""
    score_cols = [f"{model_name}_probability" for model_name in model_names]
    metrics_df = evaluate_scores(
        scored_df.filter(col("side") == TEST),
        score_cols,
        [0.5] * len(model_names),
        n_rows=split.size(TEST),
    )
    return take_top_n(
        metrics_df, [desc_nulls_last("area_pr"), "column_no"], len(model_names), "place"
    ).select(
        column_name(model_names).alias("model"),
        "area_roc",
        "area_pr",
        "misclassified",
        ((col("place") == 1) & col("area_pr").isNotNull()).alias("is_better"),
    )
