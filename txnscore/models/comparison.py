"""Compare models, forest sizes and feature sets on the same dataset. All candidates are scored in one scan."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, lit, when

from txnscore.concurrency import run_concurrently
from txnscore.functions.numeric import all_finite, decision, fast_round
from txnscore.models.forest import Forest
from txnscore.models.logistic import LogisticModel, fit_logistic, compute_margins
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.reshape import column_name, take_top_n, with_columns_no_pushdown
from txnscore.operators.score_columns import evaluate_scores
from txnscore.operators.separation import rank_by_ks
from txnscore.operators.splits import TEST, TRAIN, split_by_time
from txnscore.schema import PCA_COMPONENTS, KEY, MODEL_FEATURES
from txnscore.sources.small import create_local_df

# Scores are rounded to this many decimals so that floating-point summation order can't affect ties.
SCORE_DECIMALS = 9
SECONDS_PER_DAY = 86_400

_METRIC_COLUMNS = ("misclassified", "area_roc", "area_pr")


def compare_models(
    df: DataFrame, logistic: Mapping[str, LogisticModel], forests: Mapping[str, Forest]
) -> DataFrame:
    """Return the `misclassified` count, ROC AUC and PR AUC on the valid rows for each `kind` and `model_name`."""
    df = with_columns_no_pushdown(df, _margins=compute_margins(logistic))
    scores = [col("_margins")[index] for index in range(len(logistic))]
    scores += [forest.probability() for forest in forests.values()]
    thresholds = [0.0] * len(logistic) + [0.5] * len(forests)
    return evaluate_scores(
        df, [fast_round(score, SCORE_DECIMALS) for score in scores], thresholds
    ).select(
        when(col("column_no") < len(logistic), "logistic")
        .otherwise("forest")
        .alias("kind"),
        column_name([*logistic, *forests]).alias("model_name"),
        *_METRIC_COLUMNS,
    )


def compare_forest_sizes(
    df: DataFrame, forest: Forest, tree_counts: Sequence[int]
) -> DataFrame:
    """Return the `misclassified` count, ROC AUC and PR AUC for each forest size, using the first `num_trees` trees."""
    sizes = sorted(set(tree_counts))
    scores = [
        fast_round(score, SCORE_DECIMALS)
        for score in forest.probabilities_by_size(sizes)
    ]
    num_trees = get(lit(sizes), "column_no").alias("num_trees")
    return evaluate_scores(df, scores, [0.5] * len(sizes)).select(
        num_trees, *_METRIC_COLUMNS
    )


def find_disagreements(
    df: DataFrame, logistic: LogisticModel, forest: Forest
) -> DataFrame:
    """Return the rows flagged by exactly one model, with both probabilities and that model's kind in `flagged_by`."""
    scored = with_columns_no_pushdown(
        df,
        logistic_probability=logistic.probability(),
        forest_probability=forest.probability(),
    )
    logistic_pred, forest_pred = (
        decision(col(f"{kind}_probability")) for kind in ("logistic", "forest")
    )
    flagged_by = when(logistic_pred > forest_pred, "logistic").otherwise("forest")
    return scored.filter(logistic_pred != forest_pred).withColumn(
        "flagged_by", flagged_by
    )


def top_risk_rows(df: DataFrame, forest: Forest, count: int) -> DataFrame:
    """Return the top `count` rows by fraud `probability` with their `risk_rank`, breaking ties by ascending key."""
    probability = F.round(forest.probability(), SCORE_DECIMALS)
    scored = df.filter(all_finite(forest.features)).withColumn(
        "probability", probability
    )
    return take_top_n(scored, [desc("probability"), KEY], count, "risk_rank")


def compare_feature_sets(
    transactions: DataFrame, train_before: float = SECONDS_PER_DAY, top_k: int = 5
) -> DataFrame:
    """Compare logistic models on three feature sets using a time-based train/test split.

    The sets are the hand-picked features, all PCA components, and the `top_k` components by KS statistic, which
    are selected on the training set only. Returns an empty DataFrame if either split is missing a class.
    """
    spark = transactions.sparkSession
    split = split_by_time(filter_trainable(transactions, PCA_COMPONENTS), train_before)
    results = []
    if split.has_both_classes(TRAIN, TEST):
        train_df = split.part(TRAIN)

        def fit_on_top_features() -> LogisticModel:
            top_features = {
                row.feature
                for row in rank_by_ks(train_df, PCA_COMPONENTS, top_k).collect()
                if row.selected
            }
            return fit_logistic(
                train_df, [name for name in PCA_COMPONENTS if name in top_features]
            )

        fit_tasks = {
            "chosen": partial(fit_logistic, train_df, MODEL_FEATURES),
            "all": partial(fit_logistic, train_df, PCA_COMPONENTS),
            f"top_{top_k}": fit_on_top_features,
        }
        models = run_concurrently(spark, fit_tasks.values())
        margins = [model.margin() for model in models]
        test_metrics = evaluate_scores(
            split.part(TEST), margins, [0.0] * len(models), n_rows=split.size(TEST)
        )
        results = [
            (
                name,
                ",".join(model.features),
                split.size(TRAIN),
                split.size(TEST),
                model.losses[-1],
                metrics.area_roc,
            )
            for name, model, metrics in zip(
                fit_tasks, models, sorted(test_metrics.collect())
            )
        ]
    return create_local_df(
        spark,
        results,
        "feature_set string, features string, n_train bigint, n_test bigint, "
        "train_log_loss double, test_area_roc double",
    )
