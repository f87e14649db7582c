"""Champion/challenger promotion: retrain the forest and promote it only if it outperforms the serving model."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from txnscore.models.forest_store import (
    SERVING_MODEL,
    as_forest,
    load_forest,
    save_forest_model,
)
from txnscore.models.forest_training import checked_tree_count, fit_forest_model
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.score_columns import evaluate_scores
from txnscore.operators.splits import TEST, TRAIN, split_by_class
from txnscore.plans.common import JobResult, publish_reports, read_transactions
from txnscore.schema import KEY, LABEL
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import overwrite_parquet

CHALLENGER_TREES = 30


def run_promotion(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    model_path: str,
    model_name: str = SERVING_MODEL,
    num_trees: int = CHALLENGER_TREES,
) -> JobResult:
    """Train a challenger on the champion's features, and promote it if its test PR AUC is higher.

    `scored` holds each valid row's probability from the champion, the challenger, and the resulting live model.
    The `decision` report holds both models' AUCs. The champion is kept if there is no challenger or no AUC.
    """
    checked_tree_count(num_trees)
    champion = load_forest(spark, model_path, model_name)
    split = split_by_class(
        filter_trainable(
            read_transactions(spark, transactions_path, champion.features),
            champion.features,
        )
    )
    challenger = None
    new_probability = lit(None).cast("double")
    if split.has_both_classes(TRAIN):
        challenger = fit_forest_model(
            split.part(TRAIN),
            num_trees,
            features=champion.features,
            n_rows=split.size(TRAIN),
        )
        new_probability = as_forest(spark, challenger).probability()

    score_cols = [
        champion.probability().alias("old_probability"),
        new_probability.alias("new_probability"),
    ]
    old_metrics, new_metrics = sorted(
        evaluate_scores(
            split.part(TEST), score_cols, [0.5, 0.5], n_rows=split.size(TEST)
        ).collect()
    )
    promoted = (
        new_metrics.area_pr is not None and new_metrics.area_pr > old_metrics.area_pr
    )
    if promoted:
        save_forest_model(challenger, model_path)

    live_probability = (
        load_forest(spark, model_path, model_name)
        .probability()
        .alias("live_probability")
    )
    scored_df = split.rows.select(
        KEY,
        LABEL,
        "side",
        *score_cols,
        lit(promoted).alias("promoted"),
        live_probability,
    )
    decision_rows = [
        ("old", old_metrics.area_pr, old_metrics.area_roc, not promoted),
        ("new", new_metrics.area_pr, new_metrics.area_roc, promoted),
    ]
    schema = "model string, area_pr double, area_roc double, is_live boolean"
    reports = publish_reports(
        spark,
        output_dir,
        {"decision": lambda: create_local_df(spark, decision_rows, schema)},
    )
    return JobResult(overwrite_parquet(scored_df, f"{output_dir}/scored"), reports)
