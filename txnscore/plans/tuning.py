"""Tune random forest hyperparameters and save the best model for serving."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from txnscore.concurrency import run_concurrently
from txnscore.models.forest import Forest, score_forest
from txnscore.models.forest_store import load_forest, save_forest_model
from txnscore.models.forest_training import ForestSettings, fit_forest_model
from txnscore.models.tuning import (
    AREA_PR,
    TREE_COUNTS,
    Grid,
    search_by_holdout,
    evaluate_grid_on_holdout,
)
from txnscore.operators.prepare import union_by_name, filter_trainable
from txnscore.operators.splits import TEST, TRAIN, Split, split_by_class
from txnscore.plans.common import JobResult, publish_reports, read_transactions
from txnscore.plans.training import compute_test_metrics
from txnscore.schema import KEY, LABEL, MODEL_FEATURES
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import overwrite_parquet


@dataclass(frozen=True)
class TuningResult:
    """The train/test split, the persisted `search` report, and the tree count of the saved best model, if any."""

    split: Split
    search: DataFrame
    num_trees: int | None
    model_path: str

    def winner(self) -> Forest | None:
        """Load the best model. Return None if none was selected, even if an older model exists at the path."""
        return (
            None
            if self.num_trees is None
            else load_forest(self.search.sparkSession, self.model_path)
        )


def train_and_save_forest(
    split: Split, settings: ForestSettings, features: Sequence[str], model_path: str
) -> None:
    """Fit a random forest on the full training set and save it to `model_path`."""
    model = fit_forest_model(
        split.part(TRAIN),
        features=features,
        n_rows=split.size(TRAIN),
        **settings._asdict(),
    )
    save_forest_model(model, model_path)


def run_tuning(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    model_path: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    features: Sequence[str] = MODEL_FEATURES,
    metric: str = AREA_PR,
) -> TuningResult:
    """Tune the tree count on a validation holdout, refit on the full training set, and replace the saved model.

    The test set is not used. If no candidate is selected, the saved model is left unchanged.
    """
    split = split_by_class(
        filter_trainable(
            read_transactions(spark, transactions_path, features), features
        )
    )
    search = search_by_holdout(split.part(TRAIN), tree_counts, features, metric=metric)

    def refit_and_save_best() -> None:
        if search.best is not None:
            train_and_save_forest(
                split, ForestSettings(search.best), features, model_path
            )

    reports, _ = run_concurrently(
        spark,
        [
            lambda: publish_reports(
                spark, output_dir, {"search": lambda: search.results}
            ),
            refit_and_save_best,
        ],
    )
    return TuningResult(split, reports["search"], search.best, model_path)


def evaluate_best_model(tuning_result: TuningResult, output_dir: str) -> JobResult:
    """Score the held-out test set with the saved best model, write it to `scored`, and report its AUCs.

    The result includes every valid row; training rows have null scores.
    """
    split = tuning_result.split
    spark = tuning_result.search.sparkSession
    base_cols = [
        KEY,
        LABEL,
        "side",
        lit(tuning_result.num_trees).cast("int").alias("num_trees"),
    ]
    predictions_df = score_forest(split.part(TEST), tuning_result.winner()).select(
        *base_cols, "probability", "prediction"
    )
    scored_df = overwrite_parquet(predictions_df, f"{output_dir}/scored")
    reports = publish_reports(
        spark, output_dir, {"quality": lambda: compute_test_metrics(scored_df, split)}
    )
    result_df = scored_df.unionByName(
        split.part(TRAIN).select(*base_cols), allowMissingColumns=True
    )
    return JobResult(result_df, {"search": tuning_result.search, **reports})


def run_grid_search(
    spark: SparkSession,
    transactions_path: str,
    output_dir: str,
    model_path: str,
    grid: Sequence[Mapping[str, int]],
    metric: str = AREA_PR,
    features: Sequence[str] = MODEL_FEATURES,
) -> JobResult:
    """Run a grid search on a holdout of the training set, then refit, save and test the best candidate.

    `scored` holds every valid row with the best hyperparameters. Its `side` is fit, validation or test. Validation
    rows have `candidate_scores` for all grid points, and test rows have the saved best model's `probability`.
    Ties go to the first candidate. If no candidate is selected, the saved model is left unchanged.
    """
    grid = Grid.of(grid, metric)
    split = split_by_class(
        filter_trainable(
            read_transactions(spark, transactions_path, features), features
        )
    )
    holdout = evaluate_grid_on_holdout(split.part(TRAIN), grid, features)
    best_settings = grid.best(holdout.areas)
    best_model = None
    if best_settings:
        train_and_save_forest(split, best_settings, features, model_path)
        best_model = load_forest(spark, model_path)

    def select_output(
        df: DataFrame, split_name: str, **score_cols: Column
    ) -> DataFrame:
        return df.select(
            KEY,
            LABEL,
            lit(split_name).alias("side"),
            lit(score_cols.get("candidates") if best_settings else None)
            .cast("array<double>")
            .alias("candidate_scores"),
            *(
                lit(getattr(best_settings, name, None)).cast("int").alias(name)
                for name in ForestSettings._fields
            ),
            lit(score_cols.get("probability")).cast("double").alias("probability"),
        )

    split_dfs = [
        select_output(holdout.split.part(TRAIN), "fit"),
        select_output(
            holdout.split.part(TEST),
            "validation",
            candidates=array(*map(Forest.probability, holdout.forests)),
        ),
        select_output(
            score_forest(split.part(TEST), best_model),
            TEST,
            probability=col("probability"),
        ),
    ]
    scored_df = overwrite_parquet(union_by_name(split_dfs), f"{output_dir}/scored")
    search_rows = [
        (*settings, auc, settings is best_settings)
        for settings, auc in zip(grid.points, holdout.areas)
    ]
    schema = (
        ", ".join(f"{name} int" for name in ForestSettings._fields)
        + f", {metric} double, is_best boolean"
    )
    reports = {
        "search": lambda: create_local_df(spark, search_rows, schema),
        "quality": lambda: compute_test_metrics(scored_df, split),
    }
    return JobResult(scored_df, publish_reports(spark, output_dir, reports))
