"""Queries that fit, save and evaluate models."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
    when,
)

from txnscore.models.forest import answer_requests, node_table, score_forest
from txnscore.models.forest_store import as_forest, load_forest, save_forest_model
from txnscore.models.forest_training import fit_forest_model
from txnscore.models.logistic import (
    LogisticModel,
    fit_logistic,
    build_loss_table,
    build_weight_table,
)
from txnscore.operators.prepare import (
    count_by_class,
    has_both_classes,
    filter_trainable,
)
from txnscore.operators.splits import split_by_class
from txnscore.plans import training
from txnscore.plans.backtest import run_backtest
from txnscore.plans.common import JobResult
from txnscore.plans.full_run import run_all
from txnscore.plans.promotion import run_promotion
from txnscore.plans.selection import run_selection
from txnscore.schema import KEY, LABEL, LOGISTIC_MODEL_SCHEMA
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path


def _read_trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_trainable(read_table(spark, data_dir, "card_transactions"))


def _fit_logistic_or_none(df: DataFrame) -> LogisticModel | None:
    return fit_logistic(df) if has_both_classes(df) else None


def _fit_forest_or_none(df: DataFrame) -> PipelineModel | None:
    class_counts = count_by_class(df)
    return fit_forest_model(df, n_rows=sum(class_counts)) if all(class_counts) else None


def _train_and_evaluate_logistic(spark: SparkSession, data_dir: str) -> JobResult:
    split = split_by_class(_read_trainable_rows(spark, data_dir))
    return training.evaluate_logistic(
        split,
        training.train_logistic_on_split(split),
        new_scratch_path(spark, "logistic"),
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all trainable rows and return it as a `logistic_models` row."""
    model = _fit_logistic_or_none(_read_trainable_rows(spark, data_dir))
    model_rows = [("logit_fitted", model.intercept, model.weights)] if model else []
    return create_local_df(spark, model_rows, LOGISTIC_MODEL_SCHEMA.toDDL())


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and 13 weights of a logistic regression fitted on all trainable rows."""
    return build_weight_table(
        spark, _fit_logistic_or_none(_read_trainable_rows(spark, data_dir))
    )


def logistic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression's training loss per iteration, to check convergence."""
    return build_loss_table(
        spark, _fit_logistic_or_none(_read_trainable_rows(spark, data_dir))
    )


def logistic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and compare its train and test AUC and error metrics, to detect overfitting."""
    return _train_and_evaluate_logistic(spark, data_dir).reports["quality"]


def logistic_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression and return its exact ROC curves on the train and test splits."""
    return _train_and_evaluate_logistic(spark, data_dir).reports["roc_curves"]


def logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logistic training job and return every trainable row with its split and scores."""
    transactions_path = table_path(data_dir, "card_transactions")
    return training.run_logistic(
        spark, transactions_path, new_scratch_path(spark, "logistic")
    ).table


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 10-tree random forest on all trainable rows and return one row per node."""
    model = _fit_forest_or_none(_read_trainable_rows(spark, data_dir))
    return node_table(spark, as_forest(spark, model) if model else None)


def stored_forest_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a forest, then return each tree's node count, leaf count and split features."""
    loaded_forest = None
    if model := _fit_forest_or_none(_read_trainable_rows(spark, data_dir)):
        path = new_scratch_path(spark, "model")
        save_forest_model(model, path)
        loaded_forest = load_forest(spark, path)
    agg_exprs = (
        count("*").alias("n_nodes"),
        count_if(col("feature").isNull()).alias("n_leaves"),
        array_join(sort_array(collect_set("feature")), ",").alias("features"),
    )
    return node_table(spark, loaded_forest).groupBy("tree_no").agg(*agg_exprs)


def bare_forest_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with a forest saved as a standalone Spark ML classifier, without its feature order."""
    loaded_forest = None
    if model := _fit_forest_or_none(_read_trainable_rows(spark, data_dir)):
        path = new_scratch_path(spark, "model")
        model.stages[-1].save(path)
        loaded_forest = load_forest(spark, path)
    return answer_requests(read_table(spark, data_dir, "score_requests"), loaded_forest)


def forest_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable row's probability from a fitted forest, before and after a save/load round trip."""
    df = _read_trainable_rows(spark, data_dir)
    loaded_forest = None
    probability_before = lit(None).cast("double")
    if model := _fit_forest_or_none(df):
        path = new_scratch_path(spark, "model")
        save_forest_model(model, path)
        loaded_forest = load_forest(spark, path)
        probability_before = vector_to_array("probability")[1]
        df = model.transform(df)
    scored_df = score_forest(
        df.withColumn("probability_before", probability_before), loaded_forest
    )
    probability_after = col("probability").alias("probability_after")
    return scored_df.select(
        KEY, LABEL, "probability_before", probability_after, "prediction"
    )


def forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forest training job and return every trainable row, with published scores on the test rows."""
    transactions_path = table_path(data_dir, "card_transactions")
    return training.run_forest(
        spark, transactions_path, new_scratch_path(spark, "forest")
    ).table


def logistic_vs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trainable row's probability from logistic and forest models fitted on the same train split."""
    transactions_path = table_path(data_dir, "card_transactions")
    return training.run_comparison(
        spark, transactions_path, new_scratch_path(spark, "comparison")
    ).table


def selected_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forest on the five most discriminative features and return its published scores as arrays."""
    transactions_path = table_path(data_dir, "card_transactions")
    output_dir = new_scratch_path(spark, "selection")
    scored_df = run_selection(
        spark, transactions_path, output_dir, f"{output_dir}/model", pick=5
    ).table
    arrays = {
        name: when(col(name).isNotNull(), vector_to_array(name))
        for name in ("rawPrediction", "probability")
    }
    return scored_df.withColumns(arrays).withColumnRenamed(
        "rawPrediction", "raw_prediction"
    )


def model_promotion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a challenger against a copy of the serving forest; return old, new and live scores per trainable row."""
    output_dir = new_scratch_path(spark, "promotion")
    read_table(spark, data_dir, "forest_nodes").write.parquet(f"{output_dir}/model")
    return run_promotion(
        spark,
        table_path(data_dir, "card_transactions"),
        output_dir,
        f"{output_dir}/model",
    ).table


def rolling_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a logistic regression every six hours of day two and evaluate each fit on the transactions that follow."""
    return run_backtest(
        spark,
        table_path(data_dir, "card_transactions"),
        new_scratch_path(spark, "backtest"),
    )


def full_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the CSV files, tune a forest on them, score the requests and return the scored transactions."""
    transactions_path = table_path(data_dir, "card_transactions")
    requests_path = table_path(data_dir, "score_requests")
    output_dir = new_scratch_path(spark, "full-run")
    return run_all(
        spark,
        transactions_path,
        requests_path,
        output_dir,
        lines_path=table_path(data_dir, "csv_lines"),
    )
