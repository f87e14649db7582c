"""Queries for feature selection and production drift monitoring."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.models.comparison import compare_feature_sets
from txnscore.models.forest_training import fit_forest_model, importance_table
from txnscore.models.screening import fit_univariate_models
from txnscore.operators import separation
from txnscore.operators.correlation import pairwise_correlations
from txnscore.operators.prepare import count_by_class, filter_labelled, filter_trainable
from txnscore.operators.requests import parse_payloads
from txnscore.queries import sql_parts as sql
from txnscore.schema import PCA_COMPONENTS, MODEL_FEATURES, RECORD_COLUMNS
from txnscore.sources.tables import read_table


def _read_transactions(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions", spread=spread)


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 28 features by exact Kolmogorov-Smirnov distance between the classes and mark the top 13 as selected."""
    return separation.rank_by_ks(_read_transactions(spark, data_dir))


_FEATURE_SCORES_SQL = f"(SELECT *, value AS score FROM {sql.COMPONENT_VALUES})"
_KS_SQL = "max(abs(tp * n_normal - fp * n_fraud)) / nullif(max(n_fraud * n_normal), 0)"

FEATURE_SEPARATION_SQL = f"""
WITH distances AS (
    SELECT name AS feature, position, coalesce(max(n_fraud), 0) AS n_fraud, coalesce(max(n_normal), 0) AS n_normal,
           {_KS_SQL} AS ks
    FROM {sql.names(PCA_COMPONENTS)} LEFT JOIN {sql.threshold_counts(_FEATURE_SCORES_SQL, "name")} USING (name)
    GROUP BY name, position
)
SELECT * EXCLUDE (position), (row_number() OVER (ORDER BY ks DESC NULLS LAST, position))::INTEGER AS ks_rank,
       ks_rank <= 13 AND ks IS NOT NULL AS selected
FROM distances
"""


def feature_separation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and select features by approximate Kolmogorov-Smirnov distance (within 0.005) in a single scan."""
    return separation.rank_by_estimated_ks(_read_transactions(spark, data_dir))


def feature_roc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by univariate ROC AUC in either direction, as a baseline that a model must beat."""
    return separation.rank_by_roc_area(_read_transactions(spark, data_dir))


FEATURE_ROC_RANKING_SQL = f"""
SELECT name AS feature, coalesce(n_fraud, 0) AS n_fraud, coalesce(n_normal, 0) AS n_normal, area_roc,
       greatest(area_roc, 1 - area_roc) AS strength,
       (row_number() OVER (ORDER BY round(strength, 14) DESC NULLS LAST, position))::INTEGER AS strength_rank
FROM {sql.names(PCA_COMPONENTS)} LEFT JOIN {sql.areas(_FEATURE_SCORES_SQL, "name")} USING (name)
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column correlations to find features that are redundant or correlated with the label."""
    return pairwise_correlations(
        filter_labelled(_read_transactions(spark, data_dir)), RECORD_COLUMNS
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH columns AS {sql.names(RECORD_COLUMNS)},
finite AS (
    FROM (SELECT txn_id, unnest(range(1, 32)) AS position, unnest([{sql.RECORD_SELECT_LIST}]) AS value FROM {sql.LABELLED_ROWS})
    WHERE isfinite(value)
),
pairs AS (
    SELECT a.position AS first, b.position AS second, count(*) AS n,
           CASE WHEN max(a.value) > min(a.value) AND max(b.value) > min(b.value) THEN corr(a.value, b.value) END AS r
    FROM finite a JOIN finite b ON a.txn_id = b.txn_id AND a.position < b.position GROUP BY ALL
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(n, 0) AS n, r
FROM columns a JOIN columns b ON a.position < b.position
LEFT JOIN pairs ON first = a.position AND second = b.position
"""


def single_feature_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate logistic regression for each of the 28 features and report its log loss."""
    return fit_univariate_models(_read_transactions(spark, data_dir, spread=True))


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 13 hand-picked, 5 data-driven and all 28 features, training on day one and testing on later data."""
    return compare_feature_sets(_read_transactions(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 28 features by impurity-based importance in a 30-tree forest and flag the hand-picked ones."""
    train_df = filter_trainable(_read_transactions(spark, data_dir), PCA_COMPONENTS)
    class_counts = count_by_class(train_df)
    model = (
        fit_forest_model(
            train_df, 30, features=PCA_COMPONENTS, n_rows=sum(class_counts)
        )
        if all(class_counts)
        else None
    )
    return importance_table(spark, model)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift between the training data and valid scoring requests."""
    requests = parse_payloads(read_table(spark, data_dir, "score_requests"))
    drift = separation.compare_distributions(
        filter_trainable(_read_transactions(spark, data_dir)), requests, MODEL_FEATURES
    )
    return drift.toDF(
        "feature",
        "n_transactions",
        "transaction_mean",
        "n_requests",
        "request_mean",
        "ks",
    )


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH scores AS (
    SELECT 0 AS class_label, name, value AS score FROM {sql.unpivot_columns(sql.TRAINABLE_ROWS, MODEL_FEATURES)}
    UNION ALL
    SELECT 1, unnest({list(MODEL_FEATURES)}), unnest(x) FROM {sql.parsed_requests()} WHERE x IS NOT NULL
)
SELECT name AS feature,
       coalesce(max(n_normal), 0) AS n_transactions,
       sum(threshold * normal) / nullif(n_transactions, 0) AS transaction_mean,
       coalesce(max(n_fraud), 0) AS n_requests, sum(threshold * fraud) / nullif(n_requests, 0) AS request_mean,
       {_KS_SQL} AS ks
FROM {sql.names(MODEL_FEATURES)} LEFT JOIN {sql.threshold_counts("scores", "name")} USING (name) GROUP BY name
"""
