"""Queries that evaluate historical model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnscore.operators import curves, outcomes
from txnscore.operators.coarse_curves import coarse_threshold_counts
from txnscore.queries import sql_parts as sql
from txnscore.sources.tables import read_table

_BY_MODEL = ["model_name"]
_SCORE_COLUMN = "raw_score"

_SCORES_SQL = "(SELECT *, raw_score AS score FROM past_scores)"
_THRESHOLDS_SQL = f"(FROM {sql.threshold_counts(_SCORES_SQL, 'model_name')} WHERE n_fraud > 0 AND n_normal > 0)"
_MODEL_AREAS_SQL = f"""(
    SELECT model_name, coalesce(n_fraud, 0) AS n_fraud, coalesce(n_normal, 0) AS n_normal, area_roc, area_pr
    FROM (SELECT DISTINCT model_name FROM past_scores) LEFT JOIN {sql.areas(_SCORES_SQL, "model_name")} USING (model_name)
)"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")


def _exact_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(
        _read_scores(spark, data_dir), _BY_MODEL, _SCORE_COLUMN
    )


def _approx_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coarse_threshold_counts(
        _read_scores(spark, data_dir), _BY_MODEL, _SCORE_COLUMN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC curve: the false and true positive rates at every distinct score."""
    return curves.roc_points(_exact_threshold_counts(spark, data_dir), _BY_MODEL)


ROC_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, fp / n_normal AS fpr, tp / n_fraud AS tpr FROM {_THRESHOLDS_SQL}
UNION ALL
SELECT model_name, 0, NULL, 0, 0 FROM {_THRESHOLDS_SQL} WHERE point_no = 1
"""


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 2,000 exact points for plotting, approximately preserving AUC."""
    points_df = curves.roc_points(_approx_threshold_counts(spark, data_dir), _BY_MODEL)
    return points_df.withColumn("point_no", col("point_no").cast("int"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact precision-recall curve, which is more informative than ROC when fraud is rare."""
    return curves.precision_recall_points(
        _exact_threshold_counts(spark, data_dir), _BY_MODEL
    )


PR_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, tp / n_fraud AS fraud_recall, tp / (tp + fp) AS fraud_precision
FROM {_THRESHOLDS_SQL}
UNION ALL
SELECT model_name, 0, NULL, 0, tp / (tp + fp) FROM {_THRESHOLDS_SQL} WHERE point_no = 1
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC."""
    return curves.curve_areas(_exact_threshold_counts(spark, data_dir), _BY_MODEL).drop(
        "area_pr"
    )


AREA_UNDER_ROC_SQL = (
    f"SELECT model_name, n_fraud, n_normal, area_roc FROM {_MODEL_AREAS_SQL}"
)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact PR AUC, the preferred metric when fraud is rare."""
    return curves.curve_areas(_exact_threshold_counts(spark, data_dir), _BY_MODEL).drop(
        "area_roc"
    )


AREA_UNDER_PR_SQL = (
    f"SELECT model_name, n_fraud, n_normal, area_pr FROM {_MODEL_AREAS_SQL}"
)


def curve_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC to within 0.001 and PR AUC to within 0.01, without sorting the scores."""
    return curves.curve_areas(_approx_threshold_counts(spark, data_dir), _BY_MODEL)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's score threshold with the highest F1, balancing false negatives and false positives."""
    return curves.best_f1_thresholds(
        _exact_threshold_counts(spark, data_dir), _BY_MODEL
    )


BEST_THRESHOLD_SQL = f"""
SELECT model_name, threshold, tp AS true_pos, fp AS false_pos, n_fraud - tp AS false_neg,
       2 * tp / (2 * tp + fp + false_neg) AS f1
FROM {_THRESHOLDS_SQL} QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""


def hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC and PR AUC per hour, to identify periods of poor performance."""
    transactions_df = read_table(spark, data_dir, "card_transactions")
    return outcomes.areas_by_hour(
        _read_scores(spark, data_dir), transactions_df, _BY_MODEL, _SCORE_COLUMN
    )


HOURLY_MODEL_QUALITY_SQL = f"""
WITH timed AS (
    SELECT model_name, floor(time_s / 3600)::BIGINT AS hour_no, past_scores.class_label, raw_score AS score
    FROM past_scores JOIN card_transactions USING (txn_id) WHERE isfinite(time_s)
)
FROM {sql.areas("timed", "model_name, hour_no")}
"""


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored rows whose prediction differs from the label."""
    return outcomes.misclassified(_read_scores(spark, data_dir))


MISCLASSIFIED_ROWS_SQL = """
SELECT txn_id, model_name, class_label, raw_score, prediction FROM past_scores WHERE class_label <> prediction
"""


def misclassified_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's misclassification count and confusion matrix counts."""
    return outcomes.count_errors(_read_scores(spark, data_dir), _BY_MODEL)


MISCLASSIFIED_COUNT_SQL = """
SELECT model_name, count(*) AS n_rows, count(class_label + prediction) AS n_judged,
       count(*) FILTER (class_label <> prediction) AS misclassified,
       count(*) FILTER (class_label = 1 AND prediction = 1) AS true_pos,
       count(*) FILTER (class_label = 0 AND prediction = 1) AS false_pos,
       count(*) FILTER (class_label = 1 AND prediction = 0) AS false_neg,
       count(*) FILTER (class_label = 0 AND prediction = 0) AS true_neg
FROM past_scores GROUP BY model_name
"""


def misclassified_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction amounts by model and confusion matrix outcome (TP, FN, FP, TN)."""
    transactions_df = read_table(spark, data_dir, "card_transactions")
    return outcomes.amounts_by_outcome(
        _read_scores(spark, data_dir), transactions_df, _BY_MODEL
    )


MISCLASSIFIED_AMOUNTS_SQL = """
WITH payments AS (
    SELECT DISTINCT model_name, txn_id,
           if(class_label = prediction, 'true_', 'false_') || if(prediction = 1, 'pos', 'neg') AS outcome
    FROM past_scores WHERE txn_id IS NOT NULL AND class_label IN (0, 1) AND prediction IN (0, 1)
)
SELECT model_name, outcome, count(*) AS n_transactions, count(amount) AS n_priced,
       coalesce(sum(amount), 0) AS total_amount, max(amount) AS max_amount
FROM payments LEFT JOIN (FROM card_transactions WHERE isfinite(amount)) USING (txn_id) GROUP BY model_name, outcome
"""
