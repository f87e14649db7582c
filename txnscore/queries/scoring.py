"""Queries that score transactions and requests with the stored models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from txnscore.models import comparison
from txnscore.models.explanation import explain_alerts
from txnscore.models.forest import Forest, answer_requests, score_forest
from txnscore.models.forest_store import get_forest_by_name, collect_forests
from txnscore.models.logistic import (
    load_logistic_model,
    load_logistic_models,
    score_with_models,
)
from txnscore.models.tuning import TREE_COUNTS
from txnscore.operators.prepare import (
    FEATURE_VECTOR,
    select_model_columns,
    filter_trainable,
)
from txnscore.operators.requests import parse_payloads
from txnscore.plans.predict import run_predict
from txnscore.plans.training import publish_scored_table
from txnscore.queries import sql_parts as sql
from txnscore.schema import AMOUNT, KEY, LABEL, MODEL_FEATURES, TIME
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.tables import read_table, table_path


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def _load_serving_forest(spark: SparkSession, data_dir: str) -> Forest:
    return get_forest_by_name(read_table(spark, data_dir, "forest_nodes"))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request payload into 13 typed feature columns or a validation error."""
    return parse_payloads(read_table(spark, data_dir, "score_requests")).drop("sent_at")


PARSE_REQUESTS_SQL = f"""
SELECT request_id, x IS NOT NULL AS is_valid,
       {", ".join(f"x[{i}] AS {name}" for i, name in enumerate(MODEL_FEATURES, 1))}, error
FROM {sql.parsed_requests()}
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the serving forest without writing the responses."""
    return answer_requests(
        read_table(spark, data_dir, "score_requests"),
        _load_serving_forest(spark, data_dir),
    )


def predict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job and return the stored prediction or error for each request."""
    model_path = table_path(data_dir, "forest_nodes")
    requests_path = table_path(data_dir, "score_requests")
    return run_predict(
        spark, model_path, requests_path, new_scratch_path(spark, "predict")
    )


RESPONSES_SQL = f"""
SELECT request_id, sent_at, probability, prediction AS result, error FROM {sql.score_with_forest(sql.parsed_requests())}
"""


def logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's margin, fraud probability and predicted class from every stored logistic model."""
    models = load_logistic_models(read_table(spark, data_dir, "logistic_models"))
    scored = score_with_models(_read_transactions(spark, data_dir), models)
    return scored.select(
        "model_name", KEY, LABEL, "margin", "probability", "prediction"
    )


LOGISTIC_SCORE_SQL = f"""
SELECT model_name, txn_id, class_label, {sql.MARGIN} AS margin, 1 / (1 + exp(-margin)) AS probability,
       (probability > 0.5)::DOUBLE AS prediction
FROM {sql.TRANSACTION_VECTORS}, logistic_models
"""


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's summed votes, fraud probability and predicted class from the serving forest."""
    scored = score_forest(
        _read_transactions(spark, data_dir), _load_serving_forest(spark, data_dir)
    )
    return scored.select(KEY, LABEL, "votes", "probability", "prediction")


_FOREST_PREDICTIONS_SQL = sql.score_with_forest(sql.TRANSACTION_VECTORS)

FOREST_SCORE_SQL = f"SELECT txn_id, class_label, votes, probability, prediction FROM {_FOREST_PREDICTIONS_SQL}"


def scored_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trainable rows with the serving forest, publish them as catalog table `serving_scored` and read it back."""
    trainable_df = filter_trainable(
        select_model_columns(_read_transactions(spark, data_dir))
    )
    forest = _load_serving_forest(spark, data_dir)
    table = publish_scored_table(
        trainable_df, forest, "serving_scored", new_scratch_path(spark, "scored")
    )
    array_columns = (
        vector_to_array(name).alias(name) for name in (FEATURE_VECTOR, "probabilities")
    )
    return table.select(KEY, TIME, LABEL, *array_columns, "votes", "prediction")


SCORED_TABLE_SQL = f"""
SELECT txn_id, time_s, class_label, x AS features, [1 - probability, probability] AS probabilities, votes, prediction
FROM {_FOREST_PREDICTIONS_SQL} WHERE x IS NOT NULL AND class_label IN (0, 1)
"""


def top_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 transactions with the highest fraud probability from the serving forest."""
    top_risk = comparison.top_risk_rows(
        _read_transactions(spark, data_dir), _load_serving_forest(spark, data_dir), 100
    )
    return top_risk.select(KEY, "risk_rank", "probability", TIME, AMOUNT, LABEL)


TOP_RISK_TRANSACTIONS_SQL = f"""
SELECT txn_id, (row_number() OVER (ORDER BY risk DESC, txn_id))::INTEGER AS risk_rank, risk AS probability,
       time_s, amount, class_label
FROM (SELECT *, round(probability, 9) AS risk FROM {_FOREST_PREDICTIONS_SQL} WHERE x IS NOT NULL) QUALIFY risk_rank <= 100
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions flagged by either the main logistic model or the serving forest, but not both."""
    logistic_model = load_logistic_model(
        read_table(spark, data_dir, "logistic_models"), "logit_main"
    )
    disagreements = comparison.find_disagreements(
        _read_transactions(spark, data_dir),
        logistic_model,
        _load_serving_forest(spark, data_dir),
    )
    return disagreements.select(
        KEY, LABEL, "logistic_probability", "forest_probability", "flagged_by"
    )


MODEL_DISAGREEMENT_SQL = f"""
SELECT txn_id, class_label, 1 / (1 + exp(-({sql.MARGIN}))) AS logistic_probability,
       probability AS forest_probability, if(probability > 0.5, 'forest', 'logistic') AS flagged_by
FROM {_FOREST_PREDICTIONS_SQL} JOIN logistic_models ON model_name = 'logit_main'
WHERE (logistic_probability > 0.5) <> (forest_probability > 0.5)
"""


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's misclassification count, ROC AUC and PR AUC on the trainable transactions."""
    logistic_models = load_logistic_models(
        read_table(spark, data_dir, "logistic_models")
    )
    forests = collect_forests(read_table(spark, data_dir, "forest_nodes"))
    return comparison.compare_models(
        filter_trainable(_read_transactions(spark, data_dir)), logistic_models, forests
    )


_TRAINABLE_VECTORS_SQL = (
    f"(SELECT class_label, [{sql.FEATURES}] AS x FROM {sql.TRAINABLE_ROWS})"
)

STORED_MODEL_COMPARISON_SQL = f"""
WITH scores AS MATERIALIZED (
    SELECT 'logistic' AS kind, model_name, class_label, round({sql.MARGIN}, 9) AS score, score > 0 AS flagged
    FROM {_TRAINABLE_VECTORS_SQL}, logistic_models
    UNION ALL
    SELECT 'forest', model_name, class_label, score, score > 0.5
    FROM {_TRAINABLE_VECTORS_SQL} JOIN (
        SELECT x, model_name, round(sum(vote ORDER BY tree_no) / count(*), 9) AS score
        FROM {sql.tree_votes(_TRAINABLE_VECTORS_SQL, "true")} GROUP BY x, model_name
    ) USING (x)
),
errors AS (
    SELECT kind, model_name, count(*) FILTER (flagged <> (class_label = 1)) AS misclassified
    FROM (SELECT 'logistic' AS kind, model_name FROM logistic_models
          UNION SELECT 'forest', model_name FROM forest_nodes)
    LEFT JOIN scores USING (kind, model_name) GROUP BY kind, model_name
)
SELECT kind, model_name, misclassified, area_roc, area_pr
FROM errors LEFT JOIN {sql.areas("scores", "kind, model_name")} USING (kind, model_name)
"""


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misclassification count, ROC AUC and PR AUC of the serving forest's first 5, 10, 20 and 30 trees."""
    trainable_df = filter_trainable(_read_transactions(spark, data_dir))
    return comparison.compare_forest_sizes(
        trainable_df, _load_serving_forest(spark, data_dir), TREE_COUNTS
    )


FOREST_SIZE_CURVE_SQL = f"""
WITH sizes AS (SELECT unnest({list(TREE_COUNTS)}) AS num_trees),
scores AS MATERIALIZED (
    FROM {_TRAINABLE_VECTORS_SQL} JOIN (
        SELECT x, num_trees, round(sum(vote ORDER BY tree_no) / count(*), 9) AS score
        FROM {sql.tree_votes(_TRAINABLE_VECTORS_SQL)} JOIN sizes ON tree_no < num_trees GROUP BY x, num_trees
    ) USING (x)
),
errors AS (
    SELECT num_trees, count(*) FILTER ((score > 0.5) <> (class_label = 1)) AS misclassified
    FROM sizes LEFT JOIN scores USING (num_trees) GROUP BY num_trees
)
SELECT num_trees, misclassified, area_roc, area_pr
FROM errors LEFT JOIN {sql.areas("scores", "num_trees")} USING (num_trees)
"""


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the fraud probability of transactions flagged by the serving forest."""
    return explain_alerts(
        _read_transactions(spark, data_dir), _load_serving_forest(spark, data_dir)
    )


ALERT_REASONS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT *, fraud_weight / (normal_weight + fraud_weight) AS share FROM forest_nodes WHERE model_name = 'serving'
),
flagged AS (SELECT txn_id, x, probability FROM {sql.score_with_forest(sql.TRANSACTION_VECTORS)} WHERE prediction = 1),
walk AS (
    SELECT txn_id, x, root.*, 0 AS position, 0::DOUBLE AS credit FROM flagged JOIN nodes root ON node_no = 0
    UNION ALL
    SELECT txn_id, x, child.*, walk.feature_index + 1, child.share - walk.share FROM walk JOIN nodes child
      ON child.tree_no = walk.tree_no
     AND child.node_no = if(x[walk.feature_index + 1] <= walk.threshold, walk.left_child, walk.right_child)
),
credits AS (SELECT txn_id, position, sum(credit) AS credit FROM walk GROUP BY txn_id, position),
roots AS (SELECT avg(share) AS baseline, count(*) AS n_trees FROM nodes WHERE node_no = 0)
SELECT txn_id, name AS feature, x[position] AS feature_value, probability, baseline,
       coalesce(credit, 0) / n_trees AS contribution,
       (row_number() OVER (PARTITION BY txn_id ORDER BY round(contribution, 9) DESC, position))::INTEGER AS reason_rank
FROM flagged CROSS JOIN roots CROSS JOIN {sql.names(MODEL_FEATURES)} LEFT JOIN credits USING (txn_id, position)
"""
