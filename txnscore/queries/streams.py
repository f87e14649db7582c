"""Queries that replay a stored table through a stream, restarting between batches, and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.queries import sql_parts as sql
from txnscore.queries.evaluation import MISCLASSIFIED_COUNT_SQL
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.tables import read_table, table_path
from txnscore.streaming.replay import replay_csv_lines, replay_rows
from txnscore.streaming.requests import (
    CurrentResponses,
    HourlyRequests,
    RequestStream,
    ResponseLog,
)
from txnscore.streaming.transactions import ClassProfile, ConfusionCounts, CsvIngest


def _new_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, "stream")
    return f"{base_dir}/inbox", f"{base_dir}/output"


def _replay_requests(
    spark: SparkSession, data_dir: str, stream_cls: type[RequestStream]
) -> DataFrame:
    stream = stream_cls(
        spark, *_new_stream_dirs(spark), table_path(data_dir, "forest_nodes")
    )
    return replay_rows(read_table(spark, data_dir, "score_requests"), stream)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed request exactly once and return the response table."""
    return _replay_requests(spark, data_dir, ResponseLog)


_SCORED_REQUESTS_SQL = sql.score_with_forest(sql.parsed_requests())

RESPONSE_LOG_SQL = f"SELECT request_id, sent_at, probability, prediction AS result, error FROM {_SCORED_REQUESTS_SQL}"


def response_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest response per request ID, handling retries, corrected payloads and late-arriving requests."""
    return _replay_requests(spark, data_dir, CurrentResponses).drop("payload", "error")


_LATEST_ATTEMPTS_SQL = """(
    SELECT *, count(*) OVER (PARTITION BY request_id) AS n_attempts FROM score_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC NULLS LAST, feature DESC NULLS LAST) = 1
)"""

CURRENT_RESPONSES_SQL = f"""
SELECT request_id, n_attempts, sent_at, probability, prediction AS result
FROM {sql.score_with_forest(sql.parsed_requests(_LATEST_ATTEMPTS_SQL))}
"""


def request_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scoring stream by hour: requests, invalid payloads, fraud alerts and mean fraud probability."""
    return _replay_requests(spark, data_dir, HourlyRequests)


HOURLY_REQUESTS_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_requests, count(error) AS n_invalid,
       count(*) FILTER (probability > 0.5) AS n_flagged, avg(probability) AS mean_probability
FROM {_SCORED_REQUESTS_SQL} WHERE sent_at IS NOT NULL GROUP BY hour_start
"""


def csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each source CSV file exactly once through a stream and return the explored table."""
    return replay_csv_lines(
        read_table(spark, data_dir, "csv_lines"),
        CsvIngest(spark, *_new_stream_dirs(spark)),
    )


INGESTED_RECORDS_SQL = f"SELECT file_name, {sql.RECORD_SELECT_LIST}, class_label = 1 AS fraud FROM {sql.CSV_RECORDS}"


def class_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each feature's count, mean, standard deviation and range per class."""
    return replay_rows(
        read_table(spark, data_dir, "card_transactions"),
        ClassProfile(spark, *_new_stream_dirs(spark)),
    )


CLASS_PROFILE_SQL = f"""
SELECT name AS feature, class_label, {sql.SUMMARY_AGGS} FROM {sql.COMPONENT_VALUES} GROUP BY name, class_label
"""


def confusion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each model's confusion matrix, precision and recall as scored rows arrive."""
    return replay_rows(
        read_table(spark, data_dir, "past_scores"),
        ConfusionCounts(spark, *_new_stream_dirs(spark)),
    )


CONFUSION_SQL = f"""
SELECT model_name, true_pos, false_pos, false_neg, true_neg,
       n_rows - true_pos - false_pos - false_neg - true_neg AS n_other,
       true_pos / nullif(true_pos + false_pos, 0) AS fraud_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS fraud_recall
FROM ({MISCLASSIFIED_COUNT_SQL})
"""
