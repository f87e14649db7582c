"""Streams over incoming Parquet files of scoring requests. Each loads the saved forest model once per start."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, window
from pyspark.sql.streaming import DataStreamWriter

from txnscore.models.forest import Forest, answer_requests
from txnscore.models.forest_store import SERVING_MODEL, load_forest
from txnscore.operators.requests import PAYLOAD_COLUMN
from txnscore.schema import FRAUD, REQUEST_SCHEMA
from txnscore.streaming.base import (
    AggregatingStream,
    AppendingStream,
    FileStreamJob,
    UpsertingStream,
)
from txnscore.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class RequestStream(FileStreamJob):
    """Base class for streams that score requests with the forest model at `model_path`."""

    model_path: str
    model_name: str = SERVING_MODEL

    def _forest(self) -> Forest:
        return load_forest(self.spark, self.model_path, self.model_name)

    def _answers(self) -> DataFrame:
        return answer_requests(self._arriving(REQUEST_SCHEMA), self._forest())


class ResponseLog(RequestStream, AppendingStream):
    """Append one prediction or error for every incoming request, including retries."""

    columns = "request_id bigint, sent_at timestamp_ntz, probability double, result double, error string"

    def _rows(self) -> DataFrame:
        return self._answers()


class CurrentResponses(RequestStream, UpsertingStream):
    """Upsert each request ID's attempt count and latest response by `sent_at`, regardless of arrival time.

    Request IDs never expire, so they are kept out of the state store. Instead, the output table stores the latest
    attempt's payload for comparison with attempts that arrive later.
    """

    columns = (
        "request_id bigint, n_attempts bigint, sent_at timestamp_ntz, payload string, "
        "probability double, result double, error string"
    )
    keys = ("request_id",)

    @classmethod
    def table_in(cls, spark: SparkSession, output_dir: str) -> KeyedTable:
        return replace(super().table_in(spark, output_dir), merge=latest_attempts)

    def _rows(self) -> DataFrame:
        return self._arriving(REQUEST_SCHEMA).select(
            "request_id",
            lit(1).alias("n_attempts"),
            "sent_at",
            col(PAYLOAD_COLUMN).alias("payload"),
        )

    def _writer(self) -> DataStreamWriter:
        forest, table = self._forest(), self.table()

        def score_and_upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_df = latest_attempts(batch_df).withColumn(
                PAYLOAD_COLUMN, col("payload")
            )
            table.upsert(answer_requests(latest_df, forest), batch_id)

        return self._rows().writeStream.foreachBatch(score_and_upsert_batch)


@dataclass(frozen=True)
class HourlyRequests(RequestStream, AggregatingStream):
    """Compute request, invalid payload and fraud alert counts and the mean fraud probability per `sent_at` hour.

    There is no watermark because late requests must always be counted. State grows by one row per hour.
    """

    columns = "hour_start timestamp_ntz, n_requests bigint, n_invalid bigint, n_flagged bigint, mean_probability double"
    keys = ("hour_start",)

    def _rows(self) -> DataFrame:
        metrics = {
            "n_requests": count("*"),
            "n_invalid": count("error"),
            "n_flagged": count_if(col("result") == FRAUD),
            "mean_probability": avg("probability"),
        }
        return (
            self._answers()
            .groupBy(window("sent_at", "1 hour"))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select(col("window.start").alias("hour_start"), *metrics)
        )


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return each request ID's total `n_attempts` and latest attempt by `sent_at`, breaking ties by max payload."""
    response_cols = [
        name for name in ("probability", "result", "error") if name in attempts.columns
    ]
    return (
        attempts.groupBy("request_id")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.max(struct("sent_at", "payload", *response_cols)).alias("winner"),
        )
        .select("request_id", "n_attempts", "winner.*")
    )
