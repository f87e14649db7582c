import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.datasets import make_csv_record
from tests.support import assert_same_rows, run_sql
from txnscore import cli
from txnscore.queries import streams as queries
from txnscore.sources.csv_files import HEADER
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path
from txnscore.streaming.keyed_table import KeyedTable
from txnscore.streaming.replay import replay_rows
from txnscore.streaming.requests import (
    CurrentResponses,
    HourlyRequests,
    RequestStream,
    ResponseLog,
)
from txnscore.streaming.transactions import ClassProfile, ConfusionCounts, CsvIngest

STREAMS = {
    ResponseLog: ("score_requests", queries.RESPONSE_LOG_SQL),
    CurrentResponses: ("score_requests", queries.CURRENT_RESPONSES_SQL),
    HourlyRequests: ("score_requests", queries.HOURLY_REQUESTS_SQL),
    ClassProfile: ("card_transactions", queries.CLASS_PROFILE_SQL),
    ConfusionCounts: ("past_scores", queries.CONFUSION_SQL),
}


def stream_over_table(spark, kind, data_dir, output_dir):
    """Build a stream that reads the three files of its input table, one per micro-batch."""
    model_args = (
        [table_path(data_dir, "forest_nodes")]
        if issubclass(kind, RequestStream)
        else []
    )
    return kind(
        spark,
        table_path(data_dir, STREAMS[kind][0]),
        str(output_dir),
        *model_args,
        max_bytes_per_batch=1,
    )


def assert_stream_matches_sql(stream, data_dir):
    expected = run_sql(STREAMS[type(stream)][1], data_dir)
    assert_same_rows(
        stream.read().select(*expected.column_names), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("kind", STREAMS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, hostile_dir, tmp_path, kind
):
    stream = stream_over_table(spark, kind, hostile_dir, tmp_path)
    stream.catch_up()
    commits_dir = tmp_path / "progress" / "commits"
    for name in ("2", ".2.crc"):
        (commits_dir / name).unlink()
    stream.catch_up()

    assert (commits_dir / "2").exists()
    assert_stream_matches_sql(stream, hostile_dir)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("kind", [CurrentResponses, ConfusionCounts])
def test_partial_batch_is_ignored_on_read_and_retried_on_restart(
    spark, hostile_dir, tmp_path, monkeypatch, kind
):
    stream = stream_over_table(spark, kind, hostile_dir, tmp_path)
    original_upsert = KeyedTable.upsert

    def crash_in_second_batch(table, batch_df, batch_id):
        if batch_id == 1:
            # Simulate partial output from an interrupted write.
            Path(table.path, "batch=1").mkdir()
            Path(table.path, "batch=1", "part-0.parquet").write_bytes(b"PAR1")
            raise ValueError("the disk is gone")
        original_upsert(table, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", crash_in_second_batch)
        stream.catch_up()
    assert stream.read().collect()

    stream.catch_up()
    assert_stream_matches_sql(stream, hostile_dir)


@pytest.mark.parametrize("kind", [CurrentResponses, ConfusionCounts])
def test_backfill_with_compaction_matches_sql(spark, hostile_dir, tmp_path, kind):
    stream = stream_over_table(spark, kind, hostile_dir, tmp_path / "output")
    stream = replace(stream, inbox=str(tmp_path / "inbox"), max_bytes_per_batch=None)
    replay_rows(read_table(spark, hostile_dir, STREAMS[kind][0]), stream, deliveries=9)

    assert stream.table().current_batches() == [8, 7]
    assert_stream_matches_sql(stream, hostile_dir)


def test_starting_stream_does_not_modify_caller_session_conf(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("the caller's session was changed")
    )
    stream_over_table(spark, ConfusionCounts, hostile_dir, tmp_path).catch_up()

    assert sorted(
        path.name for path in (tmp_path / "progress/state/0").glob("[0-9]*")
    ) == ["0", "1"]


def test_snapshot_is_plain_parquet_with_one_row_per_key(spark, hostile_dir, tmp_path):
    stream = stream_over_table(spark, CurrentResponses, hostile_dir, tmp_path)
    stream.catch_up()
    cli.main(["snapshot", "--kind", "current-responses", "--output", str(tmp_path)])

    snapshot_df = spark.read.parquet(str(tmp_path / "snapshot"))
    assert_same_rows(snapshot_df, stream.read())
    assert snapshot_df.count() == snapshot_df.select("request_id").distinct().count()


def test_csv_ingest_processes_each_file_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = CsvIngest(spark, str(input_dir), str(tmp_path / "output"))
    assert stream.read().isEmpty()

    def write_input_file(name, file_times=None):
        (tmp_path / name).write_text(f"{HEADER}\n{make_csv_record(class_label='1')}\n")
        os.utime(tmp_path / name, file_times)
        (tmp_path / name).rename(input_dir / name)

    query = stream.start("100 milliseconds")
    try:
        for name, file_times in (("new.csv", None), ("years old.csv", (10**9, 10**9))):
            write_input_file(name, file_times)
            query.processAllAvailable()
    finally:
        query.stop()
    write_input_file("while stopped.csv")
    stream.catch_up()

    loaded = sorted(stream.read().select("file_name", "fraud").collect())
    assert loaded == [
        ("new.csv", True),
        ("while stopped.csv", True),
        ("years old.csv", True),
    ]


def test_compaction_preserves_values_and_reduces_active_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key int, n bigint"
    sum_table = KeyedTable(
        spark, str(tmp_path / "summed"), StructType.fromDDL(schema), ["key"], sum_by_key
    )
    latest_table = KeyedTable(
        spark, str(tmp_path / "replaced"), StructType.fromDDL(schema), ["key"]
    )
    assert sum_table.read().isEmpty()

    expected_sums, expected_latest = Counter(), {}
    for batch_id in range(18):
        batch = (
            {}
            if batch_id == 3
            else {None: 1, batch_id % 5: 100 - batch_id, batch_id + 10: 7}
        )
        expected_sums.update(batch)
        expected_latest.update(batch)
        for table in (sum_table, latest_table):
            table.upsert(create_local_df(spark, batch.items(), schema), batch_id)
    sum_table.upsert(create_local_df(spark, batch.items(), schema), 17)

    assert sum_table.current_batches() == [17, 16, 15, 7]
    assert_same_rows(
        sum_table.read(), create_local_df(spark, expected_sums.items(), schema)
    )
    assert_same_rows(
        latest_table.read(), create_local_df(spark, expected_latest.items(), schema)
    )
