"""Tests for CSV ingestion. All records, valid or malformed, are synthetic."""

import gzip

import pytest

from tests import brute_force
from tests.datasets import make_csv_record, number_lines, write_tables
from tests.support import assert_same_rows, to_indexed_pandas, settings
from txnscore.operators import csv_checks
from txnscore.operators.csv_types import infer_column_types
from txnscore.operators.running import ROWS_PER_RANGE_CONF
from txnscore.plans.common import read_transactions
from txnscore.plans.explore import run_explore, run_ingest
from txnscore.plans.features import run_features
from txnscore.plans.quarantine import run_quarantine
from txnscore.schema import RECORD_COLUMNS
from txnscore.sources import small
from txnscore.sources.csv_files import HEADER, land_files, read_records
from txnscore.sources.tables import read_table, table_path


def test_read_records_preserves_source_file_names(spark, tmp_path):
    (tmp_path / "a b+c%20.csv").write_bytes(
        f"﻿{HEADER}\r\n{make_csv_record(time_s='1')}\r\n\r\n".encode()
    )
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "z.csv.gz").write_bytes(
        gzip.compress(f"\n{HEADER}\n{make_csv_record(time_s='2')}".encode())
    )

    records_df = read_records(spark.read, str(tmp_path)).select(
        "file_name", "time_s", "class_label"
    )
    assert sorted(records_df.collect()) == [
        ("a b+c%20.csv", 1.0, 0),
        ("z.csv.gz", 2.0, 0),
    ]


def test_landing_large_file_in_parts_preserves_records(spark, hostile_dir, tmp_path):
    lines_df = read_table(spark, hostile_dir, "csv_lines")
    unsplit_dir = tmp_path / "whole"
    split_dir = tmp_path / "parts"
    land_files(lines_df, str(unsplit_dir))
    land_files(lines_df, str(split_dir), deliveries=2, lines_per_part=3)

    assert max(path.read_bytes().count(b"\n") for path in split_dir.rglob("*.csv")) == 4
    assert_same_rows(
        read_records(spark.read, str(split_dir)),
        read_records(spark.read, str(unsplit_dir)),
    )
    assert_same_rows(
        infer_column_types(spark, str(split_dir)),
        infer_column_types(spark, str(unsplit_dir)),
    )


def test_landing_rejects_non_empty_directory_and_preserves_its_files(
    spark, hostile_dir, tmp_path
):
    lines_df = read_table(spark, hostile_dir, "csv_lines")
    land_files(lines_df.where("file_name = 'B.csv'"), str(tmp_path / "csv"))
    with pytest.raises(FileExistsError, match="delivery=0"):
        land_files(lines_df, str(tmp_path / "csv"))
    assert read_records(spark.read, str(tmp_path / "csv")).count() == 1

    (tmp_path / "a note.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="a note.txt"):
        land_files(lines_df, str(tmp_path))
    assert (tmp_path / "a note.txt").exists()


def test_landing_many_files_limits_directory_count(spark, tmp_path):
    lines_df = spark.range(600).selectExpr(
        "string(id div 2) AS file_name", "1 + id % 2 AS line_no", "'7' AS line_text"
    )
    land_files(lines_df, str(tmp_path))

    assert sum(path.is_dir() for path in tmp_path.rglob("*")) == 17
    assert (
        read_records(spark.read, str(tmp_path)).select("file_name").distinct().count()
        == 300
    )


@pytest.mark.parametrize("separator", [";", "||"])
def test_custom_separator_preserves_records_and_types(
    spark, hostile_dir, tmp_path, separator
):
    lines_df = read_table(spark, hostile_dir, "csv_lines")
    comma_dir = str(tmp_path / "a")
    custom_dir = str(tmp_path / "b")
    land_files(lines_df, comma_dir)
    land_files(lines_df, custom_dir, separator=separator)

    assert_same_rows(
        read_records(spark.read, custom_dir, separator),
        read_records(spark.read, comma_dir),
    )
    assert_same_rows(
        infer_column_types(spark, custom_dir, separator),
        infer_column_types(spark, comma_dir),
    )


def test_custom_separator_nulls_only_malformed_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Time\tV1\tV2\tV3\n1,5\t2\t"3\t4"\t5\n')
    assert tuple(read_records(spark.read, str(tmp_path), "\t").first())[:5] == (
        "a.csv",
        None,
        2.0,
        None,
        5.0,
    )
    with pytest.raises(ValueError, match="can't separate"):
        read_records(spark.read, str(tmp_path), ".")


def test_ids_are_independent_of_input_partitioning(spark, tiny_dir, tmp_path):
    land_files(
        read_table(spark, tiny_dir, "csv_lines"),
        str(tmp_path / "csv"),
        lines_per_part=7,
    )
    no_id_df = read_table(spark, tiny_dir, "card_transactions").drop("txn_id")
    no_id_df.repartition(3).write.option("parquet.block.size", 1000).parquet(
        str(tmp_path / "keyless")
    )

    def load_with_ids(min_partitions: int, max_bytes: int) -> tuple:
        partition_conf = {
            "spark.sql.files.minPartitionNum": min_partitions,
            "spark.sql.files.maxPartitionBytes": max_bytes,
        }
        with settings(
            spark,
            partition_conf
            | {
                "spark.sql.files.openCostInBytes": 0,
                "spark.sql.files.maxPartitionNum": 8,
            },
        ):
            ingested_df = run_ingest(spark, str(tmp_path / "csv"), str(tmp_path))
            return (
                ingested_df.toArrow(),
                read_transactions(spark, str(tmp_path / "keyless")).toArrow(),
            )

    expected = load_with_ids(1, 1 << 27)
    with settings(spark, {ROWS_PER_RANGE_CONF: 2}):
        for baseline, partitioned in zip(expected, load_with_ids(4, 2000)):
            assert_same_rows(baseline, partitioned)


def test_infers_narrowest_compatible_type_per_column(spark, tmp_path):
    header = 'small,"a, b",huge,padded,word,lax,never,small'
    (tmp_path / "0 blank.csv").write_text("  \n")
    (tmp_path / "1 [first].csv").write_text(
        f"\n{header}\n+1,2,3,4,5,6,,NaN\n{header}\n-2147483648\n"
    )
    (tmp_path / "2.csv").write_text(
        'other\n"7",2147483648,9223372036854775808, 4,true,1f,"",1,extra\n'
    )

    assert sorted(infer_column_types(spark, str(tmp_path)).collect()) == [
        (1, "small", 3, "int"),
        (2, "a, b", 2, "bigint"),
        (3, "huge", 2, "double"),
        (4, "padded", 2, "double"),
        (5, "word", 2, "string"),
        (6, "lax", 2, "string"),
        (7, "never", 0, "string"),
        (8, "small", 2, "double"),
    ]


def test_lines_with_malformed_quotes_are_loaded_but_quarantined(spark, tmp_path):
    malformed_lines = [
        make_csv_record(class_label='"0'),
        make_csv_record(v1='1"5'),
        make_csv_record(v2='"1"5'),
        make_csv_record(time_s='"1'),
        '"',
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {
            "csv_lines": number_lines(
                "a.csv", [HEADER, make_csv_record(), *malformed_lines]
            )
        },
    )
    accepted_df, quarantined_df = run_quarantine(
        spark, table_path(data_dir, "csv_lines"), str(tmp_path / "sorted")
    )
    land_files(read_table(spark, data_dir, "csv_lines"), str(tmp_path / "csv"))

    assert [row.line_no for row in accepted_df.collect()] == [2]
    assert sorted(
        row.line_text for row in quarantined_df.where("reason IS NOT NULL").collect()
    ) == sorted(malformed_lines)
    assert len(read_records(spark.read, str(tmp_path / "csv")).collect()) == 6


def test_every_record_is_accepted_or_quarantined_after_rerun(
    spark, hostile_dir, tmp_path
):
    for _ in range(2):
        accepted_df, quarantined_df = run_quarantine(
            spark, table_path(hostile_dir, "csv_lines"), str(tmp_path)
        )
    records_df = csv_checks.parse_lines(
        read_table(spark, hostile_dir, "csv_lines")
    ).where("is_record")

    key_columns = ["file_name", "line_no"]
    assert_same_rows(
        accepted_df.select(key_columns).union(quarantined_df.select(key_columns)),
        records_df.select(key_columns),
    )
    assert accepted_df.dropna().count() == accepted_df.count() > 0


def test_headers_are_detected_above_broadcast_threshold(
    spark, hostile_dir, monkeypatch
):
    lines_df = read_table(spark, hostile_dir, "csv_lines")
    expected_df = csv_checks.audit_files(lines_df)
    monkeypatch.setattr(
        csv_checks,
        "broadcast_if_small",
        lambda df: small.broadcast_if_small(df, max_rows=1),
    )

    assert_same_rows(csv_checks.audit_files(lines_df), expected_df)


def test_explore_is_idempotent_and_reports_match_table(spark, tiny_dir, tmp_path):
    land_files(read_table(spark, tiny_dir, "csv_lines"), str(tmp_path / "csv"))
    first_run_table = run_explore(
        spark, str(tmp_path / "csv"), str(tmp_path)
    ).table.toArrow()
    result = run_explore(spark, str(tmp_path / "csv"), str(tmp_path), charts=True)
    pdf = to_indexed_pandas(result.table)
    reports = {name: report.toPandas() for name, report in result.reports.items()}

    assert_same_rows(result.table, first_run_table)
    assert pdf.index.is_unique
    assert all(len(report) for report in reports.values()) and len(reports) == 8
    assert set(reports["missing_values"].n_rows) == {
        len(pdf),
        len(pdf[list(RECORD_COLUMNS)].dropna()),
    }
    assert reports["quartiles"].set_index("column_name")["median"][
        "v1"
    ] == pytest.approx(pdf.v1.median())
    assert (
        reports["class_means"].query("is_total and feature == 'v1'").n.item()
        == pdf.v1.count()
    )
    histogram_total = (
        reports["histograms"].query("column_name == 'v1' and class_label == 0").n.sum()
    )
    assert histogram_total == len(
        brute_force.finite_values(pdf.v1[pdf.class_label == 0])
    )


def test_table_with_csv_header_names_is_assigned_ids_without_row_loss(
    spark, hostile_dir, tmp_path
):
    transactions_df = read_table(spark, hostile_dir, "card_transactions")
    transactions_df.drop("txn_id").toDF(
        *HEADER.replace('"', "").split(",")
    ).write.parquet(str(tmp_path / "keyless"))
    result = run_features(spark, str(tmp_path / "keyless"), str(tmp_path))

    n_excluded = result.reports["set_aside"].first().n_rows
    assert (
        0
        < n_excluded
        == transactions_df.count() - result.table.select("txn_id").distinct().count()
    )
