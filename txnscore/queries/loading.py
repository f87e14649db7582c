"""Queries that ingest source files and publish tables."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from txnscore.operators.csv_checks import audit_files
from txnscore.operators.csv_types import infer_column_types
from txnscore.operators.prepare import FEATURE_VECTOR, flag_fraud
from txnscore.plans.explore import run_explore, run_ingest, run_land
from txnscore.plans.features import run_features
from txnscore.plans.quarantine import run_quarantine
from txnscore.queries import sql_parts as sql
from txnscore.schema import RECORD_COLUMNS
from txnscore.sources.csv_files import read_records
from txnscore.sources.scratch import new_scratch_path
from txnscore.sources.tables import overwrite_parquet, read_table, table_path


def _land_csv_files(spark: SparkSession, data_dir: str, separator: str = ",") -> str:
    landing_dir = new_scratch_path(spark, "csv")
    run_land(spark, table_path(data_dir, "csv_lines"), landing_dir, separator)
    return landing_dir


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty value count and inferred type of each column in the source CSV files."""
    return infer_column_types(spark, _land_csv_files(spark, data_dir))


CSV_SCAN_INFERRED_SQL = f"""
WITH header AS (FROM {sql.CSV_FIELDS} WHERE is_header ORDER BY file_name LIMIT 1),
filled AS (
    FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no FROM {sql.CSV_FIELDS}
          WHERE NOT is_header AND line_text <> (SELECT line_text FROM header))
    WHERE field <> ''
)
SELECT column_no::INTEGER AS column_no, column_name, count(field) AS n_filled,
       CASE WHEN n_filled = 0 THEN 'string'
            WHEN count({sql.parse_csv_integer("field")}) = n_filled THEN 'int'
            WHEN count({sql.parse_csv_integer("field", "BIGINT")}) = n_filled THEN 'bigint'
            WHEN count({sql.parse_csv_double("field")}) = n_filled THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no FROM header)
LEFT JOIN filled USING (column_no)
GROUP BY column_no, column_name
"""


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all source CSV records with the fixed schema, setting unparseable values to null."""
    return read_records(spark.read, _land_csv_files(spark, data_dir))


CSV_SCAN_TYPED_SQL = (
    f"SELECT file_name, {sql.RECORD_SELECT_LIST} FROM {sql.CSV_RECORDS}"
)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source records and return the quarantined ones with their rejection reasons."""
    return run_quarantine(
        spark, table_path(data_dir, "csv_lines"), new_scratch_path(spark, "quarantine")
    ).quarantined


CSV_QUARANTINE_SQL = f"""
WITH typed AS (SELECT *, [{sql.RECORD_SELECT_LIST}] AS x, range(1, 32) AS places FROM {sql.CSV_RECORDS}),
faults AS (
    SELECT *, list_filter(places, lambda i: x[i] IS NULL AND fields[i] <> '')[1] AS unreadable,
              list_filter(places, lambda i: x[i] IS NULL OR isnan(x[i]))[1] AS incomplete,
              list_filter(places, lambda i: isinf(x[i]))[1] AS infinite
    FROM typed
)
SELECT file_name, line_no, line_text, len(fields)::INTEGER AS n_fields,
       CASE WHEN n_fields <> 31 THEN 'field_count' WHEN unreadable IS NOT NULL THEN 'unreadable'
            WHEN incomplete IS NOT NULL THEN 'incomplete' WHEN infinite IS NOT NULL THEN 'infinite'
            WHEN class_label NOT IN (0, 1) THEN 'bad_label' END AS reason,
       CASE WHEN n_fields = 31
            THEN {list(RECORD_COLUMNS)}[coalesce(unreadable, incomplete, infinite, 31)] END AS bad_column
FROM faults WHERE reason IS NOT NULL
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, complete and fraud record counts and the time range of each source file."""
    return audit_files(read_table(spark, data_dir, "csv_lines"))


CSV_FILE_AUDIT_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(fields) AS n_records,
       count(*) FILTER ({sql.RECORD_COMPLETE}) AS n_complete, count(*) FILTER (class_label = 1) AS n_fraud,
       min(time_s) FILTER (isfinite(time_s)) AS first_time_s, max(time_s) FILTER (isfinite(time_s)) AS last_time_s
FROM csv_lines LEFT JOIN {sql.CSV_RECORDS} USING (file_name, line_no)
GROUP BY file_name
"""


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and profile the source CSV files, and return the explored table that the job publishes."""
    explored = run_explore(
        spark, _land_csv_files(spark, data_dir), new_scratch_path(spark, "explore")
    ).table
    return explored.select(*RECORD_COLUMNS, "fraud")


EXPLORED_RECORDS_SQL = (
    f"SELECT {sql.RECORD_SELECT_LIST}, class_label = 1 AS fraud FROM {sql.CSV_RECORDS}"
)


def keyed_ingest_job(
    spark: SparkSession, data_dir: str, separator: str = ";"
) -> DataFrame:
    """Ingest files with a custom separator, assigning surrogate keys that are deterministic across clusters."""
    return run_ingest(
        spark,
        _land_csv_files(spark, data_dir, separator),
        new_scratch_path(spark, "ingest"),
        separator,
    )


NUMBERED_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS txn_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no, {sql.RECORD_SELECT_LIST}
FROM {sql.CSV_RECORDS}
"""


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored transactions with their fixed schema."""
    return read_table(spark, data_dir, "card_transactions")


PARQUET_SCAN_SQL = f"SELECT txn_id, {sql.RECORD_SELECT_LIST} FROM card_transactions"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fraud flag to the stored transactions, write them to Parquet and read them back."""
    explored = flag_fraud(read_table(spark, data_dir, "card_transactions"))
    return overwrite_parquet(explored, new_scratch_path(spark, "explored"))


FLAGGED_TRANSACTIONS_SQL = f"SELECT txn_id, {sql.RECORD_SELECT_LIST}, class_label = 1 AS fraud FROM card_transactions"


def feature_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature table and read it back, converting the feature vector to an array."""
    table = run_features(
        spark,
        table_path(data_dir, "card_transactions"),
        new_scratch_path(spark, "features"),
    ).table
    return table.withColumn(FEATURE_VECTOR, vector_to_array(FEATURE_VECTOR))


FEATURE_TABLE_SQL = f"""
SELECT txn_id, time_s, {sql.FEATURES}, class_label, [{sql.FEATURES}] AS features
FROM card_transactions WHERE {sql.FEATURES_FINITE}
"""
