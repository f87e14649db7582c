"""Data quality checks on raw CSV lines, given as a DataFrame of `file_name`, `line_no` and `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    when,
)

from txnscore.functions.numeric import all_finite, finite_or_null
from txnscore.functions.text import count_fields, is_blank, is_well_formed
from txnscore.operators.prepare import is_complete
from txnscore.operators.reshape import column_name
from txnscore.schema import CLASSES, FRAUD, LABEL, MEASURES, RECORD_COLUMNS, TIME
from txnscore.sources.csv_files import parse_record, with_raw_fields
from txnscore.sources.small import broadcast_if_small

LINE_COLUMNS = ("file_name", "line_no", "line_text")

# SQL conditions for field-level errors, in order of precedence.
_FIELD_ERROR_CONDITIONS = {
    "unreadable": "value IS NULL AND field != ''",
    "incomplete": "value IS NULL OR isnan(value)",
    "infinite": "abs(value) = double('inf')",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `is_record` and the parsed, typed columns to every line. The typed columns are null for non-records.

    A line is a record unless it is blank or the header (the first non-blank line of its file).
    """
    is_header = coalesce("is_header", col("line_no") == 1)
    flagged = lines.join(
        broadcast_if_small(_find_header_overrides(lines)),
        ["file_name", "line_no"],
        "left",
    ).select(*LINE_COLUMNS, (~is_blank("line_text") & ~is_header).alias("is_record"))
    record_text = when(col("is_record"), col("line_text")).otherwise("")
    return flagged.select("*", inline(array(parse_record(record_text))))


def validate_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records with typed columns, and the invalid records as raw lines with their first error.

    A valid record has 31 well-formed fields, finite values and a label of 0 or 1. Invalid records get `n_fields`, a
    `reason` ('field_count', 'unreadable', 'incomplete', 'infinite' or 'bad_label', the first that applies) and
    the leftmost `bad_column` with that error. A record whose only error is a stray quote is 'unreadable'.
    """
    records = parse_lines(lines).filter("is_record")
    has_valid_label = col(LABEL).isNotNull() & col(LABEL).isin(*CLASSES)
    is_valid = (
        has_valid_label
        & all_finite(MEASURES)
        & is_well_formed("line_text", len(RECORD_COLUMNS))
    )
    return records.filter(is_valid).select(
        "file_name", "line_no", *RECORD_COLUMNS
    ), _diagnose_invalid_records(records.filter(~is_valid))


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's counts of lines, records, complete records and fraud records, and its finite time range."""
    parsed = parse_lines(lines)
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if("is_record").alias("n_records"),
        count_if(is_complete(parsed, RECORD_COLUMNS)).alias("n_complete"),
        count_if(col(LABEL) == FRAUD).alias("n_fraud"),
        F.min(finite_or_null(TIME)).alias("first_time_s"),
        F.max(finite_or_null(TIME)).alias("last_time_s"),
    )


def _find_header_overrides(lines: DataFrame) -> DataFrame:
    """Return `is_header` overrides for files whose header is not on line 1.

    Listing only exceptions keeps the table small regardless of the number of files. Even if it is large,
    joining on file name and line number still distributes a file of any length across many tasks.
    """
    return (
        lines.filter(~is_blank("line_text"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("header_no"))
        .filter(col("header_no") != 1)
        .withColumn("line_no", explode(array("header_no", lit(1))))
        .select(
            "file_name",
            "line_no",
            (col("line_no") == col("header_no")).alias("is_header"),
        )
    )


def _diagnose_invalid_records(invalid_df: DataFrame) -> DataFrame:
    num_columns = len(RECORD_COLUMNS)
    parsed_df = invalid_df.selectExpr(
        *LINE_COLUMNS, LABEL, f"array({', '.join(RECORD_COLUMNS)}) AS parsed"
    )
    error_indices = {
        reason: expr(
            f"nullif(array_position(zip_with(parsed, fields, (value, field) -> {condition}), true), 0) - 1"
        )
        for reason, condition in _FIELD_ERROR_CONDITIONS.items()
    }
    error_indices["bad_label"] = when(
        ~col(LABEL).isin(*CLASSES), RECORD_COLUMNS.index(LABEL)
    )
    errors_df = with_raw_fields(parsed_df, num_columns).withColumns(
        {"n_fields": count_fields("line_text"), **error_indices}
    )

    field_count_ok = col("n_fields") == num_columns
    first_error = coalesce(
        *(when(col(reason).isNotNull(), reason) for reason in error_indices),
        lit("unreadable"),
    )
    return errors_df.withColumn(
        "column_no", when(field_count_ok, coalesce(*error_indices)).cast("int")
    ).select(
        *LINE_COLUMNS,
        "n_fields",
        when(field_count_ok, first_error).otherwise("field_count").alias("reason"),
        column_name(RECORD_COLUMNS).alias("bad_column"),
    )
