"""Column type inference for CSV files without a schema."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, posexplode

from txnscore.functions.text import FIELD_TYPES, narrowest_type, normalize_separator
from txnscore.operators.reshape import column_name, fill_missing_column_stats
from txnscore.sources.csv_files import read_first_header, read_lines, with_raw_fields
from txnscore.sources.small import create_local_df


def infer_column_types(
    spark: SparkSession, folder: str, separator: str = ","
) -> DataFrame:
    """Return each column's count of non-empty values (`n_filled`) and the narrowest type that fits them all.

    The header is read from the first file in name order, and lines identical to it are skipped. Unlike `inferSchema`,
    this counts values and infers types in one scan, using the same number parsing rules as `read_records`.
    """
    header_line = read_first_header(spark, folder)
    if header_line is None:
        return create_local_df(
            spark,
            [],
            "column_no int, column_name string, n_filled bigint, inferred_type string",
        )
    normalized_header = header_line.replace(separator, "\0")
    header = [
        name.replace("\0", separator)
        for name in next(csv.reader([normalized_header], delimiter="\0"))
    ]
    lines = read_lines(spark.read, folder, separator).filter(
        col("line_text") != header_line
    )
    lines = lines.withColumn(
        "line_text", normalize_separator(col("line_text"), separator)
    )
    column_stats = (
        with_raw_fields(lines, len(header))
        .select(posexplode("fields").alias("column_no", "field"))
        .filter(col("field") != "")
        .groupBy("column_no")
        .agg(
            count("*").alias("n_filled"),
            F.max(narrowest_type("field")).alias("type_no"),
        )
    )
    return fill_missing_column_stats(column_stats, header, ["n_filled"]).select(
        (col("column_no") + 1).alias("column_no"),
        column_name(header).alias("column_name"),
        "n_filled",
        coalesce(column_name(FIELD_TYPES, "type_no"), lit("string")).alias(
            "inferred_type"
        ),
    )
