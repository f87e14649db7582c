"""Write CSV files to a landing directory and read them with the fixed schema."""

import hashlib
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    floor,
    from_csv,
    inline,
    lit,
    regexp_extract,
    replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from txnscore.functions.task_files import open_file, write_file_atomically
from txnscore.functions.text import (
    is_blank,
    invalidate_jvm_only_numbers,
    normalize_separator,
)
from txnscore.schema import PCA_COMPONENTS, RECORD_SCHEMA
from txnscore.sources import files
from txnscore.sources.scratch import checkpoint_to_parquet
from txnscore.sources.small import MAX_BROADCAST_ROWS, materialise_if_small

HEADER = ",".join(
    f'"{name}"' for name in ("Time", *map(str.upper, PCA_COMPONENTS), "Amount", "Class")
)

LINES_PER_PART = 100_000

# Quotes are escaped by doubling them. The column limit only needs to cover malformed lines with many extra commas.
_CSV_OPTIONS = {"escape": '"', "maxColumns": str(1 << 20)}

# The CSV source drops each file's header and blank lines. Using separator and quote characters that can't occur
# within a line leaves the remaining lines unparsed.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "recursiveFileLookup": "true",
    "sep": "\r",
    "quote": "\n",
}

_LANDED_PART_PATTERN = r"^(.*)/landed-([0-9a-f]{32})_(-?[0-9]+)\.csv$"


def parse_record(line: Column, separator: str = ",") -> Column:
    """Parse a CSV line into a `RECORD_SCHEMA` struct. Missing, empty or invalid fields are null; extras are ignored."""
    return from_csv(
        invalidate_jvm_only_numbers(normalize_separator(line, separator)),
        RECORD_SCHEMA.simpleString(),
        _CSV_OPTIONS,
    )


def with_raw_fields(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Add `fields`, the first `num_fields` fields of `line_text`, unquoted. Missing and empty fields are null."""
    names = [f"_field_{index}" for index in range(num_fields)]
    # The tokenizer would drop a NUL inside quotes, making a corrupt field look empty.
    line = replace(col("line_text"), lit("\0"), lit("?"))
    tokens = from_csv(line, ", ".join(f"{name} string" for name in names), _CSV_OPTIONS)
    fields_expr = f"array({', '.join(names)}) AS fields"
    return lines_df.select("*", inline(array(tokens))).selectExpr(
        *lines_df.columns, fields_expr
    )


def read_records(
    reader: DataFrameReader | DataStreamReader, directory: str, separator: str = ","
) -> DataFrame:
    """Read the `file_name` and typed columns of every record in a directory of CSV files with headers.

    Only blank lines and each file's first line are skipped. Pass `spark.read` for a batch read, or
    `spark.readStream` to read files as they arrive.
    """
    record = parse_record(col("line_text"), separator)
    file_name = source_file_name(col("_metadata.file_path")).alias("file_name")
    lines_df = read_lines(reader, directory, separator).select(file_name, "line_text")
    return lines_df.select("file_name", inline(array(record)))


def land_files(
    df: DataFrame,
    directory: str,
    *,
    separator: str = ",",
    deliveries: int = 1,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write a DataFrame of `file_name`, `line_no` and `line_text` as CSV files to a new or empty directory.

    Every comma is replaced with `separator`. Large files are split into parts, each with a header, so that no
    single task has to write all of one. Parts are named by a hash of the file name, to support any length or
    character set, and a hidden sidecar file stores the original name. Parts are sharded across 16 subdirectories
    within each `delivery=<d>` partition.
    """
    spark = df.sparkSession
    text = replace(col("line_text"), lit(","), lit(separator))
    header = _format_header(separator)
    if existing_names := files.list_names(spark, directory):
        raise FileExistsError(
            f"won't land files in {directory}, which holds {existing_names[0]}"
        )
    files.make_dirs(spark, directory)
    directory = files.qualify_path(spark, directory)

    def write_part(key: tuple, part: pa.Table) -> pa.Table:
        file_name, part_no, is_first = (value.as_py() for value in key)
        digest = hashlib.sha256(file_name.encode()).hexdigest()[:32]
        part_dir = f"{directory}/delivery={int(digest, 16) % deliveries}/{digest[0]}"
        lines = [header] * (not is_first) + part.sort_by("line_no")[
            "line_text"
        ].to_pylist()
        write_file_atomically(f"{part_dir}/_{digest}.name", file_name.encode())
        write_file_atomically(
            f"{part_dir}/landed-{digest}_{part_no}.csv",
            "\n".join([*lines, ""]).encode(),
        )
        return part.select(["file_name", "part_no"]).slice(0, 1)

    def write_parts(lines_df: DataFrame, is_first: Column) -> DataFrame:
        parts = lines_df.withColumn("is_first", is_first).groupBy(
            "file_name", "part_no", "is_first"
        )
        return parts.applyInArrow(write_part, "file_name string, part_no bigint")

    # Quote lines made up of tabs or other control characters, which Spark's reader would otherwise skip.
    escaped = when(
        text.rlike(r"^[\x00-\x20]++\z"), concat(lit('"'), text, lit('"'))
    ).otherwise(text)
    records_df = df.filter(~is_blank("line_text")).select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part_no"),
        "line_no",
        escaped.alias("line_text"),
    )
    # A file's original header is almost always in part 0. When it isn't, rewrite only the affected parts.
    min_parts = (
        write_parts(records_df, col("part_no") == 0)
        .groupBy("file_name")
        .agg(F.min("part_no").alias("first"))
    )
    affected_files_df = materialise_if_small(
        min_parts.filter("first != 0"), MAX_BROADCAST_ROWS
    )
    if affected_files_df is None:
        affected_files_df = checkpoint_to_parquet(
            min_parts.filter("first != 0"), "first-parts"
        )
    if not affected_files_df.isEmpty():
        rewrite_df = records_df.join(affected_files_df, "file_name").filter(
            "part_no IN (0, first)"
        )
        write_parts(rewrite_df, col("part_no") == col("first")).write.format(
            "noop"
        ).mode("append").save()


def read_lines(
    reader: DataFrameReader | DataStreamReader, directory: str, separator: str = ","
) -> DataFrame:
    """Read each record's `line_text` from a directory of CSV files with headers. Spark warns on a header mismatch."""
    header = _format_header(separator)
    lines_df = (
        reader.schema(f"`{header}` string").options(**_RAW_LINE_OPTIONS).csv(directory)
    )
    return lines_df.withColumnRenamed(header, "line_text")


def read_first_header(spark: SparkSession, directory: str) -> str | None:
    """Return the first non-blank line of the first file that has one."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
    )
    file_struct = struct(*file_sort_keys(col("_metadata.file_path")), "path").alias(
        "file"
    )
    sorted_files_df = (
        listing_df.filter("length > 0").select(file_struct).orderBy("file")
    )
    offset = 0
    while file_rows := sorted_files_df.offset(offset).head(1):
        escaped_path = "".join(
            f"\\{char}" if char in "\\*?[]{}" else char
            for char in file_rows[0].file.path
        )
        if (
            header_rows := spark.read.text(escaped_path)
            .filter(~is_blank("value"))
            .head(1)
        ):
            return header_rows[0].value
        offset += 1
    return None


def file_sort_keys(path: Column) -> tuple[Column, Column]:
    """Return the sort keys for a file URI: its source `file_name` and its `part_no`."""
    part_no = regexp_extract(path, _LANDED_PART_PATTERN, 3).try_cast("bigint")
    return source_file_name(path).alias("file_name"), part_no.alias("part_no")


def source_file_name(path: Column) -> Column:
    """Resolve a URI to its source file name, whether or not the file was landed in parts."""

    def resolve_name(uri: str) -> str:
        if part_match := re.match(_LANDED_PART_PATTERN, uri):
            with open_file(
                f"{unquote(part_match[1])}/_{part_match[2]}.name"
            ) as sidecar:
                return sidecar.read().decode()
        return unquote(uri.rpartition("/")[2])

    @arrow_udf("string")
    def resolve_names_udf(uris: pa.Array) -> pa.Array:
        encoded = uris.dictionary_encode()
        return pa.array(
            map(resolve_name, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return resolve_names_udf(path)


def _format_header(separator: str) -> str:
    if separator != "," and not re.fullmatch(r'[^\w,."`+\-\r\n]+', separator):
        raise ValueError(
            f"{separator!r} can't separate fields: it is empty or could be part of one"
        )
    return HEADER.replace(",", separator)
