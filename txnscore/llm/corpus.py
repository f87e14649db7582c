"""Utilities for reading corpus tables and joining results back to their source rows.

A document table has an integer `doc_id` and a string `text`. Operators work on narrow projections of it and
then join their results to the original rows. A result overwrites an input column of the same name; all other
columns pass through, regardless of their names.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from txnscore.sources.tables import repartition_if_few_row_groups, table_path

# Non-null composite key that distinguishes rows with the same id but different text. Null ids sort last.
IDENTITY_COLUMNS = ["doc", "version"]
_NULL_ID_SENTINEL = (1 << 63) - 1


def read(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a corpus table from `data_dir`. If `spread` is set, apply `repartition_if_few_row_groups`."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    return repartition_if_few_row_groups(df, path) if spread else df


def identity_columns() -> list[Column]:
    """Return the expressions that compute `IDENTITY_COLUMNS` for a document table."""
    doc_id = col("doc_id").cast("long")
    return [
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(doc_id, "text").alias("version"),
    ]


def restore_doc_id(doc: Column | str) -> Column:
    """Recover the nullable `doc_id` from the identity column `doc`."""
    return nullif(doc, lit(_NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select `IDENTITY_COLUMNS` and `text`, treating null text as empty."""
    return docs.select(*identity_columns(), text_or_empty())


def select_utf8_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty and replacing invalid UTF-8 with U+FFFD."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_identity(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the identity columns under temporary names, and return the DataFrame and those names."""
    key_cols = [temp_column_name() for _ in IDENTITY_COLUMNS]
    return docs.withColumns(dict(zip(key_cols, identity_columns()))), key_cols


def join_results(docs: DataFrame, results: DataFrame, output_col: str) -> DataFrame:
    """Left-join `results` as the struct column `output_col`, which is null for unmatched rows.

    `results` must be unique on `IDENTITY_COLUMNS`.
    """
    keyed_df, join_keys = with_identity(docs)
    struct_df = results.select(
        *(col(name).alias(key) for name, key in zip(IDENTITY_COLUMNS, join_keys)),
        struct("*").alias(output_col),
    )
    return keyed_df.join(struct_df, join_keys, "left").drop(*join_keys)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by id hash, returning `draw` (the hash), `label` and `text`.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Rows that share an id are
    deduplicated by keeping the lexicographically smallest text.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = (
        deduped_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("draw", "label").agg(F.min("text").alias("text"))
