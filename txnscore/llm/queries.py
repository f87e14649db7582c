"""Predefined queries that each run one operator, with production settings, on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from txnscore.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
)
from txnscore.llm.corpus import read, text_or_empty
from txnscore.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
FILE_END_ID = 0
PACKED_END_ID = 2
PACKED_LENGTH = 1024


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), 5
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels in `data_dir`, holding out one of five folds."""
    return toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    model = toxicity_model(spark, read(spark, data_dir, "documents"), data_dir)
    scored = toxicity.score_toxicity(
        read(spark, data_dir, "documents", spread=True), model
    )
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training (one of three folds)."""
    held_out = _in_fold(1, 3)
    model = quality.fit_quality(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~held_out),
    )
    scored = quality.score_quality(
        read(spark, data_dir, "documents", spread=True), model
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document removal counts and a hash of the remaining text."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return repeats.remove_repeats(
        read(spark, data_dir, "documents", spread=True)
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line; return the deduplicated texts and removal counts."""
    return line_dedup.dedup_lines(
        read(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate groups, using a 75% Jaccard similarity threshold on five-word shingles."""
    grouped = near_duplicates.group_near_duplicates(read(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and maximum similarity."""
    docs = read(spark, data_dir, "documents", spread=True)
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        col("matches.item_id").alias("item_ids"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read it back, returning each document's location, size and token checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(tokenizer_dir), FILE_END_ID
    )
    return (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return each piece's position and token checksum."""
    docs = read(spark, data_dir, "documents", spread=True)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path(tokenizer_dir), PACKED_END_ID, PACKED_LENGTH
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKED_LENGTH
    )
