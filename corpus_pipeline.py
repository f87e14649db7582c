"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the data directory containing the `labels` and `benchmark`
tables. Every stage except the last preserves its input columns, regardless of their names or types.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from txnscore.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    queries,
    toxicity,
)
from txnscore.llm.corpus import read
from txnscore.plans.stages import StageRunner
from txnscore.sources import files
from txnscore.sources.scratch import clean_up_shuffles, checkpoint_to_parquet, workspace


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `row` struct of the non-text columns, so operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))


def _unwrap_rows(
    wrapped_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    overrides["text"] = col("text")
    return wrapped_df.select(
        *(overrides.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels. Null text is scored as empty."""
    scored_df = toxicity.score_toxicity(
        _wrap_rows(docs), queries.toxicity_model(spark, docs, sf_dir)
    )
    return _unwrap_rows(scored_df.filter("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and drop documents that become blank. Documents that were already blank are kept."""
    deduped_df = line_dedup.dedup_lines(_wrap_rows(docs))
    is_changed = col("n_repeated_lines") + col("n_similar_lines") > 0
    overrides = {
        name: when(is_changed, length("text").cast(dtype)).otherwise(col("row")[name])
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return _unwrap_rows(
        deduped_df.filter(~is_changed | col("text").rlike(r"\S")), docs, **overrides
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the first document per near-duplicate cluster. Texts with no words are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item. Texts with no words are kept."""
    flagged_df = decontamination.find_contamination(
        _wrap_rows(docs), read(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents (null text as empty) and assign each piece, with its `ids`, to a 1,024-token sequence."""
    pieces = packing.tokenize_into_pieces(
        docs, queries.tokenizer_path(), queries.PACKED_END_ID, queries.PACKED_LENGTH
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")), queries.PACKED_LENGTH
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *filter_stages, (final_name, final_step) = STAGES
    docs = read(spark, sf_dir, "documents", spread=True)
    with workspace(spark, "pipeline") as materialize:
        for _, step in filter_stages:
            docs = materialize(step(spark, docs, sf_dir))
            clean_up_shuffles(spark)
        return checkpoint_to_parquet(final_step(spark, docs, sf_dir), final_name)


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage's output in `work_dir` and return the outputs keyed by stage name.

    A rerun with the same `data_dir` resumes from the first incomplete stage. Changes to the input data
    are not detected, so use a new `work_dir` when it changes.
    """
    data_dir = files.qualify_path(spark, data_dir)
    work_dir = files.qualify_path(spark, work_dir)
    runner = StageRunner(spark, f"{work_dir}/_finished")
    outputs = {}
    docs = read(spark, data_dir, "documents", spread=True)
    for name, step in STAGES:
        attempt_dir = runner.run(
            name, partial(_write_stage_attempt, step, docs, work_dir), name, data_dir
        )
        docs = outputs[name] = spark.read.parquet(f"{work_dir}/{attempt_dir}")
        clean_up_shuffles(spark)
    return outputs


def _write_stage_attempt(
    step: Callable[..., DataFrame],
    docs: DataFrame,
    work_dir: str,
    name: str,
    data_dir: str,
) -> str:
    """Write a stage's output to a subdirectory unique to this attempt and return the subdirectory name."""
    attempt_dir = f"{name}-{uuid.uuid4().hex}"
    step(docs.sparkSession, docs, data_dir).write.parquet(
        f"{work_dir}/{attempt_dir}", compression="zstd"
    )
    return attempt_dir


def main() -> None:
    """Run the pipeline and write one row per packed sequence to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    parser.add_argument(
        "--work",
        help="shared folder that keeps each stage's table, so that a stopped run resumes",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    pieces = (
        run_with_checkpoints(spark, args.data, args.work)["packing"]
        if args.work
        else run(spark, args.data)
    )
    packing.assemble_sequences(pieces).write.parquet(args.output)


if __name__ == "__main__":
    main()
