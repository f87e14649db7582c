"""Pack documents into training sequences with little padding and no unnecessary splits.

Spark computes a bounded-size histogram of piece lengths. A bin-packing plan is fitted to it on the driver and
broadcast as a table of slots. Each piece is assigned to a sequence by its rank among pieces of the same length.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from txnscore.llm.corpus import select_utf8_text
from txnscore.llm.kernels.patterns import Plan, plan_bins
from txnscore.llm.kernels.text import lengths_to_offsets, concat_ranges
from txnscore.llm.kernels.tokens import Vocabulary, encode_documents, ids_column
from txnscore.sources.scratch import checkpoint_to_parquet
from txnscore.sources.small import create_local_df

# Maximum number of distinct sizes in a plan. For larger capacities, lengths are rounded up to stay within it.
MAX_SIZES = 1024
_BUCKETS_PER_PARTITION = 4


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. Only a document's first piece can be shorter than `capacity`.

    A null or empty text produces one piece containing only `end_id`. Every row produces its own pieces, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    vocabulary = Vocabulary.read(tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_documents(
            batches, vocabulary, end_id
        ):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            columns = {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
            }
            yield pa.record_batch(
                columns
                | {
                    "length": lengths,
                    "ids": ids_column(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return select_utf8_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by `length`, adding a `sequence_id` (consecutive from 0) and an `offset` within that sequence.

    Patterns of up to three lengths that fill a sequence are fitted to the length histogram by non-negative least
    squares, and their counts are rounded. The remaining pieces are packed by best fit.

    Duplicate rows are packed separately, and rows of equal length are ordered by row hash. Other columns pass
    through, including nulls; `sequence_id` and `offset` are overwritten. Empty input returns an empty DataFrame.
    Raises ValueError if a length is null or outside 1 to `capacity`, which `tokenize_into_pieces` never produces.
    """
    spark = pieces.sparkSession
    granularity = math.ceil(capacity / MAX_SIZES)
    scaled_capacity = capacity // granularity
    length = col("length")
    size = when(
        length.between(1, capacity),
        least(ceil(length / granularity), lit(scaled_capacity)),
    ).cast("int")
    sized_pieces = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), size.alias("size")
    )
    sized_pieces = checkpoint_to_parquet(
        sized_pieces.withColumn("draw", xxhash64("row")), "pieces"
    )

    histogram = np.zeros(scaled_capacity + 1, np.int64)
    for piece_size, count in sized_pieces.groupBy("size").count().collect():
        if piece_size is None:
            raise ValueError(f"{count} pieces don't have a length from 1 to {capacity}")
        histogram[piece_size] = count

    matching_run = element_at(
        F.filter("runs", lambda run: run["first_rank"] <= col("rank")), -1
    )
    packed = (
        _rank_within_size(sized_pieces, histogram)
        .join(broadcast(_plan_to_slots(spark, plan_bins(histogram))), "size")
        .withColumn("run", matching_run)
        .withColumn(
            "sequence_id",
            expr("run.first_sequence + (rank - run.first_rank) div run.copies"),
        )
        .withColumn(
            "offset", expr("run.offset + (rank - run.first_rank) % run.copies * size")
        )
    )
    if granularity > 1:
        # The plan uses rounded lengths, so recompute offsets from the actual lengths to make pieces contiguous.
        end_offset = F.sum("row.length").over(
            Window.partitionBy("sequence_id").orderBy("offset")
        )
        packed = packed.withColumn("offset", end_offset - col("row.length"))
    return packed.select("row.*", "sequence_id", "offset")


def _rank_within_size(sized_pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a 0-based `rank` within each size. Frequent sizes are salted into buckets (`lane`) to avoid skew."""
    spark = sized_pieces.sparkSession
    total_buckets = _BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_per_size = [
        (size, int(1 + total_buckets * histogram[size] // histogram.sum()))
        for size in np.flatnonzero(histogram)
    ]
    salted = sized_pieces.join(
        broadcast(create_local_df(spark, buckets_per_size, "size int, lanes int")),
        "size",
    )
    salted = salted.withColumn("lane", pmod("draw", "lanes"))

    # Small enough to broadcast: at most one row per size, plus one per additional bucket.
    bucket_counts = salted.groupBy("size", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - col("count")
    rank_in_bucket = (
        row_number().over(Window.partitionBy("size", "lane").orderBy("draw")) - 1
    )
    return (
        salted.withColumn("in_lane", rank_in_bucket)
        .join(
            broadcast(
                bucket_counts.select("size", "lane", bucket_offset.alias("before"))
            ),
            ["size", "lane"],
        )
        .withColumn("rank", col("before") + col("in_lane"))
    )


def _plan_to_slots(spark: SparkSession, plan: Plan) -> DataFrame:
    """Convert a packing plan to a lookup table of `runs` per size.

    Starting at `first_rank`, a run assigns `copies` pieces to each consecutive sequence, beginning at `offset`.
    """
    runs = defaultdict(list)
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        for size, copies in Counter(pattern).items():
            runs[size].append(
                (
                    next_rank[size],
                    first_sequence,
                    copies,
                    sum(other for other in pattern if other > size),
                )
            )
            next_rank[size] += n_sequences * copies
        first_sequence += n_sequences
    schema = "size int, runs array<struct<first_rank long, first_sequence long, copies long, offset long>>"
    return create_local_df(spark, runs.items(), schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`, with ordered `doc_ids` and `lengths` and concatenated `ids`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
