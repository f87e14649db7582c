"""Benchmark contamination detection: find documents that quote benchmark items.

A window of roughly an item's length slides over each text, one word at a time. Its 64-bit SimHash is looked up in
a multi-index of item fingerprints, which returns every item within a Hamming radius. Each candidate is aligned
with a span of the same word count and verified by the weighted Jaccard similarity of their shingles. Spans that
share no shingle with any item can't match, so they aren't fingerprinted.

A quote may be missing lines, for example ones removed as duplicates of an earlier quote. Item excerpts of 13 words
or more are therefore searched too: each line, consecutive shorter lines, and the first joined to the last.

Matching ignores case, punctuation and whitespace. Exact copies are always found, and nothing below the threshold
is ever reported. An edited copy is found if one of its windows stays within the radius.

The search doesn't shuffle the corpus. The benchmark is sent to the tasks in blocks of bounded size, and the
corpus is scanned once per block.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    lower,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from txnscore.llm.corpus import (
    IDENTITY_COLUMNS,
    join_results,
    select_identity_and_text,
    temp_column_name,
    text_or_empty,
)
from txnscore.llm.kernels.simhash import ItemIndex
from txnscore.llm.kernels.text import Texts, slice_batches
from txnscore.sources.scratch import checkpoint_to_parquet, workspace

_MATCH_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (*IDENTITY_COLUMNS, "item_id", "first_word")
    ]
    + [StructField("similarity", DoubleType())]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    radius: int = 11,
    block_bytes: int = 500_000,
) -> DataFrame:
    """Flag documents that quote benchmark items by adding `contaminated` and `matches` columns.

    `benchmark` has an integer `item_id` and a `text`. `matches` lists the `item_id`, `first_word` and `similarity`
    of each quoted item's best window, with ties going to the earliest. If only excerpts of an item match, the best
    excerpt's window and similarity are reported. A smaller `radius` is cheaper on large benchmarks but misses
    more edited copies.

    Texts and items that are null or have no words never match. An item shorter than a shingle only matches a text
    consisting of exactly its words. Texts are never truncated. Duplicate rows get the same result, duplicate
    items are listed once, and null ids are preserved. An empty benchmark flags nothing, and an empty input
    produces an empty output.
    """
    if not 0 < min_similarity <= 1 or not 0 <= radius < 16 or shingle_words < 1:
        raise ValueError(
            "the similarity must lie in (0, 1], the radius in 0 to 15, and shingles need a word"
        )
    items = benchmark.select(
        col("item_id").cast("long"), lower(text_or_empty()).alias("text")
    ).distinct()
    texts = select_identity_and_text(docs).withColumn("text", lower("text"))
    n_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    with workspace(docs.sparkSession, "contamination") as stage:
        block_matches = []
        for block_id in range(n_blocks):
            block = items.where(
                pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
            ).toArrow()
            index = ItemIndex(
                Texts.of(block["text"].combine_chunks()),
                radius,
                shingle_words,
                min_similarity,
            )
            block_matches.append(
                stage(
                    texts.mapInArrow(
                        partial(_find_matches, index, block["item_id"].to_pylist()),
                        _MATCH_SCHEMA,
                    )
                )
            )
        matches_agg = sort_array(
            collect_set(struct("item_id", "first_word", "similarity"))
        ).alias("matches")
        doc_matches = checkpoint_to_parquet(
            reduce(DataFrame.union, block_matches)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(matches_agg),
            "contaminated",
        )

    result_col = temp_column_name()
    output_cols = {
        "contaminated": col(result_col).isNotNull(),
        "matches": coalesce(col(result_col)["matches"], array()),
    }
    return (
        join_results(docs, doc_matches, result_col)
        .withColumns(output_cols)
        .drop(result_col)
    )


def _find_matches(
    index: ItemIndex, item_ids: list[int | None], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        identities = batch.select(IDENTITY_COLUMNS).to_pylist()
        rows = [
            {
                **identities[text_idx],
                "item_id": item_ids[item_idx],
                "first_word": first_word,
                "similarity": similarity,
            }
            for text_idx, item_idx, first_word, similarity in index.matches(
                Texts.of(batch["text"])
            )
        ]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_MATCH_SCHEMA))
