"""Exact substring deduplication using suffix arrays partitioned by minimizer.

Every window of `min_length` bytes has an anchor (its minimizer, the n-gram with the smallest hash), and identical
windows have identical anchors. Consecutive windows with the same anchor form a fragment, so shuffling fragments
by anchor co-locates the suffixes that could share a long prefix.

1. Count anchors without shuffling text. A fragment with a unique anchor contains no repeated window.
2. Extract the remaining fragments and deduplicate them before the shuffle.
3. If an anchor still has too many fragments, re-split each distinct one using longer n-grams. In the worst case
   the n-gram is a whole window, and its anchor has a single distinct fragment.
4. In each task, build a suffix array for a batch of anchors at a time and scan it for maximal repeats.
5. Propagate matches up through the parent fragments before joining them back to the input rows.

Hashes only determine partitioning; strings are compared byte by byte. Text is read as UTF-8, null is treated as
empty, and matches never cross row boundaries. Every row counts, so a duplicate row's entire text is a repeat.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from txnscore.llm.corpus import (
    IDENTITY_COLUMNS,
    join_results,
    restore_doc_id,
    select_identity_and_text,
    temp_column_name,
    text_or_empty,
)
from txnscore.llm.kernels.suffixes import (
    Occurrences,
    split_into_fragments,
    maximal_repeats,
)
from txnscore.llm.kernels.text import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from txnscore.sources.scratch import (
    Stage,
    clean_up_shuffles,
    checkpoint_to_parquet,
    workspace,
)

MIN_REPEAT_LENGTH = 200
MAX_FRAGMENTS_PER_ANCHOR = 500

# A distinct fragment is keyed by its anchor and a hash of its bytes.
_FRAGMENT_KEY = ["anchor", "digest"]
_GRAM_LENGTH_RATIOS = (0.25, 0.9, 1.0)
_FRAGMENTS_PER_BATCH = 2048
_SUFFIX_ARRAY_BYTES = 1 << 15
_INT32_MAX = (1 << 31) - 1


class _FragmentLevel(NamedTuple):
    """The fragments for one n-gram length.

    `places` holds each fragment's `start` offset within its parent. At the first level the parent is an input row,
    keyed by `IDENTITY_COLUMNS`; at later levels it is a distinct fragment of the previous level, keyed by
    `outer_anchor` and `outer_digest`. `settled` holds the distinct leaf fragments (those not split further), with
    their `text` and a `copied` flag marking the ones duplicated in the input.
    """

    places: DataFrame
    settled: DataFrame


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    *,
    max_fragments: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs at another position.

    Adds `removed_spans`, the maximal removed ranges as `start` and `end` byte offsets, and `kept`, the remaining
    bytes. A span boundary may split a multi-byte character. Repeats are detected on the original input, and all
    occurrences are removed, including the first.

    Null, empty or too-short texts lose no bytes, and long texts are searched in full. Rows with a null id are
    processed normally, and empty input produces empty output. `max_fragments` only limits the work per anchor
    and never changes the result.
    """
    with workspace(docs.sparkSession, "repeats") as stage:
        levels = _candidate_fragments(docs, min_length, max_fragments, stage)
        columns = "anchor long, digest long, low long, high long"
        covered = _scan_fragment_levels(
            levels,
            partial(_covered_ranges, min_length),
            columns,
            _to_parent_ranges,
            stage,
        )
        spans = covered.selectExpr(
            *IDENTITY_COLUMNS, "start + low AS start", "start + high AS end"
        )
        merged_spans = checkpoint_to_parquet(_merged(spans), "repeated-spans")
    clean_up_shuffles(docs.sparkSession)

    result_col = temp_column_name()
    removed_spans = coalesce(col(result_col)["spans"], array())
    remaining_segments = _extract_spans(
        text_or_empty().cast("binary"), _gaps(removed_spans)
    )["text"].cast("array<string>")
    columns = {
        "removed_spans": removed_spans,
        "kept": array_join(remaining_segments, "").cast("binary"),
    }
    return (
        join_results(docs, merged_spans, result_col)
        .withColumns(columns)
        .drop(result_col)
    )


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_REPEAT_LENGTH,
    *,
    max_fragments: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per occurrence of each repeated substring: `repeat_id`, `doc_id`, `start` and `length`.

    Maximal repeats from adjacent fragments are merged when they have the same occurrences, so a duplicated
    passage or document forms one group. If part of it also occurs elsewhere, that part gets its own group and
    the passage is split around it. The occurrences cover exactly the bytes that `remove_repeats` removes, and
    edge cases are handled the same way.
    """
    with workspace(docs.sparkSession, "repeats") as stage:
        levels = _candidate_fragments(docs, min_length, max_fragments, stage)
        schema = "anchor long, digest long, repeat_id string, low long, length long"
        matches = _scan_fragment_levels(
            levels,
            partial(_list_occurrences, min_length),
            schema,
            _to_parent_occurrences,
            stage,
        )
        occurrences = matches.selectExpr(
            "repeat_id", *IDENTITY_COLUMNS, "start + low AS start", "length"
        )
        merged = _merge_overlapping_repeats(stage(occurrences), stage)
        return checkpoint_to_parquet(
            merged.select(
                "repeat_id", restore_doc_id("doc").alias("doc_id"), "start", "length"
            ),
            "repeat-groups",
        )


def _merge_overlapping_repeats(occurrences: DataFrame, stage: Stage) -> DataFrame:
    """Merge overlapping repeats whose occurrence positions differ only by a constant offset."""
    origin = F.min(struct(*IDENTITY_COLUMNS, "start"))["start"].alias("origin")
    with_origin = occurrences.join(
        stage(occurrences.groupBy("repeat_id").agg(origin)), "repeat_id"
    )
    fingerprint = F.sum(
        xxhash64(*IDENTITY_COLUMNS, col("start") - col("origin")).cast("decimal(20, 0)")
    ).alias("shape")
    per_repeat = with_origin.groupBy(
        "repeat_id", expr("origin AS start"), expr("origin + length AS end")
    ).agg(fingerprint)
    merged = _group_overlapping_spans(per_repeat, ["shape"]).agg(
        min_by("repeat_id", "start").alias("repeat_id"),
        (F.max("end") - F.min("start")).alias("length"),
    )
    return occurrences.drop("length").join(stage(merged), "repeat_id")


def _candidate_fragments(
    docs: DataFrame, min_length: int, max_fragments: int, stage: Stage
) -> list[_FragmentLevel]:
    """Build progressively finer fragment levels whose leaf fragments together contain every repeated window."""
    if min_length < 1:
        raise ValueError("repeats must be at least one byte long")
    gram_lengths = sorted(
        {max(1, int(ratio * min_length)) for ratio in _GRAM_LENGTH_RATIOS}
    )
    regions = _candidate_regions(docs, min_length, gram_lengths[0], stage).withColumn(
        "copied", lit(False)
    )
    parent_key, levels = IDENTITY_COLUMNS, []
    for gram in gram_lengths:
        clean_up_shuffles(docs.sparkSession)
        schema = "anchor long, {} long, {} long, copied boolean, start long, text binary".format(
            *parent_key
        )
        raw_fragments = regions.mapInArrow(
            partial(_fragment_texts, min_length, gram, [*parent_key, "copied"]), schema
        )
        fragments = stage(raw_fragments.withColumn("digest", xxhash64("text")))
        positions = fragments.select(*_FRAGMENT_KEY, *parent_key, "start")
        distinct = stage(
            fragments.groupBy(*_FRAGMENT_KEY, "text").agg(
                expr("count(*) > 1 OR any(copied) AS copied")
            )
        )
        anchor_counts = distinct.groupBy("anchor").count()
        skewed_anchors = stage(
            anchor_counts.filter(
                (col("count") > max_fragments) & lit(gram < min_length)
            )
        )
        if skewed_anchors.isEmpty():
            levels.append(_FragmentLevel(positions, distinct))
            break
        levels.append(
            _FragmentLevel(
                positions, distinct.join(skewed_anchors, "anchor", "left_anti")
            )
        )
        parent_key = [f"outer_{name}" for name in _FRAGMENT_KEY]
        skewed_fragments = distinct.join(skewed_anchors, "anchor", "left_semi")
        regions = skewed_fragments.withColumnsRenamed(
            dict(zip(_FRAGMENT_KEY, parent_key))
        ).withColumn("start", lit(0).cast("long"))
    clean_up_shuffles(docs.sparkSession)
    return levels


def _scan_fragment_levels(
    levels: list[_FragmentLevel],
    scan: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    map_to_parent: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> DataFrame:
    """Run `scan` on each level and join its output to the `IDENTITY_COLUMNS` and `start` of each fragment occurrence.

    `schema` is the output schema of `scan`. `map_to_parent` converts one level's matches into matches in the
    parent fragments of the previous level.
    """
    positioned_matches = None
    for positions, leaf_fragments in reversed(levels):
        matches = (
            leaf_fragments.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(scan, schema)
        )
        if positioned_matches is not None:
            matches = matches.unionByName(map_to_parent(positioned_matches))
        positioned_matches = positions.join(stage(matches), _FRAGMENT_KEY)
    return positioned_matches


def _to_parent_ranges(covered: DataFrame) -> DataFrame:
    """Aggregate the `_covered_ranges` output of child fragments into one range per parent fragment."""
    per_fragment = covered.groupBy(
        col("outer_anchor").alias("anchor"), col("outer_digest").alias("digest")
    )
    return per_fragment.agg(
        expr("min(start + low) AS low"), expr("max(start + high) AS high")
    )


def _to_parent_occurrences(listed: DataFrame) -> DataFrame:
    """Map the `_list_occurrences` output of child fragments to offsets in their parent fragments."""
    parent_key_exprs = "outer_anchor AS anchor", "outer_digest AS digest"
    return listed.selectExpr(
        *parent_key_exprs, "repeat_id", "start + low AS low", "length"
    )


def _candidate_regions(
    docs: DataFrame, min_length: int, gram: int, stage: Stage
) -> DataFrame:
    """Return the `start` and `text` of each contiguous run of windows with non-unique anchors."""
    texts = select_identity_and_text(docs).withColumn(
        "text", col("text").cast("binary")
    )
    schema = "anchor long, doc long, version long, start long, end long"
    anchors = texts.mapInArrow(partial(_fragment_windows, min_length, gram), schema)
    # Finding unique anchors takes one aggregation. Finding duplicated ones would require a join on hot keys.
    position_aggs = [
        F.min(name).alias(name) for name in (*IDENTITY_COLUMNS, "start", "end")
    ]
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("count"), *position_aggs)
        .filter("count = 1")
    )
    unique_spans = sort_array(collect_list(struct("start", "end"))).alias("cleared")
    per_row = (
        unique_anchors.select(*IDENTITY_COLUMNS, "start", "end")
        .repartition(*IDENTITY_COLUMNS)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(unique_spans)
    )
    candidate_windows = stage(
        per_row.select(*IDENTITY_COLUMNS, _gaps(col("cleared")).alias("windows"))
    )

    full_range = expr(f"array(struct(0L AS start, {_INT32_MAX}L AS end))")
    regions = _extract_spans(
        col("text"), coalesce("windows", full_range), beyond=min_length - 1
    )
    exploded = texts.join(candidate_windows, IDENTITY_COLUMNS, "left").select(
        *IDENTITY_COLUMNS, inline(regions)
    )
    return exploded.filter(F.length("text") >= min_length)


def _gaps(spans: Column) -> Column:
    """Return the ranges before, between and after the sorted spans. The last range is open-ended."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], _INT32_MAX)
    gaps = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _extract_spans(data: Column, spans: Column, beyond: int = 0) -> Column:
    """Return the `start` and `text` of each span of `data`, extended by `beyond` bytes past its end."""

    def extract_span(content: Column, span: Column) -> Column:
        length = least(span["end"] - span["start"] + beyond, F.length(content)).cast(
            "int"
        )
        text = substring(content, (span["start"] + 1).cast("int"), length)
        return struct(span["start"].alias("start"), text.alias("text"))

    # Bind the bytes to a lambda argument so they are read once. A column reference would copy them for every span.
    return transform(
        array(data),
        lambda content: transform(spans, lambda span: extract_span(content, span)),
    )[0]


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted `spans` array per input row."""
    merged_spans = _group_overlapping_spans(spans, IDENTITY_COLUMNS).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _group_overlapping_spans(
    spans: DataFrame, partition_cols: list[str]
) -> GroupedData:
    """Group adjacent or overlapping spans. Spans with the same `partition_cols` values must belong to one text."""
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_group_starts = spans.withColumn("opens", col("start") > prev_max_end)
    return with_group_starts.withColumn("run", count_if("opens").over(window)).groupBy(
        *partition_cols, "run"
    )


def _fragment_windows(
    min_length: int, gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        anchors, row_indices, starts, n_windows = split_into_fragments(
            Texts.of(batch["text"]), min_length, gram
        )
        identity = {name: batch[name].take(row_indices) for name in IDENTITY_COLUMNS}
        yield pa.record_batch(
            {"anchor": anchors, **identity, "start": starts, "end": starts + n_windows}
        )


def _fragment_texts(
    min_length: int, gram: int, keep: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        regions = Texts.of(batch["text"])
        fragments = split_into_fragments(regions, min_length, gram)
        # Emit in chunks: periodic text yields one fragment per period, totalling far more bytes than the text itself.
        for offset in range(0, len(fragments.anchors), _FRAGMENTS_PER_BATCH):
            anchors, row_indices, starts, n_windows = (
                field[offset : offset + _FRAGMENTS_PER_BATCH] for field in fragments
            )
            sizes = n_windows + min_length - 1
            texts = Texts(
                regions.data[
                    concat_ranges(regions.bounds[row_indices] + starts, sizes)
                ],
                lengths_to_offsets(sizes),
            )
            passthrough = {name: batch[name].take(row_indices) for name in keep}
            starts = batch["start"].to_numpy()[row_indices] + starts
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    **passthrough,
                    "start": starts,
                    "text": texts.to_arrow(),
                }
            )


def _scan_for_repeats(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[tuple[pa.RecordBatch, Occurrences]]:
    """Yield batches of fragments with their maximal repeats, never splitting an anchor across batches."""

    def scan(fragments: pa.RecordBatch) -> tuple[pa.RecordBatch, Occurrences]:
        is_duplicated = fragments["copied"].to_numpy(zero_copy_only=False)
        return fragments, maximal_repeats(
            Texts.of(fragments["text"]), is_duplicated, min_length
        )

    pending = []
    for batch in slice_batches(batches, _SUFFIX_ARRAY_BYTES):
        batch = pa.concat_batches([*pending, batch])
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        pending = [batch[last_anchor_start:]]
        if last_anchor_start:
            yield scan(batch[:last_anchor_start])
    yield from map(scan, pending)


def _covered_ranges(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte range covered by each fragment's repeats. Fragments are too short for two disjoint ranges."""
    for fragments, occurrences in _scan_for_repeats(batches, min_length):
        min_starts = np.full(len(fragments), _INT32_MAX)
        max_ends = np.zeros(len(fragments), np.int64)
        np.minimum.at(min_starts, occurrences.owners, occurrences.starts)
        np.maximum.at(
            max_ends, occurrences.owners, occurrences.starts + occurrences.lengths
        )
        keys = {name: fragments[name] for name in _FRAGMENT_KEY}
        yield pa.record_batch({**keys, "low": min_starts, "high": max_ends}).filter(
            max_ends > 0
        )


def _list_occurrences(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fragments, occurrences in _scan_for_repeats(batches, min_length):
        texts = fragments["text"].to_pylist()
        first_indices = np.unique(occurrences.repeats, return_index=True)[1]
        first_occurrences = zip(
            occurrences.owners[first_indices],
            occurrences.starts[first_indices],
            occurrences.lengths[first_indices],
        )
        digests = [
            hashlib.sha256(texts[row_index][start : start + length]).hexdigest()
            for row_index, start, length in first_occurrences
        ]
        keys = {
            name: fragments[name].take(occurrences.owners) for name in _FRAGMENT_KEY
        }
        repeat_ids = pa.array(digests, pa.string()).take(occurrences.repeats)
        yield pa.record_batch(
            {
                **keys,
                "repeat_id": repeat_ids,
                "low": occurrences.starts,
                "length": occurrences.lengths,
            }
        )
