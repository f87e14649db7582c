"""Remove exact and near-duplicate lines across a corpus using only Spark SQL.

Lines within the edit distance threshold share a variant, generated by deleting or masking characters. Every
distinct line emits its variants as hashed join keys. Only the earliest line is kept per key, which avoids pairwise
comparison within a group. Each line is joined to the earliest line for each of its keys, and the match is verified
with Levenshtein distance.

For a single edit, candidates are pruned coarse-to-fine without losing matches: first delete half of a line, then
one block, and finally single characters, but only within blocks whose deletion made the line match another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    greatest,
    inline,
    left,
    levenshtein,
    lit,
    ltrim,
    overlay,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from txnscore.llm.corpus import (
    IDENTITY_COLUMNS,
    join_results,
    select_identity_and_text,
    temp_column_name,
    text_or_empty,
)
from txnscore.operators.reshape import with_columns_no_pushdown
from txnscore.sources.scratch import (
    Stage,
    clean_up_shuffles,
    checkpoint_to_parquet,
    workspace,
)

# Line lengths are rounded down to a multiple of this before computing halves and blocks.
_LENGTH_STEP = 8


def dedup_lines(
    docs: DataFrame, *, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove each line within `max_edits` character edits of an earlier line, ordered by `doc_id` and position.

    Replaces `text` and adds `n_lines`, `n_repeated_lines` and `n_similar_lines`. Lines are split on line feeds.
    Lines shorter than `min_near_chars` require an exact match, and blank lines are always kept. Lines are compared
    against the input, so the earlier line may itself be removed. With two or more edits, a line of n characters
    has O(n ** max_edits) variants, which is only practical for short lines.

    Null text stays null and counts as zero lines; empty text stays empty. Texts and lines are never truncated.
    Rows with the same id and text are treated as one document and get the same result. Other rows that share an
    id are ordered by text hash, and null ids sort last. Other columns pass through, and empty input produces
    empty output.
    """
    if max_edits < 0:
        raise ValueError("the number of edits can't be negative")
    exploded = select_identity_and_text(docs).select(
        *IDENTITY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = exploded.filter(~_is_blank(col("line"))).select(
        struct(*IDENTITY_COLUMNS, "line_no").alias("place"), "line"
    )
    with workspace(docs.sparkSession, "lines") as stage:
        first_seen = stage(_first_occurrences(lines))
        line_flags = first_seen.select("place.*", lit(False).alias("similar"))
        if max_edits:
            blocks = _candidate_edit_blocks(
                lines,
                first_seen.filter(col("chars") >= min_near_chars),
                max_edits,
                stage,
            )
            line_flags = line_flags.union(
                _find_near_duplicate_lines(blocks, max_edits, stage).select(
                    "place.*", lit(True)
                )
            )
        distinct_line_nos, similar_line_nos = (
            collect_set(when(col("similar") == flag, col("line_no")))
            for flag in (False, True)
        )
        agg_exprs = array_except(distinct_line_nos, similar_line_nos).alias(
            "kept"
        ), size(similar_line_nos).alias("n_similar")
        doc_results = checkpoint_to_parquet(
            line_flags.repartition(*IDENTITY_COLUMNS)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(*agg_exprs),
            "kept-lines",
        )
    clean_up_shuffles(docs.sparkSession)
    return _rewrite_documents(docs, doc_results)


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\f\v")) == ""


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct line's earliest position (`place`), length (`chars`) and half-line hashes (`halves`)."""

    def hash_halves(length: Column) -> Column:
        half = (length / 2).cast("int")
        return array(
            xxhash64(length, left("line", half)), xxhash64(-length, right("line", half))
        )

    halves = flatten(transform(_length_buckets(), hash_halves)).alias("halves")
    hashed_lines = with_columns_no_pushdown(lines, chars=F.length("line")).select(
        xxhash64("line").alias("digest"),
        xxhash64(lit(1), "line").alias("second_digest"),
        struct("place", "chars", halves).alias("occurrence"),
    )
    return (
        hashed_lines.groupBy("digest", "second_digest")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _length_buckets() -> Column:
    """Return one or two length buckets, each at most `chars`. Lines differing in length by one share a bucket."""
    return array_distinct(
        array(*(n - n % _LENGTH_STEP for n in (col("chars"), col("chars") - 1)))
    )


def _deletion_blocks(lines: DataFrame) -> DataFrame:
    """Emit one row per deletable `block` of about sqrt(length) characters, with a hash of the remainder (`rest`).

    The prefix before a block is aligned to the start of the line and the suffix to its end, so two lines one edit
    apart have the same remainder for some deletion. Keys are built from block hashes, which keeps the work linear
    in the line length.
    """
    bucketed = with_columns_no_pushdown(lines, chars=F.length("line")).withColumn(
        "length", explode(_length_buckets())
    )
    length = col("length")
    block_size = greatest(ceil(sqrt("length")), lit(_LENGTH_STEP)).cast("int")

    def split_blocks(text: Column) -> Column:
        return regexp_extract_all(text, format_string("(?s).{1,%d}|^", block_size), 0)

    def hash_blocks(blocks: Column) -> Column:
        return transform(blocks, lambda block: xxhash64(block))

    def delete_block(_: Column, index: Column) -> Column:
        prefix = F.slice("from_start", 1, index)
        suffix = F.slice("from_end", index + 2, size("from_end"))
        block = left(
            array_join(F.slice("blocks", index + 1, 2), ""),
            block_size + col("chars") - length,
        )
        return struct(
            xxhash64(length, index, prefix, suffix).alias("rest"), block.alias("block")
        )

    blocks = split_blocks(col("line"))
    suffix_blocks = split_blocks(right("line", length))
    with_blocks = with_columns_no_pushdown(
        bucketed,
        blocks=blocks,
        from_start=hash_blocks(blocks),
        from_end=hash_blocks(suffix_blocks),
    )
    return with_blocks.select("place", inline(transform("from_end", delete_block)))


def _candidate_edit_blocks(
    lines: DataFrame, first_seen: DataFrame, max_edits: int, stage: Stage
) -> DataFrame:
    """Return each `block` that could contain all of a line's edits, with its `place` and remainder hash (`rest`)."""
    if max_edits > 1:
        return lines.join(first_seen, "place", "left_semi").selectExpr(
            "place", "0L AS rest", "line AS block"
        )

    candidates = _filter_shared_keys(
        first_seen.select("place", explode("halves").alias("rest")), "rest", stage
    )
    blocks = stage(_deletion_blocks(lines.join(candidates, "place", "left_semi")))
    clean_up_shuffles(lines.sparkSession)
    return _filter_shared_keys(blocks, "rest", stage)


def _filter_shared_keys(df: DataFrame, key: str, stage: Stage) -> DataFrame:
    """Keep rows whose key occurs more than once. The counts are staged so that AQE can split a skewed key."""
    return df.join(stage(df.groupBy(key).count().filter("count > 1")), key, "left_semi")


def _edit_variants(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Generate a `key` for every variant of each block, with its edit (`edits`) and deletion (`deleted`) counts.

    A substitution masks the character with a line feed, which can't occur in a line. Edits apply left to right.
    """
    text, first_editable, edits, deleted = map(
        col, ("variant", "first_open", "edits", "deleted")
    )

    def make_variant(*fields: Column) -> Column:
        return struct(*fields).cast(
            "struct<variant string, first_open int, edits int, deleted int>"
        )

    def edit_at(position: Column) -> Column:
        return array(
            make_variant(
                overlay(text, lit(""), position, 1), position, edits + 1, deleted + 1
            ),
            make_variant(
                overlay(text, lit("\n"), position, 1), position + 1, edits + 1, deleted
            ),
        )

    positions = F.filter(
        sequence(lit(0), F.length(text)), lambda position: position >= first_editable
    )
    terminal_variant = make_variant(text, F.length(text) + 1, edits, deleted)
    next_variants = inline(
        array_append(flatten(transform(positions, edit_at)), terminal_variant)
    )
    variants = blocks.selectExpr(
        "*", "block AS variant", "1 AS first_open", "0 AS edits", "0 AS deleted"
    )
    for _ in range(max_edits):
        variants = variants.select("place", "rest", "block", next_variants)
    return variants.select(
        xxhash64("rest", "variant").alias("key"),
        "place",
        "rest",
        "block",
        "edits",
        "deleted",
    )


def _find_near_duplicate_lines(
    blocks: DataFrame, max_edits: int, stage: Stage
) -> DataFrame:
    """Return the `place` of each line within `max_edits` of an earlier line. The result may contain duplicates.

    The distance between two lines that share a variant is at most one line's edits plus the other's deletions.
    For each remaining deletion budget, a key therefore keeps the earliest line that fits that budget.
    """
    shared_variants = stage(
        _filter_shared_keys(_edit_variants(stage(blocks), max_edits), "key", stage)
    )
    line = struct("place", "rest", "block")
    earliest = array(
        *(
            F.min(when(col("deleted") <= budget, line))
            for budget in range(max_edits + 1)
        )
    )
    joined = shared_variants.join(
        stage(shared_variants.groupBy("key").agg(earliest.alias("earliest"))), "key"
    )
    candidate = col("earliest")[max_edits - col("edits")]
    is_match = (candidate["rest"] == col("rest")) & (
        levenshtein("block", candidate["block"], max_edits) >= 0
    )
    return joined.filter((candidate["place"] < col("place")) & is_match).select("place")


def _rewrite_documents(docs: DataFrame, doc_results: DataFrame) -> DataFrame:
    result_col = temp_column_name()
    lines_col = temp_column_name()
    retained_col = temp_column_name()
    df = with_columns_no_pushdown(
        join_results(docs, doc_results, result_col),
        **{lines_col: split(text_or_empty(), "\n")}
    )
    blank_line_nos = array_compact(
        transform(lines_col, lambda line, i: when(_is_blank(line), i))
    )
    retained_line_nos = concat(
        coalesce(col(result_col)["kept"], array()), blank_line_nos
    )
    df = with_columns_no_pushdown(df, **{retained_col: sort_array(retained_line_nos)})
    n_similar = coalesce(col(result_col)["n_similar"], lit(0))
    has_text = col("text").isNotNull()
    output_columns = {
        "text": when(
            has_text,
            array_join(transform(retained_col, lambda i: col(lines_col)[i]), "\n"),
        ),
        "n_lines": when(has_text, size(lines_col)).otherwise(0),
        "n_repeated_lines": size(lines_col) - size(retained_col) - n_similar,
        "n_similar_lines": n_similar,
    }
    return df.withColumns(output_columns).drop(result_col, lines_col, retained_col)
