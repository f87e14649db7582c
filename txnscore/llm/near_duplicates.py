"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

The sketches of similar sets differ in few bits, and therefore in few blocks: by the pigeonhole principle, at least
one of a known number of blocks must match. Texts are only candidates if they share a block key in a size band.

1. Deduplicate identical texts.
2. Count the block keys that occur only once. A text with enough unique keys cannot match; this prunes most texts.
3. Keep only the required number of rarest block keys for each remaining text, which skips boilerplate.
4. Assign texts that share a block key to the same bucket (`hub`). Within it, filter pairs that are not yet connected
   by their sketch distance bound, then verify the rest on the full sets. Tasks only emit edges that merge groups.
5. Split oversized hubs into tiles; comparisons within tiles connect most of the hub. Most texts outside its largest
   group have too many unique shingles to match anything, and only the rest are compared against all tiles.

There is no sampling and no matching pair is missed. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from txnscore.llm.components import connected_components
from txnscore.llm.corpus import (
    restore_doc_id,
    select_identity_and_text,
    identity_columns,
    temp_column_name,
    text_or_empty,
    with_identity,
)
from txnscore.llm.kernels.parity import (
    MIN_SIMILARITY_PERCENT,
    Sets,
    find_similar_pairs,
    block_keys,
    blocks_needed,
    merge_groups,
)
from txnscore.llm.kernels.text import (
    Texts,
    matrix_to_list_column,
    mix64,
    slice_batches,
    iter_row_slices,
)
from txnscore.llm.unique_keys import KeysAndOwners, count_unique_keys
from txnscore.sources.scratch import (
    Stage,
    clean_up_shuffles,
    checkpoint_to_parquet,
    workspace,
)

_MAX_TILE_TEXTS = 1024
_MAX_TILE_SHINGLES = 1 << 18
# Approximate number of non-empty blocks per shingle, across both of a text's size bands.
_BLOCKS_PER_SHINGLE = 0.7


def group_near_duplicates(
    docs: DataFrame, *, percent: int = 75, shingle_words: int = 5, tile_texts: int = 64
) -> DataFrame:
    """Group near-duplicate documents, adding `n_shingles`, `component_id` and `is_first`.

    `component_id` is the minimum id in the connected component, and `is_first` is true for that document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle. Two texts match if the Jaccard similarity of their shingle sets is at least `percent` percent.
    `tile_texts` is the hub size above which tiling starts; it does not affect the result.

    Texts that are null or have no words have no shingles and match nothing. Texts are never truncated. Duplicate
    rows get the same result, and null ids sort last. Existing output columns are overwritten, and empty input
    returns an empty DataFrame.
    """
    with workspace(docs.sparkSession, "near-duplicates") as stage:
        text_groups = checkpoint_to_parquet(
            _SimilaritySelfJoin(percent, shingle_words, tile_texts, stage).groups(docs),
            "text-groups",
        )

    digest_col = temp_column_name()
    group_col = temp_column_name()
    lookup = text_groups.select(
        col("digest").alias(digest_col),
        struct("n_shingles", "first_doc", "leads").alias(group_col),
    )
    group = col(group_col)
    is_empty = col(group_col)["n_shingles"] == 0
    output_columns = {
        "n_shingles": group["n_shingles"],
        "component_id": when(is_empty, col("doc_id").cast("long")).otherwise(
            restore_doc_id(group["first_doc"])
        ),
        "is_first": is_empty
        | group["leads"] & (group["first_doc"] == identity_columns()[0]),
    }
    return (
        docs.withColumn(digest_col, _digest(text_or_empty()))
        .join(lookup, digest_col)
        .withColumns(output_columns)
        .drop(digest_col, group_col)
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep only the first row of each group found by `group_near_duplicates`, preserving all input columns."""
    keyed, keys = with_identity(docs)
    first_docs = group_near_duplicates(
        keyed.select("doc_id", "text", *keys), **settings
    ).filter("is_first")
    return (
        keyed.join(first_docs.select(keys), keys, "left_semi")
        .dropDuplicates(keys)
        .drop(*keys)
    )


def similar_pairs(
    docs: DataFrame, *, percent: int = 75, shingle_words: int = 5, tile_texts: int = 64
) -> DataFrame:
    """Return all matching pairs of distinct texts as `doc_id`, `other_id`, `n_shared` and `n_united`.

    Each text is identified by its minimum id. Tokenization and edge cases follow `group_near_duplicates`, which is
    much cheaper if only the groups are needed: the pair count is quadratic in the size of a near-duplicate cluster.
    """
    with workspace(docs.sparkSession, "similar-pairs") as stage:
        return checkpoint_to_parquet(
            _SimilaritySelfJoin(percent, shingle_words, tile_texts, stage).pairs(docs),
            "similar-pairs",
        )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class _SimilaritySelfJoin:
    """Similarity self-join stages. A `node` is a distinct text; a `slot` is a node in one of its two size bands."""

    percent: int
    shingle_words: int
    tile_texts: int
    stage: Stage

    def __post_init__(self):
        if (
            not MIN_SIMILARITY_PERCENT <= self.percent <= 100
            or min(self.shingle_words, self.tile_texts) < 1
        ):
            raise ValueError(
                f"the similarity must be {MIN_SIMILARITY_PERCENT} to 100 per cent, and sizes must be positive"
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Find all matching pairs by comparing every pair of tiles within each hub."""
        percent = self.percent
        shingle_words = self.shingle_words
        column_names = ["doc", "other", "node", "other_node", "n_shared", "n_united"]

        def find_cell_pairs(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("doc", "ascending"), ("node", "ascending")])
            matches = list(
                find_similar_pairs(
                    Sets.of(Texts.of(cell["text"].combine_chunks()), shingle_words),
                    percent,
                )
            )
            left, right, *sizes = np.array(matches, np.int64).reshape(-1, 4).T
            endpoints = [
                cell[name].take(indices)
                for name in ("doc", "node")
                for indices in (left, right)
            ]
            return pa.table(endpoints + sizes, column_names)

        members = self._hub_members(self._suspects(self._distinct_texts(docs)))
        tiled = members.join(self.stage(self._tile_counts(members)), "hub")
        cell_members = tiled.select(
            "hub",
            inline(_tile_pair_cells(_tile_index("tiles"), col("tiles"))),
            "doc",
            "node",
            "text",
        )
        edges = cell_members.groupBy("hub", "row", "column").applyInArrow(
            find_cell_pairs, ", ".join(f"{name} long" for name in column_names)
        )
        id_columns = restore_doc_id("doc").alias("doc_id"), restore_doc_id(
            "other"
        ).alias("other_id")
        return edges.distinct().select(*id_columns, "n_shared", "n_united")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `digest`, `n_shingles`, `first_doc` and `leads` for each distinct text.

        `first_doc` is the first document in the text's group, and `leads` is true for that document's text.
        """
        texts = self._distinct_texts(docs)
        roots = self._roots(self._hub_members(self._suspects(texts)))

        grouped = _assign_groups(
            texts.select("node", "doc", "digest", "n_shingles"), roots
        )
        first_docs = self.stage(
            grouped.groupBy("group").agg(F.min(struct("doc", "digest")).alias("first"))
        )
        return grouped.join(first_docs, "group").selectExpr(
            "digest",
            "n_shingles",
            "first.doc AS first_doc",
            "first.digest = digest AS leads",
        )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        percent = self.percent
        shingle_words = self.shingle_words

        def compute_sizes(column: pa.Array) -> pa.Array:
            shingle_sets = (
                Sets.of(Texts.of(column[rows]), shingle_words)
                for rows in iter_row_slices(column)
            )
            sizes = np.concatenate([np.diff(sets.bounds) for sets in shingle_sets])
            return pa.StructArray.from_arrays(
                [sizes, matrix_to_list_column(blocks_needed(sizes, percent))],
                ["n", "needed"],
            )

        size = arrow_udf(compute_sizes, "struct<n long, needed array<long>>")("text")
        distinct = (
            select_identity_and_text(docs)
            .groupBy("text")
            .agg(F.min("doc").alias("doc"))
            .withColumn("size", size)
        )
        nodes = distinct.withColumns(
            {"node": monotonically_increasing_id(), "digest": _digest(col("text"))}
        )
        return self.stage(
            nodes.selectExpr(
                "node", "doc", "digest", "size.n AS n_shingles", "size.needed", "text"
            )
        )

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Return candidate texts: those with too few unique block keys in some size band to rule out a match."""
        emit_blocks = partial(_emit_block_keys, self.percent, self.shingle_words)

        def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[KeysAndOwners]:
            return (
                (batch["key"].to_numpy(), batch["slot"].to_numpy())
                for batch in emit_blocks(batches)
            )

        clean_up_shuffles(texts.sparkSession)
        unique_counts = count_unique_keys(
            texts.select("node", "text"),
            extract_keys,
            int(_BLOCKS_PER_SHINGLE * _count_shingles(texts)),
        )
        slots = texts.selectExpr("node", "posexplode(needed) AS (step, needed)")
        slot_counts = slots.join(
            unique_counts, col("owner") == 2 * col("node") + col("step"), "left"
        )
        candidate_nodes = self.stage(
            slot_counts.filter("coalesce(n_unique, 0) < needed").select("node")
        )
        clean_up_shuffles(texts.sparkSession)
        return self.stage(
            texts.select("node", "doc", "n_shingles", "text").join(
                candidate_nodes, "node", "left_semi"
            )
        )

    def _hub_members(self, candidates: DataFrame) -> DataFrame:
        """Assign candidates to hubs by their rarest block keys, returning one row per candidate and `hub`.

        A key's pivot is the minimum node with that key, and its hub is the minimum of that node and its own pivots.
        The extra hop collects a near-duplicate cluster into a few hubs instead of one hub per shared edit.
        """
        clean_up_shuffles(candidates.sparkSession)
        emit_blocks = partial(_emit_block_keys, self.percent, self.shingle_words)
        blocks = candidates.select("node", "text").mapInArrow(
            emit_blocks, "key long, slot long, needed long"
        )
        key_counts = blocks.groupBy("key").agg(
            count("*").alias("count"), expr("min(slot) div 2 AS pivot")
        )
        rarity_rank = row_number().over(
            Window.partitionBy("slot").orderBy(asc_nulls_first("count"), "key")
        )
        ranked = blocks.join(
            self.stage(key_counts.filter("count > 1")), "key", "left"
        ).withColumn("rarity", rarity_rank)
        rarest_blocks = ranked.filter("rarity <= needed AND count > 1")
        node_pivots = self.stage(
            rarest_blocks.selectExpr("slot div 2 AS node", "pivot").distinct()
        )

        pivot_hubs = self.stage(
            node_pivots.groupBy("node")
            .agg(F.min("pivot").alias("hub"))
            .withColumnRenamed("node", "pivot")
        )
        hubs = (
            node_pivots.join(pivot_hubs, "pivot", "left")
            .selectExpr("node", "least(pivot, hub) AS hub")
            .distinct()
        )
        return self.stage(
            hubs.join(candidates, "node").withColumn(
                "member", monotonically_increasing_id()
            )
        )

    def _roots(self, members: DataFrame) -> DataFrame:
        """Compute `connected_components` over all matching pairs within hubs."""
        oversized_hubs = self.stage(self._tile_counts(members).filter("tiles > 1"))

        # Use two independent tilings so that components connect across the tiles of an oversized hub.
        tilings = array(
            *(_cell(lit(tiling), _tile_index("tiles", tiling)) for tiling in (0, 1))
        )
        cells = when(col("tiles").isNull(), array(_cell(lit(0), lit(0)))).otherwise(
            tilings
        )
        singletons = members.withColumn("group", col("node")).join(
            oversized_hubs, "hub", "left"
        )
        roots = connected_components(self._links(singletons, cells), self.stage)
        if oversized_hubs.isEmpty():
            return roots

        candidates = self.stage(
            _assign_groups(
                self._linkable(members.join(oversized_hubs, "hub", "left_semi")), roots
            )
        )
        largest_group = F.max(struct("texts", "shingles", "group")).alias("main")
        group_totals = candidates.groupBy("hub", "group").agg(*_totals())
        hub_totals = group_totals.groupBy("hub").agg(
            largest_group, *(F.sum(name).alias(name) for name in ("texts", "shingles"))
        )
        tile_counts = hub_totals.filter("texts > main.texts").select(
            "hub",
            col("main.group").alias("main"),
            self._tile_count("texts - main.texts", "shingles - main.shingles").alias(
                "stray_tiles"
            ),
            self._tile_count("main.texts", "main.shingles").alias("main_tiles"),
        )
        n_other_tiles = col("stray_tiles")
        in_main = col("group") == col("main")
        tile = when(in_main, n_other_tiles + _tile_index("main_tiles")).otherwise(
            _tile_index("stray_tiles")
        )
        cells = _tile_pair_cells(
            tile,
            when(in_main, n_other_tiles).otherwise(n_other_tiles + col("main_tiles")),
        )
        return connected_components(
            roots.union(
                self._links(candidates.join(self.stage(tile_counts), "hub"), cells)
            ),
            self.stage,
        )

    def _linkable(self, members: DataFrame) -> DataFrame:
        """Keep members that could still match, bounding overlap by their `common` (non-unique in the hub) shingles."""
        shingle_words = self.shingle_words

        def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[KeysAndOwners]:
            for batch in slice_batches(batches):
                hashes, offsets = Sets.of(Texts.of(batch["text"]), shingle_words)
                hub_ids, member_ids = (
                    np.repeat(batch[name].to_numpy(), np.diff(offsets))
                    for name in ("hub", "member")
                )
                yield (hashes ^ mix64(hub_ids.view(np.uint64))).view(
                    np.int64
                ), member_ids

        def can_reach_threshold(other: Column) -> Column:
            max_overlap = least("common", other["common"])
            return 100 * max_overlap >= self.percent * (
                col("n_shingles") + other["n_shingles"] - max_overlap
            )

        unique_counts = count_unique_keys(
            members.select("hub", "member", "text"),
            extract_keys,
            _count_shingles(members),
        )
        with_unique = members.join(unique_counts, col("owner") == col("member"), "left")
        with_common = self.stage(
            with_unique.withColumn("common", expr("n_shingles - coalesce(n_unique, 0)"))
        )
        # Keep one entry per `common` value, so the collected list is bounded by the length of a text.
        min_sizes = with_common.groupBy("hub", "common").agg(
            F.min("n_shingles").alias("n_shingles")
        )
        hub_bounds = min_sizes.groupBy("hub").agg(
            collect_list(struct("common", "n_shingles")).alias("partners")
        )
        candidates = with_common.join(self.stage(hub_bounds), "hub").filter(
            exists("partners", can_reach_threshold)
        )
        return candidates.select(members.columns)

    def _tile_counts(self, members: DataFrame) -> DataFrame:
        hub_totals = members.groupBy("hub").agg(*_totals())
        return hub_totals.select(
            "hub", self._tile_count("texts", "shingles").alias("tiles")
        )

    def _tile_count(self, n_texts: str, n_shingles: str) -> Column:
        """Compute the tile count. Tile size grows as sqrt(hub size), up to a cap, to keep both count and size low."""
        tile_size = f"least(greatest({self.tile_texts}, 2 * sqrt({n_texts})), {_MAX_TILE_TEXTS})"
        return expr(
            f"least({n_texts}, ceil(greatest(({n_texts}) / {tile_size}, ({n_shingles}) / {_MAX_TILE_SHINGLES})))"
        )

    def _links(self, members: DataFrame, cells: Column) -> DataFrame:
        """Replicate each member to its cells within its hub, and return the edges that merge groups in each cell."""
        percent = self.percent
        shingle_words = self.shingle_words

        def merge_cell_groups(cell: pa.Table) -> pa.Table:
            original = merged = cell["group"].to_numpy()
            if (original != original[0]).any():
                merged = merge_groups(
                    Sets.of(Texts.of(cell["text"].combine_chunks()), shingle_words),
                    original,
                    percent,
                )
            nodes, first_indices = np.unique(
                original[original != merged], return_index=True
            )
            return pa.table(
                {"node": nodes, "parent": merged[original != merged][first_indices]}
            )

        cell_members = members.select("hub", inline(cells), "group", "text")
        return cell_members.groupBy("hub", "row", "column").applyInArrow(
            merge_cell_groups, "node long, parent long"
        )


def _emit_block_keys(
    percent: int, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for band_offset, row_indices, keys, needed in block_keys(
            Sets.of(Texts.of(batch["text"]), shingle_words), percent
        ):
            yield pa.record_batch(
                {
                    "key": keys,
                    "slot": 2 * batch["node"].to_numpy()[row_indices] + band_offset,
                    "needed": needed,
                }
            )


def _count_shingles(texts: DataFrame) -> int:
    return texts.agg(F.sum("n_shingles")).first()[0] or 0


def _assign_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("group", coalesce("parent", "node"))
        .drop("parent")
    )


def _totals() -> tuple[Column, Column]:
    return count("*").alias("texts"), F.sum("n_shingles").alias("shingles")


def _tile_pair_cells(tile: Column, n_tiles: Column) -> Column:
    """Return the cells that pair `tile` with each of the first `n_tiles` tiles."""
    tile_indices = sequence(lit(0), n_tiles - 1)
    return transform(
        tile_indices, lambda other: _cell(least(tile, other), greatest(tile, other))
    )


def _tile_index(count_col: str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), count_col)


def _cell(row: Column, column: Column) -> Column:
    return struct(row.cast("long").alias("row"), column.cast("long").alias("column"))
