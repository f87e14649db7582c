"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vector tables have an integer `vec_id` and an array `embedding`; other columns are ignored. Rows are dropped if the
id is null, or if the vector is null, empty, all zeros or has a null or non-finite component. Only vectors of the
same dimension are compared.

Rows are hash-partitioned by id into shards of bounded size, so duplicate or clustered vectors cannot cause skew.
Every query block is searched against every shard, and Spark merges the per-shard results.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    expr,
    forall,
    pmod,
    row_number,
    size,
    xxhash64,
)

from txnscore.llm.kernels import hnsw
from txnscore.llm.kernels.text import lengths_to_offsets, concat_ranges
from txnscore.sources.scratch import checkpoint_to_parquet
from txnscore.sources.small import broadcast_if_small

_SHARD_SCHEMA = (
    "dimension int, shard long, degree int, vectors array<double>, links array<int>, "
    "vec_ids array<long>, id_bounds array<long>"
)
# The graph ranks in single precision, so over-fetch candidates by this factor and rescore them exactly.
_RESCORE_FACTOR = 3
# Number of queries that brute-force search scores against a whole shard at a time.
_SCAN_BATCH_SIZE = 256
# Similarities within this tolerance differ only by rounding error and count as ties.
_TIE_TOLERANCE = 1e-12

# (shard, vectors, queries, n_nodes) -> the nearest `n_nodes` nodes found per query, padded with -1.
_SearchFn = Callable[[pa.Table, np.ndarray, np.ndarray, int], np.ndarray]


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Index all valid vectors and return a checkpointed table with one row of flat arrays per shard.

    `vectors` holds each node's components and `links` its neighbours: `2 * degree` in the bottom layer and `degree`
    in higher layers. Identical vectors share one node, and `id_bounds` holds the offsets of its ids in `vec_ids`.
    """
    if degree < 2 or min(shard_rows, beam_width) < 1:
        raise ValueError(
            "the degree must be at least 2, and the shard size and beam width positive"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    sharded = _assign_to_parts(
        valid_vectors, _part_counts(valid_vectors, shard_rows), "shard"
    )

    def build(table: pa.Table) -> pa.Table:
        return _build_shard(table, degree, beam_width)

    # An explicit partition count stops Spark from coalescing shards, which are small in bytes but slow to build.
    repartitioned = sharded.repartition(
        _num_shuffle_partitions(vectors), "dimension", "shard"
    )
    return checkpoint_to_parquet(
        repartitioned.groupBy("dimension", "shard").applyInArrow(build, _SHARD_SCHEMA),
        "vector-index",
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam_width: int = 200,
    block_rows: int = 2048,
) -> DataFrame:
    """Return up to `count` approximate nearest neighbours per query, excluding the query's own id.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the double-precision
    cosine similarity of the original vectors, with ties broken by the smaller id. Rows that share an id are
    deduplicated, keeping the best score. Queries without candidates and empty inputs produce no rows. A larger
    `beam_width` improves recall at a proportional cost.
    """
    return _search_all_shards(
        index, queries, count, partial(_search_hnsw, beam_width=beam_width), block_rows
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam_width: int = 200,
    block_rows: int = 2048,
) -> float:
    """Compute the recall of `search` at k = `count`, using brute-force search over all shards as ground truth.

    A neighbour is a hit if it scores at least as high as the last true neighbour, so ties are not penalized. Edge
    cases are handled as in `search`. Returns 1 if there are no true neighbours.
    """
    ground_truth = _search_all_shards(
        index, queries, count, _search_brute_force, block_rows
    ).groupBy("query_id")
    thresholds = ground_truth.agg(
        F.count("*").alias("wanted"), (F.min("score") - _TIE_TOLERANCE).alias("bar")
    )
    results = search(
        index, queries, count, beam_width=beam_width, block_rows=block_rows
    )
    per_query = thresholds.join(results, "query_id", "left").groupBy(
        "query_id", "wanted"
    )
    n_hits, n_expected = (
        per_query.agg(expr("count_if(score >= bar) AS hits"))
        .agg(F.sum("hits"), F.sum("wanted"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _search_all_shards(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    search_fn: _SearchFn,
    block_rows: int,
) -> DataFrame:
    """Search every shard with every query block, and merge the results into the top `count` per query."""
    if min(count, block_rows) < 1:
        raise ValueError("the number of neighbours and the block size must be positive")
    valid_queries = _filter_valid_vectors(queries)
    block_counts = _part_counts(valid_queries, block_rows)
    shard_counts = broadcast_if_small(
        index.groupBy("dimension").agg((F.max("shard") + 1).alias("parts"))
    )
    cogroup_keys = ["dimension", "shard", "block"]
    sides = (
        _replicate_to_parts(index, block_counts, "block"),
        _replicate_to_parts(
            _assign_to_parts(valid_queries, block_counts, "block"),
            shard_counts,
            "shard",
        ),
    )
    index_groups, query_groups = (
        side.repartition(_num_shuffle_partitions(index), *cogroup_keys).groupBy(
            *cogroup_keys
        )
        for side in sides
    )
    candidates = index_groups.cogroup(query_groups).applyInArrow(
        lambda shard, block: _search_shard(shard, block, count, search_fn),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).withColumn("dimension", size("embedding"))


def _part_counts(df: DataFrame, rows_per_part: int) -> DataFrame:
    """Compute the number of `parts` per dimension, targeting `rows_per_part` rows in each."""
    return broadcast_if_small(
        df.groupBy("dimension").agg(ceil(F.count("*") / rows_per_part).alias("parts"))
    )


def _assign_to_parts(df: DataFrame, part_counts: DataFrame, part_col: str) -> DataFrame:
    """Assign each row to one part by hashing `vec_id`."""
    return (
        df.join(part_counts, "dimension")
        .withColumn(part_col, pmod(xxhash64("vec_id"), "parts"))
        .drop("parts")
    )


def _replicate_to_parts(
    df: DataFrame, part_counts: DataFrame, part_col: str
) -> DataFrame:
    """Replicate each row to every part of its dimension."""
    return (
        df.join(part_counts, "dimension")
        .withColumn(part_col, expr("explode(sequence(0, parts - 1))"))
        .drop("parts")
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_shard(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    vectors, nodes = np.unique(
        _flatten_column(table, "embedding").reshape(table.num_rows, -1),
        axis=0,
        return_inverse=True,
    )
    order = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[order]
    nodes = np.argsort(order)[nodes]
    nodes, vec_ids = np.unique(np.vstack([nodes, table["vec_id"].to_numpy()]), axis=1)
    arrays = {
        "vectors": vectors.ravel(),
        "links": hnsw.build(_l2_normalize(vectors), degree, beam_width).links,
        "vec_ids": vec_ids,
        "id_bounds": lengths_to_offsets(np.bincount(nodes)),
    }
    shard = (
        table.select(["dimension", "shard"])
        .slice(0, 1)
        .append_column("degree", pa.array([degree], pa.int32()))
    )
    for name, values in arrays.items():
        shard = shard.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], pa.array(values))
        )
    return shard


def _search_hnsw(
    shard: pa.Table,
    vectors: np.ndarray,
    queries: np.ndarray,
    n_nodes: int,
    beam_width: int,
) -> np.ndarray:
    graph = hnsw.Graph(
        _l2_normalize(vectors),
        _flatten_column(shard, "links"),
        shard["degree"][0].as_py(),
    )
    return hnsw.search(graph, _l2_normalize(queries), max(beam_width, n_nodes))[
        :, :n_nodes
    ]


def _search_brute_force(
    _: pa.Table, vectors: np.ndarray, queries: np.ndarray, n_nodes: int
) -> np.ndarray:
    unit_vectors, n_nodes = _l2_normalize(vectors, np.float64), min(
        n_nodes, len(vectors)
    )
    batches = np.split(
        _l2_normalize(queries, np.float64),
        range(_SCAN_BATCH_SIZE, len(queries), _SCAN_BATCH_SIZE),
    )
    return np.vstack(
        [
            np.argpartition(-batch @ unit_vectors.T, n_nodes - 1)[:, :n_nodes].copy()
            for batch in batches
        ]
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, search_fn: _SearchFn
) -> pa.Table:
    if not shard.num_rows or not block.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    queries = _flatten_column(block, "embedding").reshape(block.num_rows, -1)
    vectors = _flatten_column(shard, "vectors").reshape(-1, queries.shape[1])
    candidates = search_fn(shard, vectors, queries, _RESCORE_FACTOR * (count + 1))
    scores = np.column_stack(
        [_cosine_similarities(queries, vectors[nodes]) for nodes in candidates.T]
    )[candidates >= 0]
    query_indices = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]

    # A node's ids are sorted, so only the first `count` can rank. Take one extra in case the query's id is among them.
    id_offsets = _flatten_column(shard, "id_bounds")
    ids_per_node = np.minimum(np.diff(id_offsets)[nodes], count + 1)
    columns = {
        "query_id": np.repeat(block["vec_id"].to_numpy()[query_indices], ids_per_node),
        "vec_id": _flatten_column(shard, "vec_ids")[
            concat_ranges(id_offsets[nodes], ids_per_node)
        ],
        "score": np.repeat(scores, ids_per_node),
    }
    pairs = pa.table(columns).filter(pc.field("query_id") != pc.field("vec_id"))
    best_scores = (
        pairs.group_by(["query_id", "vec_id"])
        .aggregate([("score", "max")])
        .rename_columns(list(columns))
    )
    best_scores = best_scores.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = best_scores["query_id"].to_numpy()
    return best_scores.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < count
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale vectors to avoid overflow or underflow when squaring. Scaling by a power of two is exact."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(dtype)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
