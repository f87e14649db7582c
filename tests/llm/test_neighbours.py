import math

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import with_conflicting_columns
from txnscore.llm import queries
from txnscore.llm.kernels import hnsw
from txnscore.llm.neighbours import build_index, measure_recall, search
from txnscore.sources.small import create_local_df


def table(spark, rows):
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def check_scores_and_get_recall(results: pd.DataFrame, vectors: np.ndarray) -> float:
    """Validate the scores and ranking for every 50th vector ID and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(vectors), 50):
        neighbours = results[results.query_id == query_id].sort_values("rank")
        cosines = unit_vectors @ unit_vectors[query_id]
        assert (
            neighbours["rank"].tolist() == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        assert query_id not in set(neighbours.vec_id)
        np.testing.assert_allclose(
            neighbours.score, cosines[neighbours.vec_id], atol=1e-14
        )
        hits += list(
            neighbours.score >= np.sort(np.delete(cosines, query_id))[-5] - 1e-14
        )
    return np.mean(hits)


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.01 * vectors[1::6]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=1000)
    results = search(
        index, vectors_df.where("vec_id % 50 = 0"), 5, block_rows=25
    ).toPandas()

    assert index.selectExpr("count(*)", "sum(size(vec_ids))").collect() == [(3, 3000)]
    assert check_scores_and_get_recall(results, vectors) >= 0.97
    assert results[results.query_id == 0].sort_values("rank").vec_id.tolist() == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_measured_recall_matches_true_recall_for_low_quality_index(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 48))
    vectors[::4] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, shard_rows=800, degree=2, beam_width=2)
    query_df = vectors_df.where("vec_id % 50 = 0")
    expected = check_scores_and_get_recall(
        search(index, query_df, 5, beam_width=1).toPandas(), vectors
    )

    assert expected < 0.9
    assert measure_recall(
        index, query_df, 5, beam_width=1, block_rows=12
    ) == pytest.approx(expected)


def test_recall_on_stored_embeddings(spark, tiny_dir):
    vectors = np.stack(
        pd.read_parquet(f"{tiny_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    assert (
        check_scores_and_get_recall(
            queries.nearest_neighbours(spark, tiny_dir).toPandas(), vectors
        )
        >= 0.97
    )


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [-math.inf, 1.0]),
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e300]),
        (12, [1e-300, 0.0]),
        (12, [1e-300, 0.0]),
        (12, [-1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*invalid_rows, *valid_rows, (None, [1.0, 0.0]), (13, [1.0])]),
        "shard",
        "score",
    )
    index = build_index(vectors_df)
    results = sorted(search(index, vectors_df, 5).collect())

    assert measure_recall(index, vectors_df, 5) == 1
    assert [row[:3] for row in results] == [
        (10, 1, 12),
        (10, 2, 11),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 10),
        (12, 2, 11),
    ]
    assert [row.score for row in results] == pytest.approx(
        [1, 0.5**0.5, 0.5**0.5, 0.5**0.5, 1, 0.5**0.5]
    )


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(table(spark, []))
    query_df = table(spark, [(1, [1.0])])
    assert search(index, query_df, 5).collect() == []
    assert measure_recall(index, query_df, 5) == 1


def test_hnsw_layers_shrink_and_have_unique_intra_layer_links():
    vectors = np.random.default_rng(1).normal(size=(700, 8)).astype(np.float32)
    layers = hnsw.build(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 4, 20
    ).layers()

    assert [layer.shape for layer in layers] == [
        (700, 8),
        (175, 4),
        (43, 4),
        (10, 4),
        (2, 4),
    ]
    for layer in layers:
        for node, links in enumerate(layer):
            links = links[links >= 0].tolist()
            assert (
                links
                and node not in links
                and len(set(links)) == len(links)
                and max(links) < len(layer)
            )
