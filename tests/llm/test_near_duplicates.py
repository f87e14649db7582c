import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.kernels.parity import Sets, block_keys, folded_sketches
from txnscore.llm.near_duplicates import group_near_duplicates, similar_pairs
from txnscore.llm.unique_keys import count_unique_keys


def shingles(text: str) -> set[tuple]:
    words = tuple(text.encode().lower().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(texts: list[str], percent: int = 75) -> list[tuple[int, int, int]]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            target_group, source_group = sorted((groups[a], groups[b]))
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [
        (doc_id, len(doc_shingles), groups[doc_id])
        for doc_id, doc_shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_texts() -> list[str]:
    """Build texts above, below and exactly at 75% similarity, plus a transitive chain and shared boilerplate."""
    rng = random.Random(2)
    texts = [
        "a b",
        "A\tb",
        "É b",
        "é b",
        "",
        "",
        random_text(1, 40),
        random_text(1, 40),
    ]
    for size, n_copies in ((12, 5), (66, 20), (135, 50)):
        original = random_text(size, size).split()
        for _ in range(n_copies):
            texts.append(
                " ".join(
                    rng.choice(["", "x"]) if rng.random() < 0.02 else word
                    for word in original
                )
            )
    texts += [
        " ".join(random_text(2, 200).split()[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts += [
        f"{random_text(3, 60)} {random_text(100 + suffix_length, suffix_length)}"
        for suffix_length in range(5, 25)
    ]
    texts += [
        random_text(seed, size + 4)
        for seed, *sizes in ((4, 3, 4), (5, 120, 160), (6, 119, 160))
        for size in sizes
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "percent, tile_texts", [(75, 3), (60, 64)], ids=["in tiles", "lower threshold"]
)
def test_groups_match_brute_force(spark, percent, tile_texts):
    grouped_df = group_near_duplicates(
        documents(spark, enumerate(make_near_duplicate_texts())),
        percent=percent,
        tile_texts=tile_texts,
    )
    assert sorted(
        grouped_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == brute_force(make_near_duplicate_texts(), percent)


def test_similar_pairs_lists_each_distinct_text_pair_once(spark):
    texts = make_near_duplicate_texts()
    distinct_docs = sorted((texts.index(text), shingles(text)) for text in set(texts))
    pairs = [
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(distinct_docs, 2)
    ]
    actual_df = similar_pairs(
        documents(spark, [*enumerate(texts), *make_edge_case_rows(9)]), tile_texts=8
    )

    assert sorted(actual_df.collect()) == [
        pair for pair in pairs if 100 * pair[2] >= 75 * pair[3]
    ]


def test_grouping_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (7, random_text(-2, 29_000)),
        (8, random_text(903, 59)),
    ]
    results = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component_id")
    ).collect()

    assert_columns_preserved(results, rows)
    assert {(row.doc_id, row.component_id) for row in results if not row.is_first} == {
        (7, -2),
        (None, 8),
    }
    assert all(row.component_id == row.doc_id for row in results if row.is_first)
    assert {row.doc_id for row in results if row.n_shingles == 0} == {-5, -4, -3, None}


def test_stored_corpus_matches_brute_force(spark, tiny_dir):
    texts = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    assert sorted(
        queries.near_duplicate_groups(spark, tiny_dir).collect()
    ) == brute_force(texts)


def test_unique_key_counts_are_exact_across_multiple_shuffles(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "xxhash64(if(id % 3 = 0, 0, id % 2500)) AS key", "id % 7 AS owner"
    )
    pdf = df.toPandas()

    def extract_keys(batches):
        return (
            (batch["key"].to_numpy(), batch["owner"].to_numpy()) for batch in batches
        )

    counts_df = count_unique_keys(df, extract_keys, 3000, keys_per_task=100)
    assert (
        dict(counts_df.collect())
        == pdf.drop_duplicates("key", keep=False).owner.value_counts().to_dict()
    )


def test_count_unique_keys_uses_spillable_sort(spark, capsys):
    df = spark.range(0, 12, 1, 2).selectExpr(
        "if(id = 3, 2, id % 10) AS key", "id % 2 AS owner"
    )

    def extract_keys(batches):
        return (
            (chunk["key"].to_numpy(), chunk["owner"].to_numpy())
            for batch in batches
            for chunk in (batch, batch[:0])
        )

    counts_df = count_unique_keys(df, extract_keys, 12)
    counts_df.explain()
    plan = capsys.readouterr().out

    assert dict(counts_df.collect()) == {0: 3, 1: 3}
    assert "Sort [key" in plan and "FlatMapGroupsInArrow" not in plan


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([60, 75, 90, 100]),
    st.sampled_from([20, 60, 64]),
)
def test_sets_at_threshold_share_block_key_despite_hash_skew(
    n_shared, split_fraction, percent, hash_bits
):
    n_differing = n_shared * (100 - percent) // percent
    hashes = (
        np.random.default_rng(n_shared)
        .choice(1 << 20, n_shared + n_differing, False)
        .astype(np.uint64)
    )
    hashes <<= hash_bits - 20
    split_index = n_shared + int(split_fraction * n_differing)
    left = np.sort(hashes[:split_index])
    right = np.sort(np.delete(hashes, range(n_shared, split_index)))
    sets = Sets(np.concatenate([left, right]), np.cumsum([0, len(left), len(right)]))

    prefixes = [set(), set()]
    for _, owners, keys, prefix_lengths in block_keys(sets, percent):
        for owner in set(owners):
            prefixes[owner] |= set(
                np.sort(keys[owners == owner])[: prefix_lengths[owners == owner][0]]
            )
    assert prefixes[0] & prefixes[1]
    assert np.bitwise_count(np.bitwise_xor(*folded_sketches(sets))).sum() <= n_differing
