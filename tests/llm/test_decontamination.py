import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.decontamination import find_contamination
from txnscore.llm.kernels.simhash import HammingIndex, ItemIndex
from txnscore.llm.kernels.text import Texts
from txnscore.sources.small import create_local_df


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def matches(items: list[str], texts: list[str]) -> list[tuple]:
    return sorted(
        ItemIndex(Texts.of(pa.array(items)), 11, 5, 0.75).matches(
            Texts.of(pa.array(texts))
        )
    )


@pytest.mark.parametrize(
    "block_bytes", [500_000, 400], ids=["one block", "several blocks"]
)
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    item = random_text(11, 60)
    words = random_text(11, 60).split()
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "?!"),
        (4, "short one"),
        (None, random_text(903, 20)),
    ]
    rows = [
        *make_edge_case_rows(),
        (10, f"{random_text(12, 40_000)} {item}"),
        (11, "“" + ",\n".join(words).upper() + "”"),
        (12, " ".join([*words[:30], "changed", *words[31:]])),
        (13, " ".join(words[:30])),
        (14, " ".join(sorted(words))),
        (15, "Short one."),
        (16, f"short one {random_text(13, 9)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "matches", "item_id")
    results = find_contamination(
        docs, benchmark(spark, items), block_bytes=block_bytes
    ).collect()

    assert_columns_preserved(results, rows)
    assert {
        row.doc_id: list(map(tuple, row.matches))
        for row in results
        if row.contaminated or row.matches
    } == {
        10: [(1, 40_000, 1.0)],
        11: [(1, 0, 1.0)],
        12: [(1, 0, pytest.approx(51 / 61, abs=0.05))],
        15: [(4, 0, 1.0)],
        None: [(None, 0, 1.0)],
    }


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, random_text(1, 20))])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            documents(spark, [(1, random_text(1, 20))]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_sample_corpus_contamination_matches_substring_search(spark, sample_dir):
    docs, items = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    for row in docs.merge(
        queries.contaminated_documents(spark, sample_dir).toPandas(), how="outer"
    ).itertuples():
        assert list(row.item_ids) == sorted(
            items.item_id[[text in row.text for text in items.text]]
        )


def test_detects_exact_copies_at_every_length_and_offset():
    items = [
        random_text(1000 + length, length) for length in (*range(5, 70), 300, 5000)
    ]
    for offset in range(10):
        texts = [
            f"{random_text(offset, offset)} {item} {random_text(99, 9 - offset)}"
            for item in items
        ]
        assert matches(items, texts) == [(i, i, offset, 1.0) for i in range(len(items))]


@pytest.mark.parametrize(
    "kept, found",
    [
        ([3], True),
        ([1, 2], True),
        ([0, 5], True),
        (range(6), True),
        ([4], False),
        ([0, 1], False),
    ],
    ids=[
        "long line",
        "short lines in a row",
        "outer lines",
        "all lines",
        "short line",
        "too few words",
    ],
)
def test_item_lines_totalling_at_least_thirteen_words_match_once(kept, found):
    lines = [
        random_text(seed, length) for seed, length in enumerate((6, 6, 7, 13, 12, 7))
    ]
    text = " ".join([random_text(50, 9), *(lines[i] for i in kept), random_text(51, 9)])
    assert (
        matches([random_text(52, 20), "\n".join(lines)], [text])
        == [(0, 1, 9, 1.0)] * found
    )


def test_edited_copy_is_scored_against_whole_item_despite_exact_line_match():
    item = f"{random_text(1, 30)}\n{random_text(2, 30)}"
    text = item.replace(item.split()[10], "changed", 1)
    assert matches([item], [text]) == [(0, 0, 0, pytest.approx(51 / 61, abs=0.05))]


def test_high_recall_on_single_word_edits():
    items = [random_text(seed, 55) for seed in range(200)]
    texts = [
        f"{random_text(999, n % 9)} {item.replace(item.split()[n % 55], 'changed', 1)}"
        for n, item in enumerate(items)
    ]
    assert len(matches(items, texts)) >= 196


def test_edited_copy_detection_is_independent_of_offset():
    items = [random_text(seed, 55).split() for seed in range(300)]
    edited_copies = [
        " ".join([*words[:25], "three changed phrases", *words[28:]]) for words in items
    ]
    matches_by_offset = []
    for offset in range(8):
        texts = [
            f"{random_text(998, 20 + offset)} {copy} {random_text(999, 20)}"
            for copy in edited_copies
        ]
        matches_by_offset.append(
            {item for _, item, _, _ in matches(list(map(" ".join, items)), texts)}
        )
    assert matches_by_offset[0] and all(
        matched_items == matches_by_offset[0] for matched_items in matches_by_offset
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 500, np.uint64)
    bit_flips = rng.permuted(np.arange(64) < rng.integers(0, 14, (500, 1)), axis=1)
    probes = fingerprints ^ np.packbits(bit_flips).view(np.uint64)

    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).near(probes))) == set(
        zip(*expected)
    )
