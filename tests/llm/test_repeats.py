import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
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
from txnscore.llm.kernels.suffixes import maximal_repeats
from txnscore.llm.kernels.text import Texts
from txnscore.llm.repeats import remove_repeats, repeat_groups
from txnscore.sources import scratch


def brute_force(
    texts: list[str | None], min_length: int
) -> dict[str | None, tuple[list, bytes]]:
    """Map each text to its removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        removed_mask = np.zeros(len(data), int)
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                removed_mask[start : start + min_length] = 1
        spans = np.flatnonzero(np.diff(removed_mask, prepend=0, append=0)).reshape(
            -1, 2
        )
        results[text] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes(),
        )
    return results


@pytest.mark.parametrize(
    "max_fragments", [500, 2], ids=["no crowded anchors", "crowded anchors"]
)
def test_remove_repeats_matches_brute_force_on_edge_case_rows(spark, max_fragments):
    rng = random.Random(3)
    passage = random_text(50, 30)
    texts = [
        f"{random_text(seed, 4)} {passage[rng.randrange(60) : -rng.randrange(1, 60)]}"
        for seed in range(30)
    ]
    texts += [
        "x" * 40,
        "y" * 41,
        "abc" * 3000,
        "q" * 25,
        "q" * 25,
        "é" + "z1" * 20,
        "©" + "z1" * 20,
    ]
    texts += [random_text(-2, 8000)[32_700:32_800]]
    rows = [*enumerate(texts), *make_edge_case_rows(8000)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "removed_spans", "spans"
    )
    results = remove_repeats(docs_df, 40, max_fragments=max_fragments).collect()

    assert_columns_preserved(results, rows)
    assert {row.text: (row.removed_spans, row.kept) for row in results} == brute_force(
        [row[1] for row in rows], 40
    )


def make_near_duplicates(count: int) -> list[str]:
    """Build texts that differ only in a number, repeated often enough that nearly all anchors are hot keys."""
    return [
        f"{number:02}".join(random_text(part, 20)[:45] for part in range(4))
        for number in range(count)
    ]


def test_duplicate_hot_anchor_fragments_add_no_rows_to_resplit(spark, monkeypatch):
    def write_and_count(df, path):
        written_df = original_write(df, path)
        if {"anchor", "start", "text"} <= set(written_df.columns):
            fragment_counts[n_copies].append(written_df.count())
        return written_df

    original_write = scratch._written
    fragment_counts = defaultdict(list)
    monkeypatch.setattr(scratch, "_written", write_and_count)
    for n_copies in (0, 20):
        texts = make_near_duplicates(12) + make_near_duplicates(6) * n_copies
        results = remove_repeats(
            documents(spark, enumerate(texts)), 40, max_fragments=2
        ).collect()
        expected = brute_force(texts, 40)
        assert [(row.removed_spans, row.kept) for row in sorted(results)] == [
            expected[text] for text in texts
        ]

    assert (
        len(fragment_counts[0]) == 3
        and fragment_counts[20][1:] == fragment_counts[0][1:]
    )


def test_repeat_groups_cover_all_duplicates_with_hot_anchors(spark):
    texts = make_near_duplicates(12) + make_near_duplicates(2) * 3
    covered_positions = defaultdict(set)
    substrings = defaultdict(list)
    for row in repeat_groups(
        documents(spark, enumerate(texts)), 40, max_fragments=2
    ).collect():
        covered_positions[row.doc_id].update(range(row.start, row.start + row.length))
        substrings[row.repeat_id].append(
            texts[row.doc_id].encode()[row.start : row.start + row.length]
        )

    expected = brute_force(texts, 40)
    assert all(len(group) > 1 and len(set(group)) == 1 for group in substrings.values())
    for doc_id, text in enumerate(texts):
        assert covered_positions[doc_id] == {
            position for span in expected[text][0] for position in range(*span)
        }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeat_group_spans_full_passage_and_lists_all_occurrences(spark):
    texts = [
        f"{'.' * number}{number}{random_text(1, 400)}{number}" for number in range(5)
    ]
    texts += [random_text(2, 100), random_text(2, 100), random_text(2, 100)[200:300]]
    occurrences = repeat_groups(documents(spark, enumerate(texts)), 40).collect()
    groups = defaultdict(list)
    for row in occurrences:
        groups[texts[row.doc_id].encode()[row.start : row.start + row.length]].append(
            row.doc_id
        )

    assert len({row.repeat_id for row in occurrences}) == len(groups)
    assert {random_text(1, 400).encode(), texts[-1].encode()} <= set(groups) and len(
        groups
    ) <= 4
    for repeat, doc_ids in groups.items():
        assert sorted(doc_ids) == [
            doc_id for doc_id, text in enumerate(texts) if repeat in text.encode()
        ]


def test_stored_corpus_matches_brute_force(spark, tiny_dir):
    docs_pdf = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = brute_force(docs_pdf.text.tolist(), 200)

    for row in docs_pdf.merge(
        queries.removed_repeats(spark, tiny_dir).toPandas(), how="outer"
    ).itertuples():
        spans, kept_bytes = expected[row.text]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (
            len(row.text.encode()),
            row.n_bytes - len(kept_bytes),
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab\0", min_size=3, max_size=10), st.booleans(), min_size=1, max_size=5
    )
)
def test_maximal_repeats_match_brute_force(is_duplicated):
    texts = list(is_duplicated)
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                occurrences_by_substring[text[start:end]] += [
                    (text_index, start, text[:start][-1:], text[end:][:1])
                ] * (1 + is_duplicated[text])
    expected = {
        repeat: sorted({occurrence[:2] for occurrence in occurrences})
        for repeat, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and all(
            "" in context or len(set(context)) > 1
            for context in list(zip(*occurrences))[2:]
        )
    }

    actual = defaultdict(list)
    for _, text_index, start, length in zip(
        *maximal_repeats(
            Texts.of(pa.array(texts)), np.array([*is_duplicated.values()]), 3
        )
    ):
        actual[texts[text_index][start : start + length]].append((text_index, start))
    assert {
        repeat: sorted(occurrences) for repeat, occurrences in actual.items()
    } == expected
