import os
import random

import pandas as pd
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from txnscore.llm import queries
from txnscore.llm.line_dedup import dedup_lines


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_length = len(os.path.commonprefix([left, right]))
    left, right = left[prefix_length:], right[prefix_length:]
    return left == right or any(
        within_edit_distance(left[a:], right[b:], max_edits - 1)
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def brute_force(texts: list[str], max_edits: int, min_near_chars: int) -> list[tuple]:
    seen_lines, results = set(), []
    for text in texts:
        output_lines, n_repeated, n_similar = [], 0, 0
        for line in text.split("\n"):
            candidates = (
                other
                for other in seen_lines
                if min(len(line), len(other)) >= min_near_chars
            )
            if line.strip() and line in seen_lines:
                n_repeated += 1
            elif any(
                within_edit_distance(line, other, max_edits) for other in candidates
            ):
                n_similar += 1
            else:
                output_lines.append(line)
            seen_lines.add(line)
        results.append(
            ("\n".join(output_lines), text.count("\n") + 1, n_repeated, n_similar)
        )
    return results


def apply_random_edits(line: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.choice([0, len(line), rng.randint(0, len(line))])
        line = (
            line[:position]
            + rng.choice(["", "a", "🙂"])
            + line[position + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("max_edits, longest", [(0, 20), (1, 70), (2, 12)])
def test_dedup_of_edited_lines_matches_brute_force(spark, max_edits, longest):
    rng = random.Random(max_edits)
    originals = [random_text(length, 30)[:length] for length in range(longest)]
    texts = [
        "\n".join(apply_random_edits(rng.choice(originals), rng) for _ in range(8))
        for _ in range(longest)
    ]
    results = dedup_lines(
        documents(spark, reversed(list(enumerate(texts)))),
        max_edits=max_edits,
        min_near_chars=3,
    )

    assert [row[1:] for row in sorted(results.collect())] == brute_force(
        texts, max_edits, 3
    )


def test_handles_edge_case_rows(spark):
    long_line = random_text(-2, 200_000)
    short_line = random_text(903, 60)
    rows = [
        *make_edge_case_rows(200_000),
        (7, f"{long_line[:99_999]}#{long_line[99_999:]}\nend\n\nend"),
        (8, short_line),
    ]
    results = dedup_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "kept")
    ).collect()

    assert_columns_preserved(results, rows)
    changed_rows = {(7, "end\n"), (None, "")}
    assert {(row.doc_id, row.text) for row in results} == set(rows) - {
        rows[-2],
        (None, short_line),
    } | changed_rows
    counts = {
        row.doc_id: (row.n_lines, row.n_repeated_lines, row.n_similar_lines)
        for row in results
    }
    assert (counts[7], counts[-5], counts[-4]) == ((4, 1, 1), (0, 0, 0), (1, 0, 0))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_dedup_of_tiny_corpus_matches_brute_force(spark, tiny_dir):
    texts = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    results = queries.deduplicated_lines(spark, tiny_dir)
    assert [row[1:] for row in sorted(results.collect())] == brute_force(texts, 1, 20)
