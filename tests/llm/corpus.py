"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnscore.sources.small import create_local_df

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "doc version row size draw rank id node group digest line lines place start end found features raw label "
    "probability prediction a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words that rarely repeat. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    return [
        (-5, None),
        (-4, ""),
        (-3, " \n\t\n"),
        (-2, random_text(-2, long_text_words)),
        (-1, "\0 世界 🙂\r\n"),
        (900, random_text(900, 60)),
        (900, random_text(900, 60)),
        (901, random_text(901, 60)),
        (901, random_text(902, 60)),
        (None, random_text(903, 60)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, coalesced to two partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add any missing `INTERNAL_COLUMN_NAMES` and `output_cols`, each with its own name as a literal value."""
    return df.withColumns(
        {
            name: lit(name)
            for name in (*INTERNAL_COLUMN_NAMES, *output_cols)
            if name not in df.columns
        }
    )


def assert_columns_preserved(results: list, input_rows: list[tuple]) -> None:
    """Assert that there is one result per input row and that its `INTERNAL_COLUMN_NAMES` columns are unchanged."""
    assert Counter(result.doc_id for result in results) == Counter(
        row[0] for row in input_rows
    )
    assert all(
        result[name] == name for result in results for name in INTERNAL_COLUMN_NAMES
    )
