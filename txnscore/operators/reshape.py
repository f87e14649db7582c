"""Helpers that let one scan treat many columns alike."""

import json
from collections.abc import Sequence, Sized

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    from_json,
    get,
    inline,
    lit,
    row_number,
    struct,
)

from txnscore.functions.numeric import is_finite, quoted


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and column: the kept columns, `column_no` (from 0) and `value` as a double."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    return rows.selectExpr(
        *map(quoted, keep), f"posexplode(array({values})) AS (column_no, value)"
    )


def unpivot_finite_values(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """`long_values` without nulls, NaN and infinities."""
    return unpivot_columns(rows, columns, keep).filter(is_finite("value"))


def column_name(columns: Sequence[str], number: str = "column_no") -> Column:
    """The name that a column number stands for."""
    return get(from_json(lit(json.dumps(list(columns))), "array<string>"), number)


def fill_missing_column_stats(
    stats: DataFrame, columns: Sized, counts: Sequence[str]
) -> DataFrame:
    """Complete a table of at most one row per `column_no`: absent columns get nulls and zero `counts`."""
    numbers = stats.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    return numbers.join(broadcast(stats), "column_no", "left").fillna(0, list(counts))


def take_top_n(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """The first `count` rows in the given order, numbered from 1. Each task keeps only its own first ones."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn(rank, row_number().over(Window.orderBy(*order)))
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new, costly columns in such a way that each is computed once per row.

    A filter on an ordinary derived column is pushed below it and repeats the column's expression at every
    mention. Filters stay above the output of a generator.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
