"""Exact and approximate quartiles of many columns.

Spark's exact `percentile` holds all distinct values of a column in one task. The exact quartiles here take two
scans instead: a quantile sketch brackets each quartile, then only the values inside the brackets (about 1% of the
data) are shuffled and ranked. The remaining values are only counted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, get, when

from txnscore.operators.prepare import filter_labelled
from txnscore.operators.reshape import (
    column_name,
    unpivot_finite_values,
    fill_missing_column_stats,
)
from txnscore.operators.running import with_running_totals
from txnscore.operators.sketches import RANK_ERROR_STEPS, sketch_columns
from txnscore.schema import CLASSES, LABEL
from txnscore.sources.small import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SKETCH_SIZE = 4000
# Bracket half-width in sketch quantiles. It must exceed the rank error plus the first quantile's half-step offset.
_BRACKET_STEPS = math.ceil(RANK_ERROR_STEPS + 1)


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each column's finite values.

    Null, NaN and infinite values are counted in `n_missing`.
    """
    n_rows = rows.agg(count("*")).scalar()
    return fill_missing_column_stats(
        _with_exact_quartiles(rows, columns, None), columns, ["n"]
    ).select(
        column_name(columns).alias("column_name"),
        "n",
        (n_rows - col("n")).alias("n_missing"),
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def quartiles_by_class(
    rows: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the count and exact quartiles of the finite values for each column and class."""
    profile = _with_exact_quartiles(filter_labelled(rows, label), columns, label)
    return profile.select(
        column_name(columns).alias("column_name"), label, "n", *QUARTILES
    )


def estimate_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's quartiles within the relative `rank_error` in one scan. Count and range are exact."""
    sketch_size = math.ceil((RANK_ERROR_STEPS + 1) / rank_error)
    estimates = [
        get("quantiles", int(level * sketch_size)).alias(name)
        for name, level in QUARTILES.items()
    ]
    profile = sketch_columns(rows, columns, sketch_size).select(
        "column_no", "n", "min_value", *estimates, "max_value"
    )
    named_profile = fill_missing_column_stats(profile, columns, ["n"]).withColumn(
        "column_no", column_name(columns)
    )
    return named_profile.withColumnRenamed("column_no", "column_name")


def _with_exact_quartiles(
    rows: DataFrame, columns: Sequence[str], label: str | None
) -> DataFrame:
    """Compute summary statistics and interpolated quartiles per column, and per class if `label` is given.

    Groups with no finite values are omitted.
    """
    label_cols = [label] if label else []
    keys = ["column_no", *label_cols]
    sketches = (
        sketch_columns(rows, columns, _SKETCH_SIZE, label)
        .withColumn("brackets", _quartile_brackets())
        .drop("quantiles")
    )
    sketches = materialise(sketches, len(columns) * len(CLASSES))
    counts = (
        unpivot_finite_values(rows, columns, label_cols)
        .join(broadcast(sketches.select(*keys, "brackets")), keys)
        .withColumn("zone", _bracket_bucket())
        .groupBy(
            *keys,
            "zone",
            when(col("zone") % 2 == 1, col("value")).otherwise(0.0).alias("value"),
        )
        .count()
    )
    max_count = max((row.n for row in sketches.select("n").collect()), default=0)
    max_bracket_rows = (
        2
        * (_BRACKET_STEPS + RANK_ERROR_STEPS + 2)
        * math.ceil(max_count / _SKETCH_SIZE)
        + 10
    )
    ranked = with_running_totals(
        counts,
        keys,
        ["zone", "value"],
        ["count"],
        max_group_rows=len(QUARTILES) * max_bracket_rows,
    )
    quartiles = ranked.groupBy(*keys).agg(
        *(_interpolate(level).alias(name) for name, level in QUARTILES.items())
    )
    return quartiles.join(broadcast(sketches.drop("brackets")), keys)


def _quartile_brackets() -> Column:
    """Return lower and upper bounds for each quartile, padded by two rows to include its interpolation neighbours."""
    half_width = f"({_BRACKET_STEPS} + int(ceil(2 * {_SKETCH_SIZE} / n)))"
    bounds = (
        f"coalesce(get(quantiles, {int(level * _SKETCH_SIZE)} {sign} {half_width}), double('{sign}inf'))"
        for level in QUARTILES.values()
        for sign in "-+"
    )
    return expr(f"array({', '.join(bounds)})")


def _bracket_bucket() -> Column:
    """Return each value's bucket index: odd inside a bracket, even in the gaps, which aggregate to one row each."""
    when_clauses = " ".join(
        f"WHEN value {'<=' if index % 2 else '<'} brackets[{index}] THEN {index}"
        for index in range(2 * len(QUARTILES))
    )
    return expr(f"CASE {when_clauses} ELSE {2 * len(QUARTILES)} END")


def _interpolate(level: float) -> Column:
    """Return an aggregate that linearly interpolates the value at position `level * (n - 1)` from its neighbours."""
    position = f"({level}D * (count_total - 1))"
    rank_filter = "zone % 2 = 1 AND {} BETWEEN count_upto - count AND count_upto - 1"
    lower, upper = (
        f"max(value) FILTER (WHERE {rank_filter.format(round_fn + position)})"
        for round_fn in ("floor", "ceil")
    )
    interpolated = f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"
    return expr(
        f"coalesce({interpolated}, raise_error('a quartile lies outside its bracket'))"
    )
