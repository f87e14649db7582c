"""Numeric column expressions. None of them raises on invalid values in ANSI mode."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    when,
)

SECONDS_PER_HOUR = 3600


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_array(values: Iterable[float]) -> Column:
    """Build an array<double> literal with a single Spark call instead of one per value."""
    return expr(
        "cast(array("
        + ", ".join(f"'{float(value)!r}'" for value in values)
        + ") AS array<double>)"
    )


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < math.inf


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def all_finite(names: Sequence[str]) -> Column:
    """Check that every named column is non-null and finite. Never returns null."""
    # Keep this a plain conjunction: the optimizer duplicates a predicate on k aliased columns 2^k times.
    return expr(
        " AND ".join(
            f"{name} IS NOT NULL AND abs({name}) < double('inf')"
            for name in map(quoted, names)
        )
    )


def hour_index(seconds_col: str) -> Column:
    """Return the number of whole hours since the start of the dataset."""
    return floor(col(seconds_col) / SECONDS_PER_HOUR)


def bin_index(value: Column, low: Column, width: Column, n_bins: int) -> Column:
    """Return the value's equal-width bin index. The last bin includes its upper edge; zero width maps to bin 0."""
    return (
        when(width > 0, least(floor((value - low) / width), lit(n_bins - 1)))
        .otherwise(0)
        .cast("int")
    )


def sigmoid(margin: Column) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the log loss (natural log) for a margin and a 0/1 label, without overflowing on large margins."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))


def fast_round(value: Column, decimals: int) -> Column:
    """Round a double using floating-point arithmetic, avoiding the decimal object `round` allocates per row."""
    return rint(value * 10.0**decimals) / 10.0**decimals


def decision(score: Column, threshold: Column | float = 0.5) -> Column:
    """Binarize a score: 1.0 above the threshold, 0.0 at or below it, and null for a null score."""
    return (score > threshold).cast("double")


def as_decimal38(column: Column | str) -> Column:
    """Cast a count to decimal(38, 0), since the product of two row counts can overflow 64 bits."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(38, 0)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """A sort key that orders fractions between 0 and 1 exactly, for denominators below 10^24.

    Two such fractions are equal or differ by more than 10^-48, so their first 56 decimals tell them apart.
    The key is null if the denominator is 0.
    """
    digit_groups, remainder = [], numerator
    for _ in range(4):
        shifted = remainder * 10**14
        digit_groups.append(call_function("div", shifted, denominator))
        remainder = shifted % denominator
    return when(denominator > 0, array(*digit_groups))
