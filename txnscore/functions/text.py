"""Strict validation of numbers and CSV lines.

The JVM also parses `1.5d`, `0x1p3` and `Infinity` as numbers. In payment data these indicate a corrupt feed,
so they are treated as malformed. All regex repetitions are possessive, so matching takes linear time and
constant stack space for lines of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

FIELD_TYPES = ("int", "bigint", "double", "string")

_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'


def narrowest_type(field_col: str) -> Column:
    """Infer the narrowest type of a non-empty CSV field and return its index in `FIELD_TYPES`.

    Integers are unpadded digits with an optional sign. Doubles are decimal numbers, which may have an exponent
    and surrounding spaces, or one of NaN, Inf and -Inf.
    """
    text = col(field_col)
    int_type = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    is_double = text.rlike(rf"^(?: *+{DECIMAL_PATTERN} *+|NaN|-?Inf)\z")
    return (
        when(text.rlike(r"^[+-]?+[0-9]++\z"), int_type).when(is_double, 2).otherwise(3)
    )


def invalidate_jvm_only_numbers(line: Column) -> Column:
    """Invalidate CSV fields that only the JVM would parse as numbers by replacing the offending text with `?`.

    Spark's CSV parser then accepts only the integers and doubles defined by `narrowest_type`. Nearly all lines
    contain only plain numeric characters and pass through unchanged.
    """
    pattern = r'[^-+.,0-9eE" NaInf]|(?<!In)f|[-+ ]NaN|NaN '
    return when(line.rlike(r'^[-+.,0123456789eE" ]*+\z'), line).otherwise(
        regexp_replace(line, pattern, "?")
    )


def normalize_separator(line: Column, separator: str) -> Column:
    """Replace a non-comma separator with commas in a numeric line. Fields that contained a comma become invalid."""
    if separator == ",":
        return line
    return replace(replace(line, lit(","), lit("x")), lit(separator), lit(","))


def is_blank(line_col: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line_col) == ""


def count_fields(line_col: str) -> Column:
    """Count the comma-separated fields in a line, ignoring commas inside double quotes."""
    return size(split(regexp_replace(line_col, r'"[^"]*+"', ""), ","))


def is_well_formed(line_col: str, n_fields: int) -> Column:
    """Check that a line has `n_fields` fields and every quote encloses a whole field or is doubled inside one."""
    return col(line_col).rlike(
        rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{n_fields - 1}}}+\z"
    )
