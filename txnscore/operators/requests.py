"""Parsing of scoring requests, whose payloads are comma-separated feature values in model order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    format_string,
    greatest,
    size,
    split,
    when,
)

from txnscore.functions.numeric import quoted
from txnscore.functions.text import DECIMAL_PATTERN
from txnscore.schema import MODEL_FEATURES

PAYLOAD_COLUMN = "feature"

_TOKEN_PATTERN = rf"\s*+{DECIMAL_PATTERN}\s*+"


def parse_payloads(
    requests: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    payload: str = PAYLOAD_COLUMN,
) -> DataFrame:
    """Replace the payload column with `is_valid`, one double column per feature, and `error`. Supports streaming.

    The leading tokens must be finite decimal numbers, optionally surrounded by ASCII whitespace; extra tokens are
    ignored. Invalid requests are kept, with null features and an error message.
    """
    num_features = len(features)
    text, values = col(payload), col("_values")
    tokens = split(text, ",", num_features + 1)
    is_well_formed = text.rlike(
        rf"^(?:{_TOKEN_PATTERN},){{{num_features - 1}}}{_TOKEN_PATTERN}(?:,|\z)"
    )
    parsed = requests.withColumn(
        "_values",
        when(is_well_formed, F.slice(tokens, 1, num_features).cast("array<double>")),
    )

    has_overflow = greatest(array_max(values), -array_min(values)) == float("inf")
    error = (
        when(values.isNotNull(), when(has_overflow, "a value is too large"))
        .when(text.isNull() | text.rlike(r"^\s*+\z"), "the payload is empty")
        .when(
            size(tokens) < num_features,
            format_string(f"expected {num_features} values, got %d", size(tokens)),
        )
        .otherwise("a value is not a decimal number")
    )
    return parsed.withColumn("error", error).selectExpr(
        *(quoted(name) for name in requests.columns if name != payload),
        "error IS NULL AS is_valid",
        *(
            f"if(error IS NULL, _values[{index}], NULL) AS {quoted(name)}"
            for index, name in enumerate(features)
        ),
        "error",
    )
