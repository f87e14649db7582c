"""Explain random forest alerts by decomposing the predicted probability into per-feature contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from txnscore.functions.batches import as_double_array
from txnscore.functions.numeric import all_finite, decision
from txnscore.models.comparison import SCORE_DECIMALS
from txnscore.models.forest import Forest
from txnscore.operators.reshape import column_name, with_columns_no_pushdown
from txnscore.schema import FRAUD, KEY


def explain_alerts(df: DataFrame, forest: Forest) -> DataFrame:
    """Return every `feature` of each flagged row with its `contribution` and `reason_rank` (1 is the largest).

    Each split on a decision path attributes the change in fraud rate to the split feature, so the contributions
    sum to `probability` minus `baseline`. Only flagged rows need a second tree traversal, and there is no shuffle.
    """
    scored = with_columns_no_pushdown(
        df.filter(all_finite(forest.features)), probability=forest.probability()
    )
    flagged = scored.filter(decision(col("probability")) == FRAUD)
    with_contributions = with_columns_no_pushdown(
        flagged, contributions=forest.contributions()
    )
    ranked = sort_array(
        transform(
            "contributions",
            lambda value, index: struct(
                -F.round(value, SCORE_DECIMALS),
                index.alias("number"),
                value.alias("share"),
            ),
        )
    )
    reasons = with_contributions.select(
        KEY, "probability", as_double_array(forest.features), posexplode(ranked)
    )
    return reasons.select(
        KEY,
        column_name(forest.features, "col.number").alias("feature"),
        get("doubles", "col.number").alias("feature_value"),
        "probability",
        lit(forest.baseline).alias("baseline"),
        col("col.share").alias("contribution"),
        (col("pos") + 1).alias("reason_rank"),
    )
