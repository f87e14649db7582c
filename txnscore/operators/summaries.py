"""Summary statistics. Each summary takes one scan and shuffles only partial aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from txnscore.functions.numeric import finite_or_null, hour_index, is_finite, quoted
from txnscore.operators.prepare import is_complete, filter_labelled
from txnscore.operators.reshape import column_name, unpivot_finite_values
from txnscore.schema import AMOUNT, PCA_COMPONENTS, FRAUD, LABEL, NORMAL, TIME


def summary_aggs(column: Column | str) -> list[Column]:
    """Return count, mean, sample standard deviation, min and max aggregates for a double column."""
    agg_funcs = {
        "n": count,
        "mean": avg,
        "stddev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    return [agg_func(column).alias(name) for name, agg_func in agg_funcs.items()]


def describe(
    rows: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute typed `summary_aggs` per column and group. Nulls are ignored; NaN and infinities are included."""
    stats = [
        struct(lit(name).alias("column_name"), *summary_aggs(_as_double(name)))
        for name in columns
    ]
    return (
        rows.groupBy(*group_by)
        .agg(array(*stats).alias("described"))
        .select(*group_by, inline("described"))
    )


def audit_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `summary_aggs` for each column at two stages: over 'all' rows and over 'complete' rows only."""
    stage_filters = {"all": lit(True), "complete": col("_complete")}
    stats = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            count_if(condition).alias("n_rows"),
            *summary_aggs(when(condition, _as_double(name))),
        )
        for stage, condition in stage_filters.items()
        for name in columns
    ]
    flagged_df = rows.withColumn("_complete", is_complete(rows))
    return flagged_df.agg(array(*stats).alias("described")).select(inline("described"))


def means_by_class(
    rows: DataFrame, features: Sequence[str] = PCA_COMPONENTS, label: str = LABEL
) -> DataFrame:
    """Compute each feature's count and mean per label value and overall.

    `is_total` distinguishes the rollup total from a null label.
    """
    mean_exprs = ", ".join(
        f"struct(count({name}) AS n, avg({name}) AS mean)"
        for name in map(quoted, features)
    )
    return (
        rows.rollup(label)
        .agg(
            (grouping(label) == 1).alias("is_total"),
            expr(f"array({mean_exprs})").alias("means"),
        )
        .select("is_total", label, posexplode("means").alias("column_no", "of_feature"))
        .select(
            column_name(features).alias("feature"), "is_total", label, "of_feature.*"
        )
    )


def profile_by_class(
    rows: DataFrame, features: Sequence[str] = PCA_COMPONENTS, label: str = LABEL
) -> DataFrame:
    """Compute `summary_aggs` over each feature's finite values per class. Also supports streaming DataFrames."""
    return (
        unpivot_finite_values(filter_labelled(rows, label), features, [label])
        .groupBy(column_name(features).alias("feature"), label)
        .agg(*summary_aggs("value"))
    )


def profile_by_split(
    rows: DataFrame, feature: str, split_col: str = "side", label: str = LABEL
) -> DataFrame:
    """Compute the row count, fraud rate and summary statistics of `feature` for each subset of a split."""
    n_rows = count("*")
    n_fraud = count_if(col(label) == FRAUD)
    return rows.groupBy(split_col).agg(
        n_rows.alias("n_rows"),
        n_fraud.alias("n_fraud"),
        (n_fraud / n_rows).alias("fraud_rate"),
        avg(feature).alias(f"{feature}_mean"),
        stddev_samp(feature).alias(f"{feature}_stddev"),
        F.min(feature).alias(f"{feature}_min"),
        F.max(feature).alias(f"{feature}_max"),
    )


def profile_by_hour(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Compute the hourly fraud rate, along with each class's row count and sum of finite amounts."""
    is_normal = col(label) == NORMAL
    is_fraud = col(label) == FRAUD

    def sum_amount_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, finite_or_null(AMOUNT))), lit(0.0))

    return (
        filter_labelled(rows, label)
        .filter(is_finite(TIME))
        .groupBy(hour_index(TIME).alias("hour_no"))
        .agg(
            count_if(is_normal).alias("n_normal"),
            count_if(is_fraud).alias("n_fraud"),
            (count_if(is_fraud) / count("*")).alias("fraud_rate"),
            sum_amount_if(is_normal).alias("normal_amount"),
            sum_amount_if(is_fraud).alias("fraud_amount"),
        )
    )


def _as_double(name: str) -> Column:
    return col(quoted(name)).cast("double")
