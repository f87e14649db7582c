"""Filters, projections and orderings that prepare transactions for analysis and training."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from txnscore.functions.numeric import all_finite, quoted
from txnscore.operators.reshape import take_top_n
from txnscore.operators.running import with_running_totals
from txnscore.schema import CLASSES, FRAUD, KEY, LABEL, MEASURES, MODEL_FEATURES, TIME

FEATURE_VECTOR = "features"


def flag_fraud(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Add a `fraud` column: true for the fraud label, null for a null label and false otherwise."""
    return rows.withColumn("fraud", col(label) == FRAUD)


def is_complete(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that none of `columns` (default: all) is null or NaN. Infinity doesn't count as missing."""
    dtypes = dict(rows.dtypes)
    checks = [f"{quoted(name)} IS NOT NULL" for name in columns or dtypes]
    checks += [
        f"NOT isnan({quoted(name)})"
        for name in columns or dtypes
        if dtypes[name] in ("float", "double")
    ]
    return expr(" AND ".join(checks))


def drop_incomplete_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return rows.dropna(how="any")


def filter_by_class(rows: DataFrame, value: int, label: str = LABEL) -> DataFrame:
    """Return the rows whose label equals `value`."""
    return rows.filter(col(label) == value)


def filter_labelled(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Return the rows labelled normal or fraud, dropping those with a null or any other label."""
    return rows.filter(col(label).isin(*CLASSES))


def filter_trainable(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the rows suitable for training: those with a valid label and only finite features."""
    return filter_labelled(rows, label).filter(all_finite(features))


def filter_untrainable(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Return the rows that `filter_trainable` rejects, with a `reason` column."""
    has_valid_label = col(label).isNotNull() & col(label).isin(*CLASSES)
    reason = when(~all_finite(features), "bad_feature").when(
        ~has_valid_label, "bad_label"
    )
    return rows.withColumn("reason", reason).filter(col("reason").isNotNull())


def has_both_classes(rows: DataFrame, label: str = LABEL) -> bool:
    """Return whether both normal and fraud rows are present. Each scan stops at its first match."""
    return not any(filter_by_class(rows, value, label).isEmpty() for value in CLASSES)


def count_by_class(rows: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the (normal, fraud) row counts."""
    return tuple(
        rows.agg(*(count_if(col(label) == value) for value in CLASSES)).collect()[0]
    )


def validate_features(features: Sequence[str]) -> tuple[str, ...]:
    """Return the feature names in order. Raise `ValueError` if there are none, or if any is unknown or duplicated."""
    if not features:
        raise ValueError("a model needs at least one feature")
    if unknown := [name for name in features if name not in MEASURES]:
        raise ValueError(f"unknown features: {unknown}")
    if len(set(features)) < len(features):
        raise ValueError(f"a feature is repeated in {list(features)}")
    return tuple(features)


def select_model_columns(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> DataFrame:
    """Select the key, time, feature and label columns."""
    return rows.select(*dict.fromkeys([KEY, TIME, *features, label]))


def build_feature_assembler(
    features: Sequence[str] = MODEL_FEATURES,
) -> VectorAssembler:
    """Build the stage that assembles the features, in order, into one vector. The stage fails on a null or NaN."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURE_VECTOR)


def with_feature_vector(
    rows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add the feature vector. Apply filters first: Spark doesn't push predicates down through the assembler."""
    return build_feature_assembler(features).transform(rows)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def sort_by_time(rows: DataFrame) -> DataFrame:
    """Sort by time, nulls first and NaN last. The key breaks ties, so a frequent timestamp doesn't cause skew."""
    return rows.orderBy(TIME, KEY)


def with_sequence_number(
    rows: DataFrame, order: Sequence[str] = (TIME, KEY), name: str = "seq_no"
) -> DataFrame:
    """Add a global 1-based row number in the given order, which must have no ties."""
    numbered = with_running_totals(
        rows.withColumn("_one", lit(1)), [], order, ["_one"], source=rows
    )
    return numbered.select(*rows.columns, col("_one_upto").alias(name))


def take_first_per_class(
    rows: DataFrame, limit: int, order: Sequence[str] = (TIME, KEY), label: str = LABEL
) -> DataFrame:
    """Return the first `limit` rows of each class with their `seq_no`, without a full sort of either class."""
    return union_by_name(
        take_top_n(filter_by_class(rows, value, label), order, limit, "seq_no")
        for value in CLASSES
    )
