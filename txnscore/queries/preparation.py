"""Queries that filter, sort and split the transactions."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import prepare, splits
from txnscore.operators.summaries import profile_by_split
from txnscore.queries import sql_parts as sql
from txnscore.schema import AMOUNT, CLASSES, FRAUD, KEY, LABEL, TIME
from txnscore.sources.tables import read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model columns: key, time, the 13 features and the class label."""
    return prepare.select_model_columns(_read_transactions(spark, data_dir))


SELECT_FEATURES_SQL = (
    f"SELECT txn_id, time_s, {sql.FEATURES}, class_label FROM card_transactions"
)


def label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a boolean `fraud` flag from each transaction's label; a null label gives a null flag."""
    return prepare.flag_fraud(
        _read_transactions(spark, data_dir).select(KEY, TIME, AMOUNT, LABEL)
    )


LABEL_FLAG_SQL = "SELECT txn_id, time_s, amount, class_label, class_label = 1 AS fraud FROM card_transactions"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector (as an array) of each trainable transaction."""
    assembled = prepare.with_feature_vector(
        prepare.filter_trainable(_read_transactions(spark, data_dir))
    )
    return assembled.select(
        KEY,
        LABEL,
        vector_to_array(prepare.FEATURE_VECTOR).alias(prepare.FEATURE_VECTOR),
    )


ASSEMBLE_FEATURES_SQL = f"SELECT txn_id, class_label, [{sql.FEATURES}] AS features FROM {sql.TRAINABLE_ROWS}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null or NaN in any column."""
    return prepare.drop_incomplete_rows(_read_transactions(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT txn_id, {sql.RECORD_SELECT_LIST} FROM card_transactions WHERE {sql.RECORD_COMPLETE}"


def class_filter(spark: SparkSession, data_dir: str, wanted: int = FRAUD) -> DataFrame:
    """Filter transactions to one class (fraud by default)."""
    return prepare.filter_by_class(_read_transactions(spark, data_dir), wanted)


CLASS_FILTER_SQL = f"SELECT txn_id, {sql.RECORD_SELECT_LIST} FROM card_transactions WHERE class_label = 1"


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the normal and fraud transactions, keeping only the model columns."""
    transactions = prepare.select_model_columns(_read_transactions(spark, data_dir))
    return prepare.union_by_name(
        prepare.filter_by_class(transactions, label) for label in CLASSES
    )


UNION_ALL_SQL = (
    f"SELECT txn_id, time_s, {sql.FEATURES}, class_label FROM {sql.LABELLED_ROWS}"
)


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time, amount and label of all transactions, sorted by time."""
    return prepare.sort_by_time(
        _read_transactions(spark, data_dir).select(KEY, TIME, AMOUNT, LABEL)
    )


ORDER_ROWS_SQL = """
SELECT txn_id, time_s, amount, class_label FROM card_transactions ORDER BY time_s NULLS FIRST, txn_id
"""


def time_ordered_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled transactions a global 1-based sequence number in time order."""
    return prepare.with_sequence_number(
        prepare.filter_labelled(_read_transactions(spark, data_dir)).select(
            KEY, TIME, LABEL
        )
    )


TIME_ORDERED_UNION_SQL = f"""
SELECT txn_id, time_s, class_label, row_number() OVER (ORDER BY time_s NULLS FIRST, txn_id) AS seq_no
FROM {sql.LABELLED_ROWS}
"""


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten transactions of each class in time order."""
    preview = prepare.take_first_per_class(_read_transactions(spark, data_dir), 10)
    return preview.select(LABEL, "seq_no", KEY, TIME, "v1", "v2", AMOUNT)


FIRST_ROWS_SQL = f"""
SELECT class_label,
       (row_number() OVER (PARTITION BY class_label ORDER BY time_s NULLS FIRST, txn_id))::INTEGER AS seq_no,
       txn_id, time_s, v1, v2, amount
FROM {sql.LABELLED_ROWS} QUALIFY seq_no <= 10
"""


def seeded_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to train (probability 0.7) or test, deterministically and independently of other rows."""
    return splits.with_random_split(
        _read_transactions(spark, data_dir).select(KEY, LABEL)
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled transactions to train or test, with exactly 70% of each class (rounded down) in train."""
    return splits.split_by_class(
        _read_transactions(spark, data_dir).select(KEY, LABEL)
    ).rows


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test splits by row count, fraud rate and distribution of v1."""
    return profile_by_split(
        splits.split_by_class(
            prepare.filter_trainable(_read_transactions(spark, data_dir))
        ).rows,
        "v1",
    )
