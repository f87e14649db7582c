"""Column names and the fixed schemas of the tables that the library reads."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "txn_id"
TIME = "time_s"
AMOUNT = "amount"
LABEL = "class_label"

NORMAL = 0
FRAUD = 1
CLASSES = (NORMAL, FRAUD)

# The anonymised principal components provided with every transaction.
PCA_COMPONENTS = tuple(f"v{number}" for number in range(1, 29))

# The default model features, in the order they appear in scoring requests.
MODEL_FEATURES = (
    "v1",
    "v2",
    "v3",
    "v4",
    "v9",
    "v10",
    "v11",
    "v12",
    "v14",
    "v16",
    "v17",
    "v18",
    "v19",
)

MEASURES = (TIME, *PCA_COMPONENTS, AMOUNT)
RECORD_COLUMNS = (*MEASURES, LABEL)


def _nullable_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


RECORD_SCHEMA = _nullable_schema(
    **dict.fromkeys(MEASURES, DoubleType()), class_label=IntegerType()
)

TRANSACTION_SCHEMA = StructType([StructField(KEY, LongType()), *RECORD_SCHEMA])

CSV_LINE_SCHEMA = _nullable_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

REQUEST_SCHEMA = _nullable_schema(
    request_id=LongType(), sent_at=TimestampNTZType(), feature=StringType()
)

PAST_SCORE_SCHEMA = _nullable_schema(
    txn_id=LongType(),
    model_name=StringType(),
    class_label=IntegerType(),
    raw_score=DoubleType(),
    prediction=DoubleType(),
)

RUN_METRIC_SCHEMA = _nullable_schema(
    run_id=LongType(),
    logged_at=TimestampNTZType(),
    num_trees=IntegerType(),
    metric_name=StringType(),
    metric_value=DoubleType(),
)

FOREST_NODE_SCHEMA = _nullable_schema(
    model_name=StringType(),
    tree_no=IntegerType(),
    node_no=IntegerType(),
    left_child=IntegerType(),
    right_child=IntegerType(),
    feature_index=IntegerType(),
    threshold=DoubleType(),
    normal_weight=DoubleType(),
    fraud_weight=DoubleType(),
)

LOGISTIC_MODEL_SCHEMA = _nullable_schema(
    model_name=StringType(),
    intercept=DoubleType(),
    coefficients=ArrayType(DoubleType()),
)
