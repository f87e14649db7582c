"""Streams over incoming transactions and their scores."""

from pyspark.sql import DataFrame

from txnscore.operators.outcomes import confusion
from txnscore.operators.prepare import flag_fraud
from txnscore.operators.summaries import profile_by_class
from txnscore.schema import LABEL, MEASURES, PAST_SCORE_SCHEMA, TRANSACTION_SCHEMA
from txnscore.sources.csv_files import read_records
from txnscore.streaming.base import AggregatingStream, AppendingStream


class CsvIngest(AppendingStream):
    """Append each record from incoming CSV files to the exploratory analysis table exactly once."""

    columns = f"file_name string, {', '.join(f'{name} double' for name in MEASURES)}, {LABEL} int, fraud boolean"

    def _rows(self) -> DataFrame:
        return flag_fraud(read_records(self._reader(), self.inbox))


class ClassProfile(AggregatingStream):
    """Compute count, mean, standard deviation and range per feature and class from incoming Parquet transactions."""

    columns = "feature string, class_label int, n bigint, mean double, stddev double, min_value double, max_value double"
    keys = ("feature", LABEL)

    def _rows(self) -> DataFrame:
        return profile_by_class(self._arriving(TRANSACTION_SCHEMA))


class ConfusionCounts(AggregatingStream):
    """Compute each model's confusion matrix, precision and recall from incoming Parquet files of scored rows."""

    columns = (
        "model_name string, true_pos bigint, false_pos bigint, false_neg bigint, true_neg bigint, n_other bigint, "
        "fraud_precision double, fraud_recall double"
    )
    keys = ("model_name",)

    def _rows(self) -> DataFrame:
        return confusion(self._arriving(PAST_SCORE_SCHEMA), self.keys)
