"""Verify that results are unchanged when tasks fail midway and are retried with a different row order."""

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.support import assert_same_rows, settings
from txnscore.models.forest import node_table
from txnscore.models.forest_training import fit_forest
from txnscore.operators.prepare import filter_trainable, with_sequence_number
from txnscore.operators.quartiles import quartiles_by_class
from txnscore.operators.running import ROWS_PER_RANGE_CONF
from txnscore.operators.separation import rank_by_ks
from txnscore.operators.splits import split_by_class
from txnscore.sources.tables import read_table

OPERATIONS = {
    "split": lambda df: split_by_class(df).rows,
    "sequence": with_sequence_number,
    "quartiles": lambda df: quartiles_by_class(df, ["v1", "amount"]),
    "ranking": lambda df: rank_by_ks(df, ["v1", "v2"]),
    "forest": lambda df: node_table(df.sparkSession, fit_forest(df, 3)),
}


def inject_task_failure(df):
    def fail_once_then_reverse(batches):
        table = pa.Table.from_batches(batches)
        if TaskContext.get().attemptNumber() == 0:
            yield from table.slice(0, table.num_rows // 2).to_batches()
            raise ConnectionError("the executor is gone")
        yield from table[::-1].to_batches()

    return df.mapInArrow(fail_once_then_reverse, df.schema)


@pytest.mark.parametrize("name", OPERATIONS)
def test_task_retries_do_not_change_results(spark, hostile_dir, name):
    df = filter_trainable(read_table(spark, hostile_dir, "card_transactions"))
    with settings(spark, {ROWS_PER_RANGE_CONF: 50}):
        assert_same_rows(
            OPERATIONS[name](inject_task_failure(df)), OPERATIONS[name](df)
        )
