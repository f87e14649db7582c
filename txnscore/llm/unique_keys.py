"""Count the globally unique 64-bit hash keys that belong to each owner.

Nearly all keys are distinct, so a hash aggregation by key would exhaust executor memory. A sort-based window is
used instead, since it can spill to disk. Keys are deduplicated within each batch to avoid skew from hot keys.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

KeysAndOwners = tuple[np.ndarray, np.ndarray]

KEYS_PER_TASK = 1_500_000
_MULTIPLE_OWNERS = -1


def count_unique_keys(
    df: DataFrame,
    extract_keys: Callable[[Iterable[pa.RecordBatch]], Iterable[KeysAndOwners]],
    n_keys: int,
    *,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return `owner` and `n_unique` for each owner with at least one key that occurs exactly once.

    `extract_keys` maps a task's batches to int64 arrays of keys and their non-negative owner ids.
    `n_keys` is an estimate of the total key count and only affects the number of partitions.
    """

    def deduplicate_batch_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, owners in extract_keys(batches):
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            deduplicated = pa.record_batch(
                {
                    "key": keys[first_indices],
                    "owner": np.where(
                        counts == 1, owners[first_indices], _MULTIPLE_OWNERS
                    ),
                }
            )
            # Restore input order: shuffle data compresses better when each owner's keys are contiguous.
            yield deduplicated.take(np.argsort(first_indices))

    keys_df = df.mapInArrow(deduplicate_batch_keys, "key long, owner long")
    repartitioned = keys_df.repartition(
        max(2, math.ceil(n_keys / keys_per_task)), "key"
    )
    with_counts = repartitioned.withColumn(
        "n_rows", count("*").over(Window.partitionBy("key"))
    )
    return (
        with_counts.filter(f"n_rows = 1 AND owner != {_MULTIPLE_OWNERS}")
        .groupBy("owner")
        .agg(count("*").alias("n_unique"))
    )
