"""Helpers for passing DataFrame columns to NumPy code on executors.

Columns are packed into one array per row, which Spark converts to Arrow more than twice as fast as separate columns.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from txnscore.functions.numeric import quoted

# Approximate limit on the values a task sorts at once: 16 MB of doubles, a small fraction of a typical partition.
# While a chunk is concatenated, its inputs and the previous chunk are also in memory, on every executor core.
CHUNK_VALUES = 1 << 21


def as_double_array(columns: Sequence[Column | str]) -> Column:
    """Cast the columns to double and pack them into a single array column."""
    doubles = (
        expr(f"double({quoted(col)})") if isinstance(col, str) else col.cast("double")
        for col in columns
    )
    return array(*doubles).alias("doubles")


def as_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of `as_double_array` values to a (columns, rows) matrix, with nulls as NaN."""
    return np.ascontiguousarray(
        rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).T
    )


def iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Apply `as_matrix` to each non-empty batch. Expects a single column built by `as_double_array`."""
    return (as_matrix(batch.column(0)) for batch in batches if batch.num_rows)


def chunks(
    batches: Iterable[pa.RecordBatch], max_values: int = CHUNK_VALUES
) -> Iterator[np.ndarray]:
    """Concatenate the output of `iter_matrices` into bounded chunks that are large enough to sort efficiently."""
    buffer, n_values = [], 0
    for matrix in iter_matrices(batches):
        buffer.append(matrix)
        n_values += matrix.size
        if n_values >= max_values:
            chunk, buffer, n_values = np.hstack(buffer), [], 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def finite_by_class(chunk: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index, normal values, fraud values) for each non-label column, dropping non-finite values.

    The chunk's first column must be the 0/1 label.
    """
    is_fraud = chunk[0].astype(bool)
    for column_no, values in enumerate(chunk[1:]):
        finite = np.isfinite(values)
        yield column_no, values[finite & ~is_fraud], values[finite & is_fraud]


def flatten_lists(list_column: pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array, preserving order."""
    return pc.list_flatten(list_column).to_numpy()
