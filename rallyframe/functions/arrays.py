"""Moving Arrow data in and out of NumPy inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into non-empty tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def to_vector(
    table: pa.Table | pa.RecordBatch, column: str, dtype: type = float
) -> np.ndarray:
    """One column as an array. Null doubles become NaN."""
    return table.column(column).to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def to_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str], dtype: type = float
) -> np.ndarray:
    """Several columns as a rows-by-columns array, each column contiguous in memory."""
    values = np.empty((table.num_rows, len(columns)), dtype, order="F")
    for place, column in enumerate(columns):
        values[:, place] = to_vector(table, column, dtype)
    return values


def to_lists(values: np.ndarray) -> pa.Array:
    """An array column with one flattened entry of ``values`` per row."""
    width = int(np.prod(values.shape[1:]))
    offsets = np.arange(len(values) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, np.asarray(values, float).reshape(-1))


def from_lists(
    table: pa.Table | pa.RecordBatch, column: str, shape: Sequence[int]
) -> np.ndarray:
    """The inverse of `to_lists`, given the shape of one entry."""
    lists = table.column(column)
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, *shape)
    )
