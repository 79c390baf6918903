"""Executor-side text utilities for splitting texts into words and computing derived columns."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rallyframe.llm import ragged
from rallyframe.llm.hashing import hash_strings

# A word is a run of characters other than ASCII whitespace.
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are many times larger than their text, so tasks process it in bounded chunks.
CHUNK_BYTES = 2**21


def text_or_empty() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def chunk_slices(column: pa.Array, max_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a string or list column with at most ``max_size`` bytes or elements each.

    A row that exceeds the limit gets its own slice.
    """
    sizes = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return ragged.slice_by_size(sizes.fill_null(0).to_numpy(), max_size)


def with_computed_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict],
    schema_ddl: str,
    source: Column | None = None,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each chunk of ``source``.

    ``source`` defaults to the ``text`` column.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_size):
                yield pa.RecordBatch.from_pydict(
                    compute(batch[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in a downstream filter.
    compute_udf = F.arrow_udf(compute_batches, schema).asNondeterministic()
    result_col = f"result_{uuid.uuid4().hex}"
    return (
        docs.withColumn(
            result_col, compute_udf(text_or_empty() if source is None else source)
        )
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words:
    """The words of a batch of texts, as byte ranges of ``data``, grouped by text via ``offsets``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_starts = ragged.to_bytes(texts)
        space_mask = is_space(self.data)
        after_boundary = np.insert(space_mask, 0, True)
        before_boundary = np.append(space_mask, True)
        after_boundary[self.text_starts] = before_boundary[self.text_starts] = True
        self.starts = np.flatnonzero(after_boundary[:-1] & ~space_mask)
        self.ends = np.flatnonzero(before_boundary[1:] & ~space_mask) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every ``width``-word window that fits within one text."""
        return ragged.concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )
