"""Utilities for processing Arrow batches and ragged arrays in Python tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type


def text_or_empty(text: Column) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty(col("text")).alias("text")
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields zero or more column sequences matching ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], Sequence],
    dtype: pa.DataType,
    max_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF to about ``max_bytes`` of whole texts at a time, returning one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(texts[chunk]), dtype)
                for chunk in slice_by_bytes(texts, max_bytes)
            ]
        )

    return arrow_udf(run, from_arrow_type(dtype))(text_or_empty(text))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a batch at row boundaries into slices of at most ``max_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def blocks(num_rows: int, block_size: int) -> list[slice]:
    """Split ``num_rows`` rows into slices of at most ``block_size`` rows."""
    return [
        slice(start, min(start + block_size, num_rows))
        for start in range(0, num_rows, block_size)
    ]


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``list_array.flatten()``, followed by the final end offset."""
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def expand_ranges(
    starts: np.ndarray | int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two parallel arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )
