"""Embeddings as columns and as matrices. A vector that is shorter than another counts as padded with zeros."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exists,
    forall,
    hypot,
    lit,
    pmod,
    when,
    xxhash64,
)

from sectorpulse.llm.batches import expand_ranges


def valid_vector_or_null() -> Column:
    """``embedding`` in double precision; null if it is null or zero or has a null or non-finite component."""
    vector = col("embedding").cast("array<double>")
    finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(finite & exists(vector, lambda value: value != 0), vector)


def l2_norm() -> Column:
    """The Euclidean length of ``vector``, which neither overflows nor underflows on the way."""
    return aggregate("vector", lit(0.0), lambda so_far, value: hypot(so_far, value))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """One row per vector, with its first ``dimensions`` components."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dimensions).all():
        return values.reshape(len(lengths), dimensions)
    padded = np.zeros((len(lengths), max(dimensions, lengths.max())))
    padded[expand_ranges(0, lengths)] = values
    return padded[:, :dimensions]


def directions(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Each ``vector`` divided by its ``norm``."""
    return to_matrix(rows["vector"], dimensions) / rows["norm"].to_numpy()[:, None]


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """The inner products of pairs of rows, summed in order. Unlike in a matrix product, equal pairs round equally."""
    products = np.zeros(len(left_rows))
    for left_values, right_values in zip(left.T, right.T, strict=True):
        products += left_values[left_rows] * right_values[right_rows]
    return products


def sample(rows: DataFrame, key: str, total: int, size: int, seed: int) -> pa.Table:
    """Fetch a repeatable random sample of at most ``size`` out of ``total`` rows."""
    draw = xxhash64(key, lit(seed))
    return (
        rows.filter(pmod(draw, lit(max(total, 1))) < size)
        .orderBy(draw, key)
        .limit(size)
        .toArrow()
    )
