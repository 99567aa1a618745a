"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import numbers


def is_finite(vector: Column | str) -> Column:
    """Return true if the vector is non-null and all elements are finite, and false otherwise."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    lengths = numbers(vectors.value_lengths())
    values = numbers(vectors.flatten())
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
