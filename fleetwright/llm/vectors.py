"""Helpers for validating embedding columns and converting them to dense matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwright.llm.arrays import flatten_lists


def is_finite(column: str, upper_bound: float = float("inf")) -> Column:
    """Check that a vector is not null and every component is a number with magnitude less than ``upper_bound``."""
    # In Spark, NaN is greater than every number.
    return F.coalesce(
        F.forall(column, lambda x: F.abs(x.cast("double")) < upper_bound), F.lit(False)
    )


def dense_matrix(
    vectors: pa.Array, width: int | None = None, dtype: type = np.float64
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width`` (by default, the longest vector's length)."""
    offsets, values = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(vectors), lengths.max(initial=0) if width is None else width), dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix
