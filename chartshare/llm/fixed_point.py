"""Vectors as whole numbers, so that sums, distances and ties are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances and products of 64 components of this size still fit in 64 bits.
LARGEST = 1 << 27


def fixed_point(column: str, scale: int) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null, NaN or infinite.

    Components beyond ``LARGEST`` after scaling stop the job, as their products would overflow.
    """
    numbers = F.col(column).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit(f"a component times {scale} is beyond {LARGEST}")).cast("int")
    return F.when(
        finite,
        F.transform(numbers, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large)),
    )


def matrix(column: pa.Array, size: int, kind: type = np.int64) -> np.ndarray:
    """A column of arrays of ``size`` numbers as a matrix with one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size).astype(kind)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1), kind))
