"""Vectors as exact whole numbers, so that sums and distances do not depend on the order of the work."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column

#: A component counts as the whole number at or below so many times its value.
SCALE = 1024
#: Whole numbers beyond this count as this, so that no distance leaves the exact range of a double.
LARGEST = 1 << 21


def is_whole(vector: Column, size: int) -> Column:
    """True for a vector of ``size`` components, none of them null, NaN or infinite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~broken, F.lit(False))


def as_integers(column: pa.Array) -> np.ndarray:
    """One row of whole numbers for each vector of a list column without nulls."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(x * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(len(column), -1)


def as_lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with one list for each row of a matrix."""
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), kind))


def from_lists(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)
