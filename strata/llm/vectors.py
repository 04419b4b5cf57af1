"""Vectors as whole numbers, so that sums and distances over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers must stay below this, so that they fit four bytes.
LIMIT = 1 << 31


def finite_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without null vectors and those that hold a null, NaN or infinity."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.filter(F.col("vector").isNotNull() & finite)


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column as one row per list; all lists must have the same length."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError(f"vectors of {lengths.min()} and of {lengths.max()} entries in one table")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), lengths[0] if len(lengths) else 0)


def whole_numbers(column: pa.ListArray, scale: int) -> np.ndarray:
    """``floor(scale * entry)`` of every entry, computed in double precision."""
    scaled = np.floor(matrix(column).astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= LIMIT:
        raise ValueError(f"an entry times {scale} takes more than four bytes")
    return scaled.astype(np.int64)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))
