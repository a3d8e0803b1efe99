"""Vectors as exact integers, and their way between Arrow columns and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scaled components up to this size keep inner products and squared distances of 1,000 dimensions within 64 bits.
LARGEST = 1 << 22


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector)``: each component of ``embedding`` times ``scale``, rounded down.

    Rows without a vector are left out, and so are those with a component that is NULL,
    not finite or beyond ``LARGEST`` once scaled.  Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # NaN counts as larger than any number, and a NULL component makes the test NULL.
    usable = F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    return rows.where(usable).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"),
    )


def longest(vectors: DataFrame) -> int:
    """The most components that any vector has; 1 if there is none."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 1


def matrix(column: pa.Array, width: int, dtype: type = np.int64) -> np.ndarray:
    """A column of lists as rows of ``width`` values; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]
    out = np.zeros(filled.shape, dtype)
    out[filled] = column.flatten().to_numpy()
    return out


def lists(values: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))
