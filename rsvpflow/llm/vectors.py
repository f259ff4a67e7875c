"""Vectors of a table as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components are held to this size after scaling, so that sums of squares fit 64 bits.
LIMIT = 1 << 26


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has finite components only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return vector.isNotNull() & F.forall(vector.cast("array<double>"), finite)


def whole_components(vectors: pa.Array, scale: int, width: int | None = None) -> np.ndarray:
    """One row per vector: its components times ``scale``, rounded down.

    Vectors shorter than ``width`` (by default the longest one) end in zeros.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    values = np.clip(values, -LIMIT, LIMIT).astype(np.int64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    table = np.zeros((len(lengths), width), dtype=np.int64)
    table[np.arange(width) < lengths[:, None]] = values
    return table
