"""Embedding vectors in whole numbers, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_numbers(rows: DataFrame, scale: int, components: int, *others: Column | str) -> DataFrame:
    """``vec_id, vector`` and ``others`` of the rows whose ``embedding`` has
    exactly ``components`` components, none missing or infinite. Component x
    becomes ``floor(scale * x)``; one beyond 32 bits fails the job."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return rows.filter((F.size("embedding") == components) & finite).select("vec_id", vector.alias("vector"), *others)


def matrix(column: pa.Array, components: int) -> np.ndarray:
    """An Arrow column of vectors as rows of 64-bit numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, components)
