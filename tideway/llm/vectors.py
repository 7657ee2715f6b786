"""Vector columns: which of them can be compared, and random directions to hash them with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """True unless the vector is null, empty, zero or holds a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of the rows that take part in comparisons."""
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
                        ).where(F.col("vec_id").isNotNull() & comparable(F.col("embedding")))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64)


def sign_codes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit hash string a vector: the sides of 64 random hyperplanes it lies on."""
    planes = np.random.default_rng(seed).normal(size=(vectors.shape[1], 64))
    return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)
