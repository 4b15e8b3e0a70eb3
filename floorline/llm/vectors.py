"""Helpers for tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has entries, none of them null or non-finite."""
    entry_ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", entry_ok))


def fixed_point(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down to an integer, so that sums and products are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long integer vectors as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
