"""Shared steps of the vector operators: which rows take part, and copies kept once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not all zero."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))


def taking_part(vectors: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, int]:
    """(id, vector) of usable rows with an id, their number and their dimension.

    The dimension is the most frequent one; vectors of another length take no part.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
            .where(F.col("id").isNotNull() & usable(F.col("vector"))))
    count, size = rows.agg(F.count(F.lit(1)), F.mode(F.size("vector"), True)).first()
    return rows.where(F.size("vector") == (size or 0)), count, size or 0


def matrix(column) -> np.ndarray:
    """Rows of an Arrow list column as a double-precision matrix."""
    flat = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)
