"""What both vector searches share: valid vectors, and merging partial results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def finite(vector: str) -> Column:
    """True for arrays of at least one component, all of them finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, good), F.lit(False))


def matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Rows of equal length as one matrix."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.astype(dtype).reshape(len(column), -1)


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of partial results ``(query_id, vec_id, score)``, ranked from 1; equal
    scores go to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
