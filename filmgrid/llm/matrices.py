"""Vector columns as numpy matrices, and which of their rows can be compared."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.ListArray | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def usable(vectors: DataFrame, column: str, zero: bool = False) -> DataFrame:
    """Rows whose vector is finite in all parts and as long as most such vectors; ``zero``: all zeros will do."""
    finite = f"`{column}` is not null and size(`{column}`) > 0 and forall(`{column}`, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))"
    if not zero:
        finite += f" and exists(`{column}`, v -> v <> 0)"
    rows = vectors.where(finite)
    size = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size(column) == (size["size"] if size else 0))
