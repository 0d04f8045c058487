"""Helpers for one-row run metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_rows(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row.

    The frames are stacked by name (missing columns NULL) and folded with
    ``max``, which avoids a join between them.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
