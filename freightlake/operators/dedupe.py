"""Keep-the-latest and merge-copies operators.

``latest_per_key`` is ``row_number() = 1`` over a key window. Spark plans it
with a partial ``WindowGroupLimit`` before the shuffle, so every map task
sends at most one row per key: a key that holds a third of all rows costs one
row per task in the exchange, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: greatest by ``newest_first`` (each descending, NULL losing).

    Rows still tied are broken arbitrarily; pass enough columns to make the
    choice deterministic where that matters.
    """
    w = Window.partitionBy(*keys).orderBy(*[_desc(c) for c in newest_first])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_copies(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str],
                 keep: Sequence[str], count_name: str) -> DataFrame:
    """One row per ``keys`` (NULL is one value) with the ``keep`` columns of the newest
    row by ``newest_first`` and ``count_name`` = rows merged into it.

    An aggregate, not a window: partial aggregation on the map side merges the
    copies of a hot key before the shuffle.
    """
    order = [F.col(c) for c in newest_first]
    payload = F.struct(*order, *[F.col(c).alias(f"_k_{c}") for c in keep])
    out = df.groupBy(*keys).agg(F.max(payload).alias("_best"), F.count(F.lit(1)).alias(count_name))
    return out.select(*keys, *[F.col(f"_best._k_{c}").alias(c) for c in keep], count_name)
