"""High-water-mark extraction: rows updated strictly after a mark, and the next mark.

The filter is a literal comparison, so it reaches the source: Parquet row
groups (or a JDBC ``WHERE`` clause) holding only older rows are skipped. The
next mark is one aggregate over the selected rows, stored as a one-row table
so the following run starts from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import sinks
from freightlake.params import ts_lit


def select_after(df: DataFrame, column: str, since: dt.datetime) -> DataFrame:
    """Rows with ``column`` strictly after ``since``; a row exactly at the mark is excluded."""
    return df.where(F.col(column) > ts_lit(since))


def next_mark(selected: DataFrame, column: str, since: dt.datetime) -> dt.datetime:
    """Greatest ``column`` among the selected rows, or ``since`` when none were selected."""
    mark = selected.agg(F.max(column)).first()[0]
    return mark if mark is not None else since


class WatermarkStore:
    """Marks kept as one-row Parquet tables under ``root``, one per source."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def get(self, name: str, default: dt.datetime) -> dt.datetime:
        df = sinks.read_if_exists(self.spark, f"{self.root}/{name}")
        if df is None:
            return default
        row = df.agg(F.max("mark")).first()
        return row[0] if row and row[0] is not None else default

    def put(self, name: str, mark: dt.datetime) -> None:
        one = self.spark.range(1).select(ts_lit(mark).alias("mark"))
        sinks.overwrite(one, f"{self.root}/{name}")


def extract_increment(spark: SparkSession, df: DataFrame, column: str, store: WatermarkStore, name: str,
                      default_since: dt.datetime, landing: str | None = None) -> tuple[DataFrame, dt.datetime]:
    """Select rows after the stored mark, optionally land them, and store the next mark.

    Returns the selected rows (read back from the landing folder when one is
    given) and the mark for the next run.
    """
    since = store.get(name, default_since)
    rows = select_after(df, column, since)
    if landing is not None:
        sinks.overwrite(rows, landing)
        rows = spark.read.parquet(landing)
    mark = next_mark(rows, column, since)
    store.put(name, mark)
    return rows, mark
