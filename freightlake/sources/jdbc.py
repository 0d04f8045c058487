"""Database extracts over JDBC: full tables and high-water-mark increments.

The increment's predicate is passed to the database in the query text, so
only changed rows cross the network; ``partition_column`` with bounds splits
the read over parallel connections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_full(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The whole table (small lookup tables such as the carrier register)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_jdbc_after(spark: SparkSession, url: str, table: str, column: str, since: dt.datetime,
                    properties: dict[str, str] | None = None, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Rows with ``column`` strictly after ``since``, filtered by the database."""
    query = f"(SELECT * FROM {table} WHERE {column} > TIMESTAMP '{since:%Y-%m-%d %H:%M:%S.%f}') increment"
    if partition_column is None:
        return spark.read.jdbc(url, query, properties=properties or {})
    return spark.read.jdbc(url, query, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
