"""Scans of landed source tables.

Each landed table carries ``landing_run`` and ``landed_at``. A run at time A
sees only rows landed at or before A; the filter is a literal comparison, so
Catalyst pushes it into the Parquet scan (``PushedFilters``) and row groups
landed later are skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from freightlake.params import ts_lit

ORDER_FEED = "order_feed"
TRACKING_EVENTS = "tracking_events"
STOCK_SNAPSHOTS = "stock_snapshots"
MASTER_RECORDS = "master_records"
CARRIER_EXTRACT = "carrier_extract"
WAREHOUSE_LIST = "warehouse_list"

LANDED_TABLES = (ORDER_FEED, TRACKING_EVENTS, STOCK_SNAPSHOTS, CARRIER_EXTRACT, MASTER_RECORDS)

# Landing columns added to every source table by the landing step.
LANDING_COLUMNS = ("landing_run", "landed_at")


def table_path(base: str, name: str) -> str:
    """Path of a landed table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landed table with the columns of all its files; a column that only later runs have is not lost."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(base, name))


def read_landed(spark: SparkSession, base: str, name: str, as_of: dt.datetime | None) -> DataFrame:
    """Rows of landed table ``name`` with ``landed_at`` at or before ``as_of``."""
    df = read_table(spark, base, name)
    if as_of is None:
        return df
    return df.where(F.col("landed_at") <= ts_lit(as_of))


def file_columns(spark: SparkSession, files: Iterable[str]) -> dict[str, dict[str, DataType]]:
    """The source columns that each of some Parquet files has itself, from their footers."""
    def own(file: str) -> dict[str, DataType]:
        return {f.name: f.dataType for f in spark.read.parquet(file).schema if f.name not in LANDING_COLUMNS}

    files = list(files)
    with ThreadPoolExecutor(8) as pool:
        return dict(zip(files, pool.map(own, files), strict=True))
