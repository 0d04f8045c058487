"""Orders and shipment events stored in buckets by order, so that they join without a shuffle.

Both tables have the same number of buckets, one file each, so a bucket of events
meets only the orders of the same bucket. The rows are moved once, when they are
written; every later join by order reads them as they lie.

Events without an order, and those of ids with very many events (often a
placeholder), would all lie in one bucket. They are kept in a third table, without buckets,
and joined in the usual way, in which Spark can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Events per bucket that the number of buckets aims at.
BUCKET_ROWS = 4_000_000
#: An id with more than this share of a bucket is kept apart.
HOT_SHARE = 0.25


class OrderBuckets:
    """The tables ``<name>_orders``, ``<name>_events`` and ``<name>_loose`` of the catalog, with their files under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self.spark, self.name, self.root = spark, name, root.rstrip("/")

    def _save(self, rows: DataFrame, part: str, buckets: int | None) -> None:
        if buckets:
            writer = rows.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
        else:
            writer = rows.write
        writer.mode("overwrite").option("path", f"{self.root}/{part}").saveAsTable(f"{self.name}_{part}")

    def store(self, orders: DataFrame, events: DataFrame, bucket_rows: int = BUCKET_ROWS) -> int:
        """Write all tables; returns the number of buckets, which grows with the number of events.

        ``orders`` has one row per order_id; ``events`` has any number, and may lack the id.
        """
        counts = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("_events"))
        total = counts.agg(F.coalesce(F.sum("_events"), F.lit(0))).first()[0]
        buckets = 1 + total // bucket_rows
        hot = counts.where(F.col("order_id").isNotNull() & (F.col("_events") > bucket_rows * HOT_SHARE)).select("order_id")
        keyed = events.where("order_id IS NOT NULL")
        self._save(orders, "orders", buckets)
        self._save(keyed.join(hot, "order_id", "left_anti").select(*events.columns), "events", buckets)
        self._save(events.where("order_id IS NULL").unionByName(keyed.join(hot, "order_id", "left_semi")), "loose", None)
        return buckets

    def table(self, part: str) -> DataFrame:
        """The stored ``orders``, ``events`` or ``loose`` events."""
        return self.spark.table(f"{self.name}_{part}")

    def events_with(self, *order_columns: str) -> DataFrame:
        """Every event with columns of its order, NULL where there is none."""
        orders = self.table("orders").select("order_id", *order_columns)
        return self.table("events").join(orders, "order_id", "left").unionByName(self.table("loose").join(orders, "order_id", "left"))
