"""What carriers' scans tell about deliveries: where transit time goes, and which orders have another status than their shipments.

Each report has its reference SQL beside it, for DuckDB over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.parsing import epoch_seconds
from freightlake.plans.reference_sql import ORDERS_CTE, SHIPMENTS_CTE

#: Scans in the order of a delivery; it decides between scans at the same time.
STAGES = ("PICKED_UP", "IN_TRANSIT", "OUT_FOR_DELIVERY", "FAILED_DELIVERY", "DELIVERED")


def leg_times(events: DataFrame) -> DataFrame:
    """Median and 90th percentile of the seconds from each kind of scan to the next, by the carrier of the later one.

    ``events`` has standard event types and parsed times. A shipment reaches a stage with
    its earliest scan of that kind. Equal lengths are counted first, so a carrier with
    very many legs brings few rows to the sort.
    """
    timed = events.where(F.col("shipment_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_type_std").isin(*STAGES))
    # One row per time and greatest carrier there, of which the earliest counts.
    stages = (timed.groupBy("shipment_id", "event_type_std", "event_timestamp").agg(F.max("carrier_id").alias("carrier_id"))
              .groupBy("shipment_id", "event_type_std").agg(F.min(F.struct("event_timestamp", "carrier_id")).alias("first")))
    place = F.array_position(F.array(*map(F.lit, STAGES)), F.col("event_type_std"))
    journey = Window.partitionBy("shipment_id").orderBy("first.event_timestamp", place)
    legs = stages.select(
        "first.carrier_id", F.lag("event_type_std").over(journey).alias("from_stage"), F.col("event_type_std").alias("to_stage"),
        (epoch_seconds(F.col("first.event_timestamp")) - epoch_seconds(F.lag("first.event_timestamp").over(journey))).alias("seconds"))
    group = ["carrier_id", "from_stage", "to_stage"]
    counted = legs.where("from_stage IS NOT NULL").groupBy(*group, "seconds").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy(*group)
    ranked = counted.withColumns({"up_to": F.sum("n").over(within.orderBy("seconds")), "legs": F.sum("n").over(within)})
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("legs"), *[F.min(F.when(F.col("up_to") * 100 >= F.col("legs") * share, F.col("seconds"))).alias(name)
                                    for name, share in (("median_seconds", 50), ("p90_seconds", 90))])


TRANSIT_LEG_TIMES_SQL = f"""WITH {SHIPMENTS_CTE},
e AS (SELECT *, list_position({list(STAGES)}, event_type_std) AS place FROM silver_shipments
      WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL AND event_type_std <> 'UNKNOWN'),
s AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY shipment_id, place ORDER BY event_timestamp, carrier_id DESC NULLS LAST) = 1),
l AS (SELECT carrier_id, lag(event_type_std) OVER w AS from_stage, event_type_std AS to_stage,
             CAST(floor(epoch(event_timestamp)) AS BIGINT) - CAST(floor(epoch(lag(event_timestamp) OVER w)) AS BIGINT) AS seconds
      FROM s WINDOW w AS (PARTITION BY shipment_id ORDER BY event_timestamp, place)),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier_id, from_stage, to_stage ORDER BY seconds) AS i,
             count(*) OVER (PARTITION BY carrier_id, from_stage, to_stage) AS n FROM l WHERE from_stage IS NOT NULL)
SELECT carrier_id, from_stage, to_stage, count(*) AS legs, min(seconds) FILTER (2 * i >= n) AS median_seconds,
       min(seconds) FILTER (10 * i >= 9 * n) AS p90_seconds
FROM r GROUP BY carrier_id, from_stage, to_stage"""


def status_conflicts(silver_orders: DataFrame, tracking: DataFrame, milestones: DataFrame) -> DataFrame:
    """Orders whose status contradicts the scans of their shipments, with the kind of conflict.

    A delivered order has shipments, all delivered; an open one has at least one under way, or
    none yet; a cancelled one has none. A shipment seen with several orders counts for each.
    """
    bridge = tracking.where("order_id IS NOT NULL AND shipment_id IS NOT NULL").select("order_id", "shipment_id").distinct()
    counts = bridge.join(milestones.select("shipment_id", "delivered_scans"), "shipment_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(F.col("delivered_scans") > 0).alias("delivered_shipments"))
    status, shipped = F.col("order_status_std"), F.col("shipments") > 0
    whole = shipped & (F.col("shipments") == F.col("delivered_shipments"))
    conflict = (F.when((status == "DELIVERED") & ~whole, "not_delivered")
                .when(status.isin("PENDING", "SHIPPED", "IN_TRANSIT") & whole, "already_delivered")
                .when((status == "CANCELLED") & shipped, "cancelled_but_shipped"))
    return (silver_orders.select("order_id", "order_status_std").join(counts, "order_id", "left")
            .na.fill(0, ["shipments", "delivered_shipments"]).withColumn("conflict", conflict).where("conflict IS NOT NULL")
            .select("order_id", "order_status_std", "conflict", "shipments", "delivered_shipments"))


DELIVERY_STATUS_CONFLICTS_SQL = f"""WITH {ORDERS_CTE}, {SHIPMENTS_CTE},
links AS (SELECT DISTINCT order_id, shipment_id FROM events WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL),
c AS (SELECT o.order_id, any_value(o.order_status_std) AS order_status_std, count(l.shipment_id) AS shipments,
             count(*) FILTER (m.delivered_scans > 0) AS delivered_shipments
      FROM silver_orders o LEFT JOIN links l ON l.order_id = o.order_id LEFT JOIN milestones m ON m.shipment_id = l.shipment_id GROUP BY o.order_id)
SELECT order_id, order_status_std, 'not_delivered' AS conflict, shipments, delivered_shipments FROM c
WHERE order_status_std = 'DELIVERED' AND (shipments = 0 OR delivered_shipments < shipments)
UNION ALL SELECT order_id, order_status_std, 'already_delivered', shipments, delivered_shipments FROM c
WHERE order_status_std IN ('PENDING', 'SHIPPED', 'IN_TRANSIT') AND shipments > 0 AND delivered_shipments = shipments
UNION ALL SELECT order_id, order_status_std, 'cancelled_but_shipped', shipments, delivered_shipments FROM c
WHERE order_status_std = 'CANCELLED' AND shipments > 0"""

TRANSIT_SQL = {"transit_leg_times": TRANSIT_LEG_TIMES_SQL, "delivery_status_conflicts": DELIVERY_STATUS_CONFLICTS_SQL}
