"""Questions that follow orders through time: history as it was, changes between loads, delivery, missing master data.

Each report has its reference SQL beside it, for DuckDB over the landed tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.functions.exact import div_half_away, from_hundredths
from freightlake.functions.parsing import epoch_seconds, parse_iso_timestamp
from freightlake.functions.vocab import ORDER_STATUS_VOCABULARY, standardise
from freightlake.params import RunParams
from freightlake.plans import orders
from freightlake.plans.reference_sql import CUSTOMER_CTE, ORDERS_CTE, PRODUCT_CTE, SHIPMENTS_CTE, WAREHOUSE_CTE, half_away, orders_cte


def valid_on(rows: DataFrame, dimension: DataFrame, key: str, day: str, column: str) -> DataFrame:
    """Add ``column`` of the version of a type 2 dimension that was valid on the date ``day`` of each row.

    The versions of a key (one per change at most) travel as one row, so the join is
    on equal keys and never multiplies rows. NULL if no version was valid.
    """
    versions = dimension.groupBy(key).agg(F.collect_list(F.struct("start_date", "end_date", column)).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v.start_date <= F.col(day)) & (v.end_date.isNull() | (v.end_date > F.col(day))))
    return rows.join(versions, key, "left").withColumn(column, F.get(valid, 0)[column]).drop("_versions")


def sales_by_tier(silver_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and their value by month, and by the customer's tier and the product's category when they were placed.

    Orders are added up per customer, product and day first, so a customer with very
    many orders brings few rows to the joins.
    """
    value = F.col("quantity") * F.col("unit_price")
    daily = silver_orders.groupBy("customer_id", "product_id", F.to_date("order_placed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(value).alias("order_value"))
    known = valid_on(valid_on(daily, customers, "customer_id", "day", "loyalty_tier"), products, "product_id", "day", "category")
    return known.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "loyalty_tier", "category").agg(
        F.sum("orders").alias("orders"), F.sum("order_value").cast("decimal(24,2)").alias("order_value"))


SALES_BY_TIER_HISTORY_SQL = f"""WITH {ORDERS_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}
SELECT year(order_placed_at) AS year, month(order_placed_at) AS month, c.loyalty_tier, p.category, count(*) AS orders,
       CAST(sum(o.quantity * o.unit_price) AS DECIMAL(24,2)) AS order_value
FROM silver_orders o
LEFT JOIN cust_dim c ON c.customer_id = o.customer_id AND c.start_date <= CAST(o.order_placed_at AS DATE)
                    AND (c.end_date IS NULL OR c.end_date > CAST(o.order_placed_at AS DATE))
LEFT JOIN prod_dim p ON p.product_id = o.product_id AND p.start_date <= CAST(o.order_placed_at AS DATE)
                    AND (p.end_date IS NULL OR p.end_date > CAST(o.order_placed_at AS DATE))
GROUP BY ALL"""


def changes_between(raw: DataFrame, before: RunParams, after: RunParams) -> DataFrame:
    """Orders that are new in the later of two loads, or whose standard status or SLA flag changed.

    One scan finds the newest valid row of each order at both run times, as two
    maxima of one aggregate, which Spark forms before the shuffle.
    """
    rows = orders.with_landing_columns(raw).where(orders.validity(raw) & (F.col("landed_at") <= after.run_time_col))
    version = F.struct(parse_iso_timestamp("event_timestamp").alias("event_time"), "order_updated_at", "landed_at", *orders.TIE_BREAK)
    newest = rows.groupBy("order_id").agg(F.max(F.when(F.col("landed_at") <= before.run_time_col, version)).alias("old"), F.max(version).alias("new"))

    def state(which: str, params: RunParams) -> tuple[Column, Column]:
        status = standardise(f"{which}.order_status", ORDER_STATUS_VOCABULARY)
        placed = parse_iso_timestamp(f"{which}.order_placed_at")
        there = F.col(which).isNotNull()
        return F.when(there, status), F.when(there, orders.flag_order_sla(status, placed, params.run_time_col))

    (status1, breach1), (status2, breach2) = state("old", before), state("new", after)
    return (newest.select("order_id", status1.alias("status_before"), status2.alias("status_after"),
                          breach1.alias("breach_before"), breach2.alias("breach_after"), "old")
            .where(F.col("old").isNull() | (F.col("status_before") != F.col("status_after")) | (F.col("breach_before") != F.col("breach_after")))
            .drop("old"))


ORDER_CHANGES_BETWEEN_LOADS_SQL = f"""
WITH a AS (WITH {orders_cte("TIMESTAMP '2026-06-29 06:00:00'", "DATE '2026-06-29'")} SELECT * FROM silver_orders),
b AS (WITH {orders_cte("TIMESTAMP '2026-06-30 06:00:00'", "DATE '2026-06-30'")} SELECT * FROM silver_orders)
SELECT b.order_id, a.order_status_std AS status_before, b.order_status_std AS status_after,
       a.sla_breach_flag AS breach_before, b.sla_breach_flag AS breach_after
FROM b LEFT JOIN a ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR a.order_status_std <> b.order_status_std OR a.sla_breach_flag <> b.sla_breach_flag"""


def order_to_delivery(silver_orders: DataFrame, tracking: DataFrame, milestones: DataFrame) -> DataFrame:
    """Every cleansed order with its number of shipments, first pickup, delivery of the last one, and lead time.

    Orders and shipments are linked through a bridge of distinct pairs, as an order may have several
    shipments and a scan may name several orders. An order counts as delivered once all its shipments are.
    """
    bridge = tracking.where("order_id IS NOT NULL AND shipment_id IS NOT NULL").select("order_id", "shipment_id").distinct()
    whole = F.count("delivery_ts") == F.count(F.lit(1))
    shipped = bridge.join(milestones, "shipment_id").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.min("pickup_ts").alias("first_pickup"), F.when(whole, F.max("delivery_ts")).alias("delivered_at"))
    seconds = epoch_seconds("delivered_at") - epoch_seconds("order_placed_at")
    return silver_orders.select("order_id", "order_placed_at", "expected_delivery").join(shipped, "order_id", "left").select(
        "order_id", "order_placed_at", "expected_delivery", F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"), "first_pickup",
        "delivered_at", from_hundredths(div_half_away(seconds, F.lit(864)), 10).alias("lead_days"),
        (F.col("delivered_at") <= F.col("expected_delivery")).alias("delivered_as_promised"))


ORDER_TO_DELIVERY_SQL = f"""WITH {ORDERS_CTE}, {SHIPMENTS_CTE},
links AS (SELECT DISTINCT order_id, shipment_id FROM events WHERE order_id IS NOT NULL AND shipment_id IS NOT NULL),
s AS (SELECT order_id, count(*) AS shipments, min(pickup_ts) AS first_pickup,
             CASE WHEN bool_and(delivery_ts IS NOT NULL) THEN max(delivery_ts) END AS delivered_at
      FROM links JOIN milestones USING (shipment_id) GROUP BY order_id)
SELECT o.order_id, o.order_placed_at, o.expected_delivery, coalesce(s.shipments, 0) AS shipments, s.first_pickup, s.delivered_at,
       CAST({half_away("(CAST(floor(epoch(s.delivered_at)) AS BIGINT) - CAST(floor(epoch(o.order_placed_at)) AS BIGINT))", "864")}
            / 100.0 AS DECIMAL(10,2)) AS lead_days,
       s.delivered_at <= o.expected_delivery AS delivered_as_promised
FROM silver_orders o LEFT JOIN s ON s.order_id = o.order_id"""


def _references(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row of entity and natural_id for each id column of each row."""
    pairs = F.array(*[F.struct(F.lit(entity).alias("entity"), F.col(c).alias("natural_id")) for c, entity in columns.items()])
    return rows.select(F.inline(pairs))


def unmatched_references(silver_orders: DataFrame, tracking: DataFrame, held: dict[str, DataFrame]) -> DataFrame:
    """Ids that orders and shipment events name but ``held`` lacks, with the number of rows that do.

    ``held`` maps an entity to the frame of its known ids (one column). References of all
    entities are counted first, before the shuffle, and then matched in one anti join.
    """
    used = _references(silver_orders, {"customer_id": "customer", "product_id": "product", "warehouse_id": "warehouse"}).unionAll(
        _references(tracking, {"carrier_id": "carrier", "order_id": "order"}))
    counted = used.where("natural_id IS NOT NULL").groupBy("entity", "natural_id").agg(F.count(F.lit(1)).alias("rows"))
    known = reduce(DataFrame.unionAll, [ids.select(F.lit(entity).alias("entity"), F.col(ids.columns[0]).alias("natural_id")) for entity, ids in held.items()])
    return counted.join(known, ["entity", "natural_id"], "left_anti")


UNMATCHED_REFERENCES_SQL = f"""WITH {ORDERS_CTE}, {SHIPMENTS_CTE}, {CUSTOMER_CTE}, {PRODUCT_CTE}, {WAREHOUSE_CTE}
SELECT 'customer' AS entity, customer_id AS natural_id, count(*) AS rows FROM silver_orders
WHERE customer_id NOT IN (SELECT customer_id FROM cust_current) GROUP BY ALL
UNION ALL SELECT 'product', product_id, count(*) FROM silver_orders WHERE product_id NOT IN (SELECT product_id FROM prod_current) GROUP BY ALL
UNION ALL SELECT 'warehouse', warehouse_id, count(*) FROM silver_orders
WHERE warehouse_id NOT IN (SELECT warehouse_id FROM dim_wh WHERE warehouse_id IS NOT NULL) GROUP BY ALL
UNION ALL SELECT 'carrier', carrier_id, count(*) FROM silver_shipments WHERE carrier_id NOT IN (SELECT carrier_id FROM dim_carrier) GROUP BY ALL
UNION ALL SELECT 'order', order_id, count(*) FROM silver_shipments WHERE order_id NOT IN (SELECT order_id FROM silver_orders) GROUP BY ALL"""

ORDER_HISTORY_SQL = {
    "sales_by_tier_history": SALES_BY_TIER_HISTORY_SQL, "order_changes_between_loads": ORDER_CHANGES_BETWEEN_LOADS_SQL,
    "order_to_delivery": ORDER_TO_DELIVERY_SQL, "unmatched_references": UNMATCHED_REFERENCES_SQL,
}
