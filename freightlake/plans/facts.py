"""Fact tables: orders, shipment events and daily stock, keyed to the dimensions.

Key lookups are left joins on the natural id against the current versions
(one row per id), so a fact row never multiplies and a miss leaves NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions.parsing import date_key
from freightlake.plans.dimensions import current

FACT_SHIPMENT_COLUMNS = [
    "shipment_id", "order_id", "carrier_id", "carrier_name", "carrier_type", "region",
    "customer_sk", "product_sk", "date_key", "event_type_std", "event_timestamp", "pickup_ts",
    "delivery_ts", "transit_days", "sla_breached", "load_date",
]


def lookup_key(fact: DataFrame, dim: DataFrame, natural: str, sk: str) -> DataFrame:
    """Left join ``sk`` of the dimension row with the same ``natural`` id."""
    return fact.join(dim.select(natural, sk), natural, "left")


def order_value() -> F.Column:
    """Quantity times the order's own unit price, ``decimal(14,2)``."""
    return (F.col("quantity") * F.col("unit_price")).cast("decimal(14,2)")


def order_lines(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """The order fact's rows and measures with the warehouse key only.

    Every lookup joins one row per key, so this has exactly the fact's rows.
    KPIs that group by warehouse region, date or status read this instead of
    the full fact, which spares them the customer and product lookups that
    Spark cannot prune (a left join could in general multiply rows).
    """
    f = lookup_key(orders, warehouses, "warehouse_id", "warehouse_sk")
    return f.select("order_id", "customer_id", "product_id", "warehouse_sk",
                    date_key("order_placed_at").alias("date_key"), "quantity", "unit_price",
                    order_value().alias("order_value"), "order_status_std", "sla_breach_flag", "load_date")


def fact_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                warehouses: DataFrame) -> DataFrame:
    """One row per cleansed order with current surrogate keys, date key and value."""
    f = lookup_key(order_lines(orders, warehouses), current(customers), "customer_id", "customer_sk")
    f = lookup_key(f, current(products), "product_id", "product_sk")
    return f.select(
        "order_id", "customer_sk", "product_sk", "warehouse_sk", "date_key", "quantity", "unit_price",
        "order_value", "order_status_std", "sla_breach_flag", "load_date",
    )


def shipment_lines(shipments: DataFrame) -> DataFrame:
    """The shipment fact's rows and measures without customer and product keys (see ``order_lines``)."""
    return shipments.withColumn("date_key", date_key("event_timestamp"))


def fact_shipments(shipments: DataFrame, orders: DataFrame, customers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Every cleansed shipment event, with customer and product keys reached through the order.

    Events without an order id skip the order join, so a run of NULL ids
    cannot pile up in one shuffle partition.
    """
    ids = orders.select("order_id", "customer_id", "product_id")
    keyed = shipments.where(F.col("order_id").isNotNull()).join(ids, "order_id", "left")
    unkeyed = (shipments.where(F.col("order_id").isNull())
               .withColumns({"customer_id": F.lit(None).cast("string"),
                             "product_id": F.lit(None).cast("string")}))
    f = keyed.unionByName(unkeyed)
    f = lookup_key(f, current(customers), "customer_id", "customer_sk")
    f = lookup_key(f, current(products), "product_id", "product_sk")
    return f.withColumn("date_key", date_key("event_timestamp")).select(*FACT_SHIPMENT_COLUMNS)


def fact_inventory(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Daily stock with keys, movement, threshold gap and below-reorder flag; one slice per day."""
    f = lookup_key(stock, current(products), "product_id", "product_sk")
    f = lookup_key(f, warehouses, "warehouse_id", "warehouse_sk")
    return f.select(
        "product_id", "warehouse_id", "product_sk", "warehouse_sk",
        date_key("snapshot_date").alias("date_key"), "stock_on_hand", "reorder_threshold",
        "units_received", "units_dispatched",
        (F.col("units_received") - F.col("units_dispatched")).alias("net_movement"),
        (F.col("stock_on_hand") - F.col("reorder_threshold")).alias("stock_vs_threshold"),
        (F.col("stock_on_hand") < F.col("reorder_threshold")).alias("below_reorder"),
        F.col("snapshot_date").alias("load_date"),
    )
