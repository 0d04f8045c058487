"""KPI tables: SLA compliance, carrier scorecard, warehouse stock health, fulfilment.

Every KPI is a grouped aggregate with partial (map-side) aggregation, so a
carrier that carries a third of all shipments costs one partial row per task
in the shuffle. Rates and means are exact (see ``freightlake.functions.exact``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.exact import (
    div_half_away, exact_ratio, from_hundredths, hundredths, mean_hundredths_2dp, pct_2dp,
)
from freightlake.functions.parsing import key_month, key_year
from freightlake.params import date_lit

DELIVERED = "DELIVERED"


def _sla_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(~F.col("sla_breached")).alias("on_time_deliveries"),
        F.sum(hundredths("transit_days")).alias("_transit_h"),
        F.count("transit_days").alias("_transit_n"),
    ]


def _sla_finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys, "total_deliveries", "on_time_deliveries",
        mean_hundredths_2dp("_transit_h", "_transit_n", 8).alias("avg_transit_days"),
        pct_2dp("on_time_deliveries", "total_deliveries").alias("sla_compliance_rate"),
    )


def delivered(fact_shipments: DataFrame) -> DataFrame:
    return fact_shipments.where(F.col("event_type_std") == DELIVERED)


def kpi_sla_compliance(fact_shipments: DataFrame) -> DataFrame:
    """Monthly delivery SLA compliance per carrier; every delivery scan counts."""
    keys = ["year", "month", "carrier_id", "carrier_name", "region"]
    df = delivered(fact_shipments).withColumns({"year": key_year("date_key"), "month": key_month("date_key")})
    return _sla_finish(df.groupBy(*keys).agg(*_sla_measures()), keys)


def daily_sla_compliance(fact_shipments: DataFrame) -> DataFrame:
    """Delivery SLA compliance per carrier and day."""
    keys = ["date_key", "carrier_id", "carrier_name", "region"]
    return _sla_finish(delivered(fact_shipments).groupBy(*keys).agg(*_sla_measures()), keys)


def kpi_carrier_scorecard(kpi_sla: DataFrame) -> DataFrame:
    """Unweighted mean of monthly rates, mean transit, total deliveries and a global rank.

    The rank orders the unrounded mean, held exactly as a fraction. The rank
    window spans all carriers: its input is one row per carrier, a table
    bounded by the carrier register, not by the event volume.
    """
    g = kpi_sla.groupBy("carrier_id", "carrier_name").agg(
        F.sum(hundredths("sla_compliance_rate")).alias("_rate_h"),
        F.count("sla_compliance_rate").alias("_rate_n"),
        F.sum(hundredths("avg_transit_days")).alias("_transit_h"),
        F.count("avg_transit_days").alias("_transit_n"),
        F.sum("total_deliveries").alias("total_deliveries"),
    )
    w = Window.orderBy(exact_ratio("_rate_h", "_rate_n").desc_nulls_last())
    return g.select(
        "carrier_id", "carrier_name",
        mean_hundredths_2dp("_rate_h", "_rate_n", 5).alias("avg_on_time_rate"),
        mean_hundredths_2dp("_transit_h", "_transit_n", 8).alias("avg_transit_days"),
        F.col("total_deliveries").cast("long").alias("total_deliveries"),
        F.rank().over(w).cast("int").alias("performance_rank"),
    )


def kpi_warehouse_stock(fact_inventory: DataFrame, warehouses: DataFrame, products: DataFrame,
                        day: dt.date) -> DataFrame:
    """Stock health per warehouse name, region and category for snapshot day ``day``."""
    f = fact_inventory.where(F.col("load_date") == date_lit(day))
    f = f.join(warehouses.select("warehouse_sk", "warehouse_name", "region"), "warehouse_sk", "left")
    f = f.join(products.select("product_sk", "category"), "product_sk", "left")
    return f.groupBy("warehouse_name", "region", "category").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("total_stock"),
        F.sum(F.col("reorder_threshold").cast("long")).alias("total_threshold"),
        F.count_if(F.col("below_reorder")).alias("sku_below_reorder"),
    )


def kpi_fulfilment_rate(fact_orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Monthly fulfilment by warehouse region, with revenue at risk at the rounded rate."""
    f = fact_orders.join(warehouses.select("warehouse_sk", "region"), "warehouse_sk", "left")
    f = f.withColumns({"year": key_year("date_key"), "month": key_month("date_key")})
    g = f.groupBy("year", "month", "region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status_std") == DELIVERED).alias("fulfilled_orders"),
        F.sum(hundredths("order_value")).alias("_value_h"),
    )
    rate_h = div_half_away(F.col("fulfilled_orders") * 10000, F.col("total_orders"))
    # Whole units first: the product of a large value and a rate would not fit in a long.
    part = F.col("_value_h") % 10000
    units = ((F.col("_value_h") - part).cast("decimal(38,0)") / 10000).cast("long")
    at_risk_h = units * (F.lit(10000) - rate_h) + div_half_away(part * (F.lit(10000) - rate_h), F.lit(10000))
    return g.select(
        "year", "month", "region", "total_orders", "fulfilled_orders",
        from_hundredths("_value_h", 16).alias("total_order_value"),
        from_hundredths(rate_h, 5).alias("fulfilment_rate"),
        from_hundredths(at_risk_h, 16).alias("revenue_at_risk"),
    )
