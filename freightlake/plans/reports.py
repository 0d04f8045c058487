"""Analyst reports and dashboard measures over the reporting tables.

Star joins are inner joins on surrogate and date keys; dimension sides are
one row per key, so the fact grain is kept. Sorting happens last, on the
aggregated or filtered result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.functions.exact import hundredths, pct_2dp
from freightlake.functions.vocab import CLOSED_ORDER_STATUSES
from freightlake.params import date_lit
from freightlake.plans.dimensions import current
from freightlake.plans.kpis import delivered

GREEN_FROM = 95
AMBER_FROM = 85


def band(rate: F.Column) -> F.Column:
    """GREEN from 95, AMBER from 85, otherwise RED, on the stored two-place rate."""
    return (F.when(rate >= GREEN_FROM, F.lit("GREEN"))
            .when(rate >= AMBER_FROM, F.lit("AMBER"))
            .otherwise(F.lit("RED")))


def at_risk_report(fact_orders: DataFrame, customers: DataFrame, products: DataFrame,
                   warehouses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open SLA-breaching orders with labels, highest value first."""
    f = fact_orders.where(F.col("sla_breach_flag")
                          & ~F.col("order_status_std").isin(list(CLOSED_ORDER_STATUSES)))
    f = f.join(current(customers).select("customer_sk", "customer_name", "city"), "customer_sk")
    f = f.join(current(products).select("product_sk", "product_name"), "product_sk")
    f = f.join(warehouses.select("warehouse_sk", "warehouse_name", "region"), "warehouse_sk")
    f = f.join(calendar.select("date_key", F.col("full_date").alias("order_date")), "date_key")
    return (f.select("order_id", "customer_name", "city", "product_name", "warehouse_name", "region",
                     "order_date", "order_value", "order_status_std")
            .orderBy(F.col("order_value").desc_nulls_last(), "order_id"))


def carrier_comparison(scorecard: DataFrame) -> DataFrame:
    """Scorecard with a performance band, in rank order."""
    return (scorecard.select("carrier_id", "carrier_name", "avg_on_time_rate", "avg_transit_days",
                             "total_deliveries", "performance_rank",
                             band(F.col("avg_on_time_rate")).alias("performance_status"))
            .orderBy("performance_rank", "carrier_id"))


def low_stock_report(fact_inventory: DataFrame, products: DataFrame, warehouses: DataFrame,
                     day: dt.date) -> DataFrame:
    """Rows below reorder threshold on ``day`` with labels, largest shortfall first."""
    f = fact_inventory.where((F.col("load_date") == date_lit(day)) & F.col("below_reorder"))
    f = f.join(current(products).select("product_sk", "product_name", "category"), "product_sk")
    f = f.join(warehouses.select("warehouse_sk", "warehouse_name", "region"), "warehouse_sk")
    return (f.select("product_id", "warehouse_id", "warehouse_sk", "warehouse_name", "region",
                     "product_name", "category", "stock_on_hand", "reorder_threshold",
                     "stock_vs_threshold", "units_received", "units_dispatched")
            .orderBy("stock_vs_threshold", "product_id", "warehouse_id"))


def monthly_fulfilment(kpi: DataFrame) -> DataFrame:
    """Fulfilment KPI without total value; newest month first, then region."""
    return (kpi.select("year", "month", "region", "total_orders", "fulfilled_orders",
                       "fulfilment_rate", "revenue_at_risk")
            .orderBy(F.col("year").desc(), F.col("month").desc(), F.col("region").asc()))


def _mean_double(h_sum: str, n: str) -> F.Column:
    """Mean of two-place values from summed hundredths, as a double (order-independent)."""
    return F.when(F.col(n) > 0, F.col(h_sum).cast("double") / F.col(n) / 100.0)


def transit_analysis(fact_shipments: DataFrame) -> DataFrame:
    """Delivered events by carrier name and region, worst on-time share first."""
    g = delivered(fact_shipments).groupBy("carrier_name", "region").agg(
        F.count("shipment_id").alias("total_shipments"),
        F.sum(hundredths("transit_days")).alias("_h"),
        F.count("transit_days").alias("_n"),
        F.count_if(~F.col("sla_breached")).alias("on_time"),
        F.count_if(F.col("sla_breached")).alias("breached"),
    )
    return (g.select("carrier_name", "region", "total_shipments",
                     _mean_double("_h", "_n").alias("avg_transit_days"), "on_time", "breached",
                     pct_2dp("on_time", "total_shipments", 7).alias("on_time_pct"))
            .orderBy(F.col("on_time_pct").asc_nulls_first(), "carrier_name", "region"))


def daily_order_volume(fact_orders: DataFrame, calendar: DataFrame, as_of: dt.datetime,
                       days: int = 30) -> DataFrame:
    """Orders, value and units per day from ``days`` days before the run date onwards."""
    since = date_lit(as_of.date() - dt.timedelta(days=days))
    cal = calendar.where(F.col("full_date") >= since).select("date_key", "full_date", "day_of_week")
    f = fact_orders.join(cal, "date_key")
    return (f.groupBy("full_date", "day_of_week").agg(
        F.count("order_id").alias("order_count"),
        F.sum("order_value").cast("decimal(24,2)").alias("total_order_value"),
        F.sum(F.col("quantity").cast("long")).alias("total_units"),
    ).orderBy(F.col("full_date").desc()))


def inventory_turnover(fact_inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Dispatched units over mean stock by category, over every snapshot day."""
    f = fact_inventory.join(current(products).select("product_sk", "category"), "product_sk")
    g = f.groupBy("category").agg(
        F.sum(F.col("units_dispatched").cast("long")).alias("total_dispatched"),
        F.sum(F.col("stock_on_hand").cast("long")).alias("_s"),
        F.count("stock_on_hand").alias("_n"),
    )
    avg_stock = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    ratio = F.when(avg_stock != 0, F.round(F.col("total_dispatched").cast("double") / avg_stock, 4))
    return (g.select("category", "total_dispatched", avg_stock.alias("avg_stock"),
                     ratio.alias("turnover_ratio"))
            .orderBy(F.col("turnover_ratio").desc_nulls_last(), "category"))


def order_status_summary(fact_orders: DataFrame) -> DataFrame:
    """Orders and SLA breaches per standard status."""
    return fact_orders.groupBy("order_status_std").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("sla_breach_flag")).alias("breaches"),
    )


def stock_movement_daily(fact_inventory: DataFrame) -> DataFrame:
    """Stock level, inbound and outbound units per warehouse and day."""
    return fact_inventory.groupBy("warehouse_id", "date_key").agg(
        F.sum(F.col("stock_on_hand").cast("long")).alias("stock_level"),
        F.sum(F.col("units_received").cast("long")).alias("units_in"),
        F.sum(F.col("units_dispatched").cast("long")).alias("units_out"),
        F.count(F.lit(1)).alias("products"),
    )


def carrier_zone_performance(shipments: DataFrame) -> DataFrame:
    """On-time rate and mean transit of delivered events by carrier and zone."""
    g = delivered(shipments).groupBy("carrier_id", "carrier_zone").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~F.col("sla_breached")).alias("_on_time"),
        F.sum(hundredths("transit_days")).alias("_h"),
        F.count("transit_days").alias("_n"),
    )
    return g.select("carrier_id", "carrier_zone", "deliveries",
                    pct_2dp("_on_time", "deliveries").alias("on_time_rate"),
                    _mean_double("_h", "_n").alias("avg_transit_days"))
