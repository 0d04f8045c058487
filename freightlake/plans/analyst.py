"""The reporting tables in SQL: views under their declared names, and the analysts' standing queries.

After :func:`open_tables` any SQL text can use the tables of ``gold.GOLD_TABLES`` by
name, and the views of :data:`LABELLED`, in which facts already carry the readable
labels of their keys. Analysts need no joins of their own, and a label is looked up the same way in every
answer. The standing queries take the days they look at as the parameters
``:snapshot_day`` and ``:since``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import sinks
from freightlake.plans import gold

#: Views of facts with labels, in the order in which they build on each other.
LABELLED = {
    "current_products": "FROM dim_product |> WHERE is_current |> SELECT product_sk, product_id, product_name, category",
    "dated_orders": "FROM fact_orders |> JOIN dim_date USING (date_key)",
    "labelled_orders": """
FROM dated_orders
|> JOIN current_products USING (product_sk)
|> JOIN (FROM dim_customer |> WHERE is_current |> SELECT customer_sk, customer_name, city) USING (customer_sk)
|> JOIN (FROM dim_warehouse |> SELECT warehouse_sk, warehouse_name, region) USING (warehouse_sk)""",
    "stock_by_product": "FROM fact_inventory |> JOIN current_products USING (product_sk)",
}

AT_RISK_REPORT = """
FROM labelled_orders
|> WHERE sla_breach_flag AND order_status_std IN ('PENDING', 'SHIPPED', 'IN_TRANSIT')
|> SELECT order_id, customer_name, city, product_name, warehouse_name, region, full_date AS order_date, order_value, order_status_std
|> ORDER BY order_value DESC NULLS LAST, order_id"""

CARRIER_COMPARISON = """
FROM kpi_carrier_scorecard
|> EXTEND CASE WHEN avg_on_time_rate >= 95 THEN 'GREEN' WHEN avg_on_time_rate >= 85 THEN 'AMBER' ELSE 'RED' END AS performance_status
|> ORDER BY performance_rank, carrier_id"""

LOW_STOCK_REPORT = """
FROM stock_by_product
|> WHERE load_date = :snapshot_day AND below_reorder
|> JOIN (FROM dim_warehouse |> SELECT warehouse_sk, warehouse_id, warehouse_name, region) USING (warehouse_sk)
|> SELECT product_id, warehouse_id, warehouse_sk, warehouse_name, region, product_name, category,
          stock_on_hand, reorder_threshold, stock_vs_threshold, units_received, units_dispatched
|> ORDER BY stock_vs_threshold, product_id, warehouse_id"""

MONTHLY_FULFILMENT = """
FROM kpi_fulfilment_rate
|> DROP total_order_value
|> ORDER BY year DESC, month DESC, region"""

TRANSIT_ANALYSIS = """
FROM fact_shipments
|> WHERE event_type_std = 'DELIVERED'
|> AGGREGATE count(shipment_id) AS total_shipments, CAST(sum(transit_days) AS double) / count(transit_days) AS avg_transit_days,
             count_if(NOT sla_breached) AS on_time, count_if(sla_breached) AS breached
   GROUP BY carrier_name, region
|> EXTEND CAST(round(try_divide(100 * on_time, total_shipments), 2) AS decimal(7, 2)) AS on_time_pct
|> ORDER BY on_time_pct NULLS FIRST, carrier_name, region"""

DAILY_ORDER_VOLUME = """
FROM dated_orders
|> WHERE full_date >= :since
|> AGGREGATE count(order_id) AS order_count, sum(order_value) AS total_order_value, sum(quantity) AS total_units GROUP BY full_date, day_of_week
|> ORDER BY full_date DESC"""

INVENTORY_TURNOVER = """
FROM stock_by_product
|> AGGREGATE sum(units_dispatched) AS total_dispatched, avg(stock_on_hand) AS avg_stock GROUP BY category
|> EXTEND round(try_divide(total_dispatched, avg_stock), 4) AS turnover_ratio
|> ORDER BY turnover_ratio DESC NULLS LAST, category"""

ANALYST_QUERIES = {
    "at_risk_report": AT_RISK_REPORT, "carrier_comparison": CARRIER_COMPARISON, "low_stock_report": LOW_STOCK_REPORT,
    "monthly_fulfilment": MONTHLY_FULFILMENT, "transit_analysis": TRANSIT_ANALYSIS,
    "daily_order_volume": DAILY_ORDER_VOLUME, "inventory_turnover": INVENTORY_TURNOVER,
}


def open_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write typed copies of the reporting tables below ``folder``, and register each and the labelled facts as views."""
    for name, table in tables.items():
        path = f"{folder}/{name}"
        sinks.overwrite(gold.conform(table, name), path)
        spark.read.parquet(path).createOrReplaceTempView(name)
    for name, text in LABELLED.items():
        spark.sql(text).createOrReplaceTempView(name)


def answer(spark: SparkSession, name: str, run_time: dt.datetime, snapshot_day: dt.date) -> DataFrame:
    """The full answer of one of :data:`ANALYST_QUERIES`; order volume covers 30 days before the run."""
    days = {"snapshot_day": snapshot_day, "since": run_time.date() - dt.timedelta(days=30)}
    text = ANALYST_QUERIES[name]
    return spark.sql(text, args={k: v for k, v in days.items() if f":{k}" in text})


def row_counts(spark: SparkSession, run_time: dt.datetime, snapshot_day: dt.date) -> DataFrame:
    """One row per standing query with the number of rows in its answer."""
    counts = [answer(spark, name, run_time, snapshot_day).agg(F.lit(name).alias("query_name"), F.count(F.lit(1)).alias("rows"))
              for name in ANALYST_QUERIES]
    return reduce(DataFrame.unionByName, counts)
