"""The declared reporting schema: types, NOT NULL, text lengths, defaults, primary keys.

Parquet honours none of these, so ``conform`` gives a table its declared types
(filling defaults for absent defaulted columns) and ``violations`` counts the
rows breaking each declared constraint: one aggregate per table, unpivoted
into one row per constraint.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    not_null: bool = False
    max_length: int | None = None
    default: object = None


def _v(name: str, n: int, not_null: bool = False) -> Col:
    return Col(name, "string", not_null, n)


# Declared reporting tables, in declaration order. VARCHAR(n) is a string with a length limit.
GOLD_TABLES: dict[str, list[Col]] = {
    "dim_customer": [
        Col("customer_sk", "bigint", True), _v("customer_id", 50, True), _v("customer_name", 200),
        _v("email", 200), _v("city", 100), _v("loyalty_tier", 50), Col("start_date", "date", True),
        Col("end_date", "date"), Col("is_current", "boolean", True, default=True),
    ],
    "dim_product": [
        Col("product_sk", "bigint", True), _v("product_id", 50, True), _v("product_name", 300),
        _v("category", 100), _v("sub_category", 100), Col("unit_price", "decimal(10,2)"),
        Col("start_date", "date", True), Col("end_date", "date"),
        Col("is_current", "boolean", True, default=True),
    ],
    "dim_carrier": [
        _v("carrier_id", 50, True), _v("carrier_name", 200), _v("carrier_type", 100), _v("region", 100),
        _v("contact_email", 200), Col("last_updated", "date"),
    ],
    "dim_warehouse": [
        Col("warehouse_sk", "bigint", True), _v("warehouse_id", 50, True), _v("warehouse_name", 200),
        _v("city", 100), _v("region", 100), _v("country", 100),
        Col("is_active", "boolean", True, default=True),
    ],
    "dim_date": [
        Col("date_key", "int", True), Col("full_date", "date", True), Col("year", "int", True),
        Col("quarter", "int", True), Col("month", "int", True), _v("month_name", 20, True),
        Col("week", "int", True), _v("day_of_week", 15, True), Col("is_weekend", "boolean", True),
    ],
    "fact_shipments": [
        _v("shipment_id", 50, True), _v("order_id", 50, True), _v("carrier_id", 50, True),
        _v("carrier_name", 200), _v("carrier_type", 100), _v("region", 100),
        Col("customer_sk", "bigint", True), Col("product_sk", "bigint", True), Col("date_key", "int", True),
        _v("event_type_std", 50, True), Col("event_timestamp", "timestamp_ntz"),
        Col("pickup_ts", "timestamp_ntz"), Col("delivery_ts", "timestamp_ntz"),
        Col("transit_days", "decimal(8,2)"), Col("sla_breached", "boolean", True, default=False),
        Col("load_date", "date", True),
    ],
    "fact_orders": [
        _v("order_id", 50, True), Col("customer_sk", "bigint", True), Col("product_sk", "bigint", True),
        Col("warehouse_sk", "bigint", True), Col("date_key", "int", True), Col("quantity", "int", True),
        Col("unit_price", "decimal(10,2)", True), Col("order_value", "decimal(14,2)", True),
        _v("order_status_std", 50, True), Col("sla_breach_flag", "boolean", True, default=False),
        Col("load_date", "date", True),
    ],
    "fact_inventory": [
        Col("product_sk", "bigint", True), Col("warehouse_sk", "bigint", True), Col("date_key", "int", True),
        Col("stock_on_hand", "int", True), Col("reorder_threshold", "int", True),
        Col("units_received", "int", True, default=0), Col("units_dispatched", "int", True, default=0),
        Col("net_movement", "int", True), Col("stock_vs_threshold", "int", True),
        Col("below_reorder", "boolean", True, default=False), Col("load_date", "date", True),
    ],
    "kpi_sla_compliance": [
        Col("year", "int", True), Col("month", "int", True), _v("carrier_id", 50, True),
        _v("carrier_name", 200), _v("region", 100), Col("total_deliveries", "int", True),
        Col("on_time_deliveries", "int", True), Col("avg_transit_days", "decimal(8,2)"),
        Col("sla_compliance_rate", "decimal(5,2)", True),
    ],
    "kpi_carrier_scorecard": [
        _v("carrier_id", 50, True), _v("carrier_name", 200), Col("avg_on_time_rate", "decimal(5,2)", True),
        Col("avg_transit_days", "decimal(8,2)"), Col("total_deliveries", "int", True),
        Col("performance_rank", "int", True),
    ],
    "kpi_warehouse_stock": [
        _v("warehouse_name", 200, True), _v("region", 100, True), _v("category", 100, True),
        Col("total_stock", "int", True), Col("total_threshold", "int", True),
        Col("sku_below_reorder", "int", True),
    ],
    "kpi_fulfilment_rate": [
        Col("year", "int", True), Col("month", "int", True), _v("region", 100, True),
        Col("total_orders", "int", True), Col("fulfilled_orders", "int", True),
        Col("total_order_value", "decimal(16,2)", True), Col("fulfilment_rate", "decimal(5,2)", True),
        Col("revenue_at_risk", "decimal(16,2)", True),
    ],
}

PRIMARY_KEYS = {"dim_carrier": "carrier_id", "dim_date": "date_key"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Typed copy of ``df`` in declared column order; absent defaulted columns get their default.

    Values that do not fit the declared type become NULL (and then count as
    NOT NULL violations where the column is mandatory) instead of failing.
    """
    cols = []
    for c in GOLD_TABLES[table]:
        if c.name in df.columns:
            cols.append(F.col(c.name).try_cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
    return df.select(*cols)


def _table_violations(table: str, typed: DataFrame) -> DataFrame:
    checks = []  # (column, rule, count expression)
    for c in GOLD_TABLES[table]:
        if c.not_null:
            checks.append((c.name, "not_null", F.count_if(F.col(c.name).isNull())))
        if c.max_length is not None:
            checks.append((c.name, "max_length", F.count_if(F.length(c.name) > c.max_length)))
    aggs = [expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)]
    row = typed.agg(*aggs)
    stacked = row.unpivot([], [f"c{i}" for i in range(len(checks))], "slot", "violations")
    labels = F.create_map(*[x for i, (col, rule, _) in enumerate(checks)
                            for x in (F.lit(f"c{i}"), F.struct(F.lit(col).alias("column_name"),
                                                               F.lit(rule).alias("rule")))])
    out = stacked.select(F.lit(table).alias("table_name"), labels[F.col("slot")].alias("_l"), "violations")
    out = out.select("table_name", "_l.column_name", "_l.rule", F.col("violations").cast("long"))
    if table in PRIMARY_KEYS:
        key = PRIMARY_KEYS[table]
        per_key = typed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0))
                          .cast("long").alias("violations"))
        out = out.unionByName(bad.select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                         F.lit("primary_key").alias("rule"), "violations"))
    return out


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint of the given tables: rows that break it."""
    parts = [_table_violations(name, conform(df, name)) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
