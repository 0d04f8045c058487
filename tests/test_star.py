"""Tables with surrogate keys: non-key columns against reference SQL, keys by their properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connect
from freightlake import queries
from freightlake.plans import reference_sql as R


def _sql(cte: str, body: str) -> str:
    return f"WITH {cte} {body}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_customer_dimension(spark, base):
    dim = queries.dim_customer_scd2(spark, base)
    sql = _sql(R.CUSTOMER_CTE, "SELECT customer_id, customer_name, email, city, loyalty_tier, start_date, end_date, "
                               "end_date IS NULL AS is_current FROM cust_dim")
    assert diff(dim, duck_connect(base), sql) == []
    assert dim.select("customer_sk").distinct().count() == dim.count()
    assert dim.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0


def test_product_dimension(spark, base):
    dim = queries.dim_product_scd2(spark, base)
    sql = _sql(R.PRODUCT_CTE, "SELECT product_id, product_name, category, sub_category, unit_price, start_date, "
                              "end_date, end_date IS NULL AS is_current FROM prod_dim")
    assert diff(dim, duck_connect(base), sql) == []
    assert dim.select("product_sk").distinct().count() == dim.count()


def test_warehouse_dimension(spark, base):
    dim = queries.dim_warehouse(spark, base)
    assert diff(dim, duck_connect(base), _sql(R.WAREHOUSE_CTE, "SELECT * FROM dim_wh")) == []
    assert dim.select("warehouse_sk").distinct().count() == dim.count()


def _keys_resolve(fact, dim, sk, natural, source, source_key):
    """Every fact key is the current version of the natural id the fact row came from."""
    cur = dim.where("is_current") if "is_current" in dim.columns else dim
    joined = (fact.join(source.select(source_key, natural).distinct(), source_key, "left")
              .join(cur.select(F.col(sk).alias("_sk"), F.col(natural).alias("_nat")), F.col(natural) == F.col("_nat"), "left"))
    return joined.where(~F.col(sk).eqNullSafe(F.col("_sk"))).count() == 0


def test_order_fact(spark, base):
    fact = queries.fact_orders(spark, base)
    sql = _sql(R.FACT_ORDERS_CTE, "SELECT order_id, date_key, quantity, unit_price, order_value, order_status_std, "
                                  "sla_breach_flag FROM fo")
    assert diff(fact, duck_connect(base), sql) == []
    orders = queries.silver_orders(spark, base)
    assert _keys_resolve(fact, queries.dim_customer_scd2(spark, base), "customer_sk", "customer_id", orders, "order_id")
    assert _keys_resolve(fact, queries.dim_product_scd2(spark, base), "product_sk", "product_id", orders, "order_id")
    assert _keys_resolve(fact, queries.dim_warehouse(spark, base), "warehouse_sk", "warehouse_id", orders, "order_id")


def test_shipment_fact(spark, base):
    fact = queries.fact_shipments(spark, base)
    cols = ", ".join(c for c in fact.columns if c not in ("customer_sk", "product_sk"))
    sql = _sql(R.SHIPMENTS_CTE, f"SELECT {cols} FROM ("
                                "SELECT *, CAST(strftime(event_timestamp, '%Y%m%d') AS INTEGER) AS date_key "
                                "FROM silver_shipments)")
    assert diff(fact, duck_connect(base), sql) == []
    assert fact.count() == queries.silver_shipments(spark, base).count()


def test_inventory_fact_and_low_stock(spark, base):
    fact = queries.fact_inventory(spark, base)
    cols = ("product_id, warehouse_id, date_key, stock_on_hand, reorder_threshold, units_received, units_dispatched, "
            "net_movement, stock_vs_threshold, below_reorder, load_date")
    assert diff(fact, duck_connect(base), _sql(R.FACT_INVENTORY_CTE, f"SELECT {cols} FROM fi")) == []
    low = queries.low_stock_report(spark, base)
    assert diff(low, duck_connect(base), R.LOW_STOCK_REPORT_SQL) == []
    wh = queries.dim_warehouse(spark, base)
    assert low.join(wh, ["warehouse_sk", "warehouse_id"], "left_anti").count() == 0
