"""Orders and events in buckets join without a shuffle and lose no event; small rows are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from compare import diff, duck_connect
from freightlake import queries
from freightlake.plans.by_order import OrderBuckets
from freightlake.plans.reference_sql import ORDERS_CTE, SHIPMENTS_CTE
from freightlake.session import fresh_folder

EVENTS_WITH_ORDERS_SQL = f"""WITH {ORDERS_CTE}, {SHIPMENTS_CTE}
SELECT s.shipment_id, s.order_id, s.carrier_id, s.event_type_std, s.event_timestamp, s.transit_days, s.sla_breached,
       o.customer_id, o.product_id, o.order_status_std, o.order_placed_at
FROM silver_shipments s LEFT JOIN silver_orders o ON s.order_id = o.order_id"""


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_events_equal_a_plain_join(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert diff(queries.orders_shipments_by_order_id(spark, base), duck_connect(base), EVENTS_WITH_ORDERS_SQL) == []


def test_join_moves_no_rows_and_hot_ids_are_kept_apart(spark, no_broadcast):
    ids = [f"o{i}" for i in range(40)]
    orders = spark.createDataFrame([(x, x.upper()) for x in ids], "order_id string, customer_id string")
    events = [*((x, i) for i, x in enumerate(ids)), *(("o1", 100 + i) for i in range(60)), *((None, 200 + i) for i in range(30)), ("gone", 300)]
    stored = OrderBuckets(spark, f"t_{uuid.uuid4().hex}", fresh_folder(spark, "by-order"))
    assert stored.store(orders, spark.createDataFrame(events, "order_id string, n int"), bucket_rows=40) == 4
    assert {r.order_id for r in stored.table("loose").collect()} == {None, "o1"}
    joined = stored.table("events").join(stored.table("orders"), "order_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    found = {(r.order_id, r.n, r.customer_id) for r in stored.events_with("customer_id").collect()}
    assert found == {(x, n, x.upper() if x in ids else None) for x, n in events}
