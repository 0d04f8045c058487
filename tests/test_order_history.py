"""Reports that follow orders through time match their reference SQL, and keep their promises on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connect
from freightlake import queries
from freightlake.params import RunParams
from freightlake.plans import order_history


@pytest.mark.parametrize("name", sorted(order_history.ORDER_HISTORY_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    got = getattr(queries, name)(spark, base)
    assert diff(got, duck_connect(base), order_history.ORDER_HISTORY_SQL[name]) == []


def test_every_order_is_in_the_tier_history_and_equal_loads_differ_in_nothing(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    total = queries.sales_by_tier_history(spark, base).agg(F.sum("orders")).first()[0]
    assert total == queries.silver_orders(spark, base).count()
    day = RunParams(dt.date(2026, 6, 1))
    assert queries.order_changes_between_loads(spark, base, day, day).count() == 0


def test_later_tier_change_moves_no_earlier_order(spark):
    day = dt.date
    tiers = spark.createDataFrame([("c", day(2026, 1, 1), day(2026, 3, 1), "GOLD"), ("c", day(2026, 3, 1), None, "BASIC")],
                                  "customer_id string, start_date date, end_date date, loyalty_tier string")
    rows = spark.createDataFrame([("c", day(2025, 12, 31)), ("c", day(2026, 2, 28)), ("c", day(2026, 3, 1)), ("C", day(2026, 3, 1))],
                                 "customer_id string, day date")
    found = order_history.valid_on(rows, tiers, "customer_id", "day", "loyalty_tier").collect()
    assert sorted(((r.customer_id, r.day.month, r.loyalty_tier) for r in found), key=str) == [
        ("C", 3, None), ("c", 12, None), ("c", 2, "GOLD"), ("c", 3, "BASIC")]


def test_shipment_seen_with_two_orders_counts_for_both(spark):
    placed = dt.datetime(2026, 1, 1)
    orders = spark.createDataFrame([(x, placed, None) for x in "abc"], "order_id string, order_placed_at timestamp_ntz, expected_delivery timestamp_ntz")
    tracking = spark.createDataFrame([("s1", "a"), ("s1", "b"), ("s1", "a"), ("s2", "b"), (None, "c"), ("s1", None)], "shipment_id string, order_id string")
    milestones = spark.createDataFrame([("s1", placed, dt.datetime(2026, 1, 3, 12)), ("s2", None, None)],
                                       "shipment_id string, pickup_ts timestamp_ntz, delivery_ts timestamp_ntz")
    found = {r.order_id: (r.shipments, r.lead_days and float(r.lead_days)) for r in order_history.order_to_delivery(orders, tracking, milestones).collect()}
    assert found == {"a": (1, 2.5), "b": (2, None), "c": (0, None)}
