"""Boundary cases on small hand-built rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlake.functions.parsing import parse_iso_timestamp
from freightlake.functions.vocab import EVENT_TYPE_VOCABULARY, ORDER_STATUS_VOCABULARY, standardise
from freightlake.operators import sinks
from freightlake.params import RunParams
from freightlake.plans import dimensions as dims
from freightlake.plans import kpis, orders, reports, shipments
from freightlake.sources.incremental import WatermarkStore, extract_increment, select_after

A = dt.datetime(2026, 7, 8, 6, 0, 0)
RUN = RunParams()


def test_status_vocabulary(spark):
    df = spark.createDataFrame([("shp",), (" SHP",), ("in transit",), ("HOLD",), (None,), ("can",)], "s string")
    got = [r[0] for r in df.select(standardise("s", ORDER_STATUS_VOCABULARY)).collect()]
    assert got == ["SHIPPED", "UNKNOWN", "IN_TRANSIT", "UNKNOWN", "UNKNOWN", "CANCELLED"]


def test_event_vocabulary(spark):
    df = spark.createDataFrame([("OUT_FOR_DELIVERY",), (None,), ("pickup",), (" DEL",), ("out_for_del",)], "s string")
    got = [r[0] for r in df.select(standardise("s", EVENT_TYPE_VOCABULARY)).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "PICKED_UP", "UNKNOWN", "OUT_FOR_DELIVERY"]


def test_time_parsing(spark):
    df = spark.createDataFrame([("2026-06-22T03:39:53.190",), ("2026-06-22 03:39:53",), ("22/06/2026 03:39",),
                                (" 2026-06-22 03:39:53",), ("2026-02-30 00:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2026, 6, 22, 3, 39, 53, 190000)
    assert got[1] == dt.datetime(2026, 6, 22, 3, 39, 53)
    assert got[2:] == [None, None, None, None]


def test_scorecard_is_unweighted_and_ranks_with_gaps(spark):
    kpi = spark.createDataFrame([
        (2026, 1, "K1", "A", "N", 1, 1, Decimal("1.00"), Decimal("100.00")),
        (2026, 2, "K1", "A", "N", 9, 0, Decimal("6.00"), Decimal("0.00")),
        (2026, 1, "K2", "B", "N", 1, 1, None, Decimal("99.00")),
        (2026, 1, "K3", "C", "N", 1, 1, None, Decimal("99.00")),
        (2026, 1, "K4", "D", "N", 1, 1, None, Decimal("90.00")),
    ], "year int, month int, carrier_id string, carrier_name string, region string, total_deliveries long, "
       "on_time_deliveries long, avg_transit_days decimal(8,2), sla_compliance_rate decimal(5,2)")
    sc = {r.carrier_id: r for r in kpis.kpi_carrier_scorecard(kpi).collect()}
    assert sc["K1"].avg_on_time_rate == Decimal("50.00")
    assert sc["K1"].total_deliveries == 10
    assert sc["K1"].avg_transit_days == Decimal("3.50")
    assert [sc[k].performance_rank for k in ("K2", "K3", "K4", "K1")] == [1, 1, 3, 4]


def test_bands(spark):
    df = spark.createDataFrame([(Decimal("95.00"),), (Decimal("94.99"),), (Decimal("85.00"),), (Decimal("84.99"),)],
                               "r decimal(5,2)")
    assert [r[0] for r in df.select(reports.band(F.col("r"))).collect()] == ["GREEN", "AMBER", "AMBER", "RED"]


def test_fulfilment_revenue_at_risk(spark):
    fo = spark.createDataFrame([("O1", 1, 20260701, Decimal("10.00"), "DELIVERED"),
                                ("O2", 1, 20260702, Decimal("90.00"), "PENDING")],
                               "order_id string, warehouse_sk long, date_key int, order_value decimal(14,2), "
                               "order_status_std string")
    wh = spark.createDataFrame([(1, "NORTH")], "warehouse_sk long, region string")
    r = kpis.kpi_fulfilment_rate(fo, wh).collect()[0]
    assert (r.fulfilment_rate, r.revenue_at_risk, r.total_order_value) == (Decimal("50.00"), Decimal("50.00"),
                                                                           Decimal("100.00"))


def test_daily_volume_window_edges(spark):
    fo = spark.createDataFrame([("O30", 20260608, Decimal("1.00"), 1), ("O31", 20260607, Decimal("1.00"), 1)],
                               "order_id string, date_key int, order_value decimal(14,2), quantity int")
    got = reports.daily_order_volume(fo, dims.dim_date(spark), A).collect()
    assert [r.full_date for r in got] == [dt.date(2026, 6, 8)]


def test_turnover_null_when_mean_stock_zero(spark):
    fi = spark.createDataFrame([(1, 5, 0), (1, 3, 0)], "product_sk long, units_dispatched int, stock_on_hand int")
    prod = spark.createDataFrame([(1, "cat", True)], "product_sk long, category string, is_current boolean")
    r = reports.inventory_turnover(fi, prod).collect()[0]
    assert r.avg_stock == 0.0 and r.turnover_ratio is None and r.total_dispatched == 8


def test_replace_slice_keeps_other_slices(spark, tmp_path):
    path = str(tmp_path / "t")
    for d in ("2026-06-28", "2026-06-29"):
        df = spark.createDataFrame([(1, d), (2, d)], "v int, load_date string").withColumn("load_date", F.to_date("load_date"))
        sinks.replace_slice(df, path, "load_date", d)
    empty = spark.createDataFrame([], "v int, load_date date")
    sinks.replace_slice(empty, path, "load_date", "2026-06-29")
    counts = {str(r[0]): r[1] for r in sinks.read_table(spark, path).groupBy("load_date").count().collect()}
    assert counts == {"2026-06-28": 2}
    bad = spark.createDataFrame([(1, dt.date(2026, 6, 27))], "v int, load_date date")
    with pytest.raises(Exception):
        sinks.replace_slice(bad, path, "load_date", "2026-06-28")


def test_new_column_refused_then_absorbed(spark, tmp_path):
    path = str(tmp_path / "raw")
    old = spark.createDataFrame([("a", "r1")], "x string, run string")
    sinks.append_runs(spark, old, path, ["run"])
    new = spark.createDataFrame([("b", "z", "r2")], "x string, promo string, run string")
    with pytest.raises(sinks.SchemaRefused):
        sinks.append_runs(spark, new, path, ["run"])
    merged = sinks.evolve(spark.read.parquet(path), new)
    assert sorted((r.x, r.promo) for r in merged.collect()) == [("a", None), ("b", "z")]


def test_watermark_excludes_the_mark_and_stays_when_nothing_new(spark, tmp_path):
    since = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([(since,), (since + dt.timedelta(seconds=1),)], "t timestamp_ntz")
    assert select_after(df, "t", since).count() == 1
    store = WatermarkStore(spark, str(tmp_path / "marks"))
    rows, mark = extract_increment(spark, df, "t", store, "x", since)
    assert rows.count() == 1 and mark == since + dt.timedelta(seconds=1)
    rows2, mark2 = extract_increment(spark, df, "t", store, "x", since)
    assert rows2.count() == 0 and mark2 == mark


def test_warehouse_keys_are_kept_across_runs(spark):
    cols = "warehouse_id string, warehouse_name string, city string, region string, country string, " \
           "is_active boolean, updated_at timestamp_ntz"
    first = spark.createDataFrame([("WH-B", "B", "b", "N", "X", True, dt.datetime(2026, 1, 1))], cols)
    d1 = dims.dim_warehouse(first)
    d1 = spark.createDataFrame(d1.collect(), d1.schema)
    second = first.unionByName(spark.createDataFrame(
        [("WH-A", "A", "a", "S", "X", True, dt.datetime(2026, 2, 1)),
         ("WH-B", "B2", "b", "N", "X", False, dt.datetime(2026, 3, 1))], cols))
    d2 = {r.warehouse_id: r for r in dims.dim_warehouse(second, d1).collect()}
    assert d2["WH-B"].warehouse_sk == d1.collect()[0].warehouse_sk and d2["WH-B"].warehouse_name == "B2"
    assert d2["WH-A"].warehouse_sk != d2["WH-B"].warehouse_sk
