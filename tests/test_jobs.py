"""Scheduled jobs: reruns change nothing, a stopped run resumes to the clean result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlake.params import RunParams
from freightlake.plans.jobs import Warehouse
from freightlake.session import fresh_folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_refresh_rerun_and_restart(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    params = RunParams()
    clean = Warehouse(spark, fresh_folder(spark, "t-daily"), base)
    first = _rows(clean.daily_refresh(params))
    audit_before = clean.raw.audit_log().count()
    assert _rows(clean.daily_refresh(params)) == first
    assert clean.raw.audit_log().count() == audit_before
    cur = clean.dim("customer")
    assert cur.where("is_current").groupBy("customer_id").count().where("count > 1").count() == 0
    assert cur.select("customer_sk").distinct().count() == cur.count()

    stopped = Warehouse(spark, fresh_folder(spark, "t-restart"), base)
    for name, step in stopped.daily_steps(params):
        step()
        if name == "shipments":
            break
    assert _rows(stopped.daily_refresh(params)) == first
    assert _rows(stopped.read("gold", "kpi_carrier_scorecard")) == _rows(clean.read("gold", "kpi_carrier_scorecard"))


def test_raw_ingest_is_exactly_once_across_run_times(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, fresh_folder(spark, "t-raw"), base)
    early = RunParams(load_date=dt.date(2026, 3, 1))
    n1 = wh.ingest(early, tables=("order_feed",))["order_feed"]
    n2 = wh.ingest(RunParams(), tables=("order_feed",))["order_feed"]
    assert wh.ingest(RunParams(), tables=("order_feed",))["order_feed"] == 0
    total = spark.read.parquet(f"{base}/order_feed.parquet").where(
        F.col("landed_at") <= F.lit("2026-07-08 06:00:00").cast("timestamp_ntz")).count()
    assert n1 + n2 == total
    assert wh.raw.table("orders").count() == total


def test_older_load_slices_untouched(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, fresh_folder(spark, "t-slices"), base)
    day1 = RunParams(load_date=dt.date(2026, 7, 7))
    wh.ingest(day1)
    wh.refresh_dimensions(day1)
    wh.refresh_orders(day1)
    before = _rows(wh.slice(day1, "silver", "orders"))
    day2 = RunParams()
    wh.ingest(day2)
    wh.refresh_orders(day2)
    assert _rows(wh.slice(day1, "silver", "orders")) == before
    assert wh.slice(day2, "silver", "orders").count() > 0


def test_incremental_orders_equal_a_full_rebuild(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    final = RunParams()
    step = Warehouse(spark, fresh_folder(spark, "t-incr"), base)
    for day in (dt.date(2026, 5, 1), dt.date(2026, 7, 1), final.load_date):
        p = RunParams(load_date=day)
        step.ingest(p, tables=("order_feed",))
        step.refresh_orders(p)
    once = Warehouse(spark, fresh_folder(spark, "t-full"), base)
    once.ingest(final, tables=("order_feed",))
    once.refresh_orders(final)
    for table in (("silver", "orders"), ("silver", "orders_at_risk"), ("silver", "_quarantine", "orders")):
        assert _rows(step.slice(final, *table)) == _rows(once.slice(final, *table)), table
    # Replaying an earlier run time after later runs were folded in rebuilds from the raw table.
    early = RunParams(load_date=dt.date(2026, 5, 1))
    step.refresh_orders(early)
    fresh = Warehouse(spark, fresh_folder(spark, "t-early"), base)
    fresh.ingest(early, tables=("order_feed",))
    fresh.refresh_orders(early)
    assert _rows(step.slice(early, "silver", "orders")) == _rows(fresh.slice(early, "silver", "orders"))


def test_constraint_step_matches_the_query(spark, data_dir):
    from freightlake import queries
    base = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, fresh_folder(spark, "t-constraints"), base)
    wh.daily_refresh(RunParams())
    written = _rows(wh.read("gold", "_constraint_violations"))
    assert written == _rows(queries.gold_constraint_violations(spark, base))
    assert dict(wh.read("gold", "typed", "kpi_sla_compliance").dtypes)["total_deliveries"] == "int"


def test_observed_run_metrics_equal_the_metric_queries(spark, data_dir):
    from freightlake import queries
    base = f"{data_dir}/sf0.001"
    params = RunParams()
    wh = Warehouse(spark, fresh_folder(spark, "t-metrics"), base)
    wh.ingest(params)
    wh.refresh_dimensions(params)
    wh.refresh_orders(params)
    wh.refresh_shipments(params)
    for name, query in (("orders", queries.orders_run_metrics), ("shipments", queries.shipments_run_metrics)):
        want = query(spark, base)
        got = wh.run_metrics(name, params).select(*want.columns)
        assert _rows(got) == _rows(want), name


def test_raw_layer_refuses_changed_columns_and_logs_nothing(spark, data_dir):
    import pytest
    from freightlake.operators.sinks import SchemaRefused
    from freightlake.sources import landed
    base = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, fresh_folder(spark, "t-refuse"), base)
    early = RunParams(load_date=dt.date(2026, 2, 1))
    wh.ingest(early, tables=("carrier_extract",))
    before_rows, before_log = wh.raw.table("carrier_master").count(), wh.raw.audit_log().count()
    later = landed.read_landed(spark, base, "carrier_extract", RunParams().run_time).withColumn("extra", F.lit("x"))
    with pytest.raises(SchemaRefused):
        wh.raw.ingest(later, "carrier_master")
    assert wh.raw.table("carrier_master").count() == before_rows
    assert wh.raw.audit_log().count() == before_log
