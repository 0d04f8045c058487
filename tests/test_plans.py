"""Plan shape: filters reach the scan, top-1 per key limits before the shuffle."""

from __future__ import annotations

from freightlake import queries
from freightlake.plans.orders import newest_valid_versions
from freightlake.plans.star import StarBuild
from freightlake.session import fresh_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_filter_is_pushed_to_parquet(spark, data_dir):
    plan = _plan(queries.silver_orders(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at" in plan


def test_latest_version_limits_before_shuffle(spark, data_dir):
    plan = _plan(queries.silver_orders(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = queries.order_status_vocabulary(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<order_status:string,landed_at:timestamp_ntz>" in plan


def test_milestones_aggregate_partially(spark, data_dir):
    plan = _plan(queries.shipment_milestones(spark, f"{data_dir}/sf0.001"))
    assert "partial_min" in plan and "partial_max" in plan


def test_cleansed_shipments_scan_events_once(spark, data_dir):
    plan = _plan(queries.silver_shipments(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]  # the operator tree; details of each node follow it
    assert tree.count("Scan parquet") == 2, "one scan of the events and one of the carriers"


def test_stored_tables_are_not_computed_again(spark, data_dir):
    star = StarBuild(spark, f"{data_dir}/sf0.001")
    star.store(fresh_folder(spark, "t-star"), "cleansed_orders", "silver_shipments")
    for table in (star.fact_orders, star.fact_shipments, star.kpi_fulfilment_rate, star.kpi_carrier_scorecard):
        assert not [f for f in table.inputFiles() if "order_feed" in f or "tracking_events" in f]


def test_latest_version_sorts_each_value_once(spark, data_dir):
    """Copies of the landing columns would make every row that the selection sorts wider."""
    df = newest_valid_versions(spark.read.parquet(f"{data_dir}/sf0.001/order_feed.parquet"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "landing_run#" in plan and "AS _landing_run" not in plan and "AS _landed_at" not in plan
