"""Named queries: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder of landed source tables. Defaults follow the daily run:
load date 2026-07-08, run time 06:00 that day, snapshot day 2026-06-30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.parsing import parse_iso_timestamp
from freightlake.functions.vocab import EVENT_TYPE_VOCABULARY, ORDER_STATUS_VOCABULARY, standardise
from freightlake.operators import sinks
from freightlake.operators.dedupe import merge_copies
from freightlake.params import DEFAULT_SNAPSHOT_DAY, DEFAULT_WATERMARK, RunParams
from freightlake.plans import analyst, bronze, gold, inventory, kpis, order_history, reports, shipments, transit
from freightlake.plans import dimensions as dims
from freightlake.plans import orders as order_plans
from freightlake.plans.by_order import OrderBuckets
from freightlake.plans.carrier_figures import CarrierFigures
from freightlake.plans.jobs import Warehouse
from freightlake.plans.star import StarBuild
from freightlake.session import fresh_folder
from freightlake.sources import landed
from freightlake.sources.incremental import WatermarkStore, extract_increment
from freightlake.streaming.sla_alerts import run_alerts


def _star(spark: SparkSession, base: str) -> StarBuild:
    return StarBuild(spark, base, RunParams())


# Cleansed layer

def silver_orders(spark: SparkSession, base: str) -> DataFrame:
    """Validated, deduplicated, standardised and SLA-flagged orders for the load date."""
    return _star(spark, base).silver_orders.orders


def orders_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected order rows with reason and time."""
    return _star(spark, base).silver_orders.quarantine


def orders_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Open orders past the 48-hour SLA at run time."""
    return _star(spark, base).silver_orders.at_risk


def orders_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of one cleansed-orders run."""
    s = _star(spark, base)
    return order_plans.orders_run_metrics(s.raw_orders, s.silver_orders.orders, s.params)


def silver_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Standardised tracking events with milestones, carrier attributes and SLA."""
    return _star(spark, base).silver_shipments


def shipment_milestones(spark: SparkSession, base: str) -> DataFrame:
    """One row per shipment: first pickup, last delivery, transit days, breach, delivery scans."""
    s = _star(spark, base)
    return shipments.milestones(shipments.standardise_events(s.raw_tracking))


def shipments_run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of one cleansed-shipments run."""
    return shipments.shipments_run_metrics(_star(spark, base).silver_shipments)


def silver_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Latest daily stock rows with recomputed closing stock."""
    return _star(spark, base).silver_inventory


def dedupe_order_events(spark: SparkSession, base: str) -> DataFrame:
    """The order feed reduced to one row per order and parsed event time, with copy counts."""
    raw = _star(spark, base).raw_orders.withColumn("event_timestamp", parse_iso_timestamp("event_timestamp"))
    return merge_copies(raw, ["order_id", "event_timestamp"], ["order_updated_at", "landed_at", "landing_run"],
                        ["order_status", "order_updated_at", "landing_run"], "rows_merged")


def order_status_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Each raw status spelling, its standard status and its row count."""
    raw = _star(spark, base).raw_orders
    return (raw.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
            .select("order_status", standardise("order_status", ORDER_STATUS_VOCABULARY).alias("order_status_std"),
                    "rows"))


def event_type_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Each raw event type spelling, its standard type and its row count."""
    raw = _star(spark, base).raw_tracking
    return (raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("event_type", standardise("event_type", EVENT_TYPE_VOCABULARY).alias("event_type_std"),
                    "rows"))


# Dimensions

def dim_customer_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Customer dimension with type 2 history of city and loyalty tier."""
    return _star(spark, base).dim_customer


def dim_product_scd2(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension with type 2 history of category and unit price."""
    return _star(spark, base).dim_product


def dim_carrier_scd1(spark: SparkSession, base: str) -> DataFrame:
    """Latest attributes of every carrier ever extracted."""
    return _star(spark, base).dim_carrier


def dim_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each warehouse with a surrogate key."""
    return _star(spark, base).dim_warehouse


def master_change_classes(spark: SparkSession, base: str) -> DataFrame:
    """New, changed, ignored or unchanged per master-data batch and key."""
    master = _star(spark, base).master
    return dims.change_classes(master, dims.CUSTOMER).unionByName(dims.change_classes(master, dims.PRODUCT))


# Facts and KPIs

def fact_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order fact with current dimension keys."""
    return _star(spark, base).fact_orders


def fact_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Shipment event fact with keys reached through the order."""
    return _star(spark, base).fact_shipments


def fact_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Daily stock fact, one slice per snapshot day."""
    return _star(spark, base).fact_inventory


def kpi_sla_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Monthly delivery SLA compliance per carrier."""
    return _star(spark, base).kpi_sla_compliance


def kpi_carrier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Carrier scorecard with global rank."""
    return _star(spark, base).kpi_carrier_scorecard


def kpi_warehouse_stock(spark: SparkSession, base: str) -> DataFrame:
    """Stock health per warehouse, region and category on the snapshot day."""
    return _star(spark, base).kpi_warehouse_stock


def kpi_fulfilment_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly fulfilment and revenue at risk per region."""
    return _star(spark, base).kpi_fulfilment_rate


# Reports

def at_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Open SLA-breaching orders with labels, highest value first."""
    s = _star(spark, base)
    return reports.at_risk_report(s.fact_orders, s.dim_customer, s.dim_product, s.dim_warehouse, s.dim_date)


def carrier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Carrier scorecard with GREEN, AMBER or RED band."""
    return reports.carrier_comparison(_star(spark, base).kpi_carrier_scorecard)


def low_stock_report(spark: SparkSession, base: str) -> DataFrame:
    """Stock rows below threshold on the snapshot day, largest shortfall first."""
    s = _star(spark, base)
    return reports.low_stock_report(s.fact_inventory, s.dim_product, s.dim_warehouse, s.snapshot_day)


def monthly_fulfilment(spark: SparkSession, base: str) -> DataFrame:
    """Monthly fulfilment by region, newest month first."""
    return reports.monthly_fulfilment(_star(spark, base).kpi_fulfilment_rate)


def transit_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Delivered shipments by carrier name and region, worst first."""
    return reports.transit_analysis(_star(spark, base).shipment_lines)


def daily_order_volume(spark: SparkSession, base: str) -> DataFrame:
    """Orders, value and units per day over the last 30 days."""
    s = _star(spark, base)
    return reports.daily_order_volume(s.order_lines, s.dim_date, s.params.run_time)


def inventory_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Turnover per product category over all snapshots."""
    s = _star(spark, base)
    return reports.inventory_turnover(s.fact_inventory, s.dim_product)


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Orders and breaches per standard status."""
    return reports.order_status_summary(_star(spark, base).order_lines)


def stock_movement_daily(spark: SparkSession, base: str) -> DataFrame:
    """Stock level and movements per warehouse and day."""
    return reports.stock_movement_daily(_star(spark, base).fact_inventory)


def carrier_zone_performance(spark: SparkSession, base: str) -> DataFrame:
    """On-time rate and mean transit by carrier and zone."""
    return reports.carrier_zone_performance(_star(spark, base).silver_shipments)


def daily_sla_compliance(spark: SparkSession, base: str) -> DataFrame:
    """SLA compliance per carrier and day."""
    return kpis.daily_sla_compliance(_star(spark, base).shipment_lines)



# Raw layer and scheduled jobs. Each call works in a fresh folder under the
# session's checkpoint folder, so the result reflects exactly one clean run.

def _warehouse(spark: SparkSession, base: str, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label), base)


def _bronze(spark: SparkSession, base: str, table: str) -> DataFrame:
    wh = _warehouse(spark, base, f"bronze-{table}")
    params = RunParams()
    wh.ingest(params, tables=(table,))
    return wh.raw.table(bronze.SOURCE_SYSTEMS[table])


def bronze_orders(spark: SparkSession, base: str) -> DataFrame:
    """Raw order table after ingesting every landed run once, with audit columns."""
    return _bronze(spark, base, landed.ORDER_FEED)


def bronze_tracking(spark: SparkSession, base: str) -> DataFrame:
    """Raw tracking table after ingesting every landed run once."""
    return _bronze(spark, base, landed.TRACKING_EVENTS)


def bronze_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Raw inventory table after ingesting every landed run once."""
    return _bronze(spark, base, landed.STOCK_SNAPSHOTS)


def bronze_carriers(spark: SparkSession, base: str) -> DataFrame:
    """Raw carrier table after ingesting every landed run once."""
    return _bronze(spark, base, landed.CARRIER_EXTRACT)


def bronze_master_data(spark: SparkSession, base: str) -> DataFrame:
    """Raw master-data table after ingesting every landed run once."""
    return _bronze(spark, base, landed.MASTER_RECORDS)


def bronze_audit_log(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows of ingesting all five sources: one per source and landing run."""
    wh = _warehouse(spark, base, "bronze-audit")
    wh.ingest(RunParams())
    return wh.raw.audit_log()


def raw_run_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Scheduled landings of the five sources that the audit log lacks at the default run time."""
    return bronze.run_gaps(bronze_audit_log(spark, base), RunParams().run_time)


def incremental_orders_extract(spark: SparkSession, base: str) -> DataFrame:
    """Order records updated after the stored mark (default 2026-06-01); the next mark is stored."""
    root = fresh_folder(spark, "orders-extract")
    store = WatermarkStore(spark, f"{root}/watermarks")
    feed = landed.read_table(spark, base, landed.ORDER_FEED).drop("landed_at")
    rows, _ = extract_increment(spark, feed, "order_updated_at", store, "order_feed", DEFAULT_WATERMARK,
                                landing=f"{root}/landed")
    return rows


def daily_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Daily job for the default load date: rows written per table."""
    return _warehouse(spark, base, "daily").daily_refresh(RunParams())


def order_refresh_4h(spark: SparkSession, base: str) -> DataFrame:
    """Four-hourly order job at the default run time: rows written per table."""
    return _warehouse(spark, base, "orders-4h").order_refresh(RunParams())


def weekly_dimension_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Weekly dimension job: rows and current rows per dimension."""
    return _warehouse(spark, base, "weekly").weekly_dimension_refresh(RunParams())


def backfill_load_dates(spark: SparkSession, base: str) -> DataFrame:
    """Daily job replayed for each load date of the last three days up to the default load date."""
    last = RunParams().load_date
    return _warehouse(spark, base, "backfill").backfill(last - dt.timedelta(days=2), last)


def publish_gold_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Dimensions cast to declared reporting types and published; rows per table."""
    wh = _warehouse(spark, base, "publish")
    params = RunParams()
    wh.ingest(params, tables=(landed.CARRIER_EXTRACT, landed.MASTER_RECORDS))
    wh.refresh_dimensions(params)
    return wh.publish_gold_dimensions(params)


def _reporting_tables(star: StarBuild) -> dict[str, DataFrame]:
    return {name: getattr(star, name) for name in gold.GOLD_TABLES}


def gold_constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each declared NOT NULL, length and primary-key constraint of the reporting tables."""
    return gold.violations(_reporting_tables(_star(spark, base)))


def analyst_sql(spark: SparkSession, base: str) -> DataFrame:
    """Write the reporting tables, open them to SQL by name, and count the rows of each analyst query."""
    star, root = _star(spark, base), fresh_folder(spark, "reporting")
    star.store(f"{root}/shared", "dim_customer", "dim_product", "dim_carrier", "dim_warehouse", "cleansed_orders", "silver_shipments", "fact_inventory")
    analyst.open_tables(spark, _reporting_tables(star), root)
    return analyst.row_counts(spark, RunParams().run_time, DEFAULT_SNAPSHOT_DAY)


def replace_load_date(spark: SparkSession, base: str) -> DataFrame:
    """Three cleansed-order slices, then one replaced by a later run; rows per load date."""
    root = fresh_folder(spark, "replace-load")
    table = f"{root}/silver_orders"
    for day in (dt.date(2026, 6, 28), dt.date(2026, 6, 29), dt.date(2026, 6, 30)):
        params = RunParams(load_date=day)
        raw = landed.read_landed(spark, base, landed.ORDER_FEED, params.run_time)
        sinks.replace_slice(order_plans.cleanse_orders(raw, params), table, "load_date", day.isoformat())
    later = RunParams(load_date=dt.date(2026, 6, 29), as_of=dt.datetime(2026, 7, 8, 6, 0, 0))
    raw = landed.read_landed(spark, base, landed.ORDER_FEED, later.run_time)
    sinks.replace_slice(order_plans.cleanse_orders(raw, later), table, "load_date", "2026-06-29")
    return sinks.read_table(spark, table).groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"))


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Latest stock rows whose stock on hand or opening does not reconcile."""
    return inventory.stock_reconciliation(inventory.latest_stock_rows(_star(spark, base).landed(landed.STOCK_SNAPSHOTS)))


def late_tracking_lines(spark: SparkSession, base: str) -> DataFrame:
    """Tracking lines landed more than a day after their event, per carrier and landing day."""
    return shipments.late_tracking_lines(_star(spark, base).raw_tracking)


def order_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Order status changes that go backwards in the lifecycle or leave a final status."""
    return order_plans.status_transitions(dedupe_order_events(spark, base))


# Orders through time. The caller may set load dates and run times.

def sales_by_tier_history(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """Monthly orders and value by the loyalty tier and category that were valid when each order was placed."""
    s = StarBuild(spark, base, params)
    return order_history.sales_by_tier(s.silver_orders.orders, s.dim_customer, s.dim_product)


def order_changes_between_loads(spark: SparkSession, base: str, before: RunParams = RunParams(dt.date(2026, 6, 29)),
                                after: RunParams = RunParams(dt.date(2026, 6, 30))) -> DataFrame:
    """New orders and those whose status or SLA flag changed between two loads."""
    return order_history.changes_between(landed.read_landed(spark, base, landed.ORDER_FEED, after.run_time), before, after)


def order_to_delivery(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """Every order from placement through its shipments to delivery, with lead time and whether the promise was kept."""
    s = StarBuild(spark, base, params)
    milestones = shipments.milestones(shipments.standardise_events(s.raw_tracking))
    return order_history.order_to_delivery(s.silver_orders.orders, s.raw_tracking, milestones)


def unmatched_references(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """Ids that orders and shipments refer to but no dimension or order holds."""
    s = StarBuild(spark, base, params)
    held = {"customer": s.dim_customer.where("is_current").select("customer_id"), "product": s.dim_product.where("is_current").select("product_id"),
            "warehouse": s.dim_warehouse.select("warehouse_id"), "carrier": s.dim_carrier.select("carrier_id"),
            "order": s.silver_orders.orders.select("order_id")}
    return order_history.unmatched_references(s.silver_orders.orders, s.raw_tracking, held)


def sla_alert_log(spark: SparkSession, base: str, run_time: dt.datetime = RunParams().run_time) -> DataFrame:
    """One alert per open order before its SLA runs out, from the order feed read as a stream."""
    feed = landed.table_path(base, landed.ORDER_FEED)
    # As a pattern, since a stream takes a single file only so.
    return run_alerts(spark, f"{feed}*", spark.read.parquet(feed).schema, fresh_folder(spark, "sla-alerts"), run_time)


def carrier_kpi_restatement(spark: SparkSession, base: str, published: RunParams = RunParams(dt.date(2026, 6, 1)),
                            after: RunParams = RunParams()) -> DataFrame:
    """Daily and monthly carrier figures, published at one load and refreshed at a later one, and which of them changed."""
    figures = CarrierFigures(spark, fresh_folder(spark, "carrier-figures"))
    tracking = landed.read_table(spark, base, landed.TRACKING_EVENTS)
    for load in (published, after):
        figures.refresh(tracking, load.run_time)
    return figures.restatement(published.run_time, after.run_time)


def orders_shipments_by_order_id(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """Store cleansed orders and shipment events in buckets by order; every event with its order's ids, status and time."""
    s, root = StarBuild(spark, base, params), fresh_folder(spark, "by-order")
    stored = OrderBuckets(spark, root.rsplit("/", 1)[-1].replace("-", "_"), root)
    events = s.silver_shipments.select("shipment_id", "order_id", "carrier_id", "event_type_std", "event_timestamp", "transit_days", "sla_breached")
    stored.store(s.silver_orders.orders, events)
    return stored.events_with("customer_id", "product_id", "order_status_std", "order_placed_at")


def transit_leg_times(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """How long shipments take from each kind of scan to the next, per carrier."""
    return transit.leg_times(shipments.standardise_events(StarBuild(spark, base, params).raw_tracking))


def delivery_status_conflicts(spark: SparkSession, base: str, params: RunParams = RunParams()) -> DataFrame:
    """Orders whose status contradicts the scans of their shipments."""
    s = StarBuild(spark, base, params)
    return transit.status_conflicts(s.silver_orders.orders, s.raw_tracking, shipments.milestones(shipments.standardise_events(s.raw_tracking)))
