"""Lazy wiring of the whole star schema from the landed source tables.

``StarBuild`` holds the logical plans of every layer for one load date and
run time, built on first use. Nothing is computed until an action runs, so a
report that needs only orders never scans the tracking events.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightlake.operators import sinks
from freightlake.params import DEFAULT_SNAPSHOT_DAY, RunParams
from freightlake.plans import dimensions as dims
from freightlake.plans import facts, inventory, kpis, orders, shipments
from freightlake.sources import landed


class StarBuild:
    """Every layer of one daily run, from landed tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str, params: RunParams | None = None,
                 snapshot_day: dt.date = DEFAULT_SNAPSHOT_DAY) -> None:
        self.spark = spark
        self.base = base
        self.params = params or RunParams()
        self.snapshot_day = snapshot_day

    def store(self, folder: str, *names: str) -> None:
        """Write the named tables below ``folder``; tables built on them then read them instead of computing them again."""
        for name in names:
            sinks.overwrite(getattr(self, name), f"{folder}/{name}")
            self.__dict__[name] = self.spark.read.parquet(f"{folder}/{name}")

    def landed(self, name: str) -> DataFrame:
        return landed.read_landed(self.spark, self.base, name, self.params.run_time)

    # Cleansed layer
    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.landed(landed.ORDER_FEED)

    @cached_property
    def silver_orders(self) -> orders.SilverOrders:
        return orders.silver_orders(self.raw_orders, self.params)

    @cached_property
    def cleansed_orders(self) -> DataFrame:
        return self.silver_orders.orders

    @cached_property
    def raw_tracking(self) -> DataFrame:
        return self.landed(landed.TRACKING_EVENTS)

    @cached_property
    def silver_shipments(self) -> DataFrame:
        return shipments.silver_shipments(self.raw_tracking, self.dim_carrier, self.params)

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return inventory.silver_inventory(self.landed(landed.STOCK_SNAPSHOTS), self.params)

    # Dimensions
    @cached_property
    def master(self) -> DataFrame:
        return self.landed(landed.MASTER_RECORDS)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.scd2_apply(self.master, dims.CUSTOMER)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.scd2_apply(self.master, dims.PRODUCT)

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return dims.dim_carrier_scd1(self.landed(landed.CARRIER_EXTRACT), self.params)

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return dims.dim_warehouse(landed.read_table(self.spark, self.base, landed.WAREHOUSE_LIST))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark)

    # Facts
    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.cleansed_orders, self.dim_customer, self.dim_product,
                                 self.dim_warehouse)

    @cached_property
    def fact_shipments(self) -> DataFrame:
        return facts.fact_shipments(self.silver_shipments, self.cleansed_orders,
                                    self.dim_customer, self.dim_product)

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return facts.fact_inventory(self.silver_inventory, self.dim_product, self.dim_warehouse)

    @cached_property
    def order_lines(self) -> DataFrame:
        return facts.order_lines(self.cleansed_orders, self.dim_warehouse)

    @cached_property
    def shipment_lines(self) -> DataFrame:
        return facts.shipment_lines(self.silver_shipments)

    # KPIs
    @cached_property
    def kpi_sla_compliance(self) -> DataFrame:
        return kpis.kpi_sla_compliance(self.shipment_lines)

    @cached_property
    def kpi_carrier_scorecard(self) -> DataFrame:
        return kpis.kpi_carrier_scorecard(self.kpi_sla_compliance)

    @cached_property
    def kpi_warehouse_stock(self) -> DataFrame:
        return kpis.kpi_warehouse_stock(self.fact_inventory, self.dim_warehouse, self.dim_product,
                                        self.snapshot_day)

    @cached_property
    def kpi_fulfilment_rate(self) -> DataFrame:
        return kpis.kpi_fulfilment_rate(self.order_lines, self.dim_warehouse)
