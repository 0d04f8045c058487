"""Scheduled jobs over a warehouse folder: daily, four-hourly and weekly refreshes.

Layout under the warehouse root (all Parquet):

    raw/<source_system>/load=…/source_system=…            append-only raw tables, one folder per ingest
    raw/<source_system>/_lists                            folders in use and the runs they hold
    silver/orders, silver/orders_at_risk, silver/_quarantine/orders,
    silver/shipments, silver/inventory                    partitioned by load_date
    silver/dim_customer/v…, silver/dim_product/v…         one folder per dimension version
    silver/dim_warehouse/v…                               versions; issued keys are kept
    silver/dim_carrier                                    overwritten
    gold/fact_*                                           partitioned by load_date
    gold/kpi_*, gold/dim_*                                overwritten
    state/dim_versions, state/order_state, state/order_log, state/order_rejects,
    state/watermarks, state/run_metrics (counts observed while the slices are written)

Every step is idempotent, so a job that stopped part way is restarted by
running it again with the same load date and run time: raw runs already in
the audit log are skipped, dimension batches already applied are skipped,
load-date slices are replaced, and KPI tables are overwritten. Each step reads
its inputs back from the tables written before it, which also cuts lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from freightlake.operators import sinks
from freightlake.params import DEFAULT_SNAPSHOT_DAY, RunParams, ts_lit
from freightlake.plans import bronze, dimensions as dims, facts, gold, inventory, kpis, orders, shipments
from freightlake.sources import landed

ROWS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows_written", LongType())])
DAILY_TABLES = [
    "silver_orders", "orders_at_risk", "orders_quarantine", "silver_shipments", "silver_inventory",
    "dim_customer_scd2", "dim_product_scd2", "dim_carrier_scd1", "dim_warehouse", "dim_date",
    "fact_orders", "fact_shipments", "fact_inventory", "kpi_sla_compliance", "kpi_carrier_scorecard",
    "kpi_warehouse_stock", "kpi_fulfilment_rate",
]
VERSION_SCHEMA = StructType([StructField("entity", StringType()), StructField("version", LongType()),
                             StructField("path", StringType()), StructField("landing_run", StringType())])
ORDER_LOG_SCHEMA = StructType([StructField("version", LongType()), StructField("path", StringType()),
                               StructField("landing_run", StringType()), StructField("landed_at", TimestampNTZType())])


class Warehouse:
    """All tables of one deployment under ``root``, fed from landed tables under ``landing``."""

    def __init__(self, spark: SparkSession, root: str, landing: str,
                 snapshot_day: dt.date = DEFAULT_SNAPSHOT_DAY) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing
        self.snapshot_day = snapshot_day
        self.raw = bronze.RawLayer(spark, f"{self.root}/raw")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read(self, *parts: str) -> DataFrame:
        return sinks.read_table(self.spark, self.path(*parts))

    # Raw layer -----------------------------------------------------------
    def ingest(self, params: RunParams, tables=landed.LANDED_TABLES) -> dict[str, int]:
        """Ingest every landing run landed at or before A and not yet ingested."""
        return {t: self.raw.ingest_table(landed.table_path(self.landing, t), bronze.SOURCE_SYSTEMS[t], params.run_time) for t in tables}

    def raw_landed(self, table: str, params: RunParams) -> DataFrame:
        """A raw table as landed rows, limited to runs landed at or before A."""
        df = self.raw.table(bronze.SOURCE_SYSTEMS[table])
        if df is None:
            raise RuntimeError(f"no raw rows for {table}; run ingestion first")
        return bronze.as_landed(df.where(F.col("ingestion_timestamp") <= ts_lit(params.run_time)))

    # Dimensions ----------------------------------------------------------
    def _versions(self) -> DataFrame | None:
        return sinks.read_if_exists(self.spark, self.path("state", "dim_versions"), VERSION_SCHEMA)

    def current_dim(self, spec: dims.Scd2Spec | str) -> DataFrame | None:
        """The latest written version of a versioned dimension (customer, product or warehouse)."""
        entity = spec if isinstance(spec, str) else spec.entity
        versions = self._versions()
        if versions is None:
            return None
        latest = (versions.where(F.col("entity") == entity)
                  .orderBy(F.col("version").desc()).select("version", "path").limit(1).collect())
        if not latest:
            return None
        return self.spark.read.parquet(latest[0]["path"])

    def apply_master_batches(self, spec: dims.Scd2Spec, params: RunParams) -> None:
        """Apply master-data batches not yet applied, in order, writing a new dimension version."""
        master = self.raw_landed("master_records", params)
        versions = self._versions()
        version_no = 0
        if versions is not None:
            mine = versions.where(F.col("entity") == spec.entity)
            master = master.join(mine.select("landing_run"), "landing_run", "left_anti")
            version_no = mine.agg(F.max("version")).first()[0] or 0
        new_runs = [r["landing_run"] for r in master.select("landing_run").distinct().collect()]
        if not new_runs:
            return
        existing = self.current_dim(spec)
        dims.check_batch_order(self.spark, master, existing)
        nxt = dims.scd2_apply(master, spec, existing)
        target = self.path("silver", f"dim_{spec.entity}", f"v{version_no + 1:06d}-{uuid.uuid4().hex[:8]}")
        sinks.overwrite(nxt, target)
        rows = [(spec.entity, version_no + 1, target, r) for r in new_runs]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).write.mode("append").parquet(self.path("state", "dim_versions"))

    def refresh_dimensions(self, params: RunParams) -> None:
        carriers = dims.dim_carrier_scd1(self.raw_landed("carrier_extract", params), params)
        sinks.overwrite(carriers, self.path("silver", "dim_carrier"))
        self.refresh_warehouses()
        for spec in (dims.CUSTOMER, dims.PRODUCT):
            self.apply_master_batches(spec, params)

    def refresh_warehouses(self) -> None:
        """Write the next warehouse dimension as a new version, keeping issued keys; nothing if no row changed."""
        versions = self._versions()
        mine = versions.where(F.col("entity") == "warehouse") if versions is not None else None
        version_no = (mine.agg(F.max("version")).first()[0] or 0) if mine is not None else 0
        register = landed.read_table(self.spark, self.landing, landed.WAREHOUSE_LIST)
        current = self.current_dim("warehouse")
        nxt = dims.dim_warehouse(register, current)
        if current is not None and nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            return
        target = self.path("silver", "dim_warehouse", f"v{version_no + 1:06d}-{uuid.uuid4().hex[:8]}")
        sinks.overwrite(nxt, target)
        self.spark.createDataFrame([("warehouse", version_no + 1, target, None)], VERSION_SCHEMA).write.mode(
            "append").parquet(self.path("state", "dim_versions"))

    def dim(self, name: str) -> DataFrame:
        if name in ("customer", "product", "warehouse"):
            return self.current_dim(name)
        return self.read("silver", f"dim_{name}")

    # Cleansed layer ------------------------------------------------------
    def _order_log(self) -> DataFrame | None:
        return sinks.read_if_exists(self.spark, self.path("state", "order_log"), ORDER_LOG_SCHEMA)

    def _raw_order_runs(self, runs: list) -> DataFrame:
        """Raw order rows of the given runs; files of other landing times are skipped."""
        times = [r["ingestion_timestamp"] for r in runs]
        raw = self.raw.table(bronze.SOURCE_SYSTEMS["order_feed"]).where(F.col("ingestion_timestamp") <= ts_lit(max(times)))
        return bronze.as_landed(raw.where(F.col("pipeline_run_id").isin([r["pipeline_run_id"] for r in runs])))

    def order_state(self, params: RunParams) -> tuple[DataFrame, DataFrame]:
        """Newest valid version per order and all rejected rows, over the runs landed by A.

        Incremental: the stored state holds the newest valid version of every
        order seen so far; only runs ingested since are read and folded in, and their rejected rows are kept per landing
        day. If the state already holds runs landed after A (a replay of an
        earlier run time), both are rebuilt from the raw table instead and the
        state is left as it is.
        """
        log = self._order_log()
        a = ts_lit(params.run_time)
        if log is not None and log.where(F.col("landed_at") > a).limit(1).count() > 0:
            raw = self.raw_landed("order_feed", params)
            return orders.newest_valid_versions(raw), raw.where(~orders.validity(raw))
        audit = self.raw.audit_log().where((F.col("source_system") == bronze.SOURCE_SYSTEMS["order_feed"])
                                           & (F.col("ingestion_timestamp") <= a))
        version, current = 0, None
        if log is not None:
            folded = log.select(F.col("landing_run").alias("pipeline_run_id"), F.col("landed_at").alias("ingestion_timestamp"))
            audit = audit.join(folded, ["pipeline_run_id", "ingestion_timestamp"], "left_anti")
            latest = log.orderBy(F.col("version").desc()).limit(1).collect()
            if latest:
                version, current = latest[0]["version"], latest[0]["path"]
        new_runs = audit.select("pipeline_run_id", "ingestion_timestamp").collect()  # one row per new run
        rejects_path = self.path("state", "order_rejects")
        if new_runs:
            new_rows = self._raw_order_runs(new_runs)
            base = new_rows if current is None else self.spark.read.parquet(current).unionByName(new_rows)
            target = self.path("state", "order_state", f"v{version + 1:06d}-{uuid.uuid4().hex[:8]}")
            sinks.overwrite(orders.newest_valid_versions(base), target)
            days = sorted({r["ingestion_timestamp"].date() for r in new_runs})
            day_rows = self.raw_landed("order_feed", params).where(F.to_date("landed_at").isin(days))
            sinks.replace_slices(day_rows.where(~orders.validity(day_rows))
                                 .withColumn("landing_date", F.to_date("landed_at")), rejects_path, "landing_date")
            log_rows = [(version + 1, target, r["pipeline_run_id"], r["ingestion_timestamp"]) for r in new_runs]
            self.spark.createDataFrame(log_rows, ORDER_LOG_SCHEMA).write.mode("append").parquet(
                self.path("state", "order_log"))
            current = target
        if current is None:
            raw = self.raw_landed("order_feed", params)
            return orders.newest_valid_versions(raw), raw.where(~orders.validity(raw))
        # A declared schema, because a feed without any reject leaves a folder without files.
        kind = self.raw_landed("order_feed", params).withColumn("landing_date", F.to_date("landed_at")).schema
        rejects = sinks.read_if_exists(self.spark, rejects_path, kind)
        rejects = (rejects.drop("landing_date").where(F.col("landed_at") <= a) if rejects is not None
                   else self.raw_landed("order_feed", params).where(F.lit(False)))
        return self.spark.read.parquet(current), rejects

    def _save_metrics(self, name: str, values: dict, params: RunParams) -> None:
        row = self.spark.createDataFrame([values]).withColumns(
            {"load_date": params.load_date_col, "run_time": params.run_time_col})
        sinks.replace_slice(row, self.path("state", "run_metrics", name), "load_date", params.load_date.isoformat())

    def refresh_orders(self, params: RunParams) -> None:
        """Cleansed orders, at-risk orders and rejects for L; run counts observed while writing."""
        newest, rejected = self.order_state(params)
        d = params.load_date.isoformat()
        written = Observation("orders_written")
        silver = orders.standardise_orders(newest, params).observe(
            written, F.count(F.lit(1)).alias("rows_written"), F.count_if("sla_breach_flag").alias("rows_at_risk"))
        sinks.replace_slice(silver, self.path("silver", "orders"), "load_date", d)
        sinks.replace_slice(self.read("silver", "orders").where(F.col("load_date") == d)
                            .transform(lambda o: orders.at_risk_orders(o, params)),
                            self.path("silver", "orders_at_risk"), "load_date", d)
        rejected_obs = Observation("orders_rejected")
        rejects = (orders.quarantine_rows(rejected, params).withColumn("load_date", params.load_date_col)
                   .observe(rejected_obs, F.count(F.lit(1)).alias("rows_rejected")))
        sinks.replace_slice(rejects, self.path("silver", "_quarantine", "orders"), "load_date", d)
        m = {**written.get, **rejected_obs.get}
        rows_read = self.raw_landed("order_feed", params).count()
        valid = rows_read - m["rows_rejected"]
        self._save_metrics("orders", {
            "rows_read": rows_read, "rows_valid": valid, "rows_rejected": m["rows_rejected"],
            "rows_deduplicated": valid - m["rows_written"], "rows_written": m["rows_written"],
            "rows_at_risk": m["rows_at_risk"]}, params)

    def refresh_shipments(self, params: RunParams) -> None:
        """Cleansed shipment events for L; run counts observed while writing."""
        out = shipments.silver_shipments(self.raw_landed("tracking_events", params), self.dim("carrier"), params)
        typ = F.col("event_type_std")
        obs = Observation("shipments_written")
        out = out.observe(obs, F.count(F.lit(1)).alias("rows_written"),
                          F.count_if(typ == shipments.DELIVERED).alias("delivered_rows"),
                          F.count_if((typ == shipments.DELIVERED) & F.col("sla_breached")).alias("breached_rows"),
                          F.count_if(typ == "UNKNOWN").alias("unknown_type_rows"))
        sinks.replace_slice(out, self.path("silver", "shipments"), "load_date", params.load_date.isoformat())
        m = obs.get
        self._save_metrics("shipments", {"rows_read": m["rows_written"], **m}, params)

    def refresh_inventory(self, params: RunParams) -> None:
        out = inventory.silver_inventory(self.raw_landed("stock_snapshots", params), params)
        sinks.replace_slice(out, self.path("silver", "inventory"), "load_date", params.load_date.isoformat())

    def slice(self, params: RunParams, *parts: str) -> DataFrame:
        return self.read(*parts).where(F.col("load_date") == params.load_date_col)

    # Facts and KPIs -------------------------------------------------------
    def refresh_facts(self, params: RunParams) -> None:
        d = params.load_date.isoformat()
        so = self.slice(params, "silver", "orders")
        cust, prod, wh = self.dim("customer"), self.dim("product"), self.dim("warehouse")
        sinks.replace_slice(facts.fact_orders(so, cust, prod, wh), self.path("gold", "fact_orders"), "load_date", d)
        fs = facts.fact_shipments(self.slice(params, "silver", "shipments"), so, cust, prod)
        sinks.replace_slice(fs, self.path("gold", "fact_shipments"), "load_date", d)
        fi = facts.fact_inventory(self.slice(params, "silver", "inventory"), prod, wh)
        sinks.replace_slices(fi, self.path("gold", "fact_inventory"), "load_date")

    def refresh_kpis(self, params: RunParams) -> None:
        fs = self.slice(params, "gold", "fact_shipments")
        sla = kpis.kpi_sla_compliance(fs)
        sinks.overwrite(sla, self.path("gold", "kpi_sla_compliance"))
        sinks.overwrite(kpis.kpi_carrier_scorecard(self.read("gold", "kpi_sla_compliance")),
                        self.path("gold", "kpi_carrier_scorecard"))
        fi = self.read("gold", "fact_inventory")
        sinks.overwrite(kpis.kpi_warehouse_stock(fi, self.dim("warehouse"), self.dim("product"), self.snapshot_day),
                        self.path("gold", "kpi_warehouse_stock"))
        sinks.overwrite(kpis.kpi_fulfilment_rate(self.slice(params, "gold", "fact_orders"), self.dim("warehouse")),
                        self.path("gold", "kpi_fulfilment_rate"))
        sinks.overwrite(dims.dim_date(self.spark), self.path("gold", "dim_date"))

    def reporting_tables(self, params: RunParams) -> dict[str, DataFrame]:
        """The reporting tables as written by this run (facts: slice L; stock fact: every day)."""
        return {
            "dim_customer": self.dim("customer"), "dim_product": self.dim("product"),
            "dim_carrier": self.dim("carrier"), "dim_warehouse": self.dim("warehouse"),
            "dim_date": self.read("gold", "dim_date"),
            "fact_shipments": self.slice(params, "gold", "fact_shipments"),
            "fact_orders": self.slice(params, "gold", "fact_orders"),
            "fact_inventory": self.read("gold", "fact_inventory"),
            **{k: self.read("gold", k) for k in ("kpi_sla_compliance", "kpi_carrier_scorecard",
                                                  "kpi_warehouse_stock", "kpi_fulfilment_rate")},
        }

    def check_constraints(self, params: RunParams) -> None:
        """Write typed copies of the reporting tables and the count of rows breaking each constraint."""
        tables = self.reporting_tables(params)
        for name, df in tables.items():
            sinks.overwrite(gold.conform(df, name), self.path("gold", "typed", name))
        typed = {name: self.read("gold", "typed", name) for name in tables}
        sinks.overwrite(gold.violations(typed), self.path("gold", "_constraint_violations"))

    def run_metrics(self, name: str, params: RunParams) -> DataFrame:
        """Counts recorded by the ``orders`` or ``shipments`` step for load date L."""
        return self.slice(params, "state", "run_metrics", name)

    # Counts --------------------------------------------------------------
    def rows_written(self, params: RunParams, tables: list[str]) -> DataFrame:
        """Row count of each named table's output for this run, as one small frame."""
        counters: dict[str, Callable[[], DataFrame]] = {
            "silver_orders": lambda: self.slice(params, "silver", "orders"),
            "orders_at_risk": lambda: self.slice(params, "silver", "orders_at_risk"),
            "orders_quarantine": lambda: self.slice(params, "silver", "_quarantine", "orders"),
            "silver_shipments": lambda: self.slice(params, "silver", "shipments"),
            "silver_inventory": lambda: self.slice(params, "silver", "inventory"),
            "dim_customer_scd2": lambda: self.dim("customer"),
            "dim_product_scd2": lambda: self.dim("product"),
            "dim_carrier_scd1": lambda: self.dim("carrier"),
            "dim_warehouse": lambda: self.dim("warehouse"),
            "dim_date": lambda: self.read("gold", "dim_date"),
            "fact_orders": lambda: self.slice(params, "gold", "fact_orders"),
            "fact_shipments": lambda: self.slice(params, "gold", "fact_shipments"),
            "fact_inventory": lambda: self.read("gold", "fact_inventory"),
            "kpi_sla_compliance": lambda: self.read("gold", "kpi_sla_compliance"),
            "kpi_carrier_scorecard": lambda: self.read("gold", "kpi_carrier_scorecard"),
            "kpi_warehouse_stock": lambda: self.read("gold", "kpi_warehouse_stock"),
            "kpi_fulfilment_rate": lambda: self.read("gold", "kpi_fulfilment_rate"),
        }
        rows = [(t, counters[t]().count()) for t in tables]
        return self.spark.createDataFrame(rows, ROWS_SCHEMA)

    # Entry points --------------------------------------------------------
    def daily_steps(self, params: RunParams) -> list[tuple[str, Callable[[], object]]]:
        """The daily job as ordered, individually idempotent steps (dimensions before shipments)."""
        return [
            ("ingest", lambda: self.ingest(params)),
            ("dimensions", lambda: self.refresh_dimensions(params)),
            ("orders", lambda: self.refresh_orders(params)),
            ("shipments", lambda: self.refresh_shipments(params)),
            ("inventory", lambda: self.refresh_inventory(params)),
            ("facts", lambda: self.refresh_facts(params)),
            ("kpis", lambda: self.refresh_kpis(params)),
            ("constraints", lambda: self.check_constraints(params)),
        ]

    def daily_refresh(self, params: RunParams) -> DataFrame:
        """Run the whole daily job for load date L at run time A; rows written per table."""
        for _, step in self.daily_steps(params):
            step()
        return self.rows_written(params, DAILY_TABLES)

    def order_refresh(self, params: RunParams) -> DataFrame:
        """Four-hourly job: new order runs, then cleansed orders, rejects and at-risk orders."""
        ingested = self.ingest(params, tables=("order_feed",))["order_feed"]
        self.refresh_orders(params)
        mark = self.raw_landed("order_feed", params).agg(F.max("order_updated_at").alias("mark"))
        sinks.overwrite(mark.withColumn("source", F.lit("order_feed")), self.path("state", "watermarks", "orders"))
        counts = self.rows_written(params, ["silver_orders", "orders_quarantine", "orders_at_risk"])
        first = self.spark.createDataFrame([("bronze_orders", ingested)], ROWS_SCHEMA)
        return first.unionByName(counts)

    def weekly_dimension_refresh(self, params: RunParams) -> DataFrame:
        """Weekly job: ingest carrier and master runs, apply new batches; rows and current rows per dimension."""
        self.ingest(params, tables=("carrier_extract", "master_records"))
        self.refresh_dimensions(params)
        out = []
        for name, key in (("dim_carrier_scd1", "carrier"), ("dim_customer_scd2", "customer"),
                          ("dim_product_scd2", "product"), ("dim_warehouse", "warehouse")):
            df = self.dim(key)
            cur = (F.count_if(F.col("is_current")) if "is_current" in df.columns else F.count(F.lit(1)))
            out.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                              cur.alias("current_rows")))
        res = out[0]
        for o in out[1:]:
            res = res.unionByName(o)
        return res

    def backfill(self, first: dt.date, last: dt.date) -> DataFrame:
        """Replay the daily job for every load date from ``first`` to ``last``, in order."""
        results = []
        day = first
        while day <= last:
            params = RunParams(load_date=day)
            rows = self.daily_refresh(params).withColumn("load_date", params.load_date_col)
            results.append(rows.collect())
            day += dt.timedelta(days=1)
        schema = StructType(ROWS_SCHEMA.fields + [StructField("load_date", DateType())])
        return self.spark.createDataFrame([r for rs in results for r in rs], schema)

    def publish_gold_dimensions(self, params: RunParams) -> DataFrame:
        """Cast the dimensions to their declared reporting types and overwrite them in gold."""
        tables = {
            "dim_customer": self.dim("customer"), "dim_product": self.dim("product"),
            "dim_carrier": self.dim("carrier"), "dim_warehouse": self.dim("warehouse"),
            "dim_date": dims.dim_date(self.spark),
        }
        rows = []
        for name, df in tables.items():
            sinks.overwrite(gold.conform(df, name), self.path("gold", name))
            rows.append((name, self.read("gold", name).count()))
        return self.spark.createDataFrame(rows, ROWS_SCHEMA)

