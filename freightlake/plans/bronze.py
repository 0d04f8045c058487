"""Raw (Bronze) layer: landed rows plus audit columns, each landing run exactly once.

Rows keep their source columns unchanged and gain ``ingestion_timestamp`` (the
run's landing time), ``source_system`` and ``pipeline_run_id`` (the landing
run).

Exactly once: every ingest is a data folder of its own, which counts from the
moment that the table's list names it (see ``operators/run_table.py``). The list
also holds how far each run has been ingested; it is the audit log as well. Rows of
a run that land after an ingest are added by the next one.

A run is judged by the columns of its own files. One whose columns differ from the
table's is refused and listed by :meth:`RawLayer.refused`; the other runs go in.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.parsing import epoch_seconds
from freightlake.operators import sinks
from freightlake.operators.run_table import RunTable
from freightlake.params import ts_lit
from freightlake.sources.landed import LANDING_COLUMNS, file_columns

# Landed table -> source system name used in the raw layer.
SOURCE_SYSTEMS = {
    "order_feed": "orders",
    "tracking_events": "shipment_tracking",
    "stock_snapshots": "warehouse_inventory",
    "carrier_extract": "carrier_master",
    "master_records": "master_data",
}
AUDIT_COLUMNS = ["ingestion_timestamp", "source_system", "pipeline_run_id"]
SUCCESS = "SUCCESS"
_REFUSED = "source_system string, pipeline_run_id string, columns array<string>"
# Hours between the scheduled landings of each source; weekly ones begin on Monday.
SCHEDULE_HOURS = {"orders": 4, "shipment_tracking": 24, "warehouse_inventory": 24, "carrier_master": 168, "master_data": 168}
_A_MONDAY = "1970-01-05 00:00:00"


def stamp_audit(landed: DataFrame, source_system: str) -> DataFrame:
    """Source columns unchanged plus the three audit columns."""
    src = [c for c in landed.columns if c not in LANDING_COLUMNS]
    return landed.select(*src, F.col("landed_at").alias("ingestion_timestamp"),
                         F.lit(source_system).alias("source_system"),
                         F.col("landing_run").alias("pipeline_run_id"))


def as_landed(bronze: DataFrame) -> DataFrame:
    """A raw table read back in the landed layout (``landing_run``, ``landed_at``)."""
    return (bronze.withColumnRenamed("pipeline_run_id", "landing_run")
            .withColumnRenamed("ingestion_timestamp", "landed_at").drop("source_system"))


def audit_rows(stamped: DataFrame) -> DataFrame:
    """One audit row per run: greatest landing time and rows written (repeats included)."""
    return (stamped.groupBy("source_system", "pipeline_run_id")
            .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"),
                 F.count(F.lit(1)).alias("records_written"))
            .select("source_system", "pipeline_run_id", "ingestion_timestamp",
                    F.lit(SUCCESS).alias("status"), "records_written"))


def run_gaps(audit: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Scheduled landings without a logged run: source and the start and end of each such slot.

    Checked are the slots after the one of a source's earliest run that end at
    or before ``run_time``. A late run fills the slot in which it landed.
    """
    hours = F.create_map(*[F.lit(x) for pair in SCHEDULE_HOURS.items() for x in pair])[F.col("source_system")]

    def slot(time: Column) -> Column:
        since = epoch_seconds(time) - epoch_seconds(F.lit(_A_MONDAY).cast("timestamp_ntz"))
        return F.floor(since / (F.col("hours") * 3600))

    def start(number: Column) -> Column:
        return F.lit(_A_MONDAY).cast("timestamp_ntz") + F.make_dt_interval(hours=(number * F.col("hours")).cast("int"))

    runs = audit.where(F.col("ingestion_timestamp") <= ts_lit(run_time)).withColumn("hours", hours)
    filled = runs.select("source_system", "hours", slot(F.col("ingestion_timestamp")).alias("slot")).distinct()
    first = filled.groupBy("source_system", "hours").agg((F.min("slot") + 1).alias("first"))
    last = slot(ts_lit(run_time)) - 1
    due = first.where(F.col("first") <= last).select("source_system", "hours", F.explode(F.sequence("first", last)).alias("slot"))
    return due.join(filled, ["source_system", "hours", "slot"], "left_anti").select(
        "source_system", start(F.col("slot")).alias("slot_start"), start(F.col("slot") + 1).alias("slot_end"))


class RawLayer:
    """The raw tables and their audit log under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def runs_of(self, source_system: str) -> RunTable:
        """The stored table of a source."""
        return RunTable(self.spark, f"{self.root}/{source_system}")

    def audit_log(self) -> DataFrame:
        """One row per source and ingested run."""
        logs = [self.runs_of(s).runs().withColumn("source_system", F.lit(s)) for s in SOURCE_SYSTEMS.values()]
        return (reduce(DataFrame.union, logs).groupBy("source_system", "pipeline_run_id")
                .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"), F.sum("records_written").alias("records_written"))
                .select("source_system", "pipeline_run_id", "ingestion_timestamp", F.lit(SUCCESS).alias("status"), "records_written"))

    def table(self, source_system: str) -> DataFrame | None:
        """All ingested rows of a source, audit columns last; None before the first ingest."""
        rows = self.runs_of(source_system).rows()
        return None if rows is None else rows.select(*[c for c in rows.columns if c not in AUDIT_COLUMNS], *AUDIT_COLUMNS)

    def _new_rows(self, landed: DataFrame, source_system: str) -> DataFrame:
        done = self.runs_of(source_system).runs().groupBy(F.col("pipeline_run_id").alias("landing_run")).agg(F.max("ingestion_timestamp").alias("_until"))
        # One row per run, so the landed rows need no shuffle.
        return landed.join(F.broadcast(done), "landing_run", "left").where(F.col("_until").isNull() | (F.col("landed_at") > F.col("_until"))).drop("_until")

    def refused(self) -> DataFrame:
        """Runs refused so far, with the columns in which they differ from their table."""
        schema = self.spark.createDataFrame([], _REFUSED).schema
        found = sinks.read_if_exists(self.spark, f"{self.root}/_refused", schema)
        return self.spark.createDataFrame([], schema) if found is None else found.distinct()

    def _passing(self, path: str, source_system: str, until: dt.datetime) -> DataFrame:
        """Rows of the landed table at ``path`` up to ``until``, without new runs that have other columns than the raw table.

        The first run in the order of landing sets the columns of a new table. Only footers of
        files with new rows are read; a table in one file has the same columns for all runs.
        """
        due = F.col("landed_at") <= ts_lit(until)
        stamps = self.spark.read.schema("landing_run string, landed_at timestamp_ntz").parquet(path)
        if len(stamps.inputFiles()) < 2:
            return self.spark.read.parquet(path).where(due)
        runs = (self._new_rows(stamps.where(due).withColumn("file", F.col("_metadata.file_path")), source_system)
                .groupBy("landing_run").agg(F.min("landed_at").alias("first"), F.collect_set("file").alias("files"))
                .orderBy("first", "landing_run").collect())  # one row per new run
        columns = file_columns(self.spark, sorted({f for r in runs for f in r["files"]}))
        stored = self.runs_of(source_system).rows()
        table = None if stored is None else {f.name: f.dataType for f in stored.schema if f.name not in AUDIT_COLUMNS}
        passed, refused = set(), []
        for run in runs:
            table = table or columns[run["files"][0]]
            differs = {name for own in map(columns.get, run["files"]) for name in own.keys() | table.keys() if own.get(name) != table.get(name)}
            if differs:
                refused.append((source_system, run["landing_run"], sorted(differs)))
            else:
                passed.update(run["files"])
        if refused:
            new = self.spark.createDataFrame(refused, _REFUSED).exceptAll(self.refused())
            sinks.append(new.coalesce(1), f"{self.root}/_refused")
        if not passed:
            return stamps.limit(0)
        rows = self.spark.read.option("basePath", path).parquet(*sorted(passed)).where(due)
        return rows.where(~F.col("landing_run").isin([r[1] for r in refused])) if refused else rows

    def ingest(self, landed: DataFrame, source_system: str, file_per_run: bool = False) -> int:
        """Ingest the rows of ``landed`` that are not in the table yet; returns their number.

        Raises :class:`~freightlake.operators.sinks.SchemaRefused` when the
        columns differ from the existing table; then nothing is written.
        """
        table = self.runs_of(source_system)
        stamped = stamp_audit(self._new_rows(landed, source_system), source_system)
        if stamped.isEmpty():
            return 0
        stored = table.rows()
        if stored is not None:
            sinks.refuse_difference(stored.schema, stamped.schema, source_system)
        return table.add(stamped, source_system, file_per_run)

    def ingest_table(self, path: str, source_system: str, until: dt.datetime) -> int:
        """Ingest the new rows of a landed table up to ``until``, except those of refused runs; returns their number."""
        return self.ingest(self._passing(path, source_system, until), source_system)

    def compact(self) -> DataFrame:
        """Rewrite the small files of every table; runs, rows, and data files before and after, by source."""
        counts = []
        for source in SOURCE_SYSTEMS.values():
            table = self.runs_of(source)
            before = table.files()
            if before:
                table.compact()
                runs, rows = table.rows().agg(F.count_distinct("pipeline_run_id"), F.count(F.lit(1))).first()
                counts.append((source, runs, rows, before, table.files()))
        return self.spark.createDataFrame(counts, "source_system string, runs bigint, rows bigint, files_before bigint, files_after bigint")
