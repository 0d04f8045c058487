"""Schema gate: which landing runs may enter a raw table, judged by each run's own columns.

A run's files are compared with the table. New columns enter only after someone
accepted them (:meth:`SchemaGate.accept`); files that lack an accepted column
read as NULL there. A run with an unaccepted column, a column of another type, or
without one of the table's original columns is held: its rows stay in landing, and
later runs are not affected. Held runs are judged again at every ingest, so
accepting a column lets them in.

Every difference is logged once, accepted additions included.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, TimestampNTZType

from freightlake.operators import sinks
from freightlake.operators.run_table import RunTable
from freightlake.plans.bronze import AUDIT_COLUMNS, stamp_audit
from freightlake.sources.landed import LANDING_COLUMNS

ADDED, RETYPED, REMOVED = "added", "retyped", "removed"
INGESTED, HELD = "ingested", "held"
_CHANGE = "landing_run string, column_name string, change_kind string, breaking boolean, status string"


@dataclass(frozen=True)
class Change:
    """A column in which a run differs from the table."""

    column: str
    kind: str

    @property
    def breaking(self) -> bool:
        """Whether readers of the table would fail or lose data, rather than see a new column."""
        return self.kind != ADDED


def changes(table: dict[str, DataType], run: dict[str, DataType], optional: Iterable[str] = ()) -> list[Change]:
    """Differences of a run's columns from the table's, breaking ones first; ``optional`` columns may be absent."""
    out = [Change(c, REMOVED) for c in table if c not in run and c not in set(optional)]
    out += [Change(c, RETYPED) for c, kind in run.items() if c in table and table[c] != kind]
    return sorted(out, key=lambda c: c.column) + sorted((Change(c, ADDED) for c in run if c not in table), key=lambda c: c.column)


class SchemaGate:
    """A raw table of one source under ``root``, fed from a landing folder with one ``landing_run=…`` folder per run."""

    def __init__(self, spark: SparkSession, root: str, source_system: str) -> None:
        self.spark, self.root, self.source_system = spark, root.rstrip("/"), source_system
        self.rows = RunTable(spark, f"{self.root}/{source_system}")

    def _state(self, name: str, schema: str) -> DataFrame:
        found = sinks.read_if_exists(self.spark, f"{self.root}/_{name}", self.spark.createDataFrame([], schema).schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def accept(self, *columns: str) -> None:
        """Allow new columns from now on, for held runs too."""
        new = [(c,) for c in columns if c not in self.accepted()]
        if new:
            sinks.append(self.spark.createDataFrame(new, "column_name string").coalesce(1), f"{self.root}/_accepted")

    def accepted(self) -> set[str]:
        """Columns accepted so far."""
        return {r[0] for r in self._state("accepted", "column_name string").collect()}

    def schema_log(self) -> DataFrame:
        """landing_run, column_name, change_kind, breaking and status ('held' or 'ingested') of every difference found."""
        return self._state("schema_log", _CHANGE).distinct()

    def table(self) -> DataFrame | None:
        """Rows of all ingested runs with every accepted column, audit columns last."""
        rows = self.rows.rows(merge=True)
        return None if rows is None else rows.select(*[c for c in rows.columns if c not in AUDIT_COLUMNS], *AUDIT_COLUMNS)

    def _columns(self) -> dict[str, DataType]:
        table = self.table()
        return {} if table is None else {f.name: f.dataType for f in table.schema if f.name not in AUDIT_COLUMNS}

    def _run_columns(self, files: list[str]) -> dict[str, DataType]:
        found = self.spark.read.option("mergeSchema", str(len(files) > 1).lower()).parquet(*files).schema
        return {f.name: f.dataType for f in found if f.name not in LANDING_COLUMNS}

    def ingest(self, landing: str, until=None) -> DataFrame:
        """Ingest every run that passes, in the order of landing; returns :meth:`report`.

        ``until`` is a timestamp column or None; a run is left for later while it has rows that land after that.
        Only the schemas of runs that are not in the table yet are read, and their rows in one pass.
        """
        stamps = self.spark.read.schema("landed_at timestamp_ntz, landing_run string").parquet(landing).select("*", F.col("_metadata.file_path").alias("file"))
        waiting = (stamps.join(F.broadcast(self.rows.runs().select(F.col("pipeline_run_id").alias("landing_run"))), "landing_run", "left_anti")
                   .groupBy("landing_run").agg(F.max("landed_at").alias("landed_at"), F.collect_set("file").alias("files")))
        if until is not None:
            waiting = waiting.where(F.col("landed_at") <= until)
        runs = waiting.orderBy("landed_at", "landing_run").collect()  # one row per new run
        with ThreadPoolExecutor(8) as pool:
            found = list(pool.map(self._run_columns, [r["files"] for r in runs]))
        table, accepted = self._columns(), self.accepted()
        passed, log = [], []
        for run, columns in zip((r["landing_run"] for r in runs), found, strict=True):
            differs = changes(table, columns, accepted) if table else []
            held = any(c.breaking or c.column not in accepted for c in differs)
            log += [(run, c.column, c.kind, c.breaking, HELD if held else INGESTED) for c in differs]
            if not held:
                passed.append(run)
                table.update(columns)
        if log:
            new = self.spark.createDataFrame(log, _CHANGE).exceptAll(self.schema_log())
            sinks.append(new.coalesce(1), f"{self.root}/_schema_log")
        if passed:
            schema = StructType([*(StructField(n, k) for n, k in table.items()), StructField("landed_at", TimestampNTZType())])
            rows = self.spark.read.schema(schema.add("landing_run", "string")).parquet(landing).where(F.col("landing_run").isin(passed))
            self.rows.add(stamp_audit(rows, self.source_system), self.source_system)
        return self.report()

    def report(self) -> DataFrame:
        """One row per run judged so far: status, rows written, and for held runs the first column at fault."""
        done = self.rows.runs().groupBy(F.col("pipeline_run_id").alias("landing_run")).agg(F.sum("records_written").alias("rows_written"))
        fault = F.struct(~F.col("breaking"), "column_name", "change_kind", "breaking")
        held = (self.schema_log().where((F.col("status") == HELD) & ~((F.col("change_kind") == ADDED) & F.col("column_name").isin(list(self.accepted()))))
                .join(done, "landing_run", "left_anti").groupBy("landing_run").agg(F.min(fault).alias("fault")))
        return (done.select("landing_run", F.lit(INGESTED).alias("status"), "rows_written", F.lit(None).cast("string").alias("column_name"),
                            F.lit(None).cast("string").alias("change_kind"), F.lit(None).cast("boolean").alias("breaking"))
                .union(held.select("landing_run", F.lit(HELD), F.lit(0).cast("bigint"), "fault.column_name", "fault.change_kind", "fault.breaking")))
