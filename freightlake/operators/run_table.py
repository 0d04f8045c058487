"""A table of landing runs, stored in data folders of which a list names those in use.

Every write makes a new data folder and then a new version of the list, as a
single file. Readers take the newest version, so they see a write as a whole or
not at all, whenever a job stops. The list also says which runs the table
holds, up to what landing time, and with how many rows; so rows and the record of
them cannot disagree. One job at a time may write to a table.

:meth:`RunTable.compact` puts the rows of many small files into few large ones.
Folders that no longer count are listed by :meth:`RunTable.retired`; they can be deleted
once no reader uses them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import sinks

_ENTRY = "load string, pipeline_run_id string, ingestion_timestamp timestamp_ntz, records_written bigint"
_OWN_COLUMNS = ("load", "run")


class RunTable:
    """Rows of landing runs under ``root``; rows carry pipeline_run_id and ingestion_timestamp."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _lists(self) -> DataFrame:
        path = f"{self.root}/_lists"
        schema = self.spark.createDataFrame([], f"{_ENTRY}, version bigint").schema
        found = sinks.read_if_exists(self.spark, path, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def _version(self) -> int:
        return self._lists().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def runs(self) -> DataFrame:
        """The list in use: load, pipeline_run_id, ingestion_timestamp and records_written, by data folder and run."""
        return self._lists().where(F.col("version") == self._version()).drop("version")

    def retired(self) -> list[str]:
        """Data folders that only earlier versions of the list name."""
        old = self._lists().select("load").distinct().join(self.runs().select("load").distinct(), "load", "left_anti")
        return sorted(f"{self.root}/load={r[0]}" for r in old.collect())

    def rows(self, merge: bool = False) -> DataFrame | None:
        """All rows, None before the first write; with ``merge``, with every column that any folder has."""
        loads = [r[0] for r in self.runs().select("load").distinct().orderBy("load").collect()]
        if not loads:
            return None
        reader = self.spark.read.option("basePath", self.root).option("mergeSchema", str(merge).lower())
        return reader.parquet(*[f"{self.root}/load={x}" for x in loads]).drop(*_OWN_COLUMNS)

    def files(self) -> int:
        """Number of data files in use."""
        rows = self.rows()
        return 0 if rows is None else len(rows.inputFiles())

    def _publish(self, entries: DataFrame, version: int) -> None:
        entries.coalesce(1).write.mode("append").parquet(f"{self.root}/_lists/version={version}")

    def add(self, rows: DataFrame, source_system: str, file_per_run: bool = False) -> int:
        """Append rows of one source; returns their number. ``file_per_run`` keeps each run in files of its own."""
        load, version = uuid.uuid4().hex, self._version()
        target = f"{self.root}/load={load}"
        if file_per_run:
            rows.withColumn("run", F.col("pipeline_run_id")).repartition("run").write.partitionBy("source_system", "run").parquet(target)
        else:  # into the source's folder directly, as a partitioned write would sort all rows by it
            rows.drop("source_system").write.parquet(f"{target}/source_system={source_system}")
        # Counted from what was written, so a source that changes meanwhile does no harm.
        written = (self.spark.read.parquet(target).groupBy("pipeline_run_id")
                   .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"), F.count(F.lit(1)).alias("records_written"))
                   .select(F.lit(load).alias("load"), "pipeline_run_id", "ingestion_timestamp", "records_written"))
        entries = written.collect()  # one entry per run
        if entries:
            before = self.runs() if version else self.spark.createDataFrame([], _ENTRY)
            self._publish(before.union(self.spark.createDataFrame(entries, _ENTRY)), version + 1)
        return sum(r["records_written"] for r in entries)

    def _in_landing_order(self) -> DataFrame | None:
        """All rows, dealt out by landing time; a run that is too large for one file is split by the rows' places in their files.

        Spark samples what it deals by, so that comes from the stored times and places, and the other columns are read once only.
        """
        rows = self.rows(merge=True)
        if rows is None:
            return None
        placed = rows.withColumn("_place", F.col("_metadata.row_index"))
        return placed.repartitionByRange("ingestion_timestamp", "_place").drop("_place").sortWithinPartitions("ingestion_timestamp")

    def compact(self) -> None:
        """Rewrite all rows into few large files, in the order of landing, and switch readers to them in one step.

        Nothing changes if that would not give fewer files.
        """
        rows, load = self._in_landing_order(), uuid.uuid4().hex
        if rows is None or self.files() < 2:
            return
        rows.write.partitionBy("source_system").parquet(f"{self.root}/load={load}")
        if len(self.spark.read.parquet(f"{self.root}/load={load}").inputFiles()) < self.files():
            self._publish(self.runs().withColumn("load", F.lit(load)), self._version() + 1)
