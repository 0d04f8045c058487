"""Streaming ingestion of landed files into a raw table, exactly once per landing run.

Landed files arrive in a folder as runs land. A Parquet file stream reads the
new files; each micro-batch is written by ``foreachBatch`` into partitions
keyed by the batch id, for the raw rows and for the batch's audit rows alike,
with dynamic partition overwrite. Spark redoes a batch that did not commit
with the same id and the same files, so a redo replaces exactly what the
failed attempt wrote: no loss and no duplicates, and the work per batch is
proportional to the batch, not to the table. The query checkpoint records
which files are done, so a stopped query resumes where it left off and a
restart with nothing new adds nothing.

``trigger(availableNow=True)`` processes everything present and stops, which
suits a scheduled job; a continuously running query uses a processing-time
trigger instead. The audit view sums a run's batch rows, so a run whose files
straddle two batches still reads as one audit row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlake.operators import sinks
from freightlake.plans.bronze import AUDIT_COLUMNS, audit_rows, stamp_audit
from freightlake.sources.schemas import with_landing

BATCH = "stream_batch"


def _write_batch(table_path: str, audit_path: str, source_system: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = stamp_audit(batch, source_system).withColumn(BATCH, F.lit(batch_id))
        (stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_system", BATCH).parquet(table_path))
        audit = audit_rows(stamped.drop(BATCH)).withColumn(BATCH, F.lit(batch_id))
        (audit.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(audit_path))
    return write


def start_raw_stream(spark: SparkSession, source_dir: str, schema: StructType, source_system: str,
                     table_path: str, audit_path: str, checkpoint: str, available_now: bool = True):
    """Start (or resume) the stream from ``source_dir`` into ``table_path``; returns the query."""
    events = spark.readStream.schema(with_landing(schema)).parquet(source_dir)
    writer = (events.writeStream.foreachBatch(_write_batch(table_path, audit_path, source_system))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw_stream_table(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of a stream-fed raw table, audit columns last."""
    df = sinks.read_table(spark, table_path)
    return df.select(*[f.name for f in schema.fields], *AUDIT_COLUMNS)


def read_stream_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """One audit row per source and run: rows summed over batches, latest landing time."""
    return (sinks.read_table(spark, audit_path)
            .groupBy("source_system", "pipeline_run_id")
            .agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"), F.max("status").alias("status"),
                 F.sum("records_written").alias("records_written")))


def run_once(spark: SparkSession, source_dir: str, schema: StructType, source_system: str, root: str) -> DataFrame:
    """Process all files present, then stop; returns the raw table."""
    table_path = f"{root}/{source_system}"
    query = start_raw_stream(spark, source_dir, schema, source_system, table_path, f"{root}/_audit_log",
                             f"{root}/_checkpoints/{source_system}")
    query.awaitTermination()
    return read_raw_stream_table(spark, table_path, schema)
