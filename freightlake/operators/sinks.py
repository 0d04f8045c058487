"""Table writes on plain Parquet folders.

* ``append_runs``: append-only raw tables, one partition per landing run,
  written with dynamic partition overwrite. Re-running a run that was half
  written replaces that run's partition instead of adding a second copy.
* ``replace_slice``: replace one value of a partition column (one load date)
  and leave the other slices alone. Every row must carry that value; this is
  asserted while the rows are written, not by a separate scan.
* ``overwrite``: replace a whole table (dimensions, KPIs).
* ``evolve``: combine frames whose columns grew over time.

Parquet has no transaction log, so none of these is atomic across partitions;
Spark's commit protocol only makes each job's files appear together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaRefused(ValueError):
    """Incoming columns differ from those of the existing table."""


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds committed data (any file system Hadoop can reach).

    A write that stopped before its commit leaves only names that begin with
    ``_`` or ``.``; such a folder counts as absent, so the write can be repeated.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(hpath))


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    if not exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def refuse_difference(existing: StructType, incoming: StructType, table: str, ignore: Sequence[str] = ()) -> None:
    """Raise :class:`SchemaRefused` when names or types of the columns differ."""
    want, got = ({(f.name, f.dataType.simpleString()) for f in s.fields if f.name not in ignore} for s in (existing, incoming))
    if want != got:
        raise SchemaRefused(f"columns differ from {table}: new or changed {sorted(got - want)}, missing {sorted(want - got)}")


def check_same_columns(spark: SparkSession, df: DataFrame, path: str, ignore: Sequence[str] = ()) -> None:
    """Refuse ``df`` when its columns (names and types) differ from the table at ``path``."""
    existing = read_if_exists(spark, path)
    if existing is not None:
        refuse_difference(existing.schema, df.schema, path, ignore)


def append_runs(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append partitions (one per run) after the column check; reruns replace their own partitions.

    Rows are rebalanced on the partition columns first, so each run lands in
    few files; adaptive execution splits a run that is too large for one task.
    """
    check_same_columns(spark, df, path, ignore=partition_by)
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str) -> None:
    """Plain append (audit rows, state records)."""
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_slice(df: DataFrame, path: str, column: str, value) -> None:
    """Replace the ``column=value`` slice of a table partitioned by ``column``.

    An empty ``df`` leaves that slice empty (the folder keeps the schema) and
    the other slices intact.
    """
    checked = df.withColumn("_slice_ok", F.assert_true(F.col(column) == F.lit(value).cast(df.schema[column].dataType),
                                                       F.lit(f"row outside slice {column}={value}")))
    # assert_true yields NULL on success; filtering on it keeps the check in the written plan.
    out = checked.where(F.col("_slice_ok").isNull()).drop("_slice_ok", column)
    out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def replace_slices(df: DataFrame, path: str, column: str) -> None:
    """Replace every slice present in ``df`` (dynamic partition overwrite) and keep the others."""
    (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def evolve(*frames: DataFrame) -> DataFrame:
    """Union by column name; columns a frame lacks read as NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written table with partition discovery rooted at ``path``, and all columns that any slice has."""
    reader = spark.read.option("basePath", path).option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)

