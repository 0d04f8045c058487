"""Schema drift: columns that appear in a source for the first time.

Input is the runs of one source read together with schema merging, so a
column a run's files lack reads as NULL there. A column is carried by a run
when at least one of its rows fills it. One aggregate per run and column,
then the first run (in landing order) per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drift_report(runs: DataFrame, run_order: DataFrame, source_table: str,
                 run_column: str = "landing_run", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Columns first seen after the source's first run, with that run and its filled-row count.

    ``run_order`` has one row per run with ``landed_at``; ``runs`` holds the rows of
    all runs with ``run_column``.
    """
    cols = [c for c in runs.columns if c != run_column and c not in exclude]
    filled = runs.groupBy(run_column).agg(*[F.count(F.col(c)).alias(c) for c in cols])
    long = filled.unpivot([run_column], cols, "column_name", "populated_rows")
    ordered = long.join(run_order.select(run_column, "landed_at"), run_column)
    first_run = ordered.agg(F.min_by(run_column, F.struct("landed_at", run_column)).alias("_first")).first()[0]
    present = ordered.where(F.col("populated_rows") > 0)
    w = Window.partitionBy("column_name").orderBy("landed_at", run_column)
    firsts = present.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return (firsts.where(F.col(run_column) != F.lit(first_run))
            .select(F.lit(source_table).alias("source_table"), "column_name", F.col(run_column).alias("landing_run"),
                    F.lit("added").alias("change_kind"), F.lit(False).alias("breaking"),
                    F.col("populated_rows").cast("long")))
