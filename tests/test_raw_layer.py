"""No landed row is lost on its way into the raw tables; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlake.functions.parsing import parse_iso_timestamp
from freightlake.operators.run_table import RunTable
from freightlake.plans.bronze import RawLayer
from freightlake.session import fresh_folder

KIND = "order_id string, landing_run string, landed_at timestamp_ntz"


def _rows(layer: RawLayer) -> list[str]:
    return sorted(r.order_id for r in layer.table("orders").collect())


def test_run_across_midnight_and_run_gone_from_landing(spark):
    layer = RawLayer(spark, fresh_folder(spark, "t-raw-layer"))
    first = [("a", "run-1", dt.datetime(2026, 3, 1, 23, 59)), ("b", "run-1", dt.datetime(2026, 3, 2, 0, 1))]
    assert layer.ingest(spark.createDataFrame(first, KIND), "orders") == 2
    assert _rows(layer) == ["a", "b"]
    later = [("c", "run-2", dt.datetime(2026, 3, 2, 4, 0))]  # run-1 is no longer in landing
    assert layer.ingest(spark.createDataFrame(later, KIND), "orders") == 1
    assert _rows(layer) == ["a", "b", "c"]
    assert layer.ingest(spark.createDataFrame(later, KIND), "orders") == 0


def test_runs_with_other_columns_are_refused_and_others_go_in(spark):
    root = fresh_folder(spark, "t-refused")
    day = lambda d: dt.datetime(2026, 3, d)

    def land(run: str, d: int, kind: str, *values) -> None:
        spark.createDataFrame([(*values, run, day(d))], f"{kind}, landing_run string, landed_at timestamp_ntz").coalesce(1).write.mode(
            "append").parquet(f"{root}/landing")

    both = "order_id string, quantity int"
    land("r1", 1, both, "a", 1)
    land("r2", 2, "order_id string", "b")
    land("r3", 3, f"{both}, gift_note string", "c", 1, "hi")
    land("r4", 4, "order_id string, quantity string", "d", "1")
    land("r5", 5, both, "e", None)
    land("r6", 6, both, "f", 2)
    land("r6", 6, "order_id string", "g")
    layer = RawLayer(spark, f"{root}/raw")
    assert layer.ingest_table(f"{root}/landing", "orders", day(4)) == 1
    assert layer.ingest_table(f"{root}/landing", "orders", day(9)) == 1
    assert layer.ingest_table(f"{root}/landing", "orders", day(9)) == 0
    assert _rows(layer) == ["a", "e"] and "gift_note" not in layer.table("orders").columns
    assert {r.pipeline_run_id: r["columns"] for r in layer.refused().collect()} == {
        "r2": ["quantity"], "r3": ["gift_note"], "r4": ["quantity"], "r6": ["quantity"]}
    assert layer.refused().count() == 4


def test_time_with_a_newline_at_its_end_is_null(spark):
    rows = spark.createDataFrame([("2026-01-01 10:00:00\n",), ("2026-01-01 10:00:00",)], "t string")
    assert rows.select(F.count(parse_iso_timestamp("t"))).first()[0] == 1


def test_new_rows_are_found_without_moving_landed_rows(spark):
    """Of any size: automatic broadcasts are off here."""
    layer = RawLayer(spark, fresh_folder(spark, "t-raw-layer"))
    rows = spark.createDataFrame([("a", "run-1", dt.datetime(2026, 3, 1)), ("b", "run-2", dt.datetime(2026, 3, 2))], KIND)
    assert layer.ingest(rows.limit(1), "orders") == 1
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = layer._new_rows(rows, "orders")
        assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()
        assert [r.order_id for r in new.collect()] == ["b"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_of_one_source_keep_their_order(spark, tmp_path):
    """One source fills one folder, and its name comes back as a column."""
    rows = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "timestamp_ntz'2026-07-01 00:00:00' AS ingestion_timestamp", "'orders' AS source_system", "'r' AS pipeline_run_id")
    table = RunTable(spark, str(tmp_path / "t"))
    assert table.add(rows, "orders") == 100
    assert [r.id for r in table.rows().select("id").collect()] == list(range(100))
    assert {r[0] for r in table.rows().select("source_system").distinct().collect()} == {"orders"}
