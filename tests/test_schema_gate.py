"""Runs enter the raw table by their own columns, held ones after acceptance; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlake.operators.run_table import RunTable
from freightlake.params import RunParams
from freightlake.plans import orders
from freightlake.plans.bronze import RawLayer, as_landed
from freightlake.plans.schema_gate import SchemaGate
from freightlake.session import fresh_folder

BASE = ("order_id string, customer_id string, product_id string, warehouse_id string, order_status string, order_placed_at string, "
        "expected_delivery string, event_timestamp string, order_updated_at timestamp_ntz, quantity int, unit_price decimal(10,2)")


def _land(spark, landing: str, day: int, n: int = 2, **extra) -> None:
    """One run with ``n`` orders; ``extra`` holds columns to add, replace or (None) leave out."""
    rows = [(f"o{day}-{i}", "c", "p", "w", "PENDING", "2026-01-01 00:00:00", None, None, None, i, None) for i in range(n)]
    frame = spark.createDataFrame(rows, BASE)
    for name, value in extra.items():
        frame = frame.drop(name) if value is None else frame.withColumn(name, F.lit(value))
    frame.withColumn("landed_at", F.lit(f"2026-01-{day:02d} 00:00:00").cast("timestamp_ntz")).write.parquet(f"{landing}/landing_run=r{day:02d}")


def _report(frame) -> dict:
    return {r["landing_run"]: tuple(r)[1:] for r in frame.collect()}


def test_every_kind_of_run_and_later_acceptance(spark):
    root = fresh_folder(spark, "t-gate")
    landing, gate = f"{root}/landing", SchemaGate(spark, f"{root}/raw", "orders")
    gate.accept("promo_code")
    _land(spark, landing, 1)
    _land(spark, landing, 2, promo_code="X")
    _land(spark, landing, 3, quantity="many")
    _land(spark, landing, 4, expected_delivery=None)
    _land(spark, landing, 5, gift_note="for you", n=3)
    _land(spark, landing, 6)
    expected = {"r01": ("ingested", 2, None, None, None), "r02": ("ingested", 2, None, None, None), "r06": ("ingested", 2, None, None, None),
                "r03": ("held", 0, "quantity", "retyped", True), "r04": ("held", 0, "expected_delivery", "removed", True),
                "r05": ("held", 0, "gift_note", "added", False)}
    assert _report(gate.ingest(landing)) == expected
    assert _report(gate.ingest(landing)) == expected
    log = {tuple(r) for r in gate.schema_log().collect()}
    assert len(log) == 4 == gate._state("schema_log", "landing_run string").count()
    assert ("r02", "promo_code", "added", False, "ingested") in log
    assert {r.order_id: r.promo_code for r in gate.table().collect()} == {
        "o1-0": None, "o1-1": None, "o2-0": "X", "o2-1": "X", "o6-0": None, "o6-1": None}

    gate.accept("gift_note")
    _land(spark, landing, 7)
    assert _report(gate.ingest(landing)) == {**expected, "r05": ("ingested", 3, None, None, None), "r07": ("ingested", 2, None, None, None)}
    raw = as_landed(gate.table()).withColumn("customer_segment", F.lit(None).cast("string"))
    cleansed = {r.order_id: r.gift_note for r in orders.cleanse_orders(raw, RunParams()).collect()}
    assert len(cleansed) == 11
    assert {v for k, v in cleansed.items() if k.startswith("o5")} == {"for you"}


def test_run_still_landing_is_left_for_later(spark):
    root = fresh_folder(spark, "t-gate-late")
    gate = SchemaGate(spark, f"{root}/raw", "orders")
    _land(spark, f"{root}/landing", 1)
    _land(spark, f"{root}/landing", 9)
    early = F.lit("2026-01-05 00:00:00").cast("timestamp_ntz")
    assert set(_report(gate.ingest(f"{root}/landing", early))) == {"r01"}
    assert set(_report(gate.ingest(f"{root}/landing"))) == {"r01", "r09"}


KIND = "order_id string, landing_run string, landed_at timestamp_ntz"


def _sorted(frame) -> list:
    return sorted(map(tuple, frame.collect()))


def test_compaction_keeps_rows_and_survives_a_stop(spark, monkeypatch):
    layer = RawLayer(spark, fresh_folder(spark, "t-compact"))
    rows = [(f"o{i % 40}", f"r{i % 12}", dt.datetime(2026, 3, 1 + i % 12)) for i in range(60)]
    landed = spark.createDataFrame(rows, KIND)
    assert layer.ingest(landed, "orders", file_per_run=True) == 60
    before, log = _sorted(layer.table("orders")), _sorted(layer.audit_log())
    old = layer.runs_of("orders").rows().inputFiles()

    with monkeypatch.context() as stop:  # the job ends after the new files are written, before readers are switched
        stop.setattr(RunTable, "_publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        try:
            layer.compact()
        except KeyboardInterrupt:
            pass
    assert _sorted(layer.table("orders")) == before

    source, runs, n, files_before, files_after = layer.compact().first()
    assert (source, runs, n, files_before) == ("orders", 12, 60, 12)
    assert files_after < 12
    assert _sorted(layer.table("orders")) == before
    assert layer.table("orders").dtypes == [("order_id", "string"), ("ingestion_timestamp", "timestamp_ntz"),
                                            ("source_system", "string"), ("pipeline_run_id", "string")]
    assert _sorted(layer.audit_log()) == log
    assert {x.split("/load=")[1].split("/")[0] for x in old} == {x.split("/load=")[1] for x in layer.runs_of("orders").retired()}
    assert layer.ingest(landed, "orders") == 0
    layer.compact()
    assert _sorted(layer.table("orders")) == before


def test_compaction_samples_no_source_column(spark):
    """Rows are dealt out by landing time and place in their file, also those of one large run."""
    layer = RawLayer(spark, fresh_folder(spark, "t-compact-sample"))
    rows = [(f"o{i}", f"r{i % 2}", dt.datetime(2026, 3, 1 + i % 2)) for i in range(40)]
    layer.ingest(spark.createDataFrame(rows, KIND), "orders", file_per_run=True)
    ordered = layer.runs_of("orders")._in_landing_order()
    plan = ordered._jdf.queryExecution().optimizedPlan().toString()
    dealt = next(x for x in plan.splitlines() if "RepartitionByExpression" in x)
    assert "ingestion_timestamp" in dealt and "_place" in dealt and "hash" not in plan
    assert sorted(r.order_id for r in ordered.collect()) == sorted(r[0] for r in rows)


def test_rows_that_land_after_an_ingest_are_added(spark):
    layer = RawLayer(spark, fresh_folder(spark, "t-late-rows"))
    rows = [("a", "r1", dt.datetime(2026, 3, 1, 1)), ("b", "r1", dt.datetime(2026, 3, 1, 3))]
    assert layer.ingest(spark.createDataFrame(rows[:1], KIND), "orders") == 1
    assert layer.ingest(spark.createDataFrame(rows, KIND), "orders") == 1
    assert [r.records_written for r in layer.audit_log().collect()] == [2]
    assert len(_sorted(layer.table("orders"))) == 2
