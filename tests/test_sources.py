"""Source readers on small files the tests write (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal


def _record(i: int) -> dict:
    return {"order_id": f"O{i}", "customer_id": "C1", "order_status": "  pending ",
            "order_updated_at": "2026-06-01T10:00:00.123456", "quantity": i, "unit_price": 1.5}


def test_drift_report_finds_first_filled_run(spark):
    from freightlake.operators.drift import drift_report
    runs = spark.createDataFrame(
        [("r1", "a", None), ("r1", "b", None), ("r2", "c", None), ("r3", "d", "x"), ("r3", "e", "y"), ("r4", "f", None)],
        "landing_run string, id string, promo string")
    order = spark.createDataFrame([(f"r{i}", dt.datetime(2026, 1, i)) for i in range(1, 5)],
                                  "landing_run string, landed_at timestamp_ntz")
    got = [tuple(r) for r in drift_report(runs, order, "orders").collect()]
    assert got == [("orders", "promo", "r3", "added", False, 2)]


def test_retyped_column_is_refused(spark, tmp_path):
    from freightlake.operators import sinks
    path = str(tmp_path / "raw")
    sinks.append_runs(spark, spark.createDataFrame([(1, "r1")], "q int, run string"), path, ["run"])
    try:
        sinks.append_runs(spark, spark.createDataFrame([("1", "r2")], "q string, run string"), path, ["run"])
        raise AssertionError("retyped column accepted")
    except sinks.SchemaRefused:
        pass
    assert spark.read.parquet(path).count() == 1
