"""Stored carrier figures equal a full build, however the scans arrive; small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import diff, duck_connect
from freightlake import queries
from freightlake.params import RunParams
from freightlake.plans.carrier_figures import CARRIER_RESTATEMENT_SQL, CarrierFigures
from freightlake.session import fresh_folder
from freightlake.sources import landed

SCANS = "shipment_id string, order_id string, carrier_id string, event_type string, event_timestamp string, landed_at timestamp_ntz, landing_run string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_matches_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert diff(queries.carrier_kpi_restatement(spark, base), duck_connect(base), CARRIER_RESTATEMENT_SQL) == []


def test_many_refreshes_equal_one(spark, data_dir):
    tracking = landed.read_table(spark, f"{data_dir}/odd", landed.TRACKING_EVENTS)
    times = [dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 10, 12), dt.datetime(2026, 6, 10, 12), dt.datetime(2026, 6, 25), dt.datetime(2026, 7, 8, 6)]
    steps, whole = (CarrierFigures(spark, fresh_folder(spark, "figures")) for _ in range(2))
    for time in times:
        steps.refresh(tracking, time)
    whole.refresh(tracking, times[-1])
    found = [sorted(map(tuple, x.restatement(times[-1], times[-1]).collect()), key=str) for x in (steps, whole)]
    assert found[0] == found[1] and {r[-1] for r in found[0]} == {"unchanged"}


def test_late_pickup_restates_its_day_only(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    rows = [("s", None, "c", "DELIVERED", "2026-01-08 00:00:00", day(8), "1"), ("t", None, "c", "DEL", "2026-01-07 00:00:00", day(8), "1"),
            ("s", None, "c", "PICKUP", "2026-01-01 00:00:00", day(9), "2"), (None, None, None, "DELIVERED", "no time", day(9), "2")]
    figures = CarrierFigures(spark, fresh_folder(spark, "figures"))
    tracking = spark.createDataFrame(rows, SCANS)
    assert figures.restatement(day(8), day(9)).count() == 0
    figures.refresh(tracking, day(8, 6))
    figures.refresh(tracking, day(9, 6))
    assert {r.day and r.day.day for r in figures.ledger().where("until > '2026-01-09'").collect()} == {8, None}
    found = {(r.grain, r.period_start and r.period_start.day): (r.total_deliveries, r.on_time_deliveries, r.published_rate and int(r.published_rate), r.change)
             for r in figures.restatement(day(8, 6), day(9, 6)).collect()}
    assert found == {("day", 7): (1, 1, 100, "unchanged"), ("day", 8): (1, 0, 100, "restated"), ("month", 1): (2, 1, 100, "restated"),
                     ("day", None): (1, 1, None, "new"), ("month", None): (1, 1, None, "new")}
    with pytest.raises(ValueError, match="already"):
        figures.refresh(tracking, day(8, 12))


def test_equal_loads_change_nothing(spark, data_dir):
    load = RunParams(dt.date(2026, 6, 20))
    found = queries.carrier_kpi_restatement(spark, f"{data_dir}/sf0.001", load, load)
    assert {r[0] for r in found.select("change").distinct().collect()} == {"unchanged"}
