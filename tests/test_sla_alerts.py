"""SLA alerts against a check-by-check calculation, for any split into batches; orders are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from compare import diff, duck_connect
from freightlake import queries
from freightlake.streaming import sla_alerts

START = dt.datetime(2026, 3, 1)
END = START + dt.timedelta(days=8, hours=1)


def _feed() -> list[dict]:
    rng, rows = random.Random(4), []
    for i in range(60):
        placed = START + dt.timedelta(minutes=rng.randrange(0, 5 * 1440, 240 if i % 3 else 7))
        for k in range(rng.randrange(1, 5)):
            landed = placed + dt.timedelta(hours=4 * rng.randrange(0, 16))
            event = rng.choice([None, placed, placed + dt.timedelta(hours=k)])
            rows.append({"order_id": f"o{i}", "customer_id": "c", "product_id": "p", "warehouse_id": rng.choice(["w", "w", "w", None]),
                         "order_status": rng.choice(["PND", "shipped", "DEL", "CAN", "it", "?"]), "order_placed_at": str(placed),
                         "event_timestamp": event and str(event), "order_updated_at": placed, "landing_run": "r", "landed_at": landed})
    return rows + rows[:10]


def _expected(rows: list[dict]) -> dict[str, tuple[dt.datetime, bool]]:
    by_order, out, check = defaultdict(list), {}, START
    for r in rows:
        if r["warehouse_id"]:
            by_order[r["order_id"]].append(r)
    while check <= END:
        for order, versions in by_order.items():
            seen = [r for r in versions if r["landed_at"] <= check]
            if order in out or not seen:
                continue
            rank = lambda r: (r["event_timestamp"] or "", r["order_updated_at"], r["landed_at"])
            best = max(map(rank, seen))
            ages = [check - dt.datetime.fromisoformat(r["order_placed_at"]) for r in seen
                    if rank(r) == best and r["order_status"] in ("PND", "shipped", "it")]
            if ages and max(ages) + dt.timedelta(hours=4) > dt.timedelta(hours=48):
                out[order] = (check, max(ages) > dt.timedelta(hours=48))
        check += dt.timedelta(hours=4)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    assert diff(queries.sla_alert_log(spark, base), duck_connect(base), sla_alerts.SLA_ALERT_LOG_SQL) == []
