"""Reports on carriers' scans match their reference SQL."""

from __future__ import annotations

import pytest

from compare import diff, duck_connect
from freightlake import queries
from freightlake.plans.transit import TRANSIT_SQL


@pytest.mark.parametrize("name", sorted(TRANSIT_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    got = getattr(queries, name)(spark, base)
    assert got.count() > 0
    assert diff(got, duck_connect(base), TRANSIT_SQL[name]) == []
