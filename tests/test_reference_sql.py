"""Every query that has reference SQL matches it in DuckDB, on regular and odd data."""

from __future__ import annotations

import pytest

from compare import diff, duck_connect
from freightlake import queries
from freightlake.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    con = duck_connect(base)
    got = getattr(queries, name)(spark, base)
    assert diff(got, con, REFERENCE_SQL[name]) == []
