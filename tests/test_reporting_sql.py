"""Analyst SQL on the reporting tables, gaps in landed runs, and writes that stopped early."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from freightlake import queries
from freightlake.operators import sinks
from freightlake.params import DEFAULT_SNAPSHOT_DAY, RunParams
from freightlake.plans import analyst, bronze
from freightlake.session import fresh_folder
from freightlake.sources import landed


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    return {r["query_name"]: r["rows"] for r in queries.analyst_sql(spark, f"{data_dir}/odd").collect()}


@pytest.mark.parametrize("name", sorted(analyst.ANALYST_QUERIES))
def test_sql_answers_equal_named_queries(spark, data_dir, counts, name):
    got = analyst.answer(spark, name, RunParams().run_time, DEFAULT_SNAPSHOT_DAY).toPandas()
    want = getattr(queries, name)(spark, f"{data_dir}/odd").toPandas()
    assert counts[name] == len(got) == len(want)
    columns = [c for c in want.columns if c in got.columns]
    assert columns == list(got.columns)

    def plain(frame):
        frame = frame[columns].map(lambda x: None if pd.isna(x) else round(float(x), 6) if isinstance(x, float) else str(x))
        return sorted(map(repr, frame.itertuples(index=False, name=None)))

    assert plain(got) == plain(want)


def test_run_gaps_finds_a_removed_run(spark):
    day = dt.datetime(2026, 3, 2)  # a Monday
    runs = [("orders", day + dt.timedelta(hours=h)) for h in (0, 4, 12, 17)]
    runs += [("master_data", day), ("master_data", day + dt.timedelta(days=14))]
    audit = spark.createDataFrame(runs, "source_system string, ingestion_timestamp timestamp_ntz")
    at = lambda hour: day + dt.timedelta(hours=hour)
    assert [tuple(r) for r in bronze.run_gaps(audit, at(23)).collect()] == [("orders", at(8), at(12))]
    later = {tuple(r) for r in bronze.run_gaps(audit, at(15 * 24)).collect() if r["source_system"] == "master_data"}
    assert later == {("master_data", at(7 * 24), at(14 * 24))}


def test_folder_of_a_stopped_write_counts_as_absent(spark):
    path = fresh_folder(spark, "stopped")
    spark.range(3).write.parquet(f"{path}/_temporary/0")
    assert sinks.read_if_exists(spark, path) is None


def test_columns_of_later_files_are_read(spark):
    base = fresh_folder(spark, "grown")
    spark.range(2).write.parquet(f"{base}/order_feed.parquet")
    spark.range(2).selectExpr("id", "'x' as promo").write.mode("append").parquet(f"{base}/order_feed.parquet")
    assert landed.read_table(spark, base, landed.ORDER_FEED).where("promo = 'x'").count() == 2
