"""Paged API feeds fetched as a distributed job.

Page numbers come from ``spark.range`` and are split over tasks; each task
calls ``fetch(page, since)`` for its pages inside ``mapInPandas`` and returns
the raw JSON text of each page. Parsing is then ``from_json`` plus
``explode`` on the JVM side, with the declared record schema.

Concurrency is the number of tasks (``parallel``); each task waits
``interval_s`` between its own requests, so the request rate is at most
``parallel / interval_s``. ``parallel=1`` gives one request per interval.
A page that returns ``None`` or has no records is the end of the feed: pages
are fetched in ranges until a range holds such a page. Each range is written to
the shared work folder, so every page is requested once, however often the
result is read.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from freightlake.session import fresh_folder
from freightlake.sources.files import JSON_TIMESTAMP_FORMAT

Fetch = Callable[[int, "dt.datetime | None"], "str | None"]


def _fetcher(fetch: Fetch, since: dt.datetime | None, interval_s: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = []
            for i, page in enumerate(batch["id"].tolist()):
                if i and interval_s:
                    time.sleep(interval_s)
                bodies.append(fetch(int(page), since))
            yield pd.DataFrame({"page": batch["id"].astype("int32"), "body": bodies})
    return run


def fetch_pages(spark: SparkSession, fetch: Fetch, record_schema: StructType, first: int = 1, last: int | None = None,
                since: dt.datetime | None = None, parallel: int = 8, interval_s: float = 1.0,
                range_pages: int = 1000) -> DataFrame:
    """Records from page ``first`` to ``last`` or the end of the feed, typed by ``record_schema``.

    Each range of ``range_pages`` pages is fetched in ``parallel`` tasks.
    """
    schema = StructType([StructField("page", IntegerType()),
                         StructField("records", ArrayType(record_schema, containsNull=True))])
    parsed_body = F.from_json("body", schema, {"timestampNTZFormat": JSON_TIMESTAMP_FORMAT})
    folder, start, ended = fresh_folder(spark, "pages"), first, False
    while not ended:
        stop = start + range_pages if last is None else min(start + range_pages, last + 1)
        path = f"{folder}/from_page={start}"
        (spark.range(start, stop, numPartitions=parallel)
         .mapInPandas(_fetcher(fetch, since, interval_s), "page int, body string").write.parquet(path))
        records = F.size(parsed_body["records"])
        empty = spark.read.parquet(path).where(F.coalesce(records, F.lit(0)) <= 0)
        ended = (last is not None and stop > last) or not empty.isEmpty()
        start = stop
    parsed = spark.read.parquet(folder).where(F.col("body").isNotNull()).select(parsed_body.alias("p"))
    return parsed.select(F.explode("p.records").alias("r")).select("r.*")
