"""SLA alerts from the order feed as a stream: one per open order, before its 48 hours run out.

Orders are checked every four hours. An order is due at a check if, by the rows landed
until then, its newest version is open and will be over 48 hours old at the next
check. The first check at which it is due gives its alert; a later delivery does
not withdraw it.

Each batch of the stream is folded into a state table, which holds for every order its newest
version so far and the later landings that may still change it. A check is decided once the
stream's clock, the latest landing time less ``lateness``, has passed it. So alerts do not
depend on how rows are dealt into batches, as long as rows come at most ``lateness`` after later
ones. An order that has its alert keeps only that. All orders are judged
together by window functions over narrow rows.

The log has a folder for each batch. A batch that is done again after a stop reads the state before
it, and replaces its own state and alerts; so each alert is written once.

Each run of the stream says until when landing is complete, which moves the clock on
even if no new rows landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlake.functions.parsing import epoch_seconds, parse_iso_timestamp
from freightlake.functions.vocab import OPEN_ORDER_STATUSES, ORDER_STATUS_VOCABULARY, standardise
from freightlake.operators import sinks
from freightlake.params import ts_lit
from freightlake.plans.orders import SLA_HOURS, validity
from freightlake.plans.reference_sql import ORDER_VOCABULARY, ORDERS_CTE, A, std

CHECK_SECONDS = 4 * 3600
LATENESS = dt.timedelta(hours=1)
ALERTS = "order_id string, alerted_at timestamp_ntz, already_breached boolean"
#: ``newest`` is the newest version by the rows landed until ``since``. Of equally new ones it is the open one placed first, as ``age`` is the placing second, negated.
STATE = ("order_id string, since timestamp_ntz, newest struct<event: timestamp_ntz, cursor: timestamp_ntz, landed: timestamp_ntz, age: bigint>, "
         "alert struct<alerted_at: timestamp_ntz, already_breached: boolean>, batch bigint")


def _versions(feed: DataFrame) -> DataFrame:
    """Valid rows of the feed in the layout of :data:`STATE`."""
    is_open = standardise("order_status", ORDER_STATUS_VOCABULARY).isin(list(OPEN_ORDER_STATUSES))
    newest = F.struct(parse_iso_timestamp("event_timestamp").alias("event"), F.col("order_updated_at").alias("cursor"), F.col("landed_at").alias("landed"),
                      F.when(is_open, -epoch_seconds(parse_iso_timestamp("order_placed_at"))).alias("age"))
    return feed.where(validity(feed) & F.col("landed_at").isNotNull()).select(
        "order_id", F.col("landed_at").alias("since"), newest.alias("newest"),
        F.lit(None).cast("struct<alerted_at: timestamp_ntz, already_breached: boolean>").alias("alert"), F.lit(None).cast("bigint").alias("batch"))


def judge(versions: DataFrame, clock: dt.datetime, batch: int) -> DataFrame:
    """The next state: alerts of all checks before ``clock``, and what later checks need of the other orders."""
    order = Window.partitionBy("order_id")
    landings = order.orderBy("since")  # rows that landed together share a frame
    seen = versions.select("order_id", "since", F.max("newest").over(landings).alias("newest"), F.lead("since").over(landings).alias("until"),
                           F.max("alert").over(order).alias("before"), "alert", "batch")
    landed = epoch_seconds(F.col("since") + F.expr("INTERVAL '0.999999' SECOND"))
    due = F.greatest(landed, SLA_HOURS * 3600 - CHECK_SECONDS + 1 - F.col("newest.age"))
    second = F.ceil(due / CHECK_SECONDS) * CHECK_SECONDS
    check = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=second)
    found = F.when(F.col("newest.age").isNotNull() & (F.col("until").isNull() | (check < F.col("until"))),
                   F.struct(check.alias("alerted_at"), (second + F.col("newest.age") > SLA_HOURS * 3600).alias("already_breached")))
    judged = seen.withColumn("found", F.min(found).over(order))
    last, alerted = F.col("until").isNull(), F.col("found.alerted_at") < ts_lit(clock)
    open_still = last | ((F.col("until") > ts_lit(clock)) & (F.col("until") > F.col("since")))
    kept = judged.where(F.when(F.col("before").isNotNull(), F.col("alert").isNotNull()).when(alerted, last).otherwise(open_still))
    new = F.col("before").isNull() & F.coalesce(alerted, F.lit(False))
    done = F.col("before").isNotNull() | new
    return kept.select("order_id", F.when(~done, F.col("since")).alias("since"), F.when(~done, F.col("newest")).alias("newest"),
                       F.when(new, F.col("found")).otherwise(F.col("alert")).alias("alert"), F.when(new, F.lit(batch)).otherwise(F.col("batch")).cast("bigint").alias("batch"))


def _fold(root: str, lateness: dt.timedelta) -> Callable[[DataFrame, int], None]:
    """Writer of one batch. Two state tables take turns, so that the one before a batch is there until the batch is done."""
    def write(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        latest = rows.agg(F.max("landed_at")).first()[0]
        before = spark.read.schema(STATE).parquet(f"{root}/state/{(batch - 1) % 2}") if batch else spark.createDataFrame([], STATE)
        clock = dt.datetime.min.replace(year=1900) if latest is None else latest - lateness
        state = f"{root}/state/{batch % 2}"
        sinks.overwrite(judge(before.union(_versions(rows)), clock, batch), state)
        alerts = spark.read.schema(STATE).parquet(state).where(F.col("batch") == batch).select("order_id", "alert.*")
        sinks.overwrite(alerts, f"{root}/alerts/batch={batch}")
    return write


def run_alerts(spark: SparkSession, source: str, schema: StructType, root: str, until: dt.datetime, lateness: dt.timedelta = LATENESS,
               files_per_batch: int | None = None) -> DataFrame:
    """Process the feed files at ``source``, all of which landed by ``until``, then stop.

    Returns the log of all alerts up to then: order_id, alerted_at and already_breached. ``root`` keeps log and progress.
    """
    clock = f"{root}/_clock"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def read_all() -> None:
        rows = reader.parquet(source).union(spark.readStream.schema(schema).parquet(clock))
        rows.writeStream.foreachBatch(_fold(root, lateness)).option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()

    if files_per_batch:  # the clock may reach ``until`` only after the last batch of files
        spark.createDataFrame([], schema).write.mode("append").parquet(clock)
        read_all()
    # A row without an order, which only moves the clock on.
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name != "landed_at"]
    tick = spark.range(1).select(*empty, ts_lit(until + lateness + dt.timedelta(milliseconds=1)).alias("landed_at"))
    tick.select(*schema.names).write.mode("append").parquet(clock)
    read_all()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").select("order_id", "alerted_at", "already_breached").where(F.col("alerted_at") <= ts_lit(until))


#: The same alerts in SQL for DuckDB, over the whole feed at once.
SLA_ALERT_LOG_SQL = f"""WITH {ORDERS_CTE},
v AS (SELECT order_id, landed_at, p_event, order_updated_at,
             CASE WHEN {std('order_status', ORDER_VOCABULARY)} IN ('PENDING', 'IN_TRANSIT', 'SHIPPED') THEN CAST(floor(epoch(p_placed)) AS BIGINT) END AS placed
      FROM valid_orders),
t AS (SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY since) AS until
      FROM (SELECT DISTINCT order_id, landed_at AS since FROM v)),
r AS (SELECT t.*, v.placed, rank() OVER (PARTITION BY t.order_id, since ORDER BY p_event DESC NULLS LAST, order_updated_at DESC NULLS LAST, landed_at DESC) AS place
      FROM t JOIN v ON v.order_id = t.order_id AND v.landed_at <= t.since),
c AS (SELECT order_id, until, min(placed) AS placed,
             CAST(ceil(greatest(epoch(any_value(since)), min(placed) + 158401) / 14400) AS BIGINT) * 14400 AS checked
      FROM r WHERE place = 1 GROUP BY order_id, since, until HAVING min(placed) IS NOT NULL)
SELECT order_id, make_timestamp(min(checked) * 1000000) AS alerted_at, arg_min(checked - placed > 172800, checked) AS already_breached
FROM c WHERE (until IS NULL OR checked < epoch(until)) AND checked <= epoch({A}) GROUP BY order_id"""
