"""Cleansed shipment events: standard event types, milestones, carrier attributes, SLA.

Milestones are computed once per shipment by an aggregate (partial aggregation
before the shuffle) and joined back to every event. Events without a shipment
id bypass the join entirely: they get NULL milestones by definition, and
keeping them out of the join stops a flood of NULL keys from landing in one
shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.exact import seconds_to_days_2dp
from freightlake.functions.parsing import epoch_seconds, parse_iso_timestamp
from freightlake.functions.vocab import EVENT_TYPE_VOCABULARY, standardise
from freightlake.params import RunParams

TRACKING_SOURCE_COLUMNS = [
    "shipment_id", "order_id", "carrier_id", "event_type", "event_timestamp", "location", "carrier_zone",
]
SILVER_SHIPMENT_COLUMNS = [
    "shipment_id", "order_id", "carrier_id", "carrier_name", "carrier_type", "region",
    "event_type_std", "event_timestamp", "location", "carrier_zone", "pickup_ts", "delivery_ts",
    "transit_days", "sla_breached", "load_date",
]
SLA_DAYS = 5
PICKED_UP = "PICKED_UP"
DELIVERED = "DELIVERED"


def standardise_events(raw: DataFrame) -> DataFrame:
    """Raw tracking rows with ``event_type_std`` and parsed ``event_timestamp``."""
    have = set(raw.columns)
    cols = [F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in TRACKING_SOURCE_COLUMNS]
    extra = [c for c in raw.columns if c not in TRACKING_SOURCE_COLUMNS
             and c not in ("landing_run", "landed_at", "ingestion_timestamp", "source_system", "pipeline_run_id")]
    out = raw.select(*cols, *extra)
    return out.withColumns({
        "event_type_std": standardise("event_type", EVENT_TYPE_VOCABULARY),
        "event_timestamp": parse_iso_timestamp("event_timestamp"),
    })


def transit_days(pickup: Column, delivery: Column) -> Column:
    """Whole seconds from pickup to delivery in days, two places, half away from zero."""
    return seconds_to_days_2dp(epoch_seconds(delivery) - epoch_seconds(pickup))


def sla_breached(days: Column, limit: int = SLA_DAYS) -> Column:
    """Rounded transit over ``limit`` days; unknown transit is not a breach."""
    return F.coalesce(days > F.lit(limit), F.lit(False))


def milestones(events: DataFrame) -> DataFrame:
    """One row per non-NULL shipment id: first pickup, last delivery, transit, breach, scans.

    ``events`` must already carry ``event_type_std`` and a parsed ``event_timestamp``.
    """
    ts = F.col("event_timestamp")
    typ = F.col("event_type_std")
    agg = (events.where(F.col("shipment_id").isNotNull())
           .groupBy("shipment_id")
           .agg(F.min(F.when(typ == PICKED_UP, ts)).alias("pickup_ts"),
                F.max(F.when(typ == DELIVERED, ts)).alias("delivery_ts"),
                F.count_if(typ == DELIVERED).alias("delivered_scans")))
    days = transit_days(F.col("pickup_ts"), F.col("delivery_ts"))
    return agg.select("shipment_id", "pickup_ts", "delivery_ts", days.alias("transit_days"),
                      sla_breached(days).alias("sla_breached"), "delivered_scans")


def attach_milestones(events: DataFrame, *within: str) -> DataFrame:
    """Every event with its shipment's milestones; NULL shipment ids get NULL milestones.

    Columns named in ``within`` keep apart events that belong to different views of one shipment.

    One window per shipment, so the events are scanned and shuffled once. Events
    without a shipment are spread by a hash of their other ids and time instead of meeting in one task.
    """
    ts, typ, known = F.col("event_timestamp"), F.col("event_type_std"), F.col("shipment_id").isNotNull()
    shipment = Window.partitionBy("shipment_id", F.when(~known, F.xxhash64("order_id", "carrier_id", "event_timestamp")), *within)
    return (events
            .withColumns({"pickup_ts": F.min(F.when(known & (typ == PICKED_UP), ts)).over(shipment),
                          "delivery_ts": F.max(F.when(known & (typ == DELIVERED), ts)).over(shipment)})
            .withColumn("transit_days", transit_days(F.col("pickup_ts"), F.col("delivery_ts")))
            .withColumn("sla_breached", sla_breached(F.col("transit_days"))))


def enrich_carrier(events: DataFrame, carriers: DataFrame) -> DataFrame:
    """Left join of carrier name, type and region on ``carrier_id``.

    The carrier dimension has one row per carrier id and a small, fixed
    size; adaptive execution turns this into a broadcast from its measured size.
    """
    dim = carriers.select("carrier_id", "carrier_name", "carrier_type", "region")
    return events.join(dim, "carrier_id", "left")


def silver_shipments(raw: DataFrame, carriers: DataFrame, params: RunParams) -> DataFrame:
    """All tracking rows (repeats kept) with milestones, carrier attributes and SLA, for load L."""
    events = standardise_events(raw)
    with_ms = attach_milestones(events)
    enriched = enrich_carrier(with_ms, carriers).withColumn("load_date", params.load_date_col)
    extra = [c for c in enriched.columns if c not in SILVER_SHIPMENT_COLUMNS and c != "event_type"]
    return enriched.select(*SILVER_SHIPMENT_COLUMNS, *extra)


def shipments_run_metrics(shipments: DataFrame) -> DataFrame:
    """One row of counts for a cleansed-shipments run."""
    typ = F.col("event_type_std")
    return shipments.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.lit(1)).alias("rows_written"),
        F.count_if(typ == DELIVERED).alias("delivered_rows"),
        F.count_if((typ == DELIVERED) & F.col("sla_breached")).alias("breached_rows"),
        F.count_if(typ == "UNKNOWN").alias("unknown_type_rows"),
    )


LATE_AFTER_HOURS = 24


def late_tracking_lines(raw: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per carrier and landing day: lines landed more than ``hours`` after their event.

    Late lines arrive in a later day's file; they are counted against the day
    they landed. Lines with an unparseable time are counted separately, since
    their lateness is unknown.
    """
    ev = parse_iso_timestamp("event_timestamp")
    lag_s = epoch_seconds(F.col("landed_at")) - epoch_seconds(ev)
    return (raw.groupBy("carrier_id", F.to_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_s > hours * 3600).alias("late_lines"),
        F.count_if(ev.isNull()).alias("untimed_lines"),
        F.max(F.when(lag_s > hours * 3600, lag_s)).alias("max_delay_seconds"),
    ))
