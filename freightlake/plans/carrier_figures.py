"""Stored delivery figures of carriers, brought up to date with the scans landed since.

The store is a ledger. Every refresh adds one small file with the amounts by
which sums changed, by day and carrier, and only for days on which they did.
Sums add up, so the figures at any refresh are the total of the entries up to it:
published figures stay readable, and nothing is rewritten.

A scan that lands late can change earlier days, as a late pickup changes the
transit time of every delivery scan of its shipment. A refresh therefore takes
all scans of the shipments that have new ones, once as they stood before and once
as they stand now; the difference is the entry. Other shipments are not looked at.

A refresh writes its file as a whole or not at all, and one that is in the
ledger already changes nothing, so a stopped job is repeated as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.functions.exact import hundredths, mean_hundredths_2dp, pct_2dp
from freightlake.operators import sinks
from freightlake.params import ts_lit
from freightlake.plans.kpis import DELIVERED
from freightlake.plans.reference_sql import A, SHIPMENTS_CTE, SLA_MEASURES
from freightlake.plans.shipments import attach_milestones, standardise_events

SUMS = ("total_deliveries", "on_time_deliveries", "_transit_h", "_transit_n")
_LEDGER = "day date, carrier_id string, total_deliveries bigint, on_time_deliveries bigint, _transit_h bigint, _transit_n bigint, until string"
_TIME = "%Y-%m-%dT%H%M%S.%f"


def _stamp(time: dt.datetime) -> str:
    """A time as the name of its entry; names sort as times do."""
    return time.strftime(_TIME)


def changed_sums(tracking: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """By how much the sums of each day and carrier change from the scans landed up to ``since`` to those up to ``until``.

    Days without a change are left out. Scans without a shipment have no transit time, so
    only new ones count.
    """
    landed = tracking.where(F.col("landed_at") <= ts_lit(until))
    signs = F.array(F.lit(1))
    if since is not None:
        new = landed.where(F.col("landed_at") > ts_lit(since))
        touched = landed.where("shipment_id IS NOT NULL").join(new.select("shipment_id").distinct(), "shipment_id", "left_semi")
        landed = touched.unionByName(new.where("shipment_id IS NULL"))
        signs = F.when(F.col("landed_at") <= ts_lit(since), F.array(F.lit(1), F.lit(-1))).otherwise(signs)
    # Scans as they stand now count in full, and as they stood before with a minus.
    scans = attach_milestones(standardise_events(landed.withColumn("sign", F.explode(signs))), "sign")
    sign = F.col("sign").cast("long")
    sums = scans.where(F.col("event_type_std") == DELIVERED).groupBy(F.to_date("event_timestamp").alias("day"), "carrier_id").agg(
        F.sum(sign).alias("total_deliveries"), F.sum(F.when(F.col("sla_breached"), 0).otherwise(sign)).alias("on_time_deliveries"),
        F.coalesce(F.sum(sign * hundredths("transit_days")), F.lit(0)).alias("_transit_h"),
        F.sum(F.when(F.col("transit_days").isNull(), 0).otherwise(sign)).alias("_transit_n"))
    return sums.where(" OR ".join(f"{x} <> 0" for x in SUMS))


class CarrierFigures:
    """The ledger of delivery sums under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def ledger(self) -> DataFrame:
        """All entries: day, carrier, changes of the sums, and ``until``, the refresh that found them."""
        schema = self.spark.createDataFrame([], _LEDGER).schema
        found = sinks.read_if_exists(self.spark, self.root, schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def refresh(self, tracking: DataFrame, until: dt.datetime) -> None:
        """Add what the scans landed up to ``until`` change; ``tracking`` has the landed columns.

        Raises ValueError if a later refresh has an entry, as that holds these scans already.
        """
        target = f"{self.root}/until={_stamp(until)}"
        if sinks.exists(self.spark, target):
            return
        last = self.ledger().agg(F.max("until")).first()[0]
        since = dt.datetime.strptime(last, _TIME) if last else None
        if since and since > until:
            raise ValueError(f"figures hold the scans up to {since} already, which is after {until}")
        # One file, so that it appears as a whole: it has at most one row per day and carrier.
        changed_sums(tracking, since, until).repartition(1).write.mode("overwrite").parquet(target)

    def restatement(self, published: dt.datetime, until: dt.datetime) -> DataFrame:
        """Daily and monthly figures at the refresh ``until``, against those of the refresh ``published``.

        ``change`` is 'new' for a period and carrier without deliveries then, 'restated' if deliveries,
        on-time deliveries or mean transit days differ, else 'unchanged'.
        """
        keys = ["grain", "period_start", "carrier_id"]
        grains = F.array(*[F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
                           for grain, start in (("day", F.col("day")), ("month", F.trunc("day", "month")))])
        then = F.col("until") <= _stamp(published)
        totals = self.ledger().where(F.col("until") <= _stamp(until)).select("*", F.inline(grains)).groupBy(*keys).agg(
            *[F.sum(x).alias(x) for x in SUMS], *[F.coalesce(F.sum(F.when(then, F.col(x))), F.lit(0)).alias(f"{x}_then") for x in SUMS])
        mean, mean_then = (mean_hundredths_2dp(f"_transit_h{x}", f"_transit_n{x}", 8) for x in ("", "_then"))
        same = ((F.col("total_deliveries") == F.col("total_deliveries_then")) & (F.col("on_time_deliveries") == F.col("on_time_deliveries_then"))
                & mean.eqNullSafe(mean_then))
        return totals.select(
            *keys, "total_deliveries", "on_time_deliveries", mean.alias("avg_transit_days"),
            pct_2dp("on_time_deliveries", "total_deliveries").alias("sla_compliance_rate"),
            pct_2dp("on_time_deliveries_then", "total_deliveries_then").alias("published_rate"),
            F.when(F.col("total_deliveries_then") == 0, "new").when(same, "unchanged").otherwise("restated").alias("change"))


def _figures_sql(time: str) -> str:
    return f"""(WITH {SHIPMENTS_CTE.replace(A, time)}
  SELECT grain, CAST(date_trunc(grain, event_timestamp) AS DATE) AS period_start, carrier_id, {SLA_MEASURES}
  FROM delivered, (VALUES ('day'), ('month')) g(grain) GROUP BY ALL)"""


CARRIER_RESTATEMENT_SQL = f"""WITH was AS {_figures_sql("TIMESTAMP '2026-06-01 06:00:00'")}, now AS {_figures_sql(A)}
SELECT now.*, was.sla_compliance_rate AS published_rate,
       CASE WHEN was.grain IS NULL THEN 'new'
            WHEN (now.total_deliveries, now.on_time_deliveries, now.avg_transit_days)
                 IS DISTINCT FROM (was.total_deliveries, was.on_time_deliveries, was.avg_transit_days) THEN 'restated'
            ELSE 'unchanged' END AS change
FROM now LEFT JOIN was ON now.grain = was.grain AND now.period_start IS NOT DISTINCT FROM was.period_start
                      AND now.carrier_id IS NOT DISTINCT FROM was.carrier_id"""
