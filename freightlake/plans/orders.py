"""Cleansed orders: validation, quarantine, deduplication, standard status, SLA flags.

Input is the raw order feed (or its Bronze copy). The order of steps matters:
times are parsed first, so an unparseable placing time is quarantined; rows
are validated before deduplication, so an older valid version beats a newer
invalid one; then one row per ``order_id`` is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlake.functions.parsing import epoch_seconds, parse_iso_timestamp
from freightlake.functions.vocab import OPEN_ORDER_STATUSES, ORDER_STATUS_VOCABULARY, standardise
from freightlake.operators.dedupe import latest_per_key
from freightlake.operators.metrics import fold_rows
from freightlake.params import RunParams

ORDER_SOURCE_COLUMNS = [
    "order_id", "customer_id", "product_id", "warehouse_id", "order_status",
    "order_placed_at", "expected_delivery", "event_timestamp", "order_updated_at",
    "quantity", "unit_price", "promo_code", "customer_segment",
]
MANDATORY_IDS = ["order_id", "customer_id", "product_id", "warehouse_id", "order_status"]
TEXT_TIMES = ["order_placed_at", "expected_delivery", "event_timestamp"]

# After event time, cursor time and landing time, versions still tied are
# ordered by these columns (each descending) so that reruns pick the same row.
TIE_BREAK = ["landing_run", "order_status", "customer_id", "product_id", "warehouse_id", "order_placed_at",
             "expected_delivery", "quantity", "unit_price", "promo_code", "customer_segment"]

SLA_HOURS = 48
MISSING_FIELD = "missing_mandatory_field"
UNPARSEABLE_TIME = "unparseable_order_placed_at"


@dataclass
class SilverOrders:
    """The three outputs of one cleansed-orders run."""

    orders: DataFrame
    at_risk: DataFrame
    quarantine: DataFrame


def _extra_columns(df: DataFrame, known: list[str]) -> list[str]:
    skip = set(known) | {"landing_run", "landed_at", "ingestion_timestamp", "source_system", "pipeline_run_id"}
    return [c for c in df.columns if c not in skip]


def _present(df: DataFrame, cols: list[str]) -> list[Column]:
    """Known columns, typed NULL where an older source lacks an added column."""
    have = set(df.columns)
    out = []
    for c in cols:
        out.append(F.col(c) if c in have else F.lit(None).cast("string").alias(c))
    return out


def order_age_seconds(placed: Column, as_of: Column) -> Column:
    """Whole seconds between placing and the run time."""
    return epoch_seconds(as_of) - epoch_seconds(placed)


def flag_order_sla(status_std: Column, placed: Column, as_of: Column, hours: int = SLA_HOURS) -> Column:
    """Open (pending, shipped, in transit) and older than ``hours``, strictly."""
    return status_std.isin(list(OPEN_ORDER_STATUSES)) & (order_age_seconds(placed, as_of) > hours * 3600)


def validity(df: DataFrame) -> Column:
    """Validity rule: mandatory ids and status present (empty text passes), placing time parses."""
    cond = F.lit(True)
    for c in MANDATORY_IDS:
        cond = cond & F.col(c).isNotNull()
    return cond & parse_iso_timestamp("order_placed_at").isNotNull()


def quarantine_reason() -> Column:
    """Why a row is invalid: a missing field, else an unparseable placing time."""
    missing = F.lit(False)
    for c in MANDATORY_IDS + ["order_placed_at"]:
        missing = missing | F.col(c).isNull()
    return F.when(missing, F.lit(MISSING_FIELD)).otherwise(F.lit(UNPARSEABLE_TIME))


def quarantine_rows(raw: DataFrame, params: RunParams) -> DataFrame:
    """Invalid input rows as received, with ``quarantine_reason`` and ``quarantine_ts`` = A."""
    cols = _present(raw, ORDER_SOURCE_COLUMNS)
    return (raw.where(~validity(raw))
            .select(*cols, quarantine_reason().alias("quarantine_reason"),
                    params.run_time_col.alias("quarantine_ts")))


def with_landing_columns(raw: DataFrame) -> DataFrame:
    """``raw`` with ``landing_run`` and ``landed_at``, NULL where a source lacks them."""
    out = raw
    if "landing_run" not in raw.columns:
        out = out.withColumn("landing_run", F.lit(None).cast("string"))
    if "landed_at" not in raw.columns:
        out = out.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    return out


def newest_valid_versions(raw: DataFrame) -> DataFrame:
    """Valid rows reduced to the newest version per order, still in the landed layout.

    Newest means the latest parsed event time (NULL loses), then the latest
    cursor time, then the latest landing, then ``TIE_BREAK``. Because this is
    a maximum under a total order, it can be applied to new rows together with
    an earlier result instead of to the whole history.
    """
    extra = _extra_columns(raw, ORDER_SOURCE_COLUMNS)
    rows = with_landing_columns(raw)
    rows = rows.select(*_present(rows, ORDER_SOURCE_COLUMNS), *extra, "landing_run", "landed_at")
    keyed = rows.where(validity(rows)).withColumn("_event_timestamp", parse_iso_timestamp("event_timestamp"))
    return latest_per_key(keyed, ["order_id"], ["_event_timestamp", "order_updated_at", "landed_at", *TIE_BREAK]).drop("_event_timestamp")


def standardise_orders(newest: DataFrame, params: RunParams) -> DataFrame:
    """Cleansed-order columns from newest valid versions: parsed times, standard status, SLA flag."""
    extra = [c for c in _extra_columns(newest, ORDER_SOURCE_COLUMNS)]
    status_std = standardise("order_status", ORDER_STATUS_VOCABULARY)
    placed = parse_iso_timestamp("order_placed_at")
    return newest.select(
        "order_id", "customer_id", "product_id", "warehouse_id", "order_status",
        status_std.alias("order_status_std"),
        placed.alias("order_placed_at"),
        parse_iso_timestamp("expected_delivery").alias("expected_delivery"),
        parse_iso_timestamp("event_timestamp").alias("event_timestamp"),
        "order_updated_at", "quantity", "unit_price", "promo_code", "customer_segment",
        params.load_date_col.alias("load_date"),
        flag_order_sla(status_std, placed, params.run_time_col).alias("sla_breach_flag"),
        *extra,
    )


def cleanse_orders(raw: DataFrame, params: RunParams) -> DataFrame:
    """Valid rows, deduplicated to the newest version per order, standardised and flagged."""
    return standardise_orders(newest_valid_versions(raw), params)


def at_risk_orders(orders: DataFrame, params: RunParams) -> DataFrame:
    """Flagged cleansed orders with ``hours_since_order`` (unrounded) and ``at_risk_logged_at``."""
    age = order_age_seconds(F.col("order_placed_at"), params.run_time_col)
    return (orders.where(F.col("sla_breach_flag"))
            .withColumns({"hours_since_order": age.cast("double") / 3600.0,
                          "at_risk_logged_at": params.run_time_col}))


def silver_orders(raw: DataFrame, params: RunParams) -> SilverOrders:
    """All three outputs of a run over raw order rows already limited to A."""
    orders = cleanse_orders(raw, params)
    return SilverOrders(orders=orders, at_risk=at_risk_orders(orders, params),
                        quarantine=quarantine_rows(raw, params))


def orders_run_metrics(raw: DataFrame, orders: DataFrame, params: RunParams) -> DataFrame:
    """One row of counts: read, valid, rejected, deduplicated, written and at risk.

    Two global aggregates, one over the input and one over the cleansed frame,
    stacked and folded into one row.
    """
    counts = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                     F.count_if(validity(raw)).alias("rows_valid"))
    written = orders.agg(F.count(F.lit(1)).alias("rows_written"),
                         F.count_if(F.col("sla_breach_flag")).alias("rows_at_risk"))
    both = fold_rows(counts, written)
    return both.select(
        "rows_read", "rows_valid",
        (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"),
        (F.col("rows_valid") - F.col("rows_written")).alias("rows_deduplicated"),
        "rows_written", "rows_at_risk",
    )


# Lifecycle position of each standard status; CANCELLED and DELIVERED are final.
LIFECYCLE = {"PENDING": 1, "SHIPPED": 2, "IN_TRANSIT": 3, "DELIVERED": 4, "CANCELLED": 4}
FINAL_STATUSES = ("DELIVERED", "CANCELLED")


def status_transitions(events: DataFrame) -> DataFrame:
    """Status changes of each order that run against the lifecycle.

    ``events``: one row per order and parsed event time (see the deduplicated
    order events) with the raw ``order_status``. Rows with no event time or an
    unknown status are left out, since they cannot be placed. A change is
    ``backward`` when it moves to an earlier lifecycle step and ``after_final``
    when it leaves DELIVERED or CANCELLED. The window holds one order's
    versions, a handful of rows.
    """
    pos = F.create_map(*[x for k, v in LIFECYCLE.items() for x in (F.lit(k), F.lit(v))])
    std = standardise("order_status", ORDER_STATUS_VOCABULARY)
    rows = (events.where(F.col("event_timestamp").isNotNull() & F.col("order_id").isNotNull())
            .withColumn("status", std).where(F.col("status") != "UNKNOWN"))
    w = Window.partitionBy("order_id").orderBy("event_timestamp")
    rows = rows.withColumns({"from_status": F.lag("status").over(w), "from_time": F.lag("event_timestamp").over(w)})
    changed = rows.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
    kind = (F.when(F.col("from_status").isin(list(FINAL_STATUSES)), F.lit("after_final"))
            .when(F.try_element_at(pos, F.col("status")) < F.try_element_at(pos, F.col("from_status")),
                  F.lit("backward")))
    return (changed.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("order_id", "from_status", F.col("status").alias("to_status"), "from_time",
                    F.col("event_timestamp").alias("to_time"), "kind"))
