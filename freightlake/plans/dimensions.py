"""Dimensions: customer and product history (type 2), carriers (type 1), warehouses, calendar.

Type 2 history is computed set-based. Within a batch a key has one chosen row.
Across batches the current version's tracked values are always those of the
key's latest earlier batch row (a differing row would have opened a version
with its values), so a row opens a version exactly when it is the key's first
or its tracked values differ from the previous batch row's, compared NULL-safe.
That is one ``lag`` over a window per key: all batches apply in a single pass,
with no per-batch loop, and a key's window holds at most one row per batch.
The same function applies new batches to an existing dimension by placing the
current version in front of the new rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.functions.parsing import date_key
from freightlake.operators.dedupe import latest_per_key
from freightlake.operators.keys import assign_surrogate_keys
from freightlake.params import RunParams


@dataclass(frozen=True)
class Scd2Spec:
    """How one entity of the mixed master-data feed becomes a type 2 dimension."""

    entity: str
    key: str
    sk: str
    tracked: tuple[str, ...]
    untracked: tuple[str, ...]
    choice_order: tuple[str, ...]
    columns: tuple[str, ...]


CUSTOMER = Scd2Spec(
    entity="customer", key="customer_id", sk="customer_sk",
    tracked=("city", "loyalty_tier"), untracked=("customer_name", "email"),
    choice_order=("loyalty_tier", "city", "customer_name", "email"),
    columns=("customer_name", "email", "city", "loyalty_tier"),
)
PRODUCT = Scd2Spec(
    entity="product", key="product_id", sk="product_sk",
    tracked=("category", "unit_price"), untracked=("product_name", "sub_category"),
    choice_order=("category", "unit_price", "product_name", "sub_category"),
    columns=("product_name", "category", "sub_category", "unit_price"),
)

VERSION_COLUMNS = ("start_date", "end_date", "is_current")


def dim_columns(spec: Scd2Spec) -> list[str]:
    return [spec.sk, spec.key, *spec.columns, *VERSION_COLUMNS]


def batch_rows(master: DataFrame, spec: Scd2Spec) -> DataFrame:
    """One row per key and batch (landing run) with the batch time and date.

    Entity type must match exactly; several rows of a key in one batch resolve to
    the greatest by ``choice_order``, NULL lowest.
    """
    rows = master.where((F.col("entity_type") == spec.entity) & F.col(spec.key).isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in spec.choice_order])).alias("_best")
    out = rows.groupBy(spec.key, "landing_run").agg(F.max("landed_at").alias("batch_ts"), best)
    return out.select(spec.key, "landing_run", "batch_ts", F.to_date("batch_ts").alias("batch_date"),
                      *[F.col(f"_best.{c}").alias(c) for c in spec.columns])


def _differs(cols: tuple[str, ...], left: str, right: str) -> Column:
    conds = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    return reduce(lambda a, b: a | b, conds)


def _sequence(rows: DataFrame, spec: Scd2Spec, existing_current: DataFrame | None) -> DataFrame:
    """Batch rows (plus the current versions, in front) with open and change flags."""
    rows = rows.select(spec.key, "landing_run", "batch_ts", "batch_date", *spec.columns,
                       F.lit(1).alias("_ord"), F.lit(None).cast(f"struct<{spec.sk}:bigint,start_date:date>").alias("_old"))
    if existing_current is not None:
        cur = existing_current.select(
            spec.key, F.lit(None).cast("string").alias("landing_run"),
            F.lit(None).cast("timestamp_ntz").alias("batch_ts"), F.col("start_date").alias("batch_date"),
            *spec.columns, F.lit(0).alias("_ord"),
            F.struct(F.col(spec.sk), F.col("start_date")).alias("_old"))
        rows = cur.unionByName(rows)
    w = Window.partitionBy(spec.key).orderBy("_ord", "batch_ts", "landing_run")
    state = F.struct(*[F.col(c) for c in spec.columns])
    seq = rows.withColumns({"_row": state, "_prev": F.lag(state).over(w)})
    first = F.col("_prev").isNull()
    opens = (F.col("_ord") == 1) & (first | _differs(spec.tracked, "_row", "_prev"))
    seq = seq.withColumn("_opens", opens)
    # Running version number; a version's first row carries its own values.
    vw = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("_version", F.sum(F.when(F.col("_opens") | (F.col("_ord") == 0), 1).otherwise(0)).over(vw))
    holder = Window.partitionBy(spec.key, "_version").orderBy("_ord", "batch_ts", "landing_run")
    seq = seq.withColumn("_current", F.first("_row").over(holder))
    kind = (F.when(first, F.lit("new"))
            .when(_differs(spec.tracked, "_row", "_prev"), F.lit("changed"))
            .when(_differs(spec.untracked, "_row", "_current"), F.lit("ignored"))
            .otherwise(F.lit("unchanged")))
    return seq.withColumn("change_kind", F.when(F.col("_ord") == 1, kind))


def change_classes(master: DataFrame, spec: Scd2Spec, existing: DataFrame | None = None) -> DataFrame:
    """Per batch and key: new, changed, ignored or unchanged against the dimension before it."""
    current = existing.where("is_current") if existing is not None else None
    seq = _sequence(batch_rows(master, spec), spec, current)
    return (seq.where(F.col("_ord") == 1)
            .select("landing_run", F.lit(spec.entity).alias("entity"),
                    F.col(spec.key).alias("natural_key"), "change_kind"))


def scd2_apply(master: DataFrame, spec: Scd2Spec, existing: DataFrame | None = None) -> DataFrame:
    """The next type 2 dimension after applying every batch in ``master`` in order.

    ``existing`` is the dimension before these batches (None for a first load).
    Reapplying a batch already applied opens nothing, because its rows match the
    current versions.
    """
    current = existing.where("is_current") if existing is not None else None
    seq = _sequence(batch_rows(master, spec), spec, current)
    versions = seq.where(F.col("_opens") | (F.col("_ord") == 0))
    vw = Window.partitionBy(spec.key).orderBy("_ord", "batch_ts", "landing_run")
    versions = versions.withColumn("end_date", F.lead("batch_date").over(vw))
    opened = (versions.where(F.col("_ord") == 1)
              .select(spec.key, *spec.columns, F.col("batch_date").alias("start_date"), "end_date",
                      F.col("end_date").isNull().alias("is_current")))
    opened = assign_surrogate_keys(opened, spec.key, ["start_date"], spec.sk, existing)
    opened = opened.select(*dim_columns(spec))
    if existing is None:
        return opened
    closed = (versions.where(F.col("_ord") == 0)
              .select(F.col(f"_old.{spec.sk}").alias(spec.sk), F.col("end_date").alias("_new_end")))
    kept = (existing.join(closed, spec.sk, "left")
            .withColumn("end_date", F.coalesce("end_date", "_new_end"))
            .withColumn("is_current", F.col("is_current") & F.col("_new_end").isNull())
            .select(*dim_columns(spec)))
    return kept.unionByName(opened)


def check_batch_order(spark: SparkSession, master: DataFrame, existing: DataFrame | None) -> None:
    """Refuse batches dated before the latest version start of the existing dimension."""
    if existing is None:
        return
    first = master.agg(F.min(F.to_date("landed_at"))).first()[0]
    latest = existing.agg(F.max("start_date")).first()[0]
    if first is not None and latest is not None and first < latest:
        raise ValueError(f"master-data batch dated {first} is before the latest version start {latest}")


CARRIER_COLUMNS = ["carrier_id", "carrier_name", "carrier_type", "region", "contact_email", "contact_phone"]


def dim_carrier_scd1(extract: DataFrame, params: RunParams) -> DataFrame:
    """Latest extracted row of every carrier ever seen, restamped ``last_updated`` = L."""
    have = set(extract.columns)
    cols = [F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in CARRIER_COLUMNS]
    latest = latest_per_key(extract, ["carrier_id"], ["landed_at", "landing_run"])
    return latest.select(*cols, params.load_date_col.alias("last_updated"))


WAREHOUSE_COLUMNS = ["warehouse_id", "warehouse_name", "city", "region", "country", "is_active"]


def dim_warehouse(register: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Latest version of each warehouse (NULL time loses) with a surrogate key.

    With ``existing`` (the previous dimension), warehouses keep their keys and
    only new ids get new ones, numbered after the keys already issued, so a
    key never changes hands.
    """
    # Versions sharing the latest time are ordered by their attributes, so the pick is repeatable.
    order = ["updated_at", "warehouse_name", "city", "region", "country", "is_active"]
    latest = latest_per_key(register, ["warehouse_id"], order).select(*WAREHOUSE_COLUMNS)
    if existing is None:
        keyed = assign_surrogate_keys(latest, "warehouse_id", [], "warehouse_sk")
        return keyed.select("warehouse_sk", *WAREHOUSE_COLUMNS)
    known = latest.join(existing.select("warehouse_id", "warehouse_sk"), "warehouse_id", "left")
    kept = known.where(F.col("warehouse_sk").isNotNull())
    new = assign_surrogate_keys(known.where(F.col("warehouse_sk").isNull()).drop("warehouse_sk"),
                                "warehouse_id", [], "warehouse_sk", existing)
    return kept.select("warehouse_sk", *WAREHOUSE_COLUMNS).unionByName(new.select("warehouse_sk", *WAREHOUSE_COLUMNS))


CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with calendar attributes.

    Built from ``spark.range``, so the days are generated in parallel tasks.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    base = spark.range(0, days).select(d.alias("full_date"))
    return base.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").alias("week"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
    )


def current(dim: DataFrame) -> DataFrame:
    """Current versions of a type 2 dimension."""
    return dim.where(F.col("is_current"))
