"""Cleansed daily stock: the latest extract of each stock row, with closing stock.

Corrected rows are re-extracted later with a newer ``updated_at``; the newest
wins. Closing stock is recomputed from opening, receipts and dispatches and may
differ from the reported stock on hand. Missing days stay missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.operators.dedupe import latest_per_key
from freightlake.params import RunParams

STOCK_KEY = ["product_id", "warehouse_id", "snapshot_date"]
STOCK_COLUMNS = [
    "product_id", "warehouse_id", "snapshot_date", "opening_stock", "units_received",
    "units_dispatched", "stock_on_hand", "reorder_threshold", "updated_at",
]


def latest_stock_rows(raw: DataFrame) -> DataFrame:
    """One row per product, warehouse and day: newest ``updated_at``, then newest landing."""
    order = ["updated_at"] + (["landed_at"] if "landed_at" in raw.columns else [])
    return latest_per_key(raw, STOCK_KEY, order).select(*STOCK_COLUMNS)


def closing_stock() -> F.Column:
    """Opening + received - dispatched; NULL if any operand is NULL."""
    return (F.col("opening_stock") + F.col("units_received") - F.col("units_dispatched")).cast("int")


def silver_inventory(raw: DataFrame, params: RunParams) -> DataFrame:
    """Latest stock rows with ``closing_stock`` and ``load_date`` = L."""
    return latest_stock_rows(raw).withColumns({
        "closing_stock": closing_stock(),
        "load_date": params.load_date_col,
    })


def stock_reconciliation(stock: DataFrame) -> DataFrame:
    """Stock rows that do not reconcile, with the kind of break.

    ``stock``: latest stock rows (see :func:`latest_stock_rows`). A row breaks
    when its recorded stock on hand differs from opening + received -
    dispatched (``closing_mismatch``), when one of these is not known
    (``unknown_stock``), or when its opening differs from the closing recomputed
    for the same product and warehouse on the previous calendar day
    (``opening_gap``). A missing previous day is not a break.
    The window is per product and warehouse: one row per day, so it stays
    small whatever the volume of other keys.
    """
    w = Window.partitionBy("product_id", "warehouse_id").orderBy("snapshot_date")
    rows = stock.withColumns({
        "closing_stock": closing_stock(),
        "_prev_date": F.lag("snapshot_date").over(w),
        "_prev_close": F.lag(closing_stock()).over(w),
    })
    prev_close = F.when(F.col("_prev_date") == F.date_sub("snapshot_date", 1), F.col("_prev_close"))
    rows = rows.withColumn("previous_closing", prev_close)
    unknown = F.col("stock_on_hand").isNull() | F.col("closing_stock").isNull()
    kinds = F.array_compact(F.array(
        F.when(unknown, F.lit("unknown_stock")).when(F.col("stock_on_hand") != F.col("closing_stock"), F.lit("closing_mismatch")),
        F.when(F.col("opening_stock") != F.col("previous_closing"), F.lit("opening_gap"))))
    return (rows.withColumn("issues", kinds).where(F.size("issues") > 0)
            .select("product_id", "warehouse_id", "snapshot_date", "opening_stock", "previous_closing",
                    "units_received", "units_dispatched", "closing_stock", "stock_on_hand",
                    F.array_join("issues", ",").alias("issues")))
