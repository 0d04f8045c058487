"""Standard vocabularies for raw order statuses and tracking event types.

Raw codes arrive in many spellings. A code is upper-cased but not trimmed, then
looked up; anything not listed, NULL included, becomes ``UNKNOWN``. A leading or
trailing blank therefore yields ``UNKNOWN`` on purpose: such codes are reported
by the vocabulary review queries rather than silently repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# Order status: standard value -> accepted upper-case spellings.
ORDER_STATUS_VOCABULARY: dict[str, tuple[str, ...]] = {
    "SHIPPED": ("SHIPPED", "SHP", "S", "DISPATCHED"),
    "DELIVERED": ("DELIVERED", "DEL", "D"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT", "IT", "IN TRANSIT"),
    "PENDING": ("PENDING", "PND", "P"),
    "CANCELLED": ("CANCELLED", "CANCELED", "CAN"),
}

# Tracking event type: standard value -> accepted upper-case spellings.
# OUT_FOR_DELIVERY and FAILED_DELIVERY spelled in full are not accepted.
EVENT_TYPE_VOCABULARY: dict[str, tuple[str, ...]] = {
    "PICKED_UP": ("PICKED_UP", "PICKUP"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT"),
    "OUT_FOR_DELIVERY": ("OUT_FOR_DEL",),
    "DELIVERED": ("DELIVERED", "DEL"),
    "FAILED_DELIVERY": ("FAILED_DEL",),
}

OPEN_ORDER_STATUSES = ("PENDING", "IN_TRANSIT", "SHIPPED")
CLOSED_ORDER_STATUSES = ("DELIVERED", "CANCELLED")


def standardise(col: Column | str, vocabulary: dict[str, tuple[str, ...]]) -> Column:
    """Map raw codes to standard values: upper-case, no trim, unknown -> ``UNKNOWN``."""
    raw = F.col(col) if isinstance(col, str) else col
    code = F.upper(raw)
    out = None
    for standard, spellings in vocabulary.items():
        cond = code.isin(list(spellings))
        out = F.when(cond, F.lit(standard)) if out is None else out.when(cond, F.lit(standard))
    return out.otherwise(F.lit(UNKNOWN))
