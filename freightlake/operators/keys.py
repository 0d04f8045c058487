"""Surrogate keys that are distributed, deterministic and never reused.

A key is ``bucket << 43 | sequence``. The bucket is a hash of the natural key
(2^20 buckets by default), and the sequence numbers the versions in that
bucket, continuing after the largest sequence already issued there. So:

* keys are distinct: different buckets never overlap, and inside a bucket the
  sequence only grows;
* keys are stable: a recomputation of the same input yields the same keys,
  which matters because facts and dimensions are joined on them;
* there is no global ``row_number``: the numbering window is partitioned by
  bucket, so the work spreads over the cluster, and a bucket holds about
  1/2^20 of all versions whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE_BITS = 43
DEFAULT_BUCKETS = 1 << 20


def key_bucket(natural_key: str, buckets: int = DEFAULT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(natural_key)), F.lit(buckets)).cast("long")


def assign_surrogate_keys(rows: DataFrame, natural_key: str, order: Sequence[str], sk_name: str,
                          existing: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``sk_name`` to ``rows``, continuing after the keys already in ``existing``.

    ``order`` (together with the natural key) fixes the numbering inside a bucket.
    """
    mask = (1 << SEQUENCE_BITS) - 1
    keyed = rows.withColumn("_bucket", key_bucket(natural_key, buckets))
    if existing is not None:
        issued = (existing.select(F.shiftright(F.col(sk_name), SEQUENCE_BITS).alias("_bucket"),
                                  F.col(sk_name).bitwiseAND(F.lit(mask)).alias("_seq"))
                  .groupBy("_bucket").agg(F.max("_seq").alias("_base")))
        keyed = keyed.join(issued, "_bucket", "left")
    else:
        keyed = keyed.withColumn("_base", F.lit(None).cast("long"))
    w = Window.partitionBy("_bucket").orderBy(F.col(natural_key), *[F.col(c) for c in order])
    seq = F.coalesce(F.col("_base"), F.lit(0).cast("long")) + F.row_number().over(w)
    return (keyed.withColumn(sk_name, F.shiftleft(F.col("_bucket"), SEQUENCE_BITS) + seq)
            .drop("_bucket", "_base"))
