"""Tables that operators write between their steps, joins that move few rows, and names that clash with no input column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.session import fresh_folder

#: Rows of 64 bits in a key filter: 4 MB, however many keys there are.
FILTER_ROWS = 1 << 18


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new folder of the shared work folder and read it back.

    This cuts the lineage: later steps do not repeat the work before, and a lost
    executor costs only the tasks that ran on it.
    """
    path = fresh_folder(frame.sparkSession, label)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or with underscores after it until no column of the frame is called so."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def split_by_keys(frame: DataFrame, key: Column, listed: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``frame`` whose ``key`` may be in column ``name`` of ``listed``, and rows for which it is surely not.

    Each key sets one bit of a small table, which Spark sends to all tasks. So
    only the first rows need a shuffle to be joined with ``listed``. The more keys
    there are, the more other rows are among them.
    """
    slot, bits = unused(frame, "filter_slot"), unused(frame, "filter_bits")
    place = lambda x: F.pmod(F.xxhash64(x), F.lit(64 * FILTER_ROWS))
    bit = F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{name}`), 64)))")
    table = listed.select(F.floor(place(F.col(name)) / 64).alias(slot), bit.alias(bits)).groupBy(slot).agg(F.bit_or(bits).alias(bits))
    table = F.broadcast(saved(table.coalesce(1), "key-filter"))  # of 4 MB at most
    marked = frame.join(table, F.floor(place(key) / 64) == F.col(slot), "left")
    maybe = F.coalesce(F.getbit(F.col(bits), F.pmod(F.xxhash64(key), F.lit(64)).cast("int")) == 1, F.lit(False))
    return marked.filter(maybe).select(*frame.columns), marked.filter(~maybe).select(*frame.columns)
