"""Line deduplication over windows of three consecutive lines.

Lines are the parts of a text between ``\\n``. Each three consecutive lines of a
document, unless all are blank, form a window. A window that also starts earlier
(in a smaller doc_id, or higher up in the same document) is a repetition, and
its three lines go; overlapping repetitions are merged. The first occurrence
stays. A text of fewer than three lines has no window and stays as it is, and so
does a null. Rows equal in doc_id and text are treated alike.

First occurrences are a minimum per window hash, summed up before the shuffle.
Windows meet their first occurrence in a join, in which Spark splits hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.llm.tables import unused

LINES = 3


def repeated_windows(documents: DataFrame) -> DataFrame:
    """doc_id, text hash and the first lines (an array) of all repetitions, for documents that have any."""
    lines = documents.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    window = lambda i, salt: F.xxhash64(salt, F.get("lines", i), F.get("lines", i + 1), F.get("lines", i + 2))
    wordy = lambda i: F.concat(F.get("lines", i), F.get("lines", i + 1), F.get("lines", i + 2)).rlike(r"[^\x20\x09-\x0D]")
    # two 64-bit hashes, so that different windows do not meet in a very large corpus
    rows = lines.filter(F.size("lines") >= LINES).select("doc_id", "version", F.explode(F.transform(
        F.filter(F.sequence(F.lit(0), F.size("lines") - LINES), wordy),
        lambda i: F.struct(window(i, F.lit(1)).alias("a"), window(i, F.lit(2)).alias("b"), i.alias("line")))).alias("w"),
    ).select("doc_id", "version", "w.*")
    place = F.struct("doc_id", "version", "line")
    first = rows.groupBy("a", "b").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (rows.join(first.select("a", "b", "first"), ["a", "b"]).filter(place > F.col("first"))
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("repeated")))


def drop_repeated_lines(documents: DataFrame, counts: str | None = None) -> DataFrame:
    """The documents with repeated lines cut from ``text``; ``counts`` names a struct column (n_lines, n_removed) to add."""
    found = repeated_windows(documents)
    doc_id, version, repeated, own = (unused(documents, x) for x in ("found_id", "found_version", "repeated", "version"))
    found = found.toDF(doc_id, version, repeated)
    rows = documents.withColumn(own, F.xxhash64("text"))
    joined = rows.join(found, (F.col("doc_id") == F.col(doc_id)) & (F.col(own) == F.col(version)), "left")
    joined = joined.select(*documents.columns, repeated)
    name = counts or unused(documents, "lines")
    kind = T.StructType([T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    schema = T.StructType([*documents.schema.fields, T.StructField(name, kind)])
    at = documents.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for text, starts in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                gone = {i + k for i in starts or () for k in range(LINES)}
                lines = text.split("\n") if text is not None else []
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
                sizes.append({"n_lines": len(lines), "n_removed": len(gone)})
            columns = [*batch.columns[:-1], pa.array(sizes, pa.struct([("n_lines", pa.int64()), ("n_removed", pa.int64())]))]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], name])

    out = joined.mapInArrow(cut, schema)
    return out if counts else out.drop(name)


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table with its text after line deduplication and how many lines went."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents, "lines").select("doc_id", "lines.*", "text")


def keep_new_lines(documents: DataFrame) -> DataFrame:
    """:func:`drop_repeated_lines` without the documents of which nothing but white space is left."""
    name = unused(documents, "lines")
    out = drop_repeated_lines(documents, name)
    emptied = (F.col(name)["n_removed"] > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return out.filter(~F.coalesce(emptied, F.lit(False))).select(*documents.columns)
