"""Quality rules: text statistics per document and robust outliers per language and source.

Every step is a DataFrame expression. Words are runs of characters other than
white space (space and U+0009 to U+000D); a null text has none.

A document fails the base rules if it has fewer than 50 words, or if more than
half of its words lie in three-word windows that its text repeats. Of the
others, the statistics are transformed and compared with a minimum covariance
determinant estimate of their language and source: starting from the median
and the spread around it, some steps each keep the :data:`CORE` share of
documents with the smallest Mahalanobis distances and estimate centre and
covariance anew from them. Documents beyond :data:`CUTOFF` are rejected.

Small groups have no covariance of their own worth the name, so each estimate
is mixed with that of the language, which counts as :data:`PRIOR_ROWS` rows. A
floor under each variance keeps statistics that hardly vary from rejecting
documents for a trifle.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.tables import saved, split_by_keys, unused

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
CORE = 0.75
STEPS = 3
CUTOFF = 10.0
PRIOR_ROWS = 200.0
#: Makes up for the covariance that is lost with the outer quarter of four normal statistics.
CONSISTENCY = 1.485
#: Least standard deviation of each transformed statistic, in the order of :func:`_vector`.
FLOORS = (0.25, 0.35, 0.35, 0.35)


#: Low bits of a sort key that hold a word position; the others hold the window's hash.
POSITION_BITS = 24


def measure(documents: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` with the counts that the rules use; all are 0 for a null text.

    Repeated three-word windows are found by sorting one number per window, its
    hash above its position: equal hashes become neighbours, and the words of
    neighbours are compared. Each helper column is a projection of its own, so
    no array is computed again for each element.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, keys, at, lines = (unused(documents, x) for x in ("words", "keys", "at", "lines"))
    low = (1 << POSITION_BITS) - 1

    def get(column: str, i: Column) -> Column:
        return F.get(F.col(column), i)

    def window(i: Column) -> Column:
        return F.xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))

    def key(i: Column) -> Column:
        return window(i).bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.lit(low)).cast("int")

    def alike(x: Column, y: Column) -> Column:
        return (F.shiftright(x, POSITION_BITS) == F.shiftright(y, POSITION_BITS)) & (window(place(x)) == window(place(y)))

    def repeated(x: Column, i: Column) -> Column:
        return alike(x, get(keys, i - 1)) | alike(x, get(keys, i + 1))

    def new_words(x: Column, i: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(get(at, i + 1) - x, F.lit(3))).cast("long")

    last = F.size(words) - 3
    return (
        documents
        .withColumn(words, F.array_remove(F.split(text, WHITE_SPACE), ""))
        .withColumn(keys, F.when(last > 0, F.sort_array(F.transform(F.sequence(F.lit(0), last), key))))
        .withColumn(at, F.sort_array(F.transform(F.filter(keys, repeated), place)))
        .withColumn(lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)))
        .withColumn(name, F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(F.transform(at, new_words), F.lit(0).cast("long"), lambda a, b: a + b),
                       F.lit(0)).alias("n_repeat_words")))
        .drop(words, keys, at, lines)
    )


def base_failed(counts: Column) -> Column:
    """True for too few words or too many repeated ones."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def _vector(counts: Column) -> list[Column]:
    """Transformed statistics of a document: word length, then symbols, repeated lines and repeated words per 100 words."""
    share = lambda x: F.log1p(100.0 * counts[x] / F.greatest(counts["n_words"], F.lit(1)))
    length = F.log(F.greatest(counts["word_chars"], F.lit(1)) / F.greatest(counts["n_words"], F.lit(1)))
    return [length, share("n_symbols"), share("n_dup_lines"), share("n_repeat_words")]


def _cholesky(cov: list[list[Column]]) -> list[list[Column]]:
    """Lower triangular factor of a covariance matrix, with the floors under its diagonal."""
    factor: list[list[Column]] = []
    for i, row in enumerate(cov):
        out: list[Column] = []
        for j in range(i + 1):
            rest = row[j]
            for k in range(j):
                rest = rest - out[k] * (factor[j][k] if j < i else out[k])
            out.append(rest / factor[j][j] if j < i else F.sqrt(F.greatest(rest, F.lit(FLOORS[i] ** 2))))
        factor.append(out)
    return factor


def _distance(vector: list[str], estimate: str) -> Column:
    """Squared Mahalanobis distance by forward substitution through the triangular factor."""
    solved: list[Column] = []
    at = 0
    for i, x in enumerate(vector):
        rest = F.col(x) - F.col(estimate)["centre"][i]
        for j in range(i):
            rest = rest - F.col(estimate)["factor"][at + j] * solved[j]
        solved.append(rest / F.col(estimate)["factor"][at + i])
        at += i + 1
    return functools.reduce(lambda a, b: a + b, [y * y for y in solved])


def estimates(points: DataFrame, vector: list[str]) -> DataFrame:
    """Minimum covariance determinant estimate per ``lang`` and ``source`` of a table of points.

    Returns lang, source and a struct ``estimate`` with the centre and the
    packed rows of the triangular factor of the covariance.
    """
    group, size = ["lang", "source"], len(vector)
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in vector]
    spread = lambda i, j: (F.greatest((F.col(vector[i])[2] - F.col(vector[i])[0]) / 1.349, F.lit(FLOORS[i]))
                           if i == j else F.lit(0.0))
    current = points.groupBy(*group).agg(*quartiles).select(*group, F.struct(
        F.array(*[F.col(x)[1] for x in vector]).alias("centre"),
        F.array(*[spread(i, j) for i in range(size) for j in range(i + 1)]).alias("factor")).alias("estimate"))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    for _ in range(STEPS):
        current = saved(current, "quality-estimates")
        far = points.join(current, group).withColumn("far", _distance(vector, "estimate"))
        core = far.groupBy(*group).agg(F.percentile_approx("far", CORE, 1000).alias("reach"))
        sums = (far.join(core, group).filter("far <= reach").groupBy(*group).agg(
            F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(x).alias(f"s{i}") for i, x in enumerate(vector)],
            *[F.sum(F.col(vector[i]) * F.col(vector[j])).alias(f"q{i}_{j}") for i, j in pairs]))
        sums = saved(sums, "quality-sums")
        names = [*(f"s{i}" for i in range(size)), *(f"q{i}_{j}" for i, j in pairs)]
        wider = sums.groupBy("lang").agg(*[(F.sum(x) / F.sum("n")).alias(f"all_{x}") for x in names])
        mean = {x: (F.col(x) + PRIOR_ROWS * F.col(f"all_{x}")) / (F.col("n") + PRIOR_ROWS) for x in names}
        cov = [[CONSISTENCY * (mean[f"q{i}_{j}"] - mean[f"s{i}"] * mean[f"s{j}"]) for j in range(i + 1)]
               for i in range(size)]
        current = sums.join(wider, "lang").select(*group, F.struct(
            F.array(*[mean[f"s{i}"] for i in range(size)]).alias("centre"),
            F.array(*[x for row in _cholesky(cov) for x in row]).alias("factor")).alias("estimate"))
    return saved(current, "quality-estimates")


def group_estimates(measured: DataFrame, name: str) -> DataFrame:
    """:func:`estimates` from the documents that pass the base rules; null and empty names are one group."""
    counts, vector = F.col(name), [f"v{i}" for i in range(len(FLOORS))]
    keys = [F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("lang", "source")]
    return estimates(measured.filter(~base_failed(counts)).select(
        *keys, *[x.alias(v) for x, v in zip(_vector(counts), vector, strict=True)]), vector)


def judge(measured: DataFrame, name: str, found: DataFrame) -> DataFrame:
    """Replace the counts in column ``name`` by a struct that also has base_failed, distance and kept.

    ``measured`` comes from :func:`measure` and ``found`` from
    :func:`group_estimates`. A document without a group estimate is kept.
    """
    counts = F.col(name)
    lang, source, estimate = (unused(measured, x) for x in ("group_lang", "group_source", "estimate"))
    found = found.select(F.col("lang").alias(lang), F.col("source").alias(source), F.col("estimate").alias(estimate))
    points = [unused(measured, f"v{i}") for i in range(len(FLOORS))]
    same = (F.coalesce("lang", F.lit("")) == F.col(lang)) & (F.coalesce("source", F.lit("")) == F.col(source))
    out = measured.join(found, same, "left").withColumns(dict(zip(points, _vector(counts), strict=True)))
    distance = F.sqrt(_distance(points, estimate))
    return out.withColumn(name, F.struct(
        f"{name}.*", base_failed(counts).alias("base_failed"), distance.alias("distance"),
        (~base_failed(counts) & ~F.coalesce(distance > CUTOFF, F.lit(False))).alias("kept"),
    )).drop(lang, source, estimate, *points)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    measured = saved(measure(documents, "quality").drop("text"), "quality-measured")
    return judge(measured, "quality", group_estimates(measured, "quality")).select("doc_id", "quality.*")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass both the base rules and the outlier test, with their columns unchanged.

    Rejected documents are listed by id and a hash of what the verdict rests on.
    Only texts that may be on that list are joined with it; the others stay where they are.
    """
    version = F.xxhash64(F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")), "text")
    rows = documents.select("doc_id", "lang", "source", "text", version.alias("version"))
    measured = saved(measure(rows, "quality").drop("text"), "quality-measured")
    judged = judge(measured, "quality", group_estimates(measured, "quality"))
    doc_id, own = unused(documents, "rejected_id"), unused(documents, "rejected_version")
    rejected = saved(judged.filter(~F.col("quality")["kept"]).select(F.col("doc_id").alias(doc_id), F.col("version").alias(own)),
                     "quality-rejected")
    some, others = split_by_keys(documents, version, rejected, own)
    return others.union(some.join(rejected, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (version == F.col(own)), "left_anti"))
