"""N-gram Jaccard join by a token-group matrix: which documents are near copies of each other.

Words are runs of characters other than white space, with A-Z lower-cased. A
document's set holds its distinct shingles of ``width`` words; a shorter document
has its whole sequence as the only one. Two documents are linked if their sets
have a Jaccard similarity of ``percent`` or more. Null and wordless texts have an
empty set and no link. The report on near copies takes three words and 90%; a
corpus is thinned out by five words and 80%.

1. A sketch of fixed size counts shingles over all documents. It only sets an
   order, rare shingles first, so its errors cost time and no links.
2. Documents with equal sets are one class from here on.
3. Linked sets share a shingle among the first ``n - ceil(n * percent / 100) + 1`` of that
   order. Sets that share such a shingle with others are dealt into groups by
   the least one, which brings similar documents together.
4. At first the sets inside each group are compared, and those linked form components.
   The matrix of shingles and groups then tells where components may still be linked:
   those that share a shingle and may be alike by size, but share no group. For each shingle, the component with most of
   its sets is the main one. First one set of each other component is compared with one
   of the main component, which joins what is left of large classes. Next every set
   outside the main component visits it. What then remains apart meets under the
   shingle itself. So each set moves as often as it has open shingles at most, never
   once for each of its near copies. As soon as less than half the size of all sets would
   move for that last step, it comes next.
5. At first only counts of shingles in 1,024 slots travel. Two sets cannot share
   more than the sum of their lesser counts, and a set for which this rules out
   every partner in a group does not go there.
6. A group keeps the union of its members' shingles. A visitor that shares less
   than ``percent`` of its own set with that union is turned away; for others the group
   is opened and the sets are compared. The search follows links from set to set
   and leaves out what is linked already, so a group of near copies costs one
   comparison per member, not one per pair.
7. A group above :data:`GROUP_BYTES` is dealt into blocks, which are compared each
   in a task of its own. Some members, the pivots, go to all of them, so a group of
   near copies hangs together after that. Only sets outside the group's largest
   component by then are compared with all blocks, again a block at a time.
8. Connected components of the links are the classes of near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.components import components
from freightlake.llm.tables import saved, split_by_keys, unused
from freightlake.llm.wordhash import Block, blocks, window_hashes, words

#: Words of a shingle and least similarity in percent, for the report and for thinning out a corpus.
REPORT = (3, 90)
CORPUS = (5, 80)
#: Counters of the sketch, as a power of two; one byte each.
SKETCH_BITS = 22
#: Slots in which the shingles of a set are counted for a first bound.
SLOTS = 1024
#: Bytes of shingles and slots that one task compares; a larger group is split.
GROUP_BYTES = 32 << 20
PIVOTS = 16
#: Share of the size of all sets that may move for the last step; above it, the steps that save such moves come first.
LAST_STEP_SHARE = 0.5
_SHARE_BITS = 16


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block's texts with the text that each belongs to; repeats are still in."""
    found = words(block)
    count = np.diff(found.bounds)
    value = window_hashes(found.hashes, width)
    owner = np.repeat(np.arange(len(block)), count)
    inside = owner[:len(value)] == owner[width - 1:] if len(value) else np.zeros(0, dtype=bool)
    owners, values = [owner[:len(value)][inside]], [value[inside]]
    for size in range(1, width):
        short = np.flatnonzero(count == size)
        if len(short):
            owners.append(short)
            values.append(window_hashes(found.hashes, size)[found.bounds[short]])
    return np.concatenate(owners), np.concatenate(values)


def _distinct(owner: np.ndarray, rank: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, sorted by text, rank and value."""
    order = np.lexsort((value, rank, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def shingle_ranks(documents: DataFrame, width: int) -> np.ndarray:
    """Rank 0 (rare) to 255 for each value of a shingle's first :data:`SKETCH_BITS` bits."""
    share = 1 << _SHARE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, dtype=np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                slot = (shingle_sets(block, width)[1] >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                np.add.at(total, slot, 1)
        if total.any():
            small = np.minimum(total, 255).astype(np.uint8).reshape(-1, share)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(small)), pa.int32()), pa.array([x.tobytes() for x in small])],
                                             names=["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(share, dtype=np.float64)
        for batch in batches:
            for x in batch.column(1):
                total += np.frombuffer(x.as_py(), dtype=np.uint8)
        rank = np.minimum(255, 16 * np.log2(1 + total)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([rank.tobytes()])], names=["part", "counts"])

    parts = documents.select("text").mapInArrow(count, "part int, counts binary")
    ranks = np.zeros((1 << (SKETCH_BITS - _SHARE_BITS), share), dtype=np.uint8)
    for row in parts.groupBy("part").applyInArrow(add, "part int, counts binary").collect():
        ranks[row[0]] = np.frombuffer(row[1], dtype=np.uint8)
    return ranks.reshape(-1)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def describe(documents: DataFrame, ranks: np.ndarray, width: int, percent: int) -> DataFrame:
    """doc_id, set size, two hashes of the whole set, counts by slot, and the first shingles in order."""
    sent = documents.sparkSession.sparkContext.broadcast(ranks)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                owner, value = shingle_sets(block, width)
                owner, value = _distinct(owner, sent.value[(value >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], value)
                size = np.bincount(owner, minlength=len(block))
                sums = []
                for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                    mixed = (value ^ (value >> np.uint64(29))) * np.uint64(salt)
                    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)])
                    ends = np.cumsum(size)
                    sums.append(run[ends] - run[ends - size])
                first = np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)
                place = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
                head = value[place < np.repeat(first, size)]
                offsets = np.concatenate([[0], np.cumsum(first)]).astype(np.int32)
                slots = np.bincount(owner * SLOTS + (value % np.uint64(SLOTS)).astype(np.int64), minlength=len(block) * SLOTS)
                slots = np.minimum(slots, 255).astype(np.uint8).reshape(-1, SLOTS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, len(block)), pa.array(size, pa.int64()), _signed(sums[0]), _signed(sums[1]),
                    pa.array([x.tobytes() for x in slots], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), _signed(head))], names=["doc_id", "size", "a", "b", "slots", "head"])

    return documents.mapInArrow(read, "doc_id long, size long, a long, b long, slots binary, head array<long>")


def _groups(classes: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Groups of sets that share a first shingle, and the shingles that several groups share.

    The first frame has doc_id and group, the least of the set's shared shingles; the second has doc_id, size,
    shingle and group. Sizes of linked sets differ by the factor 100 / ``percent`` at most. So sets are sorted into
    steps of that factor, and a shingle counts as shared only by sets of the same or the next step.
    """
    # Counting and joining share one shuffle, as both use all columns.
    heads = classes.select("doc_id", "size", F.explode("head").alias("shingle")).repartition("shingle")
    row = F.struct("doc_id", "size")
    several = heads.groupBy("shingle").agg(F.min(row).alias("first"), F.max(row).alias("last")).filter("first < last").select("shingle")
    heads = saved(heads.join(several, "shingle"), "shared-shingles")
    step = F.floor(F.log("size") / math.log(100.001 / percent))
    heads = heads.select("doc_id", "size", "shingle", step.alias("own"), F.explode(F.array(step, step + 1)).alias("step"))
    heads = heads.select("doc_id", "size", F.xxhash64("shingle", "step").alias("shingle"), (F.col("own") == F.col("step")).alias("own"))
    # Sets that are all of the step before have met there already.
    several = heads.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("new")).filter("n > 1 AND new").select("shingle")
    heads = saved(heads.join(several, "shingle").select("doc_id", "size", "shingle"), "shared-by-size")
    groups = saved(heads.groupBy("doc_id").agg(F.min("shingle").alias("group")), "groups")
    heads = heads.join(groups, "doc_id")
    apart = heads.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("shingle")
    return groups, heads.join(apart, "shingle")


def _open_shingles(heads: DataFrame, linked: DataFrame) -> DataFrame:
    """The rows of doc_id, size, shingle and group whose shingle still joins several components that did not meet in one group.

    Adds the set's component and the shingle's ``main`` one, which most of its sets are in.
    """
    heads = heads.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    heads = saved(heads, "shingle-components")
    cells = heads.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    still = cells.groupBy("shingle").agg(F.count(F.lit(1)).alias("cells"), F.max_by("component", F.struct("n", "component")).alias("main"),
                                         F.min("low").alias("low"), F.max("high").alias("high"))
    return saved(heads.join(still.filter("cells > 1 AND low < high").select("shingle", "main"), "shingle"), "open-shingles")


def _size(heads: DataFrame) -> int:
    """Size of the sets that move if each one goes to all its shingles here."""
    return heads.agg(F.sum("size")).first()[0] or 0


def _first_meetings(heads: DataFrame) -> DataFrame:
    """One set of each component visits one set of the main component that it shares a shingle with."""
    one = heads.groupBy("shingle", "component", "main").agg(F.min("doc_id").alias("doc_id"))
    host = one.filter("component = main").select("shingle", F.col("doc_id").alias("group"))
    pairs = one.filter("component <> main").join(host, "shingle").groupBy("component", "main").agg(F.min(F.struct("shingle", "doc_id", "group")).alias("pair"))
    pairs = saved(pairs.select("pair.doc_id", "pair.group"), "first-meetings")
    hosts = pairs.select("group").distinct().select(F.col("group").alias("doc_id"), "group", F.lit(True).alias("member"))
    return pairs.withColumn("member", F.lit(False)).union(hosts)


def _main_meetings(heads: DataFrame, linked: DataFrame) -> DataFrame:
    """Every set outside the main component of one of its shingles meets that whole component."""
    guests = saved(heads.filter("component <> main").select("doc_id", F.col("main").alias("group")).distinct(), "main-meetings")
    mains = guests.select("group").distinct()
    hosts = linked.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).union(mains.select(F.col("group").alias("doc_id"), "group"))
    hosts = hosts.distinct().join(mains, "group", "left_semi").select("doc_id", "group", F.lit(False).alias("member"))
    return guests.withColumn("member", F.lit(True)).unionByName(hosts)


def _other_meetings(heads: DataFrame) -> DataFrame:
    """Sets outside the main component meet under their shared shingle; shingles of the same sets count once."""
    marks = [F.sum(F.pmod(F.xxhash64(F.lit(i), "doc_id"), F.lit(1 << 40))).alias(f"mark{i}") for i in range(2)]
    same = heads.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), *marks).groupBy("n", "mark0", "mark1").agg(F.min("shingle").alias("shingle"))
    return heads.join(same.select("shingle"), "shingle", "left_semi").select("doc_id", F.col("shingle").alias("group"), F.lit(True).alias("member"))


def hopeful(size: np.ndarray, member: np.ndarray, slots: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a group may be linked to a member (or, for members, to any), by their counts in slots.

    A count of 255 may stand for more, so it rules nothing out.
    """
    order = np.argsort(size, kind="stable")
    ranked, full = size[order], (slots == 255).any(axis=1)
    out = np.zeros(len(size), dtype=bool)
    for i in range(len(size)):
        if out[i]:
            continue
        low = np.searchsorted(ranked, -(-percent * size[i] // 100))
        high = np.searchsorted(ranked, 100 * size[i] // percent, side="right")
        near = order[low:high]
        near = near[(near != i) & (member[near] | member[i])]
        for at in range(0, len(near), 1024):
            some = near[at:at + 1024]
            most = np.minimum(slots[some], slots[i]).sum(axis=1, dtype=np.int64)
            linked = some[full[some] | full[i] | (100 * most >= percent * (size[some] + size[i] - most))]
            if len(linked):
                out[i] = out[linked] = True
    return out


def _screen(table: pa.Table, percent: int) -> pa.Table:
    slots = np.frombuffer(b"".join(table["slots"].to_pylist()), dtype=np.uint8).reshape(-1, SLOTS)
    keep = hopeful(table["size"].to_numpy(), table["member"].to_numpy(), slots, percent)
    return table.select(["doc_id", "group", "block", "member"]).filter(pa.array(keep))


def _send(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """One row with the whole set for each block of a group that a document goes to."""
    for batch in batches:
        ids, goes = batch.column(0).to_pylist(), batch.column(2).to_pylist()
        for block in blocks(batch.column(1)):
            owner, value = shingle_sets(block, width)
            owner, value = _distinct(owner, np.zeros(len(value), dtype=np.uint8), value)
            ends = np.searchsorted(owner, np.arange(len(block) + 1))
            rows = [(to["group"], to["block"], ids[block.first + i], to["member"], value[ends[i]:ends[i + 1]].tobytes())
                    for i in range(len(block)) for to in goes[block.first + i] or ()]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["group", "block", "doc_id", "member", "shingles"])


def group_links(ids: np.ndarray, member: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links of a group would; visitors are not compared with each other."""
    if len(sets) < 2 or not member.any():
        return []
    union = np.unique(np.concatenate([s for s, m in zip(sets, member, strict=True) if m]))
    size = np.array([len(s) for s in sets])
    keep = [i for i, s in enumerate(sets) if member[i] or 100 * np.isin(s, union, assume_unique=True).sum() >= percent * len(s)]
    keep.sort(key=lambda i: not member[i])
    left, out = np.array(keep, dtype=np.int64), []
    tokens = np.concatenate([sets[i] for i in keep])
    owner = np.repeat(left, size[left])
    while len(left) > 1 and member[left].any():
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            now = queue.pop()
            mine = sets[now]
            fits = (100 * size[left] >= percent * size[now]) & (100 * size[now] >= percent * size[left])
            if not member[now]:
                fits &= member[left]
            if not fits.any():
                continue
            spot = np.minimum(np.searchsorted(mine, tokens), len(mine) - 1)
            common = np.bincount(owner[mine[spot] == tokens], minlength=len(sets))[left]
            linked = fits & (100 * common >= percent * (size[left] + size[now] - common))
            if linked.any():
                found = left[linked]
                out += [(int(ids[now]), int(ids[i])) for i in found]
                queue += found.tolist()
                left = left[~linked]
                still = np.isin(owner, left)
                tokens, owner = tokens[still], owner[still]
        still = np.isin(owner, left)
        tokens, owner = tokens[still], owner[still]
    return out


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    ids, member = table["doc_id"].to_numpy(), table["member"].to_numpy()
    links = group_links(ids, member, [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table["shingles"]], percent)
    a, b = zip(*links, strict=True) if links else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _links(documents: DataFrame, visits: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets that meet in a block of a group; visits has doc_id, group, block and member."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare(batches, percent)

    goes = visits.groupBy("doc_id").agg(F.collect_list(F.struct("group", "block", "member")).alias("goes")).withColumnRenamed("doc_id", "id")
    goes = saved(goes, "group-visits")
    some = split_by_keys(documents, F.col("doc_id"), goes, "id")[0]  # the other texts are not shuffled
    sets = some.join(goes, F.col("doc_id") == F.col("id")).select("doc_id", "text", "goes").mapInArrow(
        lambda batches: _send(batches, width), "group long, block string, doc_id long, member boolean, shingles binary")
    return sets.groupBy("group", "block").applyInArrow(compare, "a long, b long")


def _blocks_of(size: Column) -> Column:
    """Number of blocks for sets of these sizes."""
    return F.ceil(F.sum(size * 8 + SLOTS) / GROUP_BYTES)


def _dealt(visits: DataFrame, parts: DataFrame) -> DataFrame:
    """Visits to large groups with the blocks they go to: pivots to all, other sets to their own."""
    large = visits.join(parts, "group")
    pivots = (large.filter("member").groupBy("group", F.pmod(F.xxhash64("doc_id"), F.lit(PIVOTS))).agg(F.min("doc_id").alias("doc_id"))
              .select("group", "doc_id", F.lit(True).alias("pivot")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    to = F.when(F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(own))
    return large.join(pivots, ["group", "doc_id"], "left").select("doc_id", "group", "member", "size", "parts", own.alias("own"), F.explode(to).alias("part"))


def _across(dealt: DataFrame, linked: DataFrame) -> DataFrame:
    """Visits that bring the sets outside the largest component of their group together with every block."""
    rows = dealt.filter("part = own").join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    most = (rows.filter("component is not null").groupBy("group", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("group").agg(F.max_by("component", "n").alias("whole")))
    loose = ~F.coalesce(F.col("component") == F.col("whole"), F.lit(False))
    rows = saved(rows.join(most, "group", "left").select("doc_id", "group", "member", "size", "parts", "part", loose.alias("loose")), "loose-sets")
    rows = rows.join(rows.filter("loose").groupBy("group").agg(_blocks_of(F.col("size")).alias("chunks")), "group")
    chunk, zero = F.pmod(F.xxhash64("doc_id"), F.col("chunks")), F.lit(0).cast("long")
    guests = rows.filter("loose").select("doc_id", "group", "member", chunk.alias("chunk"), F.explode(F.sequence(zero, F.col("parts") - 1)).alias("part"))
    hosts = rows.select("doc_id", "group", "member", F.explode(F.sequence(zero, F.col("chunks") - 1)).alias("chunk"), "part")
    return guests.unionByName(hosts).select("doc_id", "group", F.concat_ws("-", "chunk", "part").alias("block"), "member").distinct()


def _meet(documents: DataFrame, rows: DataFrame, visits: DataFrame, known: DataFrame | None, width: int, percent: int) -> DataFrame:
    """``known`` links and those between sets that ``visits`` (doc_id, group, member) bring together."""
    visits = saved(visits.join(rows.select("doc_id", "size"), "doc_id"), "visits")
    small, split = visits, False
    if (visits.agg(_blocks_of(F.col("size"))).first()[0] or 0) > 1:  # else no group can be large
        parts = saved(visits.groupBy("group").agg(_blocks_of(F.col("size")).alias("parts")).filter("parts > 1"), "large-groups")
        split = not parts.isEmpty()
    if split:
        small = visits.join(parts, "group", "left_anti")
    small = small.withColumn("block", F.lit(""))
    small = small.join(split_by_keys(rows.select("doc_id", "slots"), F.col("doc_id"), visits, "doc_id")[0], "doc_id")
    small = small.groupBy("group").applyInArrow(lambda table: _screen(table, percent), "doc_id long, group long, block string, member boolean")
    if split:
        dealt = saved(_dealt(visits, parts), "blocks")
        small = small.union(dealt.select("doc_id", "group", F.col("part").cast("string").alias("block"), "member"))
    links = _links(documents, small, width, percent)
    links = saved(links if known is None else links.union(known), "set-links")
    if split:
        links = saved(links.union(_links(documents, _across(dealt, components(links)), width, percent)), "set-links")
    return links


def near_copies(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id that links reach) for rows of doc_id and text.

    doc_id must be unique and not null.
    """
    documents = documents.select("doc_id", "text")
    rows = saved(describe(documents, shingle_ranks(documents, width), width, percent), "shingle-sets")
    wordy = rows.filter("size > 0 AND doc_id IS NOT NULL")
    one_of_each = wordy.groupBy("size", "a", "b").agg(F.min("doc_id").alias("doc_id"))
    copies = saved(wordy.select("doc_id").join(one_of_each, "doc_id", "left_anti"), "copies")
    some, others = split_by_keys(wordy.select("doc_id", "size", "head"), F.col("doc_id"), copies, "doc_id")
    classes = others.union(some.join(copies, "doc_id", "left_anti"))
    members, heads = _groups(classes, percent)
    several = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("group")
    first = members.join(several, "group", "left_semi").select("doc_id", "group", F.lit(True).alias("member"))
    links = _meet(documents, rows, first, None, width, percent)
    linked = components(links)
    left = _open_shingles(heads, linked)
    few = _size(rows) * LAST_STEP_SHARE
    if _size(left) > few:
        links = _meet(documents, rows, _first_meetings(left), links, width, percent)
        linked = components(links)
        left = _open_shingles(left.drop("component", "main"), linked)
    if _size(left) > few:
        links = _meet(documents, rows, _main_meetings(left, linked), links, width, percent)
        linked = components(links)
        left = _open_shingles(left.filter("component <> main").drop("component", "main"), linked)
    if _size(left) > 0:
        linked = components(_meet(documents, rows, _other_meetings(left), links, width, percent))
    same = rows.groupBy("size", "a", "b").agg(F.min("doc_id").alias("node"))
    same = same.join(linked, "node", "left").select("size", "a", "b", F.coalesce("component", "node").alias("component_id"))
    return rows.join(same, ["size", "a", "b"]).select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and class of near copies for every document of the ``documents`` table."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), *REPORT)


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the least doc_id of each class of near copies, with all columns unchanged.

    Of rows with one doc_id and one text, the first stays.
    """
    copy = unused(documents, "copy_id")
    found = near_copies(documents, *CORPUS).filter(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias(copy))
    found = saved(found, "near-copies")
    some, others = split_by_keys(documents, F.col("doc_id"), found, copy)
    kept = others.union(some.join(found, F.col("doc_id") == F.col(copy), "left_anti"))
    repeated = saved(documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.col("doc_id").alias(copy)), "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = F.col("doc_id").eqNullSafe(F.col(copy))
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
