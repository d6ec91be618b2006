"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Every distinct set of shingles is a point: its tokens are hashed into groups and the group counts
are the coordinates. The sum of the smaller coordinates bounds the overlap of two sets, also of a
set and a whole leaf of sets, so most pairs are refused without looking at their shingles, and the
rest are verified exactly.

A tree over counts alone cannot be divided over machines without comparing almost everything, so
its upper levels use the contents of the groups: two sets that reach the threshold differ in at
most ``r`` shingles, so of more than ``r`` groups at least one is identical. Sets that share such
a group, and whose counts allow the overlap, form a region, and only regions are searched. A large
region is cut into leaves, and each pair of leaves is a task of its own, so a group of copies of
any size is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.llm.words import Words, mix, slices, window_hashes
from headway.operators.components import connected_components
from headway.sources.tables import data_table

#: Coordinates of a point, at least.
COORDINATES = 32
#: How many times the sizes in a band can grow by as much as linked sets differ.
STEPS = 4
#: Points in a leaf of the tree that a task searches.
LEAF_POINTS = 32
#: What one side of a task holds at most, give or take one document.
TASK_SETS, TASK_BYTES = 1_000, 6_000_000
#: Rows of shared keys that a task searches, about.
KEY_ROWS = 5_000
#: The parts that a row's own part is compared with.
OTHER_PARTS = "if(parts = 1, array(0), array_remove(sequence(0, parts - 1), part))"


def shingle_sets(part: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document of a slice.

    A document with fewer words than ``length`` has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes = part.hashes(lower=True)
    windows = window_hashes(hashes, length)
    for begin, end in zip(part.first[:-1], part.first[1:]):
        if end - begin >= length:
            yield np.unique(windows[begin : end - length + 1])
        elif end > begin:
            yield window_hashes(hashes[begin:end], int(end - begin)) + np.uint64(end - begin)
        else:
            yield hashes[:0]


class SizeBands:
    """Set sizes cut so that sets which can link lie in the same or in neighbouring bands.

    A band is wide, so that few sets have possible partners in the next one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        starts = [1]
        while starts[-1] < 2**40:
            start = starts[-1]
            for _ in range(STEPS):
                start = 100 * start // percent + 1
            starts.append(start)
        self.starts = np.array(starts)

    def band(self, size: int) -> int:
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def reached(self, size: int) -> list[int]:
        """The set's own band, and the next one if a linked set can lie there."""
        return sorted({self.band(size), self.band(size * 100 // self.percent)})

    def differences(self, band: int, size: int) -> int:
        """In how many shingles a set of ``size`` can differ from a linked one, both up to this band."""
        largest = int(self.starts[band + 1]) - 1
        return min(2 * largest * (100 - self.percent) // (100 + self.percent), size * (100 - self.percent) // self.percent)

    def groups(self, band: int) -> int:
        """A third more groups than linked sets up to this band have differences."""
        most = self.differences(band, int(self.starts[band + 1]) - 1)
        return most + 1 + most // 3


def group_keys(shingles: np.ndarray, bands: SizeBands) -> np.ndarray:
    """Hashes of the contents of the set's fullest groups, for each band that it reaches.

    A linked set differs in at most ``r`` groups, so one of the ``r + 1`` fullest is the same in
    both. It is also among the fullest of the other set, or else the other way round, because
    groups are ranked by their contents alone. Groups with few shingles, which bring unrelated
    sets together, are thus left out.
    """
    scrambled, out = mix(shingles), []
    low = (scrambled & np.uint64(0xFFFFFFFF)).astype(np.float64)
    high = (scrambled >> np.uint64(32)).astype(np.float64)
    for b in bands.reached(len(shingles)):
        n = bands.groups(b)
        group = (shingles % np.uint64(n)).astype(np.int64)
        content = np.bincount(group, high, n).astype(np.uint64) << np.uint64(32)
        content += np.bincount(group, low, n).astype(np.uint64)
        keys = mix(content ^ mix(np.arange(n, dtype=np.uint64) + np.uint64(b << 40)))
        filled = np.minimum(np.bincount(group, minlength=n), 0xFFFF).astype(np.uint64)
        rank = (filled << np.uint64(48)) | (keys >> np.uint64(16))
        last = n - 1 - bands.differences(b, len(shingles))
        out.append(keys[rank >= np.partition(rank, last)[last]])
    return np.concatenate(out)


def resolution(size: int) -> int:
    """How many coordinates the point of a set has: a power of two, at most 16 shingles for each.

    With more shingles to a coordinate, the counts of unrelated sets would look alike.
    """
    return max(COORDINATES, 1 << (max(size - 1, 0) // 16).bit_length())


def coordinates(shingles: np.ndarray, n: int) -> np.ndarray:
    """The point of a set: how many of its shingles fall into each of ``n`` groups."""
    group = ((mix(shingles) >> np.uint64(32)) & np.uint64(n - 1)).astype(np.int64)
    return np.bincount(group, minlength=n).astype(np.uint8)


def folded(points: np.ndarray, n: int) -> np.ndarray:
    """The same points with only ``n`` coordinates."""
    return points if points.shape[-1] == n else points.reshape(len(points), -1, n).sum(1)


def _sets(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = [(len(s), mix(np.add.reduce(mix(s), keepdims=True))[0] if len(s) else 0, coordinates(s, resolution(len(s))).tobytes()) for s in shingle_sets(part, length)]
                sizes, ids, points = zip(*found)
                sizes, ids = (np.array(x, np.uint64).view(np.int64) for x in (sizes, ids))
                columns = [batch.column(0)[part.rows], pa.array(sizes), pa.array(ids), pa.array(points), pa.array(np.diff(part.offsets))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "set_id", "point", "bytes"])

    return of


def _keys(length: int, percent: int):
    bands = SizeBands(percent)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                keys = [group_keys(s, bands) if len(s) else s for s in shingle_sets(part, length)]
                rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
                ids = batch.column(0)[part.rows].take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])

    return of


def linked_sets(offsets: np.ndarray, shingles: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set of its component among the given ones.

    ``shingles[offsets[i]:offsets[i + 1]]`` are the distinct shingles of set ``i``; sets come in
    order of size. Pairs already known to be connected are not looked at again.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    detail = resolution(int(sizes[0]))
    points = np.array([coordinates(x, detail) for x in np.split(shingles.view(np.uint64), offsets[1:-1])])
    first = np.arange(0, n, LEAF_POINTS)
    corner, least = np.maximum.reduceat(points, first), sizes[first]
    distinct, token = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    component = np.arange(n)
    for i in range(n - 1):
        near = np.arange(i // LEAF_POINTS, len(first))
        near = near[: np.searchsorted(least[near] * percent, sizes[i] * 100, side="right")]
        bound = np.minimum(points[i], corner[near]).sum(1)
        near = near[(100 + percent) * bound >= percent * (sizes[i] + least[near])]
        at = (first[near][:, None] + np.arange(LEAF_POINTS)).ravel()
        at = at[(at > i) & (at < n)]
        at = at[component[at] != component[i]]
        bound = np.minimum(points[i], points[at]).sum(1)
        at = at[(100 + percent) * bound >= percent * (sizes[i] + sizes[at])]
        if not len(at):
            continue
        own = token[offsets[i] : offsets[i + 1]]
        marked[own] = True
        before = np.cumsum(sizes[at]) - sizes[at]
        where = np.arange(int(sizes[at].sum())) + np.repeat(offsets[at] - before, sizes[at])
        overlap = np.add.reduceat(marked[token[where]].astype(np.int64), before)
        marked[own] = False
        for j in at[(100 + percent) * overlap >= percent * (sizes[i] + sizes[at])]:
            a, b = component[i], component[j]
            if a != b:
                component[component == max(a, b)] = min(a, b)
    return component


def _allowed(percent: int):
    """Links that join, within each key, the sets whose counts allow the overlap."""

    def of(task: pa.Table) -> pa.Table:
        key, ids, sizes = (task[c].to_numpy() for c in ("key", "id", "size"))
        detail = np.array([resolution(int(x)) for x in sizes])
        at = np.cumsum(detail) - detail
        counts = np.frombuffer(b"".join(task["point"].to_pylist()), np.uint8)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            found = (100 * sizes[others] >= percent * sizes[one]) & (100 * sizes[one] >= percent * sizes[others])
            own = counts[None, at[one] : at[one] + detail[one]]
            for n in np.unique(detail[others[found]]):
                same = np.flatnonzero(found & (detail[others] == n))
                points, least = counts[at[others[same]][:, None] + np.arange(n)], min(n, detail[one])
                bound = np.minimum(folded(own, least), folded(points, least)).sum(1, dtype=np.int64)
                found[same] = (100 + percent) * bound >= percent * (sizes[one] + sizes[others[same]])
            return found

        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        a, b = [], []
        for rows in np.split(order, starts[1:]):
            left = rows
            while len(left) > 1:
                reached, left = left[:1], left[1:]
                while len(reached) and len(left):
                    one, reached = reached[0], reached[1:]
                    close = near(one, left)
                    found, left = left[close], left[~close]
                    a.append(np.full(len(found), ids[one]))
                    b.append(ids[found])
                    reached = np.concatenate([reached, found])
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return of


def _links(length: int, percent: int):
    def of(task: pa.Table) -> pa.Table:
        task = task.combine_chunks()
        ids, sizes = task["id"].to_numpy(), task["size"].to_numpy()
        found = [s for chunk in task["text"].chunks for part in slices(chunk) for s in shingle_sets(part, length)]
        # Rows that repeat a doc_id may differ in text; only those with the wanted set take part.
        order = [i for i in np.argsort(sizes, kind="stable") if len(found[i]) == sizes[i]]
        ids, found = ids[order], [found[i] for i in order]
        if len(ids) < 2:
            return pa.table({"a": ids[:0], "b": ids[:0]})
        component = linked_sets(np.cumsum([0, *map(len, found)]), np.concatenate(found), percent)
        joined = component != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[component[joined]]})

    return of


def jaccard_components(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Two documents link when the Jaccard similarity of their sets of distinct ``length``-word
    shingles, A-Z lower-cased, is at least ``percent`` / 100; a component is named by its smallest
    ``doc_id``. Shorter documents have their whole word sequence as one shingle. A null text or
    one without words has no shingles and is a component of its own, also when such rows repeat.
    Documents with equal sets are one point, so exact copies cost nothing more. Other columns of
    ``docs`` are ignored; repeated rows each give a row; a null ``doc_id`` with a text takes part
    in no link.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = stored(rows.mapInArrow(_sets(length), "id long, size long, set_id long, point binary, bytes long"))
    sets = stored(found.where("size > 0 and id is not null").groupBy("set_id", "size").agg(F.min(F.struct("id", "point", "bytes")).alias("s")).select("set_id", "size", "s.*"))

    # The keys outnumber everything else, so they are made again for each use and never stored.
    keys = rows.where("id is not null").mapInArrow(_keys(length, percent), "id long, key long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    alike = stored(keys.join(shared, "key").join(sets.select("id", "size"), "id").select("key", "id", "n"))
    # Keys with few sets are searched together; the sets of a frequent one are dealt out in pairs of parts.
    lots = max(1, alike.count() // KEY_ROWS)
    parts = F.ceil(F.col("n") / KEY_ROWS).cast("int")
    dealt = alike.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("other", F.explode(F.expr(OTHER_PARTS)))
    lot = F.when(F.col("parts") == 1, F.pmod("key", F.lit(lots))).otherwise(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    near = dealt.select("key", "id", lot.alias("lot")).join(sets.select("id", "size", "point"), "id").groupBy("lot").applyInArrow(_allowed(percent), "a long, b long")
    regions = connected_components(near, stored)

    pairs = _leaf_pairs(rows, sets, regions, percent)
    links = pairs.groupBy("region", "band", "task").applyInArrow(_links(length, percent), "a long, b long")
    joined = connected_components(links, stored)

    named = sets.join(joined, sets["id"] == joined["node"], "left").select("set_id", "size", F.coalesce("component", "id").alias("first"))
    return found.join(named, ["set_id", "size"], "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("first", "id")).otherwise(F.col("id")).alias("component_id")
    )


def _leaf_pairs(rows: DataFrame, sets: DataFrame, regions: DataFrame, percent: int) -> DataFrame:
    """The texts of every region's sets, once for each task that compares them.

    Sets that can link lie in the same or in neighbouring size bands. Each band with its lower
    neighbour is cut into parts of bounded size; two parts form a task. A band without sets of its
    own adds no pair. Texts travel instead of shingles, which take several times their space.
    """
    starts = F.array(*[F.lit(int(x)) for x in SizeBands(percent).starts if x < 2**31])
    own, reached = (F.size(F.filter(starts, lambda x: x <= size)) for size in (F.col("size"), F.floor(F.col("size") * 100 / percent)))
    members = regions.join(sets.select("id", "size", "bytes"), regions["node"] == sets["id"]).select("id", "size", "bytes", F.col("component").alias("region"), own.alias("own"), reached.alias("reached"))
    bands = members.withColumn("band", F.explode(F.array_distinct(F.array("own", "reached"))))
    parts = bands.groupBy("region", "band").agg(
        F.ceil(F.greatest(F.count("*") / TASK_SETS, F.sum("bytes") / TASK_BYTES)).cast("int").alias("parts"),
        F.count("*").alias("n"),
        F.max("own").alias("highest"),
    ).where("n > 1 and highest = band")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    other = F.explode(F.expr(OTHER_PARTS))
    tasks = (
        bands.join(parts, ["region", "band"])
        .withColumn("part", part)
        .withColumn("other", other)
        .select("id", "region", "size", "band", F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    )
    return rows.join(tasks, "id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their three-word shingles."""
    return jaccard_components(data_table(spark, data_dir, "documents"), length=3, percent=90)


def first_of_each_component(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each near-duplicate component.

    Rows without an id are in no component and all stay. Rows that share an id stay or go together.
    """
    kept = jaccard_components(docs, length, percent).where("doc_id = component_id").select("doc_id").distinct()
    with_id = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").select(*docs.columns)
    return with_id.union(docs.where("doc_id is null"))
