"""A Merkle manifest of a dataset: one digest for all of it, and a short proof for every row.

The rows of a group, in order, are the leaves of a tree in which every ``FANOUT`` neighbours hash
to their parent; the groups' roots are in turn the leaves of one tree above them. Whoever holds the
root can check any row with nothing but the digests beside its path, however large the dataset.

Nodes carry the interval of leaf ranks that they cover. A node's parent is the one at the next
level whose interval contains its own; intervals of a level are aligned, so that the first rank
rounded down finds it by an equal join. The nodes of the same parent with another interval are its
siblings. No group's tree is ever held by one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import stored

FANOUT = 3


def encoded(value: Column) -> Column:
    """A value as text that can be joined to others without doubt: its length in bytes, a colon,
    and the value; ``-`` stands for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """SHA-256 of the encoded values, as 32 bytes."""
    return F.unhex(F.sha2(F.concat(*[encoded(v) for v in values]), 256))


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joined_digest(*digests: Column) -> Column:
    """SHA-256 of the digests' hexadecimal text, one after another."""
    return F.unhex(F.sha2(F.concat(*[as_text(d) for d in digests]), 256))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` in the group, from 0, and the group's ``size``.

    Sorts by ranges over all tasks, so a group may be of any size. A null group is one like any
    other. The rows are written with their places, which keeps the ranks when a task is repeated.
    """
    place = F.monotonically_increasing_id()
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_place", place))
    part = F.shiftright("_place", 33).alias("_part")
    parts = placed.groupBy(F.col(group).alias("_group"), part).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")
    parts = parts.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    parts = stored(parts)
    here = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_place", 33) == F.col("_part"))
    return placed.join(parts, here).withColumn("rank", F.col("_place") + F.col("_shift")).drop("_group", "_part", "_place", "_shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every level of ``leaves(grp, size, low, high, digest)`` and what else they hold.

    Nodes above the leaves have a ``run`` instead: the intervals and digests of their children. A
    group ends at the level at which it has one node left.
    """
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        below = levels[-1].where(F.col("size") > width)
        width *= FANOUT
        run = F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("run")
        nodes = below.groupBy("grp", "size", F.expr(f"low div {width}")).agg(run)
        digest = F.unhex(F.sha2(F.array_join(F.transform("run.digest", as_text), ""), 256))
        low, high = F.col("run")[0]["low"], F.element_at("run", -1)["high"]
        levels.append(stored(nodes.select("grp", "size", low.alias("low"), high.alias("high"), digest.alias("digest"), "run")))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``(grp, digest)`` of the last node of each group."""
    roots = [level.where(F.col("size") <= FANOUT**i).select("grp", "digest") for i, level in enumerate(levels)]
    return reduce(DataFrame.union, roots)


def _beside(where: str) -> Column:
    """The digests of a node's siblings that lie before or after it in the run of its parent."""
    digests = F.expr(f"transform(filter(run, s -> {where}), s -> s.digest)")
    return F.aggregate(digests, F.lit(b""), lambda a, d: F.concat(a, d))


def _paths(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """The leaves with ``top``, the root of their group's tree, and ``path``.

    A path lists from the leaf up the digests ``before`` and ``after`` each node. It ends with the
    path that ``above(grp, path)`` gives for the whole group. Each level is written before the one
    below takes its paths from it, so that no plan grows with the height of the tree.
    """
    parents = None
    for i, level in reversed(list(enumerate(levels))):
        found = level.where(F.col("size") <= FANOUT**i).withColumn("top", F.col("digest"))
        if above is None:
            found = found.withColumn("path", F.array().cast("array<struct<before: binary, after: binary>>"))
        else:
            group = above.select(F.col("grp").alias("_grp"), "path")
            found = found.join(group, F.col("grp").eqNullSafe(F.col("_grp"))).drop("_grp")
        if parents is not None:
            bucket = lambda low: F.expr(f"{low} div {FANOUT ** (i + 1)}")
            holds = F.col("grp").eqNullSafe(F.col("_grp")) & (bucket("low") == bucket("_low")) & F.expr("_low <= low and high <= _high")
            beside = F.struct(_beside("s.high <= low").alias("before"), _beside("s.low >= high").alias("after"))
            inner = level.where(F.col("size") > FANOUT**i).withColumnRenamed("run", "own_run").join(parents, holds)
            inner = inner.withColumn("path", F.concat(F.array(beside), "_path")).drop("run", "_grp", "_low", "_high", "_path")
            found = found.unionByName(inner.withColumnRenamed("own_run", "run"))
        if i:
            parents = stored(found.select("run", "top", *[F.col(c).alias(f"_{c}") for c in ("grp", "low", "high", "path")]))
    return found


def manifest(docs: DataFrame, values: Sequence[str], group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """``(<order>, leaf, subroot, root, path)`` for every row, and the columns named in ``keep``.

    A leaf is the digest of ``values``. The leaves of a ``group`` ascend by ``order`` and give its
    subroot; the subroots ascend by group, null first, and give the root. ``path`` is what
    ``folded_root`` needs to check a row. Equal rows are leaves each; rows with an equal or null
    ``order`` stand in the order of their digests. A table without rows has no root.
    """
    kept = F.struct(F.col(order).alias("order"), *[c.alias(f"keep_{name}") for name, c in (keep or {}).items()])
    leaves = stored(docs.select(F.col(group).alias("grp"), row_digest(*[F.col(v) for v in values]).alias("digest"), kept.alias("kept")))
    spans = lambda rows: rows.withColumnsRenamed({"rank": "low"}).withColumn("high", F.col("low") + 1)
    levels = _levels(spans(ranked(leaves, "grp", ["kept.order", "digest"])))
    subroots = _roots(levels).select(F.lit(0).alias("grp"), F.col("grp").alias("place"), "digest")
    upper = _levels(spans(ranked(subroots, "grp", ["place"])))
    above = stored(_paths(upper).select(F.col("place").alias("grp"), "path"))
    found = _paths(levels, above)
    root = _roots(upper).first()
    names = [F.col("kept")[f"keep_{name}"].alias(name) for name in keep or {}]
    return found.select(
        F.col("kept.order").alias(order), as_text(F.col("digest")).alias("leaf"), as_text(F.col("top")).alias("subroot"), F.lit(root and root.digest.hex()).alias("root"), "path", *names
    )


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest, as 32 bytes, and its path."""
    return as_text(F.aggregate(path, leaf, lambda node, s: joined_digest(s["before"], node, s["after"])))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a path."""
    return F.sha2(as_text(F.aggregate(path, F.lit(b""), lambda a, s: F.concat(a, s["before"], s["after"]))), 256)
