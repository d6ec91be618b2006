"""Balance, numbering and grouping of shards."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from headway.llm import kd_shards as kd


def check(rows, texts: dict, shards: int) -> dict:
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in texts.items())
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_shards_are_even_and_keep_copies_together(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    rows = kd.shard_documents(docs, 20).collect()
    sizes = check(rows, texts, 20)
    assert max(sizes.values()) - min(sizes.values()) < max(0.05 * sum(sizes.values()) / 20, 2 * max(r.size for r in rows))
    homes = defaultdict(set)
    for r in rows:
        homes[texts[r.doc_id]].add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 20


def test_one_hot_text_and_odd_rows(spark):
    texts = {i: "same text" for i in range(2_000)} | {i: f"own {i}" * (i % 7) for i in range(2_000, 3_000)} | {3_001: None, 3_002: "", 3_003: "é" * 30}
    rows = [(i, t, None if i % 5 else "en", "s", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int")
    sizes = check(kd.shard_documents(docs, 8).collect(), texts, 8)
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert kd.shard_documents(docs.limit(0), 8).collect() == []
    assert {r.shard for r in kd.shard_documents(docs, target_bytes=2**30).collect()} == {0}


def halved(points: list[tuple], first: int, shards: int) -> dict:
    """The shard of each point by the same rules in plain Python: ``(key, bytes, *dimensions)``."""
    if shards == 1 or not points:
        return {p[0]: first for p in points}
    spans = [max(p[d] for p in points) - min(p[d] for p in points) for d in (2, 3, 4)]
    widest = 2 + spans.index(max(spans))
    wanted, below = int(sum(p[1] for p in points) * ((shards // 2) / shards)), 0
    for value in sorted({p[widest] for p in points}):
        size = sum(p[1] for p in points if p[widest] == value)
        if below + size >= wanted:
            break
        below += size
    cut = value if wanted - below < below + size - wanted else value + 1
    low, high = [p for p in points if p[widest] < cut], [p for p in points if p[widest] >= cut]
    return halved(low, first, shards // 2) | halved(high, first + shards // 2, shards - shards // 2)


def test_cuts_lie_at_weighted_medians(spark):
    rng = random.Random(4)
    points = [(i, rng.choice([16, 40, 900]), rng.randrange(2**58), rng.choice([3, 2**57, 2**40]), rng.randrange(-50, 50) * 2**50) for i in range(300)]
    df = spark.createDataFrame(points, "key long, bytes long, by_lang long, by_source long, by_size long")
    for shards in (1, 2, 7):
        assert {r.key: r.shard for r in kd.kd_shards(df, shards).collect()} == halved(points, 0, shards)
