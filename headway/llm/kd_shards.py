"""Shards of nearly equal size whose documents resemble each other.

Documents are points: language, source and length are their dimensions. The space is halved again
and again at the weighted median of the dimension that is widest in each part, until a part holds
one shard's bytes. Medians come from histograms. Parts, histograms and cuts are tables like the
points, so the driver holds none of them however many shards there are, and no step sorts or
gathers the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import checkpointed, data_table

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Equal texts stay together in pieces of at most this share of a shard.
PIECE = 0.02
#: Counts per part and histogram, and the share of a shard by which a cut may miss its place.
BINS, TOLERANCE = 2_048, 0.002
#: Documents that are numbered by one task, about.
NUMBERED = 50_000
DIMENSIONS = ("by_lang", "by_source", "by_size")


def _widest(points: DataFrame) -> DataFrame:
    """The widest dimension of each part, from ``low`` on in ``BINS`` steps of ``width``, and the bytes wanted below the cut."""
    spans = F.array_max(F.array(*[F.struct((F.max(d) - F.min(d)).alias("span"), F.lit(-i).alias("nth"), F.min(d).alias("low")) for i, d in enumerate(DIMENSIONS)]))
    parts = points.groupBy("part", "shards").agg(F.sum("bytes").alias("all"), spans.alias("widest"))
    return parts.select(
        "part", (-F.col("widest.nth")).alias("dimension"), F.col("widest.low").alias("low"), F.expr(f"widest.span div {BINS} + 1").alias("width"),
        F.expr("floor(all * ((shards div 2) / shards))").alias("wanted"), (F.col("all") / F.col("shards") * TOLERANCE).alias("miss"), F.lit(None).cast("long").alias("cut"),
    )


def _narrowed(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` with the step that holds each median cut into smaller ones, or with the cut itself."""
    value = F.array(*DIMENSIONS)[F.col("dimension")]
    placed = points.join(ranges.where("cut is null"), "part")
    inside = placed.withColumn("value", value).where("value >= low").withColumn("bin", F.expr("(value - low) div width")).where(F.col("bin") < BINS)
    bins = inside.groupBy("part", "low", "width", "wanted", "miss", "dimension", "bin").agg(F.sum("bytes").alias("size"))
    # At most BINS rows for each part.
    bins = bins.withColumn("upto", F.expr("sum(size) over (partition by part order by bin)")).where("upto >= wanted")
    first = bins.groupBy("part").agg(F.min_by(F.struct(*[c for c in bins.columns if c != "part"]), "bin").alias("at")).select("part", "at.*")
    begin = F.expr("low + bin * width")
    left = F.expr("wanted - (upto - size)")
    cut = F.when((F.col("width") == 1) | (F.col("size") <= F.col("miss")), begin + F.when(left < F.expr("upto - wanted"), F.lit(0)).otherwise(F.col("width")))
    finer = first.select("part", "dimension", begin.alias("low"), F.expr(f"(width - 1) div {BINS} + 1").alias("width"), left.alias("wanted"), "miss", cut.alias("cut"))
    return finer.union(ranges.where("cut is not null"))


def kd_shards(points: DataFrame, shards: int) -> DataFrame:
    """``points`` with their ``shard``: the space cut into so many parts of nearly equal bytes.

    Needs ``bytes`` and the ``DIMENSIONS``, whole numbers that spread over less than 2**62.
    """
    points = checkpointed(points.withColumn("part", F.lit(0)).withColumn("shards", F.lit(shards)))
    most = shards
    while most > 1:
        whole = points.where("shards > 1")
        ranges = checkpointed(_widest(whole))
        while not ranges.where("cut is null").isEmpty():
            ranges = checkpointed(_narrowed(whole, ranges))
        below = F.array(*DIMENSIONS)[F.col("dimension")] < F.col("cut")
        half = F.expr("shards div 2")
        cut = points.join(ranges.select("part", "dimension", "cut"), "part", "left").withColumn("below", below)
        part = F.when(F.col("below") | (F.col("shards") == 1), F.col("part")).otherwise(F.col("part") + half)
        size = F.when(F.col("shards") == 1, 1).when(F.col("below"), half).otherwise(F.col("shards") - half)
        points = checkpointed(cut.withColumns({"part": part.cast("int"), "shards": size.cast("int")}).drop("dimension", "cut", "below"))
        most -= most // 2
    return points.withColumnRenamed("part", "shard").drop("shards")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 512 * 2**20) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text, lang, source)``.

    There are ``shards`` shards, or as many as ``target_bytes`` each make. Their sizes are nearly
    equal, where a size is the text's UTF-8 bytes plus ``OVERHEAD``. Equal texts share a shard
    unless they are too many, when they fill neighbouring ones. Slots number a shard's documents
    from 0 without gaps. A null text has no bytes; null languages and sources are values like any
    other; repeated rows each get a slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(
        docs.select(
            "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"), "lang", "source"
        )
    )
    groups = rows.groupBy("same").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"), F.min("size").alias("size"), F.min("lang").alias("lang"), F.min("source").alias("source"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    # A single document can't be divided, however large it is.
    pieces = F.least("copies", F.ceil(F.col("bytes") / max(1.0, PIECE * total / shards))).cast("int")
    # Values of a dimension take the high bits. The low ones keep equal texts together and apart from others.
    place = lambda value: (F.shiftleft(value.cast("long"), 38) + F.col("tie")).cast("long")
    spread = lambda column: F.pmod(F.xxhash64(column), F.lit(2**20))
    points = (
        groups.withColumn("pieces", pieces)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("tie", F.shiftleft(F.pmod("same", F.lit(2**26)), 12) + F.floor(F.col("piece") * 4096 / F.col("pieces")))
        .select(
            "same", "pieces", "piece", (F.col("bytes") / F.col("pieces")).cast("long").alias("bytes"),
            place(spread("lang")).alias("by_lang"), place(spread("source")).alias("by_source"),
            place(F.least(F.log2("size") * 2**15, F.lit(2**20 - 1))).alias("by_size"),
        )
    )
    placed = kd_shards(points, shards)
    whole = placed.groupBy("same").agg(F.max("pieces").alias("pieces"), F.sort_array(F.collect_set(F.struct("piece", "shard"))).alias("at"))
    piece = F.pmod(F.xxhash64("doc_id", "size"), F.col("pieces")).cast("int")
    found = rows.join(whole, "same").select("doc_id", "size", "text_crc32", F.col("at")[piece]["shard"].alias("shard"))
    return _numbered(checkpointed(found), shards)


def _numbered(found: DataFrame, shards: int) -> DataFrame:
    """Slots without gaps, numbered in stretches so that no task handles a whole shard."""
    stretches = max(1, found.count() // shards // NUMBERED)
    found = found.withColumn("stretch", F.pmod(F.xxhash64("doc_id"), F.lit(stretches)))
    before = F.expr("coalesce(sum(n) over (partition by shard order by stretch rows between unbounded preceding and 1 preceding), 0)")
    begin = found.groupBy("shard", "stretch").agg(F.count("*").alias("n")).select("shard", "stretch", before.alias("begin"))
    own = F.expr("row_number() over (partition by shard, stretch order by doc_id, text_crc32) - 1")
    return found.withColumn("own", own).join(begin, ["shard", "stretch"]).select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("own")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put ``documents`` into 40 shards of nearly equal bytes."""
    found = shard_documents(data_table(spark, data_dir, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
