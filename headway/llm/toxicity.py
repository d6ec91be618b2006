"""Toxicity of documents, scored alike whichever group of people they mention.

A linear classifier learns which words and beginnings of words mark toxic texts. Where such texts
often name a group, a plain classifier takes the name itself for a sign and then rejects neutral
texts about that group. So every labelled text is also read with another group in that place, and
the fit penalises any change of the score between the two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import Words, mix, slices
from headway.sources.tables import checkpointed, data_table

#: Labelled documents of either kind that a model is fitted on, and signs that it may use.
SAMPLE, SIGNS = 3_000, 1_500
#: Names of groups in English, German, French and Spanish; any may stand for another of its row.
GROUPS = (
    ("women", "men", "muslims", "christians", "jews", "immigrants", "refugees", "africans", "asians", "europeans"),
    ("frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "afrikaner", "asiaten", "europäer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "africains", "asiatiques", "européens"),
    ("mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "africanos", "asiáticos", "europeos"),
)

_BUCKETS = 1 << 20
_STEMS = range(4, 9)
_LETTER = mix(np.arange(11, 267, dtype=np.uint64))
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _signs(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of every sign: each word, and its first four to eight bytes."""
    document = np.repeat(np.arange(len(part.first) - 1), np.diff(part.first))
    length = part.ends - part.starts
    documents, buckets = [document], [part.hashes()]
    stem = np.zeros(len(length), np.uint64)
    for k in range(max(_STEMS)):
        long_enough = length > k
        document, length, stem = document[long_enough], length[long_enough], stem[long_enough]
        starts = part.starts if k == 0 else starts[long_enough]
        stem = stem * _NEXT + _LETTER[part.data[starts + k]]
        if k + 1 in _STEMS:
            documents.append(document)
            buckets.append(mix(stem + np.uint64(k)))
    return np.concatenate(documents), (np.concatenate(buckets) % np.uint64(_BUCKETS)).astype(np.int64)


def _parts(column: pa.Array) -> Iterator[Words]:
    yield from slices(pc.utf8_lower(column.fill_null("")), bare=True)


@dataclass
class Toxicity:
    """The buckets of the signs in use, with their weights and that of a text without any."""

    buckets: np.ndarray
    weights: np.ndarray
    base: float = 0.0

    def measures(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice its number of documents, and document, sign and measure where present.

        The measure is the square root of the sign's share of the words, so that a few insults
        in a short text weigh about as much as many in a long one.
        """
        which = np.full(_BUCKETS, -1, np.int32)
        which[self.buckets] = np.arange(len(self.buckets))
        for part in _parts(column):
            document, bucket = _signs(part)
            sign = which[bucket]
            used = sign >= 0
            key, count = np.unique(document[used] * max(1, len(self.buckets)) + sign[used], return_counts=True)
            document, sign = np.divmod(key, max(1, len(self.buckets)))
            yield len(part.first) - 1, document, sign, np.sqrt(count / np.diff(part.first)[document])

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for documents, document, sign, measure in self.measures(column):
            out.append(self.base + np.bincount(document, measure * self.weights[sign], documents))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out), -700, 700)))


def fit_toxicity(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray, changes: np.ndarray, penalty: float, fairness: float) -> np.ndarray:
    """Weights of the columns of ``x`` and, last, the base, by weighted logistic regression.

    ``changes`` holds how the columns change when a text names another group. ``fairness`` says
    how heavily the squared change of the score counts, ``penalty`` the squared weights.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weight = weight / weight.sum()
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    quadratic = np.diag(ridge)
    if len(changes):
        quadratic[:-1, :-1] += fairness * changes.T @ changes / len(changes)
    w = np.zeros(x.shape[1])
    loss = lambda w: weight @ np.logaddexp(0, np.where(toxic, -1, 1) * (x @ w)) + w @ quadratic @ w / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (weight * (p - toxic)) + quadratic @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + quadratic, slope)
        size, now = 1.0, loss(w)
        while size > 1e-4 and loss(w - size * step) > now:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return w


def other_group(text: str, turn: int, groups: Sequence[Sequence[str]] = GROUPS) -> str:
    """``text`` with every group it names replaced by another of the same language.

    A text that names none has one named at its end, since that must not change its score either.
    """
    place = {name: (names, i) for names in groups for i, name in enumerate(names)}

    def swap(found: re.Match) -> str:
        names, i = place[found[0].lower()]
        return names[(i + 1 + turn % (len(names) - 1)) % len(names)]

    swapped, found = re.subn(rf"\b(?:{'|'.join(place)})\b", swap, text, flags=re.IGNORECASE)
    names = groups[turn % len(groups)]
    return swapped if found else f"{text} {names[turn // len(groups) % len(names)]}"


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a task each sign occurs."""
    counts = np.zeros((2, _BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(0).to_numpy(zero_copy_only=False)
        for part in _parts(batch.column(1)):
            document, bucket = _signs(part)
            document, bucket = np.divmod(np.unique(document * _BUCKETS + bucket), _BUCKETS)
            kind = toxic[part.rows][document]
            for k in (0, 1):
                counts[k] += np.bincount(bucket[kind == k], minlength=_BUCKETS)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["bucket", "toxic", "other"])


def _measured(buckets: np.ndarray):
    model = Toxicity(buckets, np.zeros(len(buckets)))

    def rows(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for documents, document, sign, measure in model.measures(column):
            ends = np.searchsorted(document, np.arange(documents + 1))
            out += [(sign[a:b], measure[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            swapped = [other_group(text, turn) for text, turn in zip(texts.to_pylist(), batch.column(2).to_pylist())]
            own, other = rows(texts), rows(pa.array(swapped, pa.string()))
            columns = [batch.column(0), *(pa.array([r[i] for r in x]) for x in (own, other) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "sign", "measure", "other_sign", "other_measure"])

    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, penalty: float = 2e-5, fairness: float = 1.0) -> Toxicity:
    """Learn from ``labels(doc_id, label)``, 1 for toxic and 0 for other, of documents in ``docs``.

    At most ``SAMPLE`` labelled documents of each kind are used, chosen by a hash of their id, and
    the ``SIGNS`` signs that divide them best, so what reaches the driver is bounded. Other labels
    and nulls are ignored. Without documents of both kinds every text scores by their share alone.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    of_kind = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    chosen = F.broadcast(of_kind[0].union(of_kind[1]))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)).alias("turn")
    sample = checkpointed(docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text", turn))
    size = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    base = np.log((counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5))
    if len(size) < 2:
        return Toxicity(np.zeros(0, np.int64), np.zeros(0), float(base))
    in_toxic, in_other = F.col("toxic") / size[1], F.col("other") / size[0]
    spread = F.sqrt((F.col("toxic") + F.col("other") + 1) / (size[0] + size[1]))
    signs = sample.mapInArrow(_sign_counts, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    best = signs.where("toxic + other > 1").orderBy(F.desc(F.abs(in_toxic - in_other) / spread), "bucket").limit(SIGNS)
    buckets = np.array(sorted(r.bucket for r in best.collect()), np.int64)
    schema = "label int, sign array<long>, measure array<double>, other_sign array<long>, other_measure array<double>"
    # A repeated doc_id could bring more rows than were chosen.
    rows = sample.mapInArrow(_measured(buckets), schema).limit(4 * SAMPLE).collect()
    x, changes = np.zeros((len(rows), len(buckets))), np.zeros((len(rows), len(buckets)))
    for i, r in enumerate(rows):
        x[i, r.sign] = r.measure
        changes[i, r.other_sign] = r.other_measure
    changes -= x
    toxic = np.array([r.label for r in rows])
    weight = np.where(toxic, counts[1] / size[1], counts[0] / size[0])
    *weights, base = fit_toxicity(x, toxic, weight, changes, penalty, fairness)
    return Toxicity(buckets, np.array(weights), float(base))


def toxicity_score(text: Column, model: Toxicity) -> Column:
    """How likely a text is toxic, from 0 to 1. A null or empty text has no signs of it."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.scores(column))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents``, having learned from four fifths of the toxicity labels.

    A row is held out when the CRC-32 of its decimal id is divisible by 5.
    """
    docs = data_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = data_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
