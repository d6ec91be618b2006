"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model says that one document is preferred to another with the logistic probability
of their difference in score. With a linear score this is logistic regression on differences of
features, which needs no absolute scale; the cut between good and bad is then put at the quantile
of the scores that the labels' shares give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import Words, slices
from headway.sources.tables import data_table

#: Labelled documents of either kind that a model is fitted on, and pairs drawn from them.
SAMPLE, PAIRS = 4_000, 40_000

_KINDS = 8
_KIND = np.full(256, 7)
_KIND[:128] = 6
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[9, 11, 12, 13, 32]], _KIND[10] = 0, 1, 2, 3, 4
_KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5


def features(part: Words) -> np.ndarray:
    """How each document of a slice is written, a row each.

    The first columns are the shares of neighbouring kinds of characters (small and capital
    letters, digits, blanks, line ends, sentence marks, other signs, characters beyond ASCII), as
    square roots; then the length of words and the share of distinct words.
    """
    n = len(part.offsets) - 1
    row = np.repeat(np.arange(n), np.diff(part.offsets))
    kind = _KIND[part.data]
    within = row[1:] == row[:-1]
    pair = np.bincount((row[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:])[within], minlength=n * _KINDS**2).reshape(n, -1)
    shares = np.sqrt(pair / np.maximum(pair.sum(1, keepdims=True), 1))
    words = np.diff(part.first)
    letters = np.add.reduceat(np.append(part.ends - part.starts, 0), part.first[:-1]) * (words > 0)
    hashes = part.hashes()
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(part.first[:-1], part.first[1:])])
    some = np.maximum(words, 1)
    return np.column_stack([shares, np.log1p(letters / some) / 4, distinct / some])


@dataclass
class Ranking:
    """Weights of the features, and the score above which a document counts as good."""

    weights: np.ndarray
    cut: float = 0.0

    def scores(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights


def fit_ranking(good: np.ndarray, bad: np.ndarray, share_bad: float, penalty: float = 1e-4) -> Ranking:
    """Fit scores so that rows of ``good`` are preferred to rows of ``bad``.

    ``share_bad`` is the quantile of all scores at which the cut lies. Without rows of both kinds
    there is nothing to learn, and every document scores evenly.
    """
    width = good.shape[1] if good.ndim == 2 else bad.shape[1] if bad.ndim == 2 else 0
    weights = np.zeros(width)
    if not len(good) or not len(bad):
        return Ranking(weights)
    rng = np.random.default_rng(7)
    pairs = good[rng.integers(len(good), size=PAIRS)] - bad[rng.integers(len(bad), size=PAIRS)]
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
        slope = pairs.T @ p / PAIRS - penalty * weights
        curve = (pairs * (p * (1 - p))[:, None]).T @ pairs / PAIRS + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    scores = np.concatenate([bad @ weights, good @ weights])
    weight = np.repeat([share_bad / len(bad), (1 - share_bad) / len(good)], [len(bad), len(good)])
    order = np.argsort(scores)
    at = int(np.searchsorted(np.cumsum(weight[order]), share_bad * (1 + 1e-9), side="right"))
    around = scores[order][[max(at - 1, 0), min(at, len(order) - 1)]]
    return Ranking(weights, float(around.mean()))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows], pa.array(list(features(part)))], ["label", "x"])


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from ``labels(doc_id, label)``, 1 for good and 0 for bad, of documents in ``docs``.

    Uses at most ``SAMPLE`` labelled documents of each kind, chosen by a hash of their id, so what
    reaches the driver is bounded. Other labels and nulls are ignored.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    of_kind = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(of_kind[0].union(of_kind[1])), "doc_id").select("label", "text")
    # A repeated doc_id could bring more rows than were chosen.
    rows = sample.mapInArrow(_feature_rows, "label int, x array<double>").limit(4 * SAMPLE).collect()
    x = {k: np.array([r.x for r in rows if r.label == k]) for k in (0, 1)}
    return fit_ranking(x[1], x[0], counts.get(0, 0) / max(1, sum(counts.values())))


def quality_score(text: Column, ranking: Ranking) -> Column:
    """The probability, from 0 to 1, that a text is preferred to one right at the cut.

    A null or empty text has no features and gets the score that all zeros give.
    """

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(column):
            x = features(part) if len(ranking.weights) else np.zeros((len(part.offsets) - 1, 0))
            out.append(1 / (1 + np.exp(np.clip(ranking.cut - ranking.scores(x), -700, 700))))
        return pa.array(np.concatenate(out))

    return score(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text of ``documents``, having learned from two thirds of the quality labels.

    A row is held out when the CRC-32 of its decimal id leaves 1 when divided by 3.
    """
    docs = data_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = data_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    ranking = learn_ranking(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a ranking learned from ``labels`` puts below the cut."""
    return docs.where(quality_score(F.col("text"), learn_ranking(docs, labels)) >= 0.5)
