"""Removal of word passages that occur more than once in a corpus.

Hashing every window of a corpus and shuffling all hashes is what makes exact passage search
expensive. Here shorter windows, the anchors, are hashed only at the positions of a difference
cover: a set of residues such that any two positions become cover positions after the same shift
of less than one period. Two equal passages therefore always share an anchor at the same offset.
Only windows around shared anchors are then extended to the full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.llm.words import slices, window_hashes
from headway.sources.tables import data_table

#: Residues whose differences give every number modulo the period.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)


def anchor_positions(words: int, length: int) -> np.ndarray:
    """Where the anchors of a document of so many words begin."""
    starts = np.arange(max(0, words - (length - PERIOD + 1) + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def _anchors(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes = window_hashes(part.hashes(), length - PERIOD + 1)
                counts = np.diff(part.first)
                at = [anchor_positions(n, length) if n >= length else np.zeros(0, np.int64) for n in counts]
                sizes = [len(x) for x in at]
                where = np.concatenate(at) + np.repeat(part.first[:-1], sizes)
                keys = np.repeat(batch.column(0)[part.rows].to_numpy(), sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.concatenate(at).astype(np.int32)), pa.array(hashes[where].view(np.int64))], ["key", "position", "hash"]
                )

    return of


def _windows(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                hashes = window_hashes(part.hashes(), length)
                anchors = batch.column(2)[part.rows]
                keys, starts, found = [], [], []
                for key, near, begin, end in zip(batch.column(0)[part.rows].to_numpy(), anchors, part.first[:-1], part.first[1:]):
                    last = end - begin - length
                    if last < 0:
                        continue
                    change = np.zeros(last + PERIOD + length + 1, np.int64)
                    at = near.values.to_numpy()
                    np.add.at(change, np.maximum(at - PERIOD + 1, 0), 1)
                    np.add.at(change, at + 1, -1)
                    own = np.flatnonzero(np.cumsum(change)[: last + 1])
                    keys.append(np.full(len(own), key))
                    starts.append(own)
                    found.append(hashes[begin + own])
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(found).view(np.int64))],
                        ["key", "position", "hash"],
                    )

    return of


def _without(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts, copied in zip(batch.column(1), batch.column(2), batch.column(3).to_pylist()):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                kept = words
                if copied and len(words) >= length:
                    kept = []
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                    kept = list(compress(words, np.cumsum(change)[:-1] == 0))
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return of


def _repeated(rows: DataFrame) -> DataFrame:
    """``(key, positions)`` of the rows whose hash occurs in another row as well.

    The repeated hashes are stored first: next to a table, a join divides the rows of a very common
    hash among tasks, which it can't next to an aggregate.
    """
    several = stored(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    return rows.join(several, "hash").groupBy("key").agg(F.collect_set("position").alias("positions"))


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)`` for every row of ``docs(doc_id, text)``.

    A word goes when it lies in a run of ``length`` words of its document that also begins at any
    other place, in the same or another document; all occurrences go, the first included. Runs are
    judged on the texts as given. The kept words are joined by single spaces. A null text counts as
    one without words; shorter texts are never cut; a repeated row is another occurrence. Other
    columns are ignored.
    """
    if length <= PERIOD:
        raise ValueError(f"passages need more than {PERIOD} words")
    rows = docs.select(F.xxhash64("text").alias("key"), "doc_id", "text")
    columns = "key long, position int, hash long"
    anchors = stored(_repeated(rows.select("key", "text").mapInArrow(_anchors(length), columns)))
    # One of several equal texts stands for all; the others are repeated from end to end.
    copies = rows.groupBy("key").agg(F.min("doc_id").alias("one"), F.count("*").alias("copies"))
    near = rows.join(anchors.join(copies, "key"), "key").where(F.col("doc_id").eqNullSafe(F.col("one")))
    windows = stored(_repeated(near.select("key", "text", "positions").mapInArrow(_windows(length), columns)))
    found = rows.join(copies.join(windows, "key", "left"), "key")
    return found.select("doc_id", "text", "positions", F.col("copies") > 1).mapInArrow(
        _without(length), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each text of ``documents`` once repeated 35-word passages are gone."""
    kept = remove_repeated_passages(data_table(spark, data_dir, "documents"), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
