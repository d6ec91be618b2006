"""Test items of benchmarks that occur in a training corpus.

The items form an inverted index with BM25 weights. Every passage of every document is a query.
What a passage can reach at most, from the largest weights of its words over all items and then
over blocks of items, rules out nearly all passages and items before a score is computed. Items
that score high enough are verified: both their question and their answer must overlap with the
passage in word order. Punctuation at the ends of words does not count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import slices, window_hashes
from headway.sources.tables import data_table

#: A passage is retrieved when it reaches this share of the score of the item's own text.
RETRIEVED = 0.5
#: An item is found when this share of the shingles of its question, and of its answer, is there.
OVERLAP, SHINGLE = 0.5, 3
#: Shorter items, such as "yes", are ordinary speech wherever they stand.
SHORTEST = 5
#: Items in a block of the index, and bytes of item texts in an index that tasks hold.
BLOCK, INDEX_BYTES = 16, 20_000_000
#: Postings that are scored at a time, give or take one passage.
POSTINGS = 200_000
K1, B = 1.2, 0.75


def question_and_answer(words: list[str]) -> int:
    """Where the answer begins: after the last question mark, else with the last sentence, else halfway."""
    ends = [i + 1 for i, w in enumerate(words[:-1]) if w.endswith("?")] or [i + 1 for i, w in enumerate(words[:-1]) if w.endswith((".", "!", ":"))]
    return ends[-1] if ends else len(words) // 2


class Index:
    """Postings of items in one sorted array, with the largest weights per word and block."""

    def __init__(self, ids: list, texts: list[str], frequency: dict[int, int], items: int, mean_words: float):
        self.ids, postings, self.parts, self.sizes, longest = ids, [], [], [], 1
        for i, (text, part) in enumerate((t, p) for t in texts for p in slices(pa.array([t]), bare=True)):
            hashes = part.hashes(lower=True)
            longest = max(longest, len(hashes))
            cut = question_and_answer(text.split())
            halves = hashes[:cut], hashes[cut:]
            self.sizes.append([min(SHINGLE, max(1, len(x))) for x in halves])
            self.parts.append([np.unique(window_hashes(x, n)) for x, n in zip(halves, self.sizes[-1])])
            words, tf = np.unique(hashes, return_counts=True)
            df = np.array([frequency[int(w)] for w in words.view(np.int64)])
            weight = np.log1p((items - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(hashes) / mean_words))
            postings += zip(words, np.full(len(words), i), weight / max(weight.sum(), 1e-9))
        self.step = longest
        postings.sort(key=lambda p: p[:2])
        word, item, share = zip(*postings) if postings else ((), (), ())
        self.words, first = np.unique(np.array(word, np.uint64), return_index=True)
        self.item, self.share = np.array(item, np.int64), np.array(share)
        self.first = np.append(first, len(self.item)).astype(np.int64)
        self.most = np.append(np.maximum.reduceat(self.share, first) if len(first) else [], 0.0)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.words & np.uint64(0xFFFFF)).astype(np.int64)] = True
        # The largest weight of each word in each block, as postings of their own.
        line = np.repeat(np.arange(len(first)), np.diff(self.first)) * (len(texts) // BLOCK + 1) + self.item // BLOCK
        begin = np.flatnonzero(np.diff(line, prepend=-1))
        self.block = line[begin] % (len(texts) // BLOCK + 1)
        self.block_most = np.maximum.reduceat(self.share, begin) if len(begin) else self.share
        self.block_first = np.searchsorted(begin, self.first)
        self.block_item = np.append(begin, len(self.item))
        #: What scoring a passage takes at most, for each of its words.
        self.load = np.append(np.diff(self.first), 0)

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word in the index; words that no item has share the last number."""
        out = np.full(len(hashes), len(self.words))
        at = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        found = np.searchsorted(self.words, hashes[at])
        known = self.words[np.minimum(found, len(self.words) - 1)] == hashes[at] if len(self.words) else found < 0
        out[at[known]] = found[known]
        return out

    def retrieve(self, terms: np.ndarray, passage: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Items that passages with these words reach, and the shares of their scores.

        ``passage`` is the number of the passage that each word stands in. Item ``i`` of passage
        ``p`` is returned as ``p * len(ids) + i``.
        """
        words = max(1, len(self.words))
        passage, terms = np.divmod(np.unique((passage * words + terms)[terms < len(self.words)]), words)
        begin, end = self.block_first[terms], self.block_first[terms + 1]
        at, passage = _ranges(begin, end), np.repeat(passage, end - begin)
        cell = passage * (len(self.ids) // BLOCK + 1) + self.block[at]
        near = np.bincount(cell, self.block_most[at])[cell] >= RETRIEVED
        begin, end = self.block_item[at[near]], self.block_item[at[near] + 1]
        at = _ranges(begin, end)
        score = np.bincount(np.repeat(passage[near] * len(self.ids), end - begin) + self.item[at], self.share[at])
        found = np.flatnonzero(score >= RETRIEVED)
        return found, score[found]


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    sizes = end - begin
    return np.arange(int(sizes.sum())) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)


def _overlap(wanted: np.ndarray, length: int, hashes: np.ndarray) -> float:
    return float(np.isin(wanted, window_hashes(hashes, length)).mean()) if len(wanted) else 1.0


def _search(broadcast):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = broadcast.value
        for batch in batches:
            for part in slices(batch.column(1), bare=True):
                hashes = part.hashes(lower=True)
                terms = index.terms(hashes)
                reach = np.concatenate([[0.0], np.cumsum(index.most[terms])])
                words = np.diff(part.first)
                passages = np.where(words > 0, np.maximum(1, -(-words // index.step) - 1), 0)
                row = np.repeat(np.arange(len(words)), passages)
                begin = part.first[row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * index.step
                end = np.minimum(begin + 2 * index.step, part.first[row + 1])
                best: dict[tuple[int, int], tuple] = {}
                near = np.flatnonzero(reach[end] - reach[begin] >= RETRIEVED - 1e-6)
                load = np.concatenate([[0], np.cumsum(index.load[terms])])
                lot = np.cumsum(load[end[near]] - load[begin[near]] + len(index.ids)) // POSTINGS
                for some in np.split(near, np.flatnonzero(np.diff(lot)) + 1):
                    passage = np.repeat(np.arange(len(some)), end[some] - begin[some])
                    for cell, score in zip(*index.retrieve(terms[_ranges(begin[some], end[some])], passage)):
                        p, item = some[cell // len(index.ids)], cell % len(index.ids)
                        own = hashes[begin[p] : end[p]]
                        (question, answer), sizes = index.parts[item], index.sizes[item]
                        shares = _overlap(question, sizes[0], own), _overlap(answer, sizes[1], own)
                        if min(shares) >= OVERLAP:
                            key = int(row[p]), int(item)
                            best[key] = max(best.get(key, ()), (float(score), *shares))
                ids = batch.column(0)[part.rows].take(pa.array([r for r, _ in best], pa.int64()))
                values = list(zip(*best.values())) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([index.ids[i] for _, i in best], pa.int64()), *(pa.array(v, pa.float64()) for v in values)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

    return of


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1), bare=True):
            hashes = part.hashes(lower=True).view(np.int64)
            words = [np.unique(hashes[a:b]) for a, b in zip(part.first[:-1], part.first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[part.rows], batch.column(1)[part.rows], pa.array(words, pa.list_(pa.int64())), pa.array(np.diff(part.first))],
                ["item_id", "text", "words", "n"],
            )


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for each item found in a document.

    ``docs(doc_id, text)`` are searched whole, in overlapping passages that each hold at least one
    complete item wherever it stands. ``items(item_id, text)`` of fewer than ``SHORTEST`` words are
    never found. Word statistics cover all items; the items are searched in as many passes as it takes
    to keep each index within ``INDEX_BYTES`` of text. Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    parsed = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_item_words, "item_id long, text string, words array<long>, n long").where(F.col("n") >= SHORTEST)
    total = parsed.agg(F.count("*").alias("items"), F.avg("n").alias("mean"), F.sum(F.octet_length("text")).alias("bytes")).first()
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id long, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    passes = -(-(total.bytes or 0) // INDEX_BYTES)
    frequency = parsed.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    for i in range(passes):
        own = parsed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        rows = own.select("item_id", "text").orderBy("item_id", "text").collect()
        words = own.select(F.explode("words").alias("word")).distinct().join(frequency, "word").collect()
        index = Index([r.item_id for r in rows], [r.text for r in rows], {r.word: r.df for r in words}, total["items"], total["mean"])
        found = found.union(docs.select("doc_id", "text").mapInArrow(_search(spark.sparkContext.broadcast(index)), schema))
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``."""
    return find_leaks(data_table(spark, data_dir, "documents"), data_table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which an item was found, whether or not they have an id."""
    key = F.md5("text")
    found = find_leaks(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(found, key == F.col("_leaking"), "left_anti").select(*docs.columns)
