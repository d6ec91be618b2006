"""Quality rules whose limits follow from the documents of the same language and source.

A fixed cutoff that suits prose rejects source listings or poems. Here quantile sketches, which can
be merged in any order, are kept of each measure for every language and source; a document fails
when it lies far outside the middle half of its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.words import slices, window_hashes
from headway.sources.tables import checkpointed, data_table

#: Limits lie so many interquartile ranges above the upper quartile.
FENCE = 3.0
#: Each measure, with the distance beyond the fence that is still put down to chance.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.05),
    "word_length": ("word_chars / greatest(n_words, 1)", 4.0),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "dup_line_share": ("n_dup_lines / greatest(n_words, 1)", 0.05),
}
#: So many documents of a group count as much as its language, and of a language as much as all.
WIDER_WEIGHT = 20

_INK = np.ones(256, bool)
_INK[[32, *range(9, 14), *range(0x80, 0xC0)]] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_WINDOW = 5


def _repeated_words(windows: np.ndarray, words: int) -> int:
    """Words inside windows that occur twice or more."""
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    if not len(at):
        return 0
    change = np.zeros(words + 1, np.int64)
    change[at] += 1
    change[at + _WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(3)):
            full = np.diff(part.offsets) > 0
            count = lambda kind: np.add.reduceat(np.append(kind[part.data], False).astype(np.int64), part.offsets[:-1]) * full
            windows = window_hashes(part.hashes(), _WINDOW)
            lines, repeated = [], []
            for a, b, first, last in zip(part.offsets[:-1], part.offsets[1:], part.first[:-1], part.first[1:]):
                with_words = [x for x in part.data[a:b].tobytes().split(b"\n") if x and not x.isspace()]
                lines.append(len(with_words) - len(set(with_words)))
                repeated.append(_repeated_words(windows[first : last - _WINDOW + 1], int(last - first)) if last - first > _WINDOW else 0)
            found = [np.diff(part.first), count(_INK), count(_SYMBOL), np.array(lines), np.array(repeated)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i)[part.rows] for i in range(3)), *(pa.array(x.astype(np.int64)) for x in found)],
                ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def _limits(measured: DataFrame) -> DataFrame:
    """For every language and source, the highest value of each measure that passes."""
    sketch = {m: F.kll_sketch_agg_double(m).alias(m) for m in MEASURES}
    merged = {m: F.kll_merge_agg_double(m).alias(m) for m in MEASURES}
    rows = F.count("*").alias("n")
    groups = checkpointed(measured.groupBy("lang", "source").agg(rows, *sketch.values()))
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n"), *merged.values())
    everything = groups.agg(F.sum("n").alias("n"), *merged.values())

    def fences(level: DataFrame, name: str) -> DataFrame:
        quartile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
        fence = [(quartile(m, 0.75) + FENCE * (quartile(m, 0.75) - quartile(m, 0.25)) + slack).alias(m) for m, (_, slack) in MEASURES.items()]
        # Without documents there is one row, whose sketches are not valid.
        return level.where("n > 0").withColumn(name, F.struct("n", *fence)).drop("n", *MEASURES)

    own, of_language, of_all = fences(groups, "own"), fences(languages, "of_language"), fences(everything, "of_all")
    wide = own.join(of_language.withColumnRenamed("lang", "language"), F.col("lang").eqNullSafe(F.col("language")))
    blend = lambda level, m, wider: (F.col(f"{level}.n") * F.col(f"{level}.{m}") + WIDER_WEIGHT * wider) / (F.col(f"{level}.n") + WIDER_WEIGHT)
    limits = [blend("own", m, blend("of_language", m, F.col(f"of_all.{m}"))).alias(m) for m in MEASURES]
    all_row = F.broadcast(of_all)  # one row
    return wide.join(all_row).select(F.col("lang").alias("l"), F.col("source").alias("s"), F.struct(*limits).alias("limit"))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text, lang, source)``.

    ``base_failed`` holds for texts of fewer than 10 words and for those in which over a fifth of
    the words lie in repeated five-word windows. ``kept`` is false for these, and for documents of
    which a measure exceeds the limit of their language and source. The fewer documents these have,
    the more do those of the language, and all documents, decide the limit. A null text has no words; a
    null language or source is a group like any other; repeated rows are judged each.
    """
    types = dict(docs.dtypes)
    schema = f"doc_id {types['doc_id']}, lang {types['lang']}, source {types['source']}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = checkpointed(docs.select("doc_id", "lang", "source", "text").mapInArrow(_measured, schema))
    measured = measured.withColumns({m: F.expr(how).cast("double") for m, (how, _) in MEASURES.items()})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = ~failed
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"limit.{m}")
    judged = measured.join(_limits(measured), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), F.coalesce(within, ~failed).alias("kept")
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every text of ``documents``."""
    return apply_rules(data_table(spark, data_dir, "documents"))
