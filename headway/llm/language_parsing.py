"""Language identification by cross-parsing.

A suffix automaton of sample text knows every string that occurs in it. A new text is cut, from
left to right, into the longest strings that the sample contains. Text in the sample's language
needs few such phrases; the language with the lowest number of phrases, times the bits that it
takes to point into its sample, per character is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.words import slices
from headway.sources.tables import data_table

#: The sample of a language: documents, neighbouring characters of each, and bytes of all together.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, SAMPLE_BYTES = 60, 2_000, 30_000
#: Bytes that are parsed in one go; a phrase ends at the latest where such a stretch does.
STRETCH = 512


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with one space for every run of anything but letters."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\p{L}\p{M}]+", " ")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The smallest automaton whose paths from state 0 spell the substrings of ``text``."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, at = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            target = steps[at][c]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and steps[at].get(c) == target:
                    steps[at][c] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return steps


@dataclass
class Languages:
    """The automata of all languages in one table.

    ``table[state + symbol]`` is twice the next state, plus 1 where a phrase ends before the
    symbol; ``roots`` has the first state and ``bits`` the cost of a phrase for each name.
    """

    names: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray

    @classmethod
    def learn(cls, samples: dict[str, bytes]) -> Languages:
        seen = sorted(set(b"".join(samples.values())))
        symbols = np.full(256, 1, np.int64)
        symbols[seen] = np.arange(2, len(seen) + 2)
        width, tables, roots, start = len(seen) + 2, [], [], 0
        for name in sorted(samples):
            steps = suffix_automaton(samples[name])
            table = np.full((len(steps), width), -1, np.int64)
            for state, found in enumerate(steps):
                if found:
                    table[state, symbols[list(found)]] = list(found.values())
            missing = table < 0
            anew = np.where(table[0] < 0, 0, table[0])
            table = np.where(missing, anew, table) * width + start
            table = table * 2 + missing
            table[:, 0] = start * 2
            tables.append(table.ravel())
            roots.append(start)
            start += table.size
        bits = np.log2([len(samples[n]) + 2 for n in sorted(samples)])
        return cls(sorted(samples), symbols, np.concatenate(tables or [np.zeros(0, np.int64)]).astype(np.int64), np.array(roots), bits)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How many phrases each text needs, a column for each language."""
        sizes = np.diff(offsets)
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin = offsets[text] + nth * STRETCH
        left = np.minimum(offsets[text + 1] - begin, STRETCH)
        padded = np.append(self.symbols[data], np.zeros(STRETCH, np.int64))
        state = np.repeat(self.roots[:, None], len(text), 1)
        count = np.zeros(state.shape, np.int64)
        for i in range(int(left.max(initial=0))):
            found = self.table[state + np.where(i < left, padded[begin + i], 0)]
            count += found & 1
            state = found >> 1
        out = np.zeros((len(sizes), len(self.names)))
        np.add.at(out, text, count.T + 1)
        return out


def learn_languages(docs: DataFrame) -> Languages:
    """Learn from ``docs(text, lang)``; rows without a language or text teach nothing.

    Each language is learned from a sample of at most ``SAMPLE_BYTES``, chosen by a hash of the
    rows, so the driver and every task hold a bounded table for each language.
    """
    h = F.xxhash64("text", "doc_id")
    begin = F.pmod(h, F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    rows = docs.where("lang is not null and text is not null").select("lang", F.substring("text", begin, F.lit(SAMPLE_CHARACTERS)).alias("text"), h.alias("h"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))
    samples: dict[str, str] = {}
    for row in rows.withColumn("n", first).where(F.col("n") <= SAMPLE_DOCUMENTS).orderBy("lang", "n").collect():
        samples[row.lang] = samples.get(row.lang, "") + " " + row.text
    clean = letters_only(pa.array(list(samples.values()), pa.string())).to_pylist()
    return Languages.learn({k: v.encode()[:SAMPLE_BYTES] for k, v in zip(samples, clean) if v.strip()})


def language(text: Column, languages) -> Column:
    """``struct(lang, score)`` of a text, given a broadcast of :class:`Languages`.

    The score is 1 minus the ratio of the lowest cost to the second lowest: near 0 when two
    languages fit alike, 1 when only one is known. Equal costs go to the name that sorts first. A
    null text, one without letters, or having learned no language gives ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        known, names, scores = languages.value, [], []
        has_letter = pc.match_substring_regex(column.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        for part in slices(letters_only(column)):
            some = has_letter[part.rows]
            if not known.names:
                names += ["und"] * len(some)
                scores.append(np.zeros(len(some)))
                continue
            cost = known.phrases(part.data, part.offsets) * known.bits
            two = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), 1)[:, :2]
            names += [known.names[i] if n else "und" for i, n in zip(cost.argmin(1), some)]
            scores.append(np.where(some > 0, 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9), 0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every text of ``documents``, having learned from four fifths.

    A row is held out when the CRC-32 of its decimal id is divisible by 5.
    """
    docs = data_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    languages = spark.sparkContext.broadcast(learn_languages(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), languages).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
