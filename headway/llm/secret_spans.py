"""Passwords, keys and tokens in texts, found by patterns and by how random a string looks.

Patterns find what is announced as a secret or has a known shape. For other long strings two Markov
models of neighbouring characters are compared: one of random strings, one of ordinary names. Both
are trained on the corpus itself, where the patterns' finds are the labelled random strings, and the
other words and identifiers the ordinary ones, but for those long enough to be judged: a secret must
not vouch for itself. Each counts once however often it is copied. All steps are Spark expressions.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.tables import data_table

#: The kinds in their order, each with a pattern and the group that must have so many characters.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
PATTERNS = {
    "assign": (ASSIGNED, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
}
#: Strings that the models judge.
LONG_FROM = 20
LONG = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{LONG_FROM},}}"
#: Stands for each character of a pattern's find where the models look for more; not a character of
#: any script. A string that touches one is part of such a find.
HIDDEN = "\ufdd0"
APART = rf"(?<![A-Za-z0-9+/_={HIDDEN}-])[A-Za-z0-9+/_=-]{{{LONG_FROM},}}+(?!{HIDDEN})"
#: Array elements that are worked through at a time, so that the work stays linear in their number.
STEP = 256
#: What lies between words and identifiers.
BETWEEN = "[^A-Za-z0-9+/_=-]+"
#: The characters of strings, by class.
CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-"]
#: Shares of the two models in which any character can follow: random strings may use letters that
#: the patterns' finds lack, and names of a new kind are rare.
ANY_RANDOM, ANY_ORDINARY = 0.5, 0.05
#: A string is random when it is e to this power likelier under that model.
EVIDENCE = 8.0


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _steps(array: Column) -> Column:
    """``array`` cut into arrays of at most ``STEP`` elements."""
    return once(array, lambda a: F.transform(F.sequence(F.lit(0), F.greatest(F.size(a) - 1, F.lit(0)), F.lit(STEP)), lambda i: F.slice(a, i + 1, STEP)))


def _found(text: Column, pattern: str, group: int) -> Column:
    """The matches of a pattern as ``struct(gap, hit, value)``, with the text before each.

    ``value`` is the text of ``group``. The last element holds what follows the last match.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    return F.arrays_zip(between.alias("gap"), found.alias("hit"), values.alias("value"))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as an array of ``struct(start, stop, value)``.

    Positions count characters from 0; ``value`` is the text of ``group``. What lies between the
    matches and the matches themselves together give the positions.
    """
    kind = "array<struct<start: int, stop: int, value: string>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        one = F.array(F.struct(begin.alias("start"), end.alias("stop"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), done["out"]).otherwise(F.concat(done["out"], one)).alias("out"))

    def placed(steps: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
        begins = F.aggregate(steps, start, lambda d, s: F.struct((d["at"] + s["at"]).alias("at"), F.concat(d["out"], F.array(d["at"])).alias("out")), lambda d: d["out"])
        shifted = lambda s, by: F.transform(s["out"], lambda m: F.struct((m["start"] + by).alias("start"), (m["stop"] + by).alias("stop"), m["value"].alias("value")))
        return F.flatten(F.zip_with(steps, begins, shifted))

    listed = once(F.transform(_steps(_found(text, pattern, group)), lambda parts: F.aggregate(parts, nothing, step)), placed)
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(kind))


def _hide(text: Column, pattern: str, group: int, least: int) -> Column:
    def hide(m: Column) -> Column:
        cover = F.when(F.length(m["value"]) >= least, F.repeat(F.lit(HIDDEN), F.length(m["hit"]))).otherwise(m["hit"])
        return F.concat(m["gap"], F.coalesce(cover, F.lit("")))

    return once(text, lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(_found(t, pattern, group), hide), "")).otherwise(t))


def _hidden(text: Column) -> Column:
    """``text`` with ``HIDDEN`` for every character that the patterns find."""
    return reduce(lambda t, rule: _hide(t, *rule), PATTERNS.values(), text)


def pattern_spans(text: Column) -> Column:
    """What the patterns find, as ``struct(start, kind, stop)`` in order of start and kind."""
    return F.array_sort(F.concat(*(_spans_of(text, kind, *rule) for kind, rule in enumerate(PATTERNS.values()))))


def _spans_of(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(m["start"], F.lit(kind).alias("kind"), m["stop"]))


def _labelled_strings(text: Column) -> Column:
    """What the patterns find, and the words between their finds, as ``struct(random, value)``."""
    label = lambda random, values: F.transform(values, lambda v: F.struct(F.lit(random).alias("random"), v.alias("value")))
    found, rest = [], text
    for pattern, group, least in PATTERNS.values():
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        found.append(label(True, F.filter(values, lambda v, least=least: F.length(v) >= least)))
        rest = F.regexp_replace(rest, pattern, " ")
    return F.concat(*found, label(False, F.split(rest, BETWEEN)))


def train_models(docs: DataFrame) -> list[float]:
    """For every two neighbouring ASCII characters, how much likelier random strings have them.

    Entry ``128 * a + b`` is the logarithm of the ratio of the probabilities that ``b`` follows
    ``a``. At most 67 x 67 counts of each kind reach the driver.
    """
    strings = docs.select(F.explode(_labelled_strings(F.coalesce("text", F.lit("")))).alias("s")).select("s.*").where((F.length("value") > 1) & (F.col("random") | (F.length("value") < LONG_FROM))).distinct()
    pairs = strings.select("random", F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
    counts = {True: Counter(), False: Counter()}
    for r in pairs.groupBy("random", "pair").agg(F.count("*").alias("n")).collect():
        counts[r.random][r.pair] = r.n
    return _log_ratios(counts[True], counts[False])


def _log_ratios(random: Counter, ordinary: Counter) -> list[float]:
    """The models' comparison from the counts of pairs in random and in ordinary strings.

    Names are also written in capitals, so their small letters count as both. Where names have few
    examples, their classes of characters decide. Separators and repeated characters, as in paths
    and rules across a page, never speak for a random string.
    """
    ordinary = ordinary + Counter({pair.upper(): n for pair, n in ordinary.items() if pair.isalpha() and pair.islower()})
    kind = {c: i for i, characters in enumerate(CLASSES) for c in characters}
    before, by_kind, before_kind = Counter(), Counter(), Counter()
    for label, counts in ((True, random), (False, ordinary)):
        for pair, n in counts.items():
            before[label, pair[0]] += n
    for (a, b), n in ((pair, n) for pair, n in ordinary.items() if pair[0] in kind and pair[1] in kind):
        by_kind[kind[a], kind[b]] += n
        before_kind[kind[a]] += n

    def ratio(a: str, b: str) -> float:
        if a not in kind or b not in kind:
            return 0.0
        size = len(kind)
        seen = (random[a + b] + 1) / (before[True, a] + size)
        usual = (by_kind[kind[a], kind[b]] + 1) / (before_kind[kind[a]] + len(CLASSES)) / len(CLASSES[kind[b]])
        named = (ordinary[a + b] + size * usual) / (before[False, a] + size)
        out = math.log(((1 - ANY_RANDOM) * seen + ANY_RANDOM / size) / ((1 - ANY_ORDINARY) * named + ANY_ORDINARY / size))
        return out if a != b and a.isalnum() and b.isalnum() else min(out, 0.0)

    characters = [chr(i) for i in range(128)]
    return [ratio(a, b) for a in characters for b in characters]


def secret_spans(text: Column, model: list[float]) -> Column:
    """The spans of the patterns and, as kind 3, those that only the models find, in order."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    code = lambda value, i: F.ascii(F.substring(value, i, F.lit(1)))

    def evidence(value: Column) -> Column:
        steps = F.sequence(F.lit(1), F.length(value) - 1)
        return F.aggregate(steps, F.lit(0.0), lambda done, i: done + F.get(ratios, code(value, i) * 128 + code(value, i + 1)))

    strings = F.when(text.rlike(LONG), once(_hidden(text), lambda t: matches(t, APART)))
    random = F.filter(F.coalesce(strings, F.array()), lambda m: evidence(m["value"]) >= EVIDENCE)
    return F.array_sort(F.concat(pattern_spans(text), F.transform(random, lambda m: F.struct(m["start"], F.lit(len(PATTERNS)).alias("kind"), m["stop"]))))


def find_secrets(docs: DataFrame, model: list[float] | None = None) -> DataFrame:
    """``docs`` with a column ``secrets`` of ``struct(start, kind, stop)`` spans of ``text``.

    Positions count characters from 0 and exclude the end; a kind is the place in ``PATTERNS``, or
    the next number for strings that only look random. A null text has none. The model is trained
    on ``docs`` unless given.
    """
    model = model or train_models(docs)
    return docs.withColumn("secrets", secret_spans(F.coalesce("text", F.lit("")), model))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the texts of ``documents``: how many of each kind, and where."""
    found = find_secrets(data_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    return found.select(
        "doc_id", *(count(i).alias(f"n_{name}") for i, name in enumerate(PATTERNS)), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )


def _redacted(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` for its sorted ``spans``; overlapping ones share a mark."""

    def steps(done: Column, part: Column) -> Column:
        begin, end = done["at"], F.greatest(done["at"], F.array_max(F.transform(part, lambda s: s["stop"])))

        def in_stretch(stretch: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                gap = F.substring(stretch, inner["at"] - begin + 1, s["start"] - inner["at"])
                out = F.when(s["start"] >= inner["at"], F.concat(inner["out"], gap, F.lit(mark))).otherwise(inner["out"])
                return F.struct(F.greatest(inner["at"], s["stop"]).alias("at"), out.alias("out"))

            return F.aggregate(part, F.struct(begin.alias("at"), F.lit("").alias("out")), step, lambda inner: inner["out"])

        written = once(F.substring(text, begin + 1, end - begin), in_stretch)
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(written)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.aggregate(_steps(spans), start, steps, rest)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones by one mark.

    A null text stays null, and other columns stay as they are.
    """
    text = F.col("text")
    spans = secret_spans(F.coalesce(text, F.lit("")), train_models(docs))
    return docs.withColumn("text", once(spans, lambda s: F.when(F.size(s) > 0, _redacted(text, s, mark)).otherwise(text)))
