"""Known licences recognised by the digest of their canonical text.

Copies of a licence differ in case, punctuation, line breaks, spelling and the copyright line. Once
these are levelled, equal licences have equal digests, and a corpus of any size is matched by one
hash join. All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.license_texts import LICENSE_TEXTS
from headway.sources.tables import data_table

#: Spellings that count as the same, after case and punctuation are gone.
EQUIVALENT = {
    "licence": "license",
    "organisation": "organization",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "per cent": "percent",
    "https": "http",
}
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©(]*(?:copyright\s*(?:\(c\)|©|\d{4})|\(c\)\s*\d{4}|©)[^\n]*$"
#: A line with a name alone, such as "Copyright Some One"; names have capitals, the terms have not.
_NAME_LINE = r"(?m)^[^\p{L}\p{N}\n]*Copyright (?:by )?(?:the )?(?!(?:Act|Holder|Law|Licen[cs]e|Notice|Office|Owner|Statement)s?\b)\p{Lu}[^\n]*$"
_RIGHTS_LINE = r"(?m)^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"


def canonical_lines(text: Column) -> Column:
    """The text in its canonical form, line breaks kept."""
    out = F.lower(F.when(text.contains("Copyright "), F.regexp_replace(text, _NAME_LINE, "")).otherwise(text))
    # Few texts have such lines; the others are spared two patterns.
    out = F.when(out.contains("copyright") | out.contains("(c)") | out.contains("©"), F.regexp_replace(out, _COPYRIGHT_LINE, "")).otherwise(out)
    out = F.when(out.contains("all rights"), F.regexp_replace(out, _RIGHTS_LINE, "")).otherwise(out)
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def digest(lines: Column) -> Column:
    """The digest of canonical text, whatever its line breaks."""
    out = F.trim(F.regexp_replace(lines, r"\s+", " "))
    for spelling, usual in EQUIVALENT.items():
        if " " in spelling:  # may have been broken over two lines
            out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.sha2(out, 256)


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, license_id, line, digest)`` for every licence in ``docs(doc_id, text)``.

    The entire text is looked up, with ``line`` 0, and so is each of its lines when it has
    several, numbered from 1, since a notice is often one line of a longer text. ``known(license_id,
    text)`` are the licences to look for, by default those of this package; one whose canonical
    text is empty is ignored. Null and empty texts match nothing; repeated rows match each.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(LICENSE_TEXTS, "license_id string, text string")
    digests = known.where(F.trim(F.regexp_replace(canonical_lines(F.col("text")), r"\s+", " ")) != "").select("license_id", digest(canonical_lines(F.col("text"))).alias("digest")).distinct()
    texts = docs.select("doc_id", canonical_lines(F.col("text")).alias("text"))
    parts = F.when(F.col("text").contains("\n"), F.concat(F.array("text"), F.split("text", "\n"))).otherwise(F.array("text"))
    units = texts.select("doc_id", F.posexplode(parts).alias("line", "part")).where("part not in ('', ' ')")
    return units.select("doc_id", "line", digest(F.col("part")).alias("digest")).join(digests, "digest").select("doc_id", "license_id", "line", "digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and notices in the texts of ``documents``."""
    return find_licenses(data_table(spark, data_dir, "documents"))
