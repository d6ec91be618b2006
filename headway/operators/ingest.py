"""Turning recording CSV lines into typed Track rows.

A line is valid when it has at least 25 fields and each of the first 25 is a valid token for its
position (see ``headway.functions.csv_fields``). Fields after the 25th are ignored. Headers,
blank lines, comments and short or cut lines are invalid and silently dropped, and a valid line is
kept as often as it occurs: there is no deduplication.

All functions take a DataFrame with a string ``line`` column (from the ``track_lines`` table or
``headway.sources.tracks.read_track_csv``) and pass other columns such as ``file`` through.
They are narrow: no shuffle until a caller aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.csv_fields import normalized_fields, split_csv_line, track_columns_from
from headway.schemas import TRACK_COLUMNS, TRACK_FIELD_COUNT


def split_track_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Each non-empty line split into its positional fields: ``keep..., n_fields, fields``."""
    fields = split_csv_line(F.col("line"))
    return (
        lines.where(F.col("line") != "")
        .select(*keep, fields.alias("fields"))
        .select(*keep, F.size("fields").cast("bigint").alias("n_fields"), "fields")
    )


def _typed(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the field count ``_n`` and the 25 typed Track columns of each line.

    Three projections: split; normalize the fields of lines that are not plain (once per line,
    kept apart so the optimizer does not copy it into every column); then one cast per column.
    """
    fields = split_csv_line(F.col("line"))
    split = lines.select(*keep, "line", fields.alias("fields"))
    normalized = split.select(
        *keep, "fields", normalized_fields(F.col("fields"), F.col("line")).alias("_norm")
    )
    return normalized.select(
        *keep, F.size("fields").alias("_n"), *track_columns_from(F.col("fields"), F.col("_norm"))
    )


def type_track_fields(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Each non-empty line's first 25 fields typed by position, null where missing or invalid."""
    return _typed(lines.where(F.col("line") != ""), keep).drop("_n")


def _all_typed(n_fields: Column) -> Column:
    check = n_fields >= TRACK_FIELD_COUNT
    for name in TRACK_COLUMNS:
        check = check & F.col(name).isNotNull()
    return check


def validate_track_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Every line, empty ones included, with ``valid``: whether it is a Track record."""
    typed = _typed(lines, keep)
    return typed.select(*keep, F.coalesce(_all_typed(F.col("_n")), F.lit(False)).alias("valid"))


def tracks_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The Track rows of the valid lines, in Track column order, after ``keep`` columns.

    Each line yields zero or one row. It is written as a generator over the typed columns rather
    than a filter, because the optimizer would push a filter below the projection and type every
    field twice.
    """
    typed = _typed(lines, keep)
    row = F.struct(*keep, *TRACK_COLUMNS)
    return typed.select(F.inline(F.when(_all_typed(F.col("_n")), F.array(row)).otherwise(F.array())))


def ingest_counts_by_file(lines: DataFrame) -> DataFrame:
    """Per file: lines read, valid lines kept and invalid lines dropped.

    One aggregation on ``file`` with map-side partial counts, so a file of any size is reduced
    where it is read before the shuffle.
    """
    flagged = validate_track_lines(lines, keep=("file",))
    return flagged.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("valid").alias("valid_lines"),
    ).select("file", "lines", "valid_lines", (F.col("lines") - F.col("valid_lines")).alias("invalid_lines"))
