"""Column expressions that split one CSV line and type its fields.

The rules are those of Python's ``csv`` reader with the default dialect followed by ``int()`` /
``float()`` on each field, restricted to plain spellings:

* Commas separate fields. A field that starts with a double quote runs to its closing quote;
  inside it ``""`` is one quote and commas are data. Characters after the closing quote are kept
  as ordinary text up to the next comma. A quote that never closes runs to the end of the line.
  Nothing else is special and nothing is trimmed, so spaces and a byte-order mark stay in place.
* A token is trimmed of surrounding white space before it is typed. Integers are an optional
  sign and ASCII digits within signed 64 bits. Floats are an optional sign and ASCII digits with
  at most one decimal point and an optional exponent, or ``nan`` / ``inf`` / ``infinity`` in any
  letter case. Everything else (``3.0`` as an integer, ``1_000``, non-ASCII digits, hexadecimal,
  ``d``/``f`` suffixes, empty fields) is invalid and types as null.

Everything here is a built-in Spark expression evaluated on the executors. Lines without a
quote, almost all of them, are split with a plain ``split``; only quoted lines go through the
field regular expression. Lines made only of digits, signs, points, exponents, commas and spaces
are typed by Spark's casts after one character-class check; the per-field checks run only for
the other lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.schemas import TRACK_FIELDS

# One field, preceded by its separating comma (a comma is prepended to the line): either a quoted
# field with its optional unquoted tail, or a run of non-commas. Possessive quantifiers keep the
# Java matcher from recursing on long fields.
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+(?:"[^,]*)?|[^,]*)'
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
_QUOTED_TAIL = r'(?s)^"(?:[^"]++|"")*+"(.*)\z'

# Characters Python's str.strip() removes: ASCII white space and separators, NEL, no-break space
# and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_TOKEN = r"^[+-]?[0-9]+$"
FLOAT_TOKEN = (
    r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
)
_SIGNED_NAN = r"(?i)^[+-]nan$"

# Lines made only of these characters hold no quote, letter (other than an exponent) or white
# space other than spaces. For them Spark's own casts accept exactly the tokens the rules above
# accept, so they skip the per-field checks: one character-class scan per line.
PLAIN_LINE = r"^[-0-9eE.,+ ]*+\z"


def _unquote(raw: Column) -> Column:
    body = F.regexp_replace(F.regexp_extract(raw, _QUOTED_BODY, 1), '""', '"')
    tail = F.regexp_extract(raw, _QUOTED_TAIL, 1)
    return F.when(raw.startswith('"'), F.concat(body, tail)).otherwise(raw)


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields; a line without commas has one field."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1), _unquote
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def trim_token(token: Column) -> Column:
    return F.btrim(token, F.lit(WHITESPACE))


def integer_token(token: Column) -> Column:
    """bigint value of a trimmed integer token, or null when it is not one."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def float_token(token: Column) -> Column:
    """double value of a trimmed float token, or null when it is not one. -0 stays -0."""
    value = F.when(token.rlike(_SIGNED_NAN), F.lit(float("nan"))).otherwise(
        token.try_cast("double")
    )
    return F.when(token.rlike(FLOAT_TOKEN), value)


def typed_field(fields: Column, position: int) -> Column:
    """Value of the field at ``position`` (0-based) typed for that Track column, or null."""
    token = trim_token(F.get(fields, position))
    kind = TRACK_FIELDS[position][1]
    return integer_token(token) if kind == "bigint" else float_token(token)


def is_plain_track_line(line: Column) -> Column:
    """True for a line of digits, signs, points, exponents, commas and spaces only."""
    return line.rlike(PLAIN_LINE)


_INTEGER_POSITIONS = [k for k, (_, kind) in enumerate(TRACK_FIELDS) if kind == "bigint"]


def _normal_token(token: Column, position: Column) -> Column:
    # The token trimmed and in a spelling Spark's cast reads, or null when it breaks the rules.
    trimmed = trim_token(token)
    as_integer = F.when(trimmed.rlike(INTEGER_TOKEN), trimmed)
    as_float = F.when(trimmed.rlike(FLOAT_TOKEN), F.regexp_replace(trimmed, _SIGNED_NAN, "nan"))
    return F.when(position.isin(_INTEGER_POSITIONS), as_integer).otherwise(as_float)


def normalized_fields(fields: Column, line: Column) -> Column:
    """For a line that is not plain, its fields trimmed and with invalid tokens nulled; for a
    plain line, null (its fields are used as they are). Compute it once per line, in a
    projection of its own, and pass it to ``track_columns_from``."""
    return F.when(~is_plain_track_line(line), F.transform(fields, _normal_token))


def track_columns_from(fields: Column, normalized: Column) -> list[Column]:
    """The 25 Track columns from the raw fields and ``normalized_fields``: one cast each."""
    return [
        F.when(normalized.isNull(), F.get(fields, k))
        .otherwise(F.get(normalized, k))
        .try_cast(kind)
        .alias(name)
        for k, (name, kind) in enumerate(TRACK_FIELDS)
    ]
