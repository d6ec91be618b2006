"""Column expressions that encode rows as JSON message payloads and decode them back.

Decoding is tolerant: a payload that is not one JSON object (invalid, truncated, an array, a bare
value) gives no row, and a field that is missing, null or of the wrong type decodes as null
instead of failing the job. Key names are case-sensitive and the last of a repeated key counts.
Integer fields must be JSON integers within signed 64 bits. Double fields take JSON numbers, the
bare ``NaN``, ``Infinity`` and ``-Infinity`` literals, and the exact strings ``"NaN"``,
``"Infinity"`` and ``"-Infinity"``; any other string is null.

Each payload is parsed once, strictly, with every wanted field kept as it was written. What may
follow the object is found by putting the payload first in an array whose other element is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A bare NaN or infinity outside string literals, with all that comes before it.
_BARE_LITERAL = r'(?s)\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!I))*+)(NaN|-?Infinity)(?!\s*+:)'
_SPECIAL = ["NaN", "Infinity", "-Infinity"]
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_json(*columns: str) -> Column:
    """One JSON object with the given columns as keys, in order; nulls are written as null.

    NaN and infinities are written as the strings "NaN", "Infinity" and "-Infinity", which the
    decoder reads back as those values.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def _parsed(payload: Column, names: list[str]) -> Column:
    """The named fields of the payload's only object as variants, or null."""
    has_bare = payload.contains("NaN") | payload.contains("Infinity")
    quoted = F.when(has_bare, F.regexp_replace(payload, _BARE_LITERAL, '$1"$2"')).otherwise(payload)
    # Text after the object would have to hold its own checksum to pass for the last element.
    check = F.crc32(payload)
    wrapped = F.concat(F.lit("["), quoted, F.lit(',{"_end":'), check.cast("string"), F.lit("}]"))
    fields = ", ".join(f"`{n}`: variant" for n in [*names, "_end"])
    return F.from_json(wrapped, f"array<struct<{fields}>>", _STRICT)


def _value(field: Column, kind: T.DataType) -> Column:
    """A variant as a value of ``kind``, or null when it has another type."""
    written = F.schema_of_variant(field)
    if isinstance(kind, T.LongType):
        return F.when(written == "BIGINT", F.try_variant_get(field, "$", "bigint"))
    number = written.isin("BIGINT", "DOUBLE", "FLOAT") | written.startswith("DECIMAL")
    special = (written == "STRING") & F.try_variant_get(field, "$", "string").isin(_SPECIAL)
    return F.when(number | special, F.try_variant_get(field, "$", "double"))


def decode_json(
    df: DataFrame, payload: str, schema: T.StructType, keep: list[str], flag: str | None = None
) -> DataFrame:
    """Rows of ``df`` whose ``payload`` is one JSON object, with ``keep`` columns and the fields
    of ``schema`` (bigint and double only) decoded by the rules above.

    With ``flag``, every row is returned instead, with a boolean column of that name telling
    whether the payload is one JSON object (fields are null where it is not).
    """
    text = F.col(payload)
    parsed = df.select(*keep, text.alias("_text"), _parsed(text, schema.names).alias("_parts"))
    first, last = F.get("_parts", F.lit(0)), F.get("_parts", F.lit(1))
    whole = F.try_variant_get(last["_end"], "$", "bigint") == F.crc32("_text")
    is_object = F.coalesce((F.size("_parts") == 2) & first.isNotNull() & whole, F.lit(False))
    values = [F.when(is_object, _value(first[f.name], f.dataType)).alias(f.name) for f in schema.fields]
    if flag is not None:
        return parsed.select(*keep, is_object.alias(flag), *values)
    # A generator rather than a filter: the optimizer would push a filter below the projection
    # and parse every payload once more.
    row = F.struct(*[F.col(k) for k in keep], *values)
    return parsed.select(F.inline(F.when(is_object, F.array(row)).otherwise(F.array())))
