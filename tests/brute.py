"""Plain-Python statements of the line and message rules, applied one row at a time.

Used only by the tests, to check the Spark expressions against an independent computation.
"""

from __future__ import annotations

import json
import math
import re

TRACK_KINDS = ["int", "int"] + ["float"] * 14 + ["int"] * 9

_INT = re.compile(r"[+-]?[0-9]+")
_FLOAT = re.compile(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")


def split_line(line: str) -> list[str]:
    """Fields of one CSV line, by the state machine of Python's csv reader (default dialect)."""
    fields, field = [], []
    state = "start"
    for ch in line:
        if state == "start":
            if ch == '"':
                state = "quoted"
            elif ch == ",":
                fields.append("")
            else:
                field.append(ch)
                state = "plain"
        elif state == "plain":
            if ch == ",":
                fields.append("".join(field))
                field, state = [], "start"
            else:
                field.append(ch)
        elif state == "quoted":
            if ch == '"':
                state = "quote_in_quoted"
            else:
                field.append(ch)
        elif state == "quote_in_quoted":
            if ch == '"':
                field.append('"')
                state = "quoted"
            elif ch == ",":
                fields.append("".join(field))
                field, state = [], "start"
            else:
                field.append(ch)
                state = "plain"
    fields.append("".join(field))
    return fields


def type_token(token: str | None, kind: str):
    if token is None:
        return None
    t = token.strip()
    if kind == "int":
        if not _INT.fullmatch(t):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    if not _FLOAT.fullmatch(t):
        return None
    return float(t)


def type_line(line: str) -> list:
    fields = split_line(line)
    return [type_token(fields[k] if k < len(fields) else None, kind)
            for k, kind in enumerate(TRACK_KINDS)]


def line_is_valid(line: str) -> bool:
    return len(split_line(line)) >= 25 and all(v is not None for v in type_line(line))


def decode(payload: str, fields: dict[str, str]):
    """Decoded field values, or None when the payload is not one JSON object."""
    try:
        obj = json.loads(payload)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for name, kind in fields.items():
        v = obj.get(name)
        if kind == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63
            out.append(v if ok else None)
        elif isinstance(v, bool) or v is None:
            out.append(None)
        elif isinstance(v, (int, float)):
            out.append(float(v))
        elif v in ("NaN", "Infinity", "-Infinity"):
            out.append(float(v.replace("Infinity", "inf")))
        else:
            out.append(None)
    return out


SUMMARY_FIELDS = {"id": "int", "average_velocity": "float", "average_acceleration": "float",
                  "min_ttc": "float", "max_ttc": "float"}
RISK_FIELDS = {"id": "int", "risk": "float", "average_velocity": "float", "min_ttc": "float"}


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)


def summarize(rows, multiplier: float = 1.5) -> dict:
    """id -> (kept, average_velocity, average_acceleration, min_ttc, max_ttc) for rows of
    (id, ttc, xVelocity, xAcceleration), by the summary rule stated row by row."""
    by_id: dict = {}
    for vid, ttc, vel, acc in rows:
        by_id.setdefault(vid, []).append((ttc, vel, acc))
    out = {}
    for vid, group in by_id.items():
        values = sorted(t for t, _, _ in group)
        n = len(values)

        def quartile(p):
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            a, b = values[lo], values[hi]
            return a if lo == hi or a == b else (hi - pos) * a + (pos - lo) * b

        if any(math.isnan(t) for t, _, _ in group):
            q1 = q3 = math.nan
        else:
            q1, q3 = quartile(0.25), quartile(0.75)
        lower, upper = q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)
        kept = [(t, v, a) for t, v, a in group if lower <= t <= upper and t >= 0]
        nonzero = [t for t, _, _ in kept if t != 0]
        if kept:
            out[vid] = (len(kept), sum(v for _, v, _ in kept) / len(kept),
                        sum(a for _, _, a in kept) / len(kept),
                        min(nonzero) if nonzero else 0.0, max(nonzero) if nonzero else 0.0)
        else:
            out[vid] = (0, 0.0, 0.0, 0.0, 0.0)
    return out
