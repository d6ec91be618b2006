"""Words of whole texts as NumPy arrays, straight from Arrow string columns.

A word is a run of bytes other than space and the control characters tab to carriage return. The
helpers never build a Python string per word, so a task handles hundreds of megabytes of text in
a few seconds, and they work through a batch in slices so that memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; one longer document still forms its own slice.
SLICE_BYTES = 500_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IS_SIGN = np.zeros(256, bool)
_IS_SIGN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs stay equal and others spread evenly."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of a slice of documents.

    ``data`` holds the bytes of all texts, ``offsets`` where each document begins and ends in
    it, ``starts`` and ``ends`` the bounds of each word, and ``first`` the index of each
    document's first word, with the number of words at the end.
    """

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; with ``lower`` the letters A-Z count as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        begin = self.starts[0]
        data = self.data[begin:]
        values = _BYTE_VALUE[_LOWER[data] if lower else data]
        values[_IS_SPACE[data]] = 0
        gaps = np.diff(np.append(self.starts, len(self.data)))
        power = np.full(int(gaps.max()), _BASE)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        values *= power[np.arange(len(data)) - np.repeat(self.starts - begin, gaps)]
        return mix(np.add.reduceat(values, self.starts - begin))


def slices(column: pa.Array, limit: int = SLICE_BYTES, bare: bool = False) -> Iterator[Words]:
    """The documents of an Arrow string column in order, cut into slices of bounded size.

    A null text counts as empty. With ``bare``, words are without the punctuation at their ends.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    everything = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        own = offsets[row : end + 1]
        data = everything[own[0] : own[-1]]
        yield _words(slice(row, end), _bare(data, own - own[0]) if bare else data, own - own[0])
        row = end


def _bare(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``data`` with blanks for punctuation at one end of a word; signs that stand alone stay."""
    sign = _IS_SIGN[data]
    latin = np.flatnonzero(data == 0xC2)  # such as « and ¿
    sign[latin] = sign[latin + 1] = True
    general = np.flatnonzero(data == 0xE2)
    general = general[data[general + 1] == 0x80]  # dashes, curved quotation marks, ellipses
    sign[general] = sign[general + 1] = sign[general + 2] = True
    at = np.flatnonzero(sign)
    if not len(at):
        return data
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    begins = (np.diff(at, prepend=-2) != 1) | border[at]
    first, last = at[begins], at[np.append(begins[1:], True)]
    open_before = border[first] | _IS_SPACE[data[first - 1]]
    open_after = border[last + 1] | _IS_SPACE[data[np.minimum(last + 1, len(data) - 1)]]
    out = data.copy()
    out[at[(open_before != open_after)[np.cumsum(begins) - 1]]] = 0x20
    return out


def _words(rows: slice, data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return Words(rows, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words.

    Runs that cross from one document into the next are included; callers leave them out.
    """
    size, out = 1, hashes
    while size * 2 <= length:
        out = mix(out[:-size] * _JOIN + out[size:]) if len(out) > size else out[:0]
        size *= 2
    if size < length:
        shift = length - size
        out = mix(out[:-shift] * _BASE + out[shift:]) if len(out) > shift else out[:0]
    return out
