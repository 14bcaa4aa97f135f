"""Hashing the words of whole Arrow text columns with numpy, without a Python object per word.

A word's hash is a polynomial over its bytes.  Prefix sums of the polynomial give the hash
of any byte range by one subtraction, so all words of a column are hashed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; the temporary arrays take about 40 times as much.
PIECE = 1 << 16
#: Text bytes of the rows handled together by the operators.
SLICE = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _rule(separators: bytes, fold_case: bool) -> bytes:
    """A table for bytes.translate: 0 for separators, else the byte that stands in its place."""
    codes = [255 if b == 0 else b + 32 if fold_case and 65 <= b <= 90 else b for b in range(256)]
    return bytes(0 if b in separators else code for b, code in enumerate(codes))


#: Runs of anything but blanks, tabs and line breaks, unchanged.
BLANK_SEPARATED = _rule(b" \t\n\v\f\r", fold_case=False)
#: The same with letters A-Z as a-z.
BLANKS_LOWER = _rule(b" \t\n\v\f\r", fold_case=True)
#: Runs of ASCII letters, digits and all characters beyond ASCII; letters A-Z as a-z.
ALPHANUMERIC = _rule(bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row boundaries in them; null: no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    whole = np.frombuffer(data, dtype=np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text",
           most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch holding about ``most`` bytes of text, one row at least."""
    _, bounds = column_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(column: pa.Array, rule: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a text column in order, and each row's boundaries."""
    data, bounds = column_bytes(column)
    hashes, at, first = [], [], 0
    while first < len(data):
        last = min(first + PIECE, len(data))
        while last < len(data) and rule[data[last - 1]]:  # end after a whole word
            ahead = np.frombuffer(data[last:last + 256].tobytes().translate(rule), dtype=np.uint8)
            last += int((ahead == 0).argmax()) + 1 if not ahead.all() else len(ahead)
        codes = np.frombuffer(data[first:last].tobytes().translate(rule), dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=bool)
        np.not_equal(codes, 0, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        cuts = bounds[np.searchsorted(bounds, first, side="right"):
                      np.searchsorted(bounds, last)] - first
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # words that meet between rows
        if len(cuts):
            edges = np.insert(edges, np.repeat(np.searchsorted(edges, cuts), 2), np.repeat(cuts, 2))
        begin, end = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _table(_BASE, len(codes)), out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * _table(_BASE_INVERSE, len(codes))[begin]))
        at.append(begin + first)
        first = last
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(at), bounds)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: np.uint64, n: int) -> np.ndarray:
    known = _TABLES.get(int(base))
    if n > 2 * PIECE:  # one endless word: not worth keeping
        return powers(base, n)
    if known is None or len(known) < n:
        known = _TABLES[int(base)] = powers(base, max(n, PIECE + 4096))
    return known[:n]


def window_hashes(words: np.ndarray, width: int, base: int) -> np.ndarray:
    """Rabin-Karp hashes of all runs of ``width`` consecutive words; empty if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    rolled = words[:n].copy()
    for i in range(1, width):
        rolled *= np.uint64(base)
        rolled += words[i:i + n]
    return mix(rolled)
