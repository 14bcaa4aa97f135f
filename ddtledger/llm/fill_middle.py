"""Rearrange documents so that a model learns to fill in a missing middle.

Two cuts part a text into prefix, middle and suffix, and the middle moves to the end, behind
markers.  Cuts fall between lines or between characters and depend on a seed and the row's key
alone, so reruns agree.

Texts are cut as bytes.  A sparse index converts between byte and character offsets: it lists
only the multibyte characters, as between them both offsets run in step.

A null text counts as empty.  A text that is empty or holds a marker stays as it is, in the form
``plain``.  Repeated rows are rearranged alike.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ddtledger.llm.text import column_bytes, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
RESULTS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


class Offsets:
    """Converts offsets into UTF-8 data between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)  # where each multibyte character begins
        lead = data[self.at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([np.zeros(1, np.int64), np.cumsum(extra)])

    def characters(self, offsets: np.ndarray) -> np.ndarray:
        """Characters before byte offsets that fall between characters."""
        return offsets - self.excess[np.searchsorted(self.at, offsets)]

    def bytes(self, offsets: np.ndarray) -> np.ndarray:
        """Bytes before character offsets."""
        return offsets + self.excess[np.searchsorted(self.at - self.excess[:-1], offsets)]


class Lines:
    """The lines of some texts; a line ends after its line feed or with the text."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, offsets: Offsets):
        self.ends = np.flatnonzero(data == 10) + 1
        self.begin, self.end = bounds[:-1], bounds[1:]
        self.before = np.searchsorted(self.ends, self.begin, side="right")
        self.closed = np.searchsorted(self.ends, self.end, side="right") - self.before
        last = np.concatenate([np.zeros(1, np.int64), self.ends])[self.before + self.closed]
        self.count = self.closed + (self.end > np.maximum(last, self.begin))

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The byte offset after so many lines of each text."""
        if not len(self.ends):
            return np.where(units > 0, self.end, self.begin)
        after = self.ends[np.clip(self.before + units - 1, 0, len(self.ends) - 1)]
        return np.where(units == 0, self.begin, np.where(units > self.closed, self.end, after))


class Characters:
    """The characters of some texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, offsets: Offsets):
        self.offsets, self.first = offsets, offsets.characters(bounds)
        self.count = np.diff(self.first)

    def cut(self, units: np.ndarray) -> np.ndarray:
        return self.offsets.bytes(self.first[:-1] + units)


UNITS = {"line": Lines, "character": Characters}


def draws(seed: int, keys: list) -> np.ndarray:
    """Four numbers below 2**32 for each key, from the SHA-256 of seed and key."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16]
                       for k in keys)
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)


def rearranged(texts: pa.Array, keys: list, seed: int, unit: str, percent: int,
               suffix_first: int) -> list[pa.Array]:
    """The columns RESULTS for some texts."""
    data, bounds = column_bytes(texts)
    offsets = Offsets(data)
    units = UNITS[unit](data, bounds, offsets)
    drawn = draws(seed, keys)
    ends = np.sort(drawn[:, :2] % (units.count + 1)[:, None], axis=1)
    first, second = units.cut(ends[:, 0]), units.cut(ends[:, 1])
    begin = offsets.characters(bounds[:-1])
    prefix, middle = offsets.characters(first) - begin, offsets.characters(second)
    middle -= prefix + begin
    moved = (np.diff(bounds) > 0) & (drawn[:, 2] % 100 < percent)
    swapped = drawn[:, 3] % 100 < suffix_first
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    forms, outputs = [], []
    for row, (start, one, two, end) in enumerate(zip(bounds[:-1], first, second, bounds[1:],
                                                     strict=True)):
        text = data[start:end].tobytes()
        moved[row] = moved[row] and not any(m in text for m in marks)
        if not moved[row]:
            forms.append(PLAIN)
            outputs.append(text)
            continue
        before = marks[0] + text[:one - start]
        after = marks[1] + text[two - start:]
        forms.append(SUFFIX_FIRST if swapped[row] else PREFIX_FIRST)
        outputs.append(b"".join([after, before] if swapped[row] else [before, after])
                       + marks[2] + text[one - start:two - start])
    return [pa.array(units.count, pa.int64()), pa.array(forms, pa.string()),
            pa.array(prefix, pa.int64(), mask=~moved), pa.array(middle, pa.int64(), mask=~moved),
            pa.array(outputs, pa.binary()).view(pa.string())]


def move_middles(docs: DataFrame, key: str = "doc_id", seed: int = 7, unit: str = "line",
                 percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with n_units (units of the text), form, prefix_chars, middle_chars (null if plain)
    and output (the rearranged text); existing columns of these names are replaced.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with the suffix
    before the prefix.  ``unit`` is one of UNITS."""
    docs = docs.drop(*RESULTS)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                new = rearranged(part.column("text"), part.column(key).to_pylist(), seed, unit,
                                 percent, suffix_first)
                yield pa.RecordBatch.from_arrays([*part.columns, *new],
                                                 [*part.schema.names, *RESULTS])

    schema = (StructType(list(docs.schema.fields)).add("n_units", "long").add("form", "string")
              .add("prefix_chars", "long").add("middle_chars", "long").add("output", "string"))
    return docs.mapInArrow(apply, schema)


def restored(output: Column, form: Column) -> Column:
    """The text as it was, from the rearranged one and its form."""
    parts = F.split(output, "|".join(re.escape(m) for m in (PREFIX, SUFFIX, MIDDLE)), -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1])).otherwise(output))
