"""Tell the language of texts by their words, and by ever shorter pieces of unknown words.

A word known from the training texts counts with its log frequency in each language.  Of an
unknown word, every place counts with the longest character n-gram ending there that is
known, from ``LONGEST_GRAM`` characters down to one.

Words are runs of letters in lower case.  A text without letters, and null, is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ddtledger.llm.text import mix, powers, slices
from ddtledger.session import cut_lineage

UNKNOWN = "und"
#: Training documents per language, and entries kept for each length of n-gram and for words.
SAMPLE, ENTRIES = 400, 200_000
LONGEST_GRAM = 4
#: Words after which the evidence of a text is averaged rather than summed up.
ENOUGH_WORDS = 20
SLICE_BYTES = 1 << 18
NO_LETTER = re.compile(r"\W")

_BASE = np.uint64(0xE7037ED1A0B428DB)
_BASE_INVERSE = np.uint64(pow(0xE7037ED1A0B428DB, -1, 1 << 64))


def _letter(code: int) -> int:
    """The character in lower case; 0 for all but letters."""
    return ord(chr(code).lower()[0]) if chr(code).isalpha() else 0


#: Those of the basic plane, by code.
_LETTERS = np.array([_letter(c) for c in range(1 << 16)], dtype=np.uint64)


def _letters(codes: np.ndarray) -> np.ndarray:
    letters = _LETTERS[np.minimum(codes, (1 << 16) - 1)]
    rare = np.flatnonzero(codes >= 1 << 16)
    if len(rare):
        found, place = np.unique(codes[rare], return_inverse=True)
        letters[rare] = np.array([_letter(int(c)) for c in found], dtype=np.uint64)[place]
    return letters


@dataclass
class Words:
    """Words of some texts: hash, text and letters (as a range of ``letters``)."""

    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    letters: np.ndarray


def pieces(column: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts of bounded size and the row of each; longer ones are cut between words."""
    rows: list[int] = []
    texts: list[str] = []
    size = 0
    for row, text in enumerate(column.to_pylist()):
        start, text = 0, text or ""
        while start < len(text):
            cut = NO_LETTER.search(text, start + SLICE_BYTES)
            rows.append(row)
            texts.append(text[start:cut.end() if cut else len(text)])
            start += len(texts[-1])
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield np.array(rows), texts
                rows, texts, size = [], [], 0
    if rows:
        yield np.array(rows), texts


def read_words(texts: list[str]) -> Words:
    """All words of some texts."""
    # a blank after each text keeps its last word apart from the next
    codes = np.frombuffer("".join(t + " " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    letters = _letters(codes)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters != 0, [False]])))
    begin, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(mix(letters) * powers(_BASE, len(letters)))])
    hashes = mix((sums[end] - sums[begin]) * powers(_BASE_INVERSE, len(letters) + 1)[begin])
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(hashes, np.searchsorted(ends, begin, side="right"), begin, end, letters)


def _grams(letters: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n letters that end at each place."""
    rolled = np.full(len(place), n, dtype=np.uint64)
    for i in range(n):
        rolled = mix(rolled * np.uint64(31) + letters[place - i])
    return rolled


def _places(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all letters of some words, and the word of each."""
    word = np.repeat(np.arange(len(begin)), end - begin)
    first = np.cumsum(end - begin) - (end - begin)
    return np.arange(len(word)) - first[word] + begin[word], word


@dataclass
class Model:
    """Languages, and for words (0) and n-grams of each length the sorted hashes known and their
    log frequencies by language."""

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]

    def lookup(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the scores of those."""
        own = self.hashes[n]
        if not len(own):
            return np.zeros(len(hashes), dtype=bool), np.zeros((0, len(self.languages)))
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        known = own[at] == hashes
        return known, self.scores[n][at[known]]

    def score_words(self, words: Words, some: np.ndarray) -> np.ndarray:
        """Log-likelihood of some of the words in each language."""
        out = np.zeros((len(some), len(self.languages)))
        known, out[known] = (found := self.lookup(0, words.hashes[some]))[0], found[1]
        place, word = _places(words.begin[some[~known]], words.end[some[~known]])
        total = np.zeros(((~known).sum(), len(self.languages)))
        for n in range(LONGEST_GRAM, 0, -1):
            long = place - words.begin[some[~known]][word] >= n - 1
            hit = np.zeros(len(place), dtype=bool)
            hit[long], scores = self.lookup(n, _grams(words.letters, place[long], n))
            for lang in range(len(self.languages)):
                total[:, lang] += np.bincount(word[hit], scores[:, lang], minlength=len(total))
            place, word = place[~hit], word[~hit]
        letters = np.maximum(words.end[some[~known]] - words.begin[some[~known]], 1)
        out[~known] = total / letters[:, None]  # a whole unknown word counts like one piece
        return out

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        evidence = np.zeros((len(column), len(self.languages)))
        n = np.zeros(len(column), dtype=np.int64)
        for rows, texts in pieces(column):
            words = read_words(texts)
            _, first, same = np.unique(words.hashes, return_index=True, return_inverse=True)
            scores = self.score_words(words, first)[same]
            for lang in range(len(self.languages)):
                evidence[:, lang] += np.bincount(rows[words.text], scores[:, lang], len(column))
            n += np.bincount(rows[words.text], minlength=len(column))
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        evidence *= np.minimum(1, ENOUGH_WORDS / np.maximum(n, 1))[:, None]
        odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        sure = np.where(n > 0, 1 / odds.sum(axis=1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, n, strict=True)], sure


def fit(docs: DataFrame, sample: int = SAMPLE, seed: int = 7) -> Model:
    """Learn from about ``sample`` documents of each language; ``docs`` has doc_id, text and
    lang, and rows without one of the last two are left out."""
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))  # one per language
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    few = (known.select("doc_id", "text", "lang").join(cut_lineage(rows), "lang")
           .where(draw * F.col("rows") < sample))

    def grams(words: Words, code: np.ndarray, languages: pa.Array) -> Iterator[pa.RecordBatch]:
        place, word = _places(words.begin, words.end)
        for n in range(LONGEST_GRAM + 1):
            long = place - words.begin[word] >= n - 1
            hashes = _grams(words.letters, place[long], n) if n else words.hashes
            of = code[word[long]] if n else code
            for c in range(len(languages)):
                found, times = np.unique(hashes[of == c], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), n), pa.int32()),
                     pa.array(found.view(np.int64)), pa.array(times, pa.int64()),
                     pa.array([languages[c].as_py()] * len(found), pa.string())],
                    ["n", "hash", "times", "lang"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                lang = part.column("lang").dictionary_encode()
                for rows, texts in pieces(part.column("text")):
                    words = read_words(texts)
                    yield from grams(words, lang.indices.to_numpy()[rows][words.text], lang.dictionary)

    counts = (few.select("text", "lang").mapInArrow(count, "n int, hash long, times long, lang string")
              .groupBy("n", "hash", "lang").agg(F.sum("times").alias("times")))
    counts = cut_lineage(counts.where((F.col("times") > 1) | (F.col("n") == 1)))
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    hashes, scores = [], []
    for n in range(LONGEST_GRAM + 1):
        top = (counts.where(F.col("n") == n).groupBy("hash")
               .agg(F.sum("times").alias("all"), F.map_from_entries(F.collect_list(
                   F.struct("lang", "times"))).alias("times"))
               .orderBy(F.desc("all"), "hash").limit(ENTRIES).collect())
        table = np.array([[r["times"].get(lang, 0) for lang in languages] for r in top],
                         dtype=float).reshape(len(top), len(languages))
        own = np.array([r["hash"] for r in top], dtype=np.int64).view(np.uint64)
        order = np.argsort(own)
        hashes.append(own[order])
        scores.append(np.log((table[order] + 0.5) / (table.sum(axis=0) + 0.5 * len(top) + 1)))
    return Model(languages, hashes, scores)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred and score (its probability; 0 for ``und``); existing columns of
    these names are replaced."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # ENTRIES bounds its size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                languages, sure = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(languages, pa.string()), pa.array(sure, pa.float64())],
                    [*part.schema.names, "lang_pred", "score"])

    schema = (StructType(list(docs.schema.fields)).add("lang_pred", "string")
              .add("score", "double"))
    return docs.mapInArrow(predict, schema)
