"""Find passages of test items in training documents with a positional inverted index.

The index is split by document: each of its rows covers a few thousand documents and lists,
for every term, the places where it stands.  Looking up a phrase starts from its rarest term
in the row and intersects the lists of the others, moved by their offsets, until no place is
left or all terms agree.  Asked with a reach, it returns places around which all terms of the
phrase stand within so many words instead, in any order.

A null text has no words.  Repeated rows are searched and reported one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.llm.text import ALPHANUMERIC, slices, word_hashes
from ddtledger.session import cut_lineage

#: Text bytes of the documents in one row of the index.
PART_BYTES = 2 << 20
#: Bytes of test items looked up at a time; more are taken in turns, each over all documents.
ITEM_BYTES = 16 << 20


@dataclass
class Phrases:
    """Windows of test items: each row has the terms and offsets of one window."""

    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def phrases_of(item_ids: list[str], texts: list[str | None], width: int) -> Phrases:
    """All runs of ``width`` words of each item; an item of fewer words is one phrase."""
    words, bounds = word_hashes(pa.array(texts, pa.string()), ALPHANUMERIC)
    starts, lengths, items = [], [], []
    for i in range(len(item_ids)):
        n = int(bounds[i + 1] - bounds[i])
        runs = max(n - width + 1, 1 if n else 0)
        starts.append(bounds[i] + np.arange(runs))
        lengths.append(np.full(runs, min(n, width)))
        items.append(np.full(runs, i))
    start, length, item = (np.concatenate([np.zeros(0, np.int64), *x])
                           for x in (starts, lengths, items))
    offsets = np.arange(width)[None, :] % np.maximum(length, 1)[:, None]  # short ones repeat terms
    return Phrases(words[start[:, None] + offsets] if len(start) else np.zeros((0, width), np.uint64),
                   offsets, length, item)


def build_index(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """The index of ``docs`` (doc_id, text), stored; restricted to ``terms`` if given.

    One row per part: docs (doc_id and n_words in order), terms (sorted hashes), ends (of each
    term's places) and places (in the words of all the part's documents)."""
    wanted = None if terms is None else np.unique(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=PART_BYTES):
                words, bounds = word_hashes(part.column("text"), ALPHANUMERIC)
                places = np.arange(len(words), dtype=np.int32)
                if wanted is not None:
                    near = np.minimum(np.searchsorted(wanted, words), max(len(wanted) - 1, 0))
                    known = wanted[near] == words if len(wanted) else np.zeros(len(words), bool)
                    words, places = words[known], places[known]
                by_term = np.argsort(words, kind="stable")
                found, counts = np.unique(words, return_counts=True)
                listed = pa.StructArray.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64())],
                    ["doc_id", "n_words"])
                row = [pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), listed)]
                row += [pa.array([x.tobytes()], pa.binary()) for x in (
                    found, np.cumsum(counts).astype(np.int32), places[by_term])]
                yield pa.RecordBatch.from_arrays(row, ["docs", "terms", "ends", "places"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", "text").mapInArrow(
        index, f"docs array<struct<doc_id:{doc_id},n_words:long>>, terms binary, ends binary, "
        "places binary")
    return cut_lineage(parts.withColumn("part", F.monotonically_increasing_id()))


def find_phrases(index: DataFrame, phrases: Phrases, reach: int | None = None) -> DataFrame:
    """Where the phrases stand: part, doc (place in its list of documents), item, start and end
    (words of the document, end exclusive).  Overlapping finds of one item are one row.

    With ``reach``, finds are the places of a phrase's rarest term around which each of its
    other terms stands within ``reach`` words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                terms, ends, places = (np.frombuffer(batch.column(c)[i].as_buffer(), dtype=kind)
                                       for c, kind in (("terms", np.uint64), ("ends", np.int32),
                                                       ("places", np.int32)))
                sizes = batch.column("docs")[i].values.field("n_words").to_numpy()
                hits = _hits(terms, ends, places, np.concatenate([[0], np.cumsum(sizes)]),
                             phrases, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hits), batch.column("part")[i].as_py()), pa.int64()),
                     *(pa.array(hits[:, c], pa.int32()) for c in range(4))],
                    ["part", "doc", "item", "start", "end"])

    return index.mapInArrow(find, "part long, doc int, item int, start int, end int")


def _hits(terms: np.ndarray, ends: np.ndarray, places: np.ndarray, bounds: np.ndarray,
          phrases: Phrases, reach: int | None) -> np.ndarray:
    """Rows (doc, item, start, end) of one part."""
    if not len(terms) or not len(phrases.terms):
        return np.zeros((0, 4), dtype=np.int64)
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    counts = ends[at] - np.where(at > 0, ends[at - 1], 0)
    found = []
    for p in np.flatnonzero((terms[at] == phrases.terms).all(axis=1)):
        rarest_first = np.argsort(counts[p], kind="stable")
        lists = [places[ends[t] - n:ends[t]] for t, n in zip(
            at[p, rarest_first], counts[p, rarest_first], strict=True)]
        moved = phrases.offsets[p, rarest_first]
        length = int(phrases.lengths[p])
        start = lists[0] - (moved[0] if reach is None else 0)
        doc = np.searchsorted(bounds, lists[0], side="right") - 1
        for of, by in zip(lists[1:], moved[1:], strict=True):
            if not len(start):
                break
            if reach is None:
                near = np.minimum(np.searchsorted(of, start + by), len(of) - 1)
                stays = of[near] == start + by
            else:
                first = np.searchsorted(of, np.maximum(start - reach, bounds[doc]))
                last = np.searchsorted(of, np.minimum(start + reach, bounds[doc + 1] - 1), "right")
                stays = last > first
            start, doc = start[stays], doc[stays]
        end = start + (length if reach is None else 1)
        inside = (start >= bounds[doc]) & (end <= bounds[doc + 1])
        start, end, doc = start[inside], end[inside], doc[inside]
        found.append(np.stack([doc, np.full(len(doc), phrases.items[p]), start - bounds[doc],
                               end - bounds[doc]], axis=1))
    hits = np.concatenate([np.zeros((0, 4), dtype=np.int64), *found])
    hits = hits[np.lexsort((hits[:, 2], hits[:, 1], hits[:, 0]))]
    if not len(hits):
        return hits
    # starts rise within a document and item and phrases are about as long, so ends rise too
    new = np.concatenate([[True], (hits[1:, :2] != hits[:-1, :2]).any(axis=1)
                          | (hits[1:, 2] > hits[:-1, 3])])
    first = np.flatnonzero(new)
    merged = hits[first]
    merged[:, 3] = np.maximum.reduceat(hits[:, 3], first)
    return merged


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit (words inside phrases of items) and items (their item_ids as
    strings, sorted) of every row of ``docs``; ``items`` has item_id and text.

    Items are looked up ``ITEM_BYTES`` at a time.  If one turn is enough, the index holds their
    terms alone, else all terms."""
    turns = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
                             / ITEM_BYTES))
    index = build_index(docs) if turns > 1 else None
    hits = []
    for turn in range(turns):
        some = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
                .select(F.col("item_id").cast("string"), "text").collect())
        phrases = phrases_of([r[0] for r in some], [r[1] for r in some], width)
        if index is None:
            index = build_index(docs, phrases.terms)
        names = docs.sparkSession.createDataFrame(
            [(i, r[0]) for i, r in enumerate(some)], "item int, item_id string")
        hits.append(find_phrases(index, phrases).join(names, "item").drop("item"))
    earlier = (Window.partitionBy("part", "doc").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    found = (reduce(DataFrame.unionAll, hits)
             .withColumn("fresh", F.greatest(F.lit(0), F.col("end")
                                             - F.greatest(F.col("start"), reached)))
             .groupBy("part", "doc").agg(F.sum("fresh").alias("n_hit"),
                                         F.sort_array(F.collect_set("item_id")).alias("items")))
    return (index.select("part", F.posexplode("docs").alias("doc", "of"))
            .join(found, ["part", "doc"], "left")
            .select("of.doc_id", "of.n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` without any phrase of the items."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("doc_id"), "text")
    hit = contamination(keyed, items, width).where("n_hit > 0").select(F.col("doc_id").alias("_hit"))
    return (docs.withColumn("_key", key).join(cut_lineage(hit.distinct()),
                                              F.col("_key").eqNullSafe(F.col("_hit")), "left_anti")
            .drop("_key"))
