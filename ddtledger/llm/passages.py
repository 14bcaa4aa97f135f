"""Remove passages that stand in an earlier document or earlier in the same one.

Every run of ``width`` words is a window with a Rabin-Karp hash.  Of equal windows the first
one, by doc_id and then by place, stays; the words of all others go.  Windows are judged on
the input, and those that go merge into maximal intervals.

The hashes are counted in Spark: a second hash deals them to buckets, each small enough to be
sorted in memory.  A hash travels without its place.  It is known by its turn among the
document's windows of that bucket, from which the place is worked out when the document is
cut.  Windows that repeat within a few megabytes of text are settled before the shuffle, so a
passage in very many documents sends one hash for each such piece.

A null text has no words.  Rows with a null doc_id come after all others.  Rows that repeat
both doc_id and text count as one document and are cut alike.  Different windows are taken
for equal with a chance of 2**-64 for each pair within a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.llm.text import BLANK_SEPARATED, slices, window_hashes, word_hashes

#: Text bytes whose windows share a bucket.
BUCKET_BYTES = 24 << 20
#: Text bytes whose repeated windows are settled before the shuffle.
PIECE_BYTES = 4 << 20
_HASH, _DEAL = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F


def _windows(words: np.ndarray, bounds: np.ndarray, width: int,
             buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and place in the row's words of all windows, by row and place."""
    per_row = np.maximum(np.diff(bounds) - width + 1, 0)
    row = np.repeat(np.arange(len(per_row)), per_row)
    place = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    deal = window_hashes(words, width, _DEAL)[place + bounds[row]] >> np.uint64(32)
    return row, ((deal * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32), place


def _scatter(width: int, buckets: int):
    """One row for each bucket and piece of text: its documents with the number of their
    windows in the bucket, a bit per window that tells a repeat, the other windows' hashes."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=PIECE_BYTES):
                part = part.sort_by([("order", "ascending"), ("row", "ascending")])
                words, bounds = word_hashes(part.column("text"), BLANK_SEPARATED)
                row, bucket, place = _windows(words, bounds, width, buckets)
                hashes = window_hashes(words, width, _HASH)[place + bounds[row]]
                key = part.column("row").to_numpy(zero_copy_only=False)
                same = np.concatenate([[False], key[1:] == key[:-1]])  # a row given twice
                by_hash = np.argsort(hashes, kind="stable")
                repeat = np.zeros(len(hashes), dtype=bool)
                repeat[by_hash[1:]] = hashes[by_hash[1:]] == hashes[by_hash[:-1]]
                order = np.argsort(bucket, kind="stable")
                order = order[~same[row[order]]]
                row, hashes, repeat = row[order], hashes[order], repeat[order]
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                ids = part.column("order").to_numpy(zero_copy_only=False)
                out = []
                for b in np.flatnonzero(np.diff(ends)):
                    at = slice(ends[b], ends[b + 1])
                    docs, counts = np.unique(row[at], return_counts=True)
                    out.append((int(b), ids[docs].tobytes(), key[docs].tobytes(),
                                counts.astype(np.int32).tobytes(),
                                np.packbits(repeat[at]).tobytes(), hashes[at][~repeat[at]].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int32() if i == 0 else pa.binary())
                         for i, c in enumerate(zip(*out, strict=True))],
                        ["bucket", "ids", "rows", "counts", "repeats", "hashes"])
    return scatter


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    """The arrays that a binary column holds, one after the other."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]])


def _later_windows(groups: int):
    """Of one bucket, the turns of each document's windows that stand somewhere earlier: one row
    for each group of documents."""
    def later_windows(table: pa.Table) -> pa.Table:
        counts = _joined(table, "counts", np.int32)
        ids, rows = _joined(table, "ids", np.int64), _joined(table, "rows", np.int64)
        repeats = []
        for bits, of in zip(table["repeats"], table["counts"], strict=True):
            n = int(np.frombuffer(of.as_buffer(), dtype=np.int32).sum())
            repeats.append(np.unpackbits(np.frombuffer(bits.as_buffer(), dtype=np.uint8), count=n))
        later = np.concatenate(repeats).astype(bool)
        open_ = np.flatnonzero(~later)
        hashes = _joined(table, "hashes", np.uint64)

        ranked = np.lexsort((rows, ids))
        new = np.ones(len(ranked), dtype=bool)  # documents given twice share a rank
        new[1:] = (rows[ranked[1:]] != rows[ranked[:-1]]) | (ids[ranked[1:]] != ids[ranked[:-1]])
        rank = np.empty(len(ranked), dtype=np.int64)
        rank[ranked] = np.cumsum(new)
        doc = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        turn = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        spot = (rank[doc[open_]] << 32) | turn[open_]
        by_hash = np.argsort(hashes, kind="stable")
        hashes = hashes[by_hash]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
        if len(starts):
            first = np.repeat(np.minimum.reduceat(spot[by_hash], starts),
                              np.diff(np.append(starts, len(hashes))))
            later[open_[by_hash]] = spot[by_hash] != first
        found = np.flatnonzero(later)
        group = rows[doc[found]] % groups
        order = np.argsort(group, kind="stable")
        group, found = group[order], found[order]
        out = []
        for some in np.split(np.arange(len(found)), np.flatnonzero(np.diff(group)) + 1):
            if len(some):
                out.append((int(group[some[0]]), table["bucket"][0].as_py(),
                            rows[doc[found[some]]].tobytes(), turn[found[some]].tobytes()))
        return pa.Table.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)

    schema = pa.schema([("docs", pa.int32()), ("bucket", pa.int32()), ("rows", pa.binary()),
                        ("turns", pa.binary())])
    return later_windows


def _by_document(table: pa.Table) -> pa.Table:
    """Gather what all buckets found in one group of documents: bucket and turn by document."""
    rows, turns = _joined(table, "rows", np.int64), _joined(table, "turns", np.int32)
    sizes = [len(x.as_buffer()) // 4 for x in table["turns"]]
    buckets = np.repeat(table["bucket"].to_numpy().astype(np.int32), sizes)
    order = np.argsort(rows, kind="stable")
    rows, turns, buckets = rows[order], turns[order], buckets[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    ends = np.append(starts[1:], len(rows))
    return pa.table({"cut_row": rows[starts], **{name: pa.array(
        [x[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary())
        for name, x in (("buckets", buckets), ("turns", turns))}})


def _cut(width: int, buckets: int):
    """Work out the removal intervals of each text and what is left of it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = word_hashes(part.column("text"), BLANK_SEPARATED)
                texts, later = part.column("text"), part.column("turns")
                n_words, spans, kept = np.diff(bounds), [], []
                for i in range(part.num_rows):
                    words = (texts[i].as_py() or "").encode().split()
                    gone = np.zeros(len(words) + 1, dtype=np.int32)
                    if later[i].is_valid:
                        own = hashes[bounds[i]:bounds[i + 1]]
                        _, bucket, place = _windows(own, np.array([0, len(own)]), width, buckets)
                        by_bucket = np.argsort(bucket, kind="stable")
                        ends = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
                        starts = place[by_bucket[
                            ends[np.frombuffer(part.column("buckets")[i].as_buffer(), np.int32)]
                            + np.frombuffer(later[i].as_buffer(), np.int32)]]
                        gone[starts] += 1
                        gone[starts + width] -= 1
                    gone = np.cumsum(gone) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone])))
                    spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                    at, left = 0, []
                    for s, e in [*edges.reshape(-1, 2).tolist(), (len(words), 0)]:
                        left += words[at:s]
                        at = e
                    kept.append(b" ".join(left).decode())
                rest = part.drop_columns(["text", "buckets", "turns"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(n_words, pa.int64()), pa.array(spans, pa.list_(pa.struct(
                        [("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.string())],
                    [*rest.schema.names, "n_words", "removed", "kept"])
    return cut


def remove_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """doc_id, n_words, removed (word intervals, end exclusive) and kept (the words left, joined
    by one space) of every row.  ``docs`` needs an integer doc_id and text."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_BYTES))
    hashes = docs.select("text", "row", F.coalesce(F.col("doc_id").cast("long"),
                                                   F.lit((1 << 63) - 1)).alias("order"))
    later = (hashes.mapInArrow(_scatter(width, buckets), "bucket int, ids binary, rows binary, "
                               "counts binary, repeats binary, hashes binary")
             .groupBy("bucket").applyInArrow(_later_windows(buckets),
                                             "docs int, bucket int, rows binary, turns binary")
             .groupBy("docs").applyInArrow(_by_document,
                                           "cut_row long, buckets binary, turns binary"))
    return (docs.join(later, F.col("row") == F.col("cut_row"), "left")
            .select("doc_id", "text", "buckets", "turns")
            .mapInArrow(_cut(width, buckets),
                        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                        "removed array<struct<start:int,end:int>>, kept string"))
