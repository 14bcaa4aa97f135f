"""Score texts with a byte-level language model: context-tree weighting.

The next byte is told by eight binary decisions.  Each has a tree of contexts: the bytes before,
from none to ``DEPTH``.  Every node counts how the decision went in the training texts and
estimates it by Krichevsky and Trofimov's rule.  A node's weight says how well its own estimate
explains the counts, against the longer contexts below it; the weighted mix over all
depths is the probability of the decision.

All training texts are counted and nothing is sampled or pruned, so the model grows with the
corpus.  It stays distributed: documents are gathered in chunks of bounded size, and each chunk gets
the values of its own words and strings by a join.

A text is the sequence of its words in lower case (A-Z only), each followed by a blank, and an end
mark.  Null and empty texts have the end mark alone.  Repeated rows are scored alike, and
each counts in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ddtledger.llm.text import BLANKS_LOWER, column_bytes, slices, word_hashes
from ddtledger.session import cut_lineage

#: Bytes of context; at most 6, as context and next byte share 63 bits with the keys of words.
DEPTH = 5
#: Contexts of this length and their longer ones are weighed together in one task.
ROOT = 2
#: Text bytes of a chunk of documents.
CHUNK_BYTES = 64 << 20
#: Distinct strings weighed by one task, on average.
TASK_STRINGS = 1 << 19

_BLANK, _END, _BEFORE = 32, 10, 11


# -- strings of context and next byte ----------------------------------------------------------

def strings(column: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of some texts its context and itself as one number, and each text's bounds.

    The latest byte of the context stands first, so that sorted numbers follow the tree."""
    data, bounds = column_bytes(column)
    codes = np.frombuffer(data.tobytes().translate(BLANKS_LOWER), dtype=np.uint8)
    closing = np.array([_BLANK, _END] + [_BEFORE] * depth, dtype=np.uint8)
    ends = np.repeat(bounds[1:], len(closing))
    codes = np.insert(np.where(codes == 0, np.uint8(_BLANK), codes), ends,
                      np.tile(closing, len(column)))
    codes = np.concatenate([np.full(depth, _BEFORE, np.uint8), codes])
    blank = codes == _BLANK
    after_word = np.concatenate([[False], ~(blank | (codes == _BEFORE))[:-1]])
    codes = codes[~blank | after_word]  # one blank after each word, none elsewhere
    keys = codes[depth:].astype(np.uint64)
    for back in range(1, depth + 1):
        before = codes[depth - back:len(codes) - back].astype(np.uint64)
        keys |= np.left_shift(before, np.uint64(8 * (depth + 1 - back)), out=before)
    inside = codes[depth:] != _BEFORE
    keys = keys[inside]
    ends = np.flatnonzero((keys & np.uint64(255)) == _END) + 1
    return keys, np.concatenate([np.zeros(1, np.int64), ends])


# -- weights -----------------------------------------------------------------------------------

def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)) for whole numbers."""
    table = np.concatenate([[0.0], np.cumsum(np.log(np.arange(16) + 0.5))])
    x = np.maximum(n, 16) + 0.5
    series = ((x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
              - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5))
    return np.where(n <= 16, table[np.minimum(n, 16)], series - 0.5 * math.log(math.pi))


def _log_factorial(n: np.ndarray) -> np.ndarray:
    table = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, 17)))])
    x = np.maximum(n, 16) + 1.0
    series = ((x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
              - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5))
    return np.where(n <= 16, table[np.minimum(n, 16)], series)


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that the rule gives to so many zeros and ones."""
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - _log_factorial(zeros + ones)


def _mixed(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of a node's counts, and the weight of its own estimate."""
    both = np.logaddexp(own, below)
    return both - math.log(2), np.exp(own - both)


def _decision(keys: np.ndarray, bit: int) -> np.ndarray:
    """Context and decision: a one and the bits of the next byte told so far, in a byte."""
    told = (keys & np.uint64(255)) >> np.uint64(8 - bit) | np.uint64(1 << bit)
    return keys >> np.uint64(8) << np.uint64(8) | told


def weigh(keys: np.ndarray, times: np.ndarray, depth: int, root: int = ROOT,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of contexts from ``root`` to ``depth`` bytes for sorted distinct strings.

    Returns the probability of each of a string's eight decisions, and the nodes at the root:
    context and decision (see :func:`_decision`) as one number, counts of zeros and ones,
    log-probability."""
    levels = [(keys, times, np.arange(len(keys)))]  # by length: strings, counts, row of each key
    for length in range(depth - 1, root - 1, -1):
        longer, counts, _ = levels[-1]
        shorter = (longer >> np.uint64(16) << np.uint64(8)) | longer & np.uint64(255)
        own, row = np.unique(shorter, return_inverse=True)
        levels.append((own, np.bincount(row, counts, len(own)).astype(np.int64), row))
    chances = np.empty((len(keys), 8))
    nodes = []
    for bit in range(8):
        rest, mixed, below_row = np.uint64(8 - bit), None, None
        chance = np.zeros(0)
        for own, counts, up in levels:  # from the longest contexts to the root
            bits = (own >> np.uint64(7 - bit)) & np.uint64(1)
            first = np.flatnonzero(np.concatenate([[True], np.diff(own >> rest) != 0])[:len(own)])
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(own))))
            n = np.bincount(node, counts, len(first)).astype(np.int64)
            ones = np.bincount(node, counts * bits, len(first)).astype(np.int64)
            estimate = (np.where(bits == 1, ones[node], (n - ones)[node]) + 0.5) / (n[node] + 1)
            evidence = _evidence(n - ones, ones)
            if mixed is None:
                mixed, chance, place = evidence, estimate, np.arange(len(keys))
            else:
                parent = node[up[below_row]]  # of each node one byte longer
                mixed, weight = _mixed(evidence, np.bincount(parent, mixed, len(first)))
                place = up[place]
                share = weight[node][place]
                chance = share * estimate[place] + (1 - share) * chance
            below_row = first
        chances[:, bit] = chance
        nodes.append((_decision(own[first], bit), n - ones, ones, mixed))
    return chances, *(np.concatenate(part) for part in zip(*nodes, strict=True))


class Top:
    """The contexts shorter than ``ROOT``: at most 255 decisions for each of 256 bytes, and 255
    without context."""

    def __init__(self, nodes: pd.DataFrame):
        """``nodes`` has node, zeros, ones and mixed (log-probabilities summed) for all contexts of
        length ROOT - 1, made of those one byte longer."""
        self.levels = []
        for length in range(ROOT - 1, -1, -1):
            node = nodes["node"].to_numpy(np.int64)
            counts = {c: np.bincount(node, nodes[c], 256 ** (length + 1)) for c in ("zeros", "ones")}
            own = _evidence(*(c.astype(np.int64) for c in counts.values()))
            mixed, weight = _mixed(own, np.bincount(node, nodes["mixed"], 256 ** (length + 1)))
            one = (counts["ones"] + 0.5) / (counts["zeros"] + counts["ones"] + 1)
            self.levels.append((length, weight, one))
            seen = np.unique(node)
            nodes = pd.DataFrame({"node": (seen >> 16 << 8) | (seen & 255), "mixed": mixed[seen],
                                  **{c: v[seen] for c, v in counts.items()}})

    def log10(self, keys: np.ndarray, chances: np.ndarray, depth: int) -> np.ndarray:
        """Log-probability of each string's last byte, given that of its decisions at the root."""
        total = np.zeros(len(keys))
        for bit in range(8):
            chance, is_one = chances[:, bit], keys >> np.uint64(7 - bit) & np.uint64(1) == 1
            for length, weight, one in self.levels:
                context = keys >> np.uint64(8 * (depth + 1 - length)) if length else np.uint64(0)
                node = _decision(context << np.uint64(8) | keys & np.uint64(255), bit).astype(np.int64)
                estimate = np.where(is_one, one[node], 1 - one[node])
                chance = weight[node] * estimate + (1 - weight[node]) * chance
            total += np.log10(chance)
        return total


# -- distributed part ------------------------------------------------------------------------
# Words and strings travel in one table.  The key of a word is its hash with the top bit set.

_WORD = np.uint64(1 << 63)
_END_MARK = _WORD


def _word_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words and end marks of some texts, and each text's bounds."""
    words, bounds = word_hashes(column, BLANKS_LOWER)
    return np.insert(words | _WORD, bounds[1:], _END_MARK), bounds + np.arange(len(bounds))


def _in_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with the chunk each row belongs to."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        size, first = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            _, bounds = column_bytes(batch.column("text"))
            chunk = first + (size + bounds[1:]) // CHUNK_BYTES
            size += bounds[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chunk, pa.int64())],
                                             [*batch.schema.names, "_chunk"])

    return docs.mapInArrow(number, StructType(list(docs.schema.fields)).add("_chunk", "long"))


def _bundled(chunked: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each chunk's rows in compressed bundles, as texts take up most of a shuffle."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chunks = part.column("_chunk").to_numpy()
                for chunk in np.unique(chunks):
                    rows = part.filter(pa.array(chunks == chunk)).select(columns)
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(
                            compression="zstd")) as out:
                        out.write_batch(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([chunk], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                        ["_chunk", "rows"])

    return chunked.mapInArrow(bundle, "_chunk long, rows binary")


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of some tables and their summed counts."""
    keys, row = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(row, np.concatenate([t for _, t in parts]), len(keys)).astype(np.int64)


def _wanted(chunked: DataFrame, depth: int) -> DataFrame:
    """The keys of each chunk, and how often they stand in training texts."""
    def counted(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for learns in (True, False):
            texts = part.filter(pc.equal(part.column("_learns"), learns)).column("text")
            for keys, _ in (_word_keys(texts), strings(texts, depth)):
                keys, times = np.unique(keys, return_counts=True)
                yield keys, times * learns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, now = [], None

        def done() -> pa.RecordBatch:
            keys, times = _summed(found)
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), now)), pa.array(keys.view(np.int64)), pa.array(times)],
                ["_chunk", "key", "times"])

        for batch in batches:
            for part in slices(batch):
                chunks = part.column("_chunk").to_numpy()
                for chunk in np.unique(chunks):
                    if found and chunk != now:
                        yield done()
                    now = chunk
                    found += counted(part.filter(pa.array(chunks == chunk)))
                    if len(found) > 64:
                        found[:] = [_summed(found)]
        if found:
            yield done()

    return chunked.select("text", "_chunk", "_learns").mapInArrow(
        count, "_chunk long, key long, times long")


def _weighed(counts: DataFrame, depth: int) -> DataFrame:
    """key and value (log-probability of its last byte) of each string."""
    root = F.shiftright("key", 8 * (depth + 1 - ROOT))
    tasks = max(1, math.ceil(counts.count() / TASK_STRINGS))
    counts = counts.repartition(tasks, root)

    def trees(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, tuple]:
        found = [(b.column("key").to_numpy().view(np.uint64), b.column("times").to_numpy())
                 for b in batches]
        keys, times = _summed(found or [(np.zeros(0, np.uint64), np.zeros(0, np.int64))])
        return keys, weigh(keys, times, depth)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, (_, node, *values) = trees(batches)
        shorter = (node >> np.uint64(16) << np.uint64(8)) | node & np.uint64(255)
        yield pa.RecordBatch.from_arrays([pa.array(shorter.view(np.int64)), *map(pa.array, values)],
                                         ["node", "zeros", "ones", "mixed"])

    nodes = (counts.mapInArrow(roots, "node long, zeros long, ones long, mixed double")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")]))
    top = Top(pd.DataFrame([r.asDict() for r in nodes.collect()],  # 256 * 255 rows at most
                           columns=["node", "zeros", "ones", "mixed"]))

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, (chances, *_) = trees(batches)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)),
                                          pa.array(top.log10(keys, chances, depth))],
                                         ["key", "value"])

    return counts.mapInArrow(values, "key long, value double")


def score_texts(docs: DataFrame, learns: str, depth: int = DEPTH) -> DataFrame:
    """``docs`` without text, with n_tokens (words and the end mark), n_known (of these, seen in
    training), train_tokens, base_score (log10-probability by the frequency of words alone) and
    score (log10-probability by the context trees); existing columns of these names are replaced.

    The boolean column ``learns`` marks the training texts; null means no."""
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*names).withColumn("_learns", F.coalesce(F.col(learns), F.lit(False)))
    chunked = cut_lineage(_in_chunks(docs), "zstd")
    wanted = cut_lineage(_wanted(chunked, depth), "zstd")
    counts = cut_lineage(wanted.groupBy("key").agg(F.sum("times").alias("times")), "zstd")
    words = counts.where("key < 0")
    seen = words.agg(F.sum("times"), F.count_if(F.col("times") > 0)).first()
    total, distinct = seen[0] or 0, seen[1]
    found = words.unionByName(_weighed(counts.where("key >= 0"), depth), allowMissingColumns=True)
    answers = (wanted.select("_chunk", "key").join(found, "key")
               .select("_chunk", "key", "times", F.col("value").cast("float").alias("value")))
    kept = [c for c in docs.columns if c not in ("text", "_learns")]

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        # a chunk read by two tasks has asked twice
        keys, first = np.unique(known.column("key").to_numpy(), return_index=True)
        index, out = pd.Index(keys), []
        counts = known.column("times").fill_null(0).to_numpy()[first]
        values = known.column("value").fill_null(0).to_numpy()[first]
        for bundle in texts.column("rows"):
            for part in pa.ipc.open_stream(bundle.as_buffer()):
                keys, bounds = strings(part.column("text"), depth)
                trees = _row_sums(values[index.get_indexer(keys.view(np.int64))], bounds)
                keys, bounds = _word_keys(part.column("text"))
                times = counts[index.get_indexer(keys.view(np.int64))]
                base = np.log10((times + 0.5) / (total + 0.5 * (distinct + 1)))
                out.append(pa.Table.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(np.diff(bounds), pa.int64()),
                     pa.array(_row_sums(times > 0, bounds).astype(np.int64)),
                     pa.array(np.full(len(part), total, np.int64)),
                     pa.array(_row_sums(base, bounds)), pa.array(trees)], [*kept, *names]))
        return pa.concat_tables(out)

    schema = StructType([docs.schema[c] for c in kept])
    for name in names:
        schema = schema.add(name, "double" if name.endswith("score") else "long")
    return (_bundled(chunked, [*kept, "text"]).groupBy("_chunk").cogroup(answers.groupBy("_chunk"))
            .applyInArrow(score, schema))


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values; every row has one at least."""
    return np.add.reduceat(values.astype(float), bounds[:-1])
