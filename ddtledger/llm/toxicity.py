"""Score texts for toxicity with a small convolutional classifier.

Words are hashed to embeddings, filters over one, two and three words slide along the whole
text, and the strongest answer of each filter decides.  The network is trained with numpy on
a sample of labelled documents; Spark scores all others in parallel.

Scores lie between 0 and 1, and ``CUT`` is where the sample's calibration part is told apart
best.  Where a language needs another cut, the model has it too; the score itself never
depends on the language.  Empty texts and null get the score of a text without known words.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.llm.text import ALPHANUMERIC, slices, word_hashes
from ddtledger.session import cut_lineage

CUT = 0.3
BUCKETS = 1 << 17
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 6, 32, 0.02
#: Most copies of the network that are trained at once; each sends a few megabytes to the driver.
COPIES = 16
#: Bits that tell which documents may have a label: so many for each label, and in all (128 MB).
BITS, MOST_BITS = 32, 1 << 30


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word buckets of all texts, each followed by empty words (0), and where texts start."""
    hashes, bounds = word_hashes(column, ALPHANUMERIC)
    gap = max(WIDTHS)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    words = np.zeros(len(hashes) + gap * len(column), dtype=np.int32)
    words[np.arange(len(hashes)) + gap * row] = 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int32)
    return words, bounds[:-1] + gap * np.arange(len(column))


@dataclass
class Network:
    """Parameters: an embedding per bucket, filters by width, and the weights of their maxima."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offset: float = -1.0
    cuts: dict[str, float] = field(default_factory=dict)

    def answers(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Embeddings of the words, and by width the filters' answers at each of them."""
        x = self.embeddings[words]
        out = []
        for width, weight in zip(WIDTHS, self.filters, strict=True):
            answer = x @ weight[0]
            for j in range(1, width):
                answer[:-j] += x[j:] @ weight[j]
            out.append(answer)
        return x, out

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One value per text."""
        if not len(starts):
            return np.zeros(0)
        pooled = np.concatenate([np.maximum.reduceat(a, starts) for a in self.answers(words)[1]],
                                axis=1)
        return np.maximum(pooled + self.biases, 0) @ self.weights + self.offset


def _seen(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """By label, how many texts have each bucket."""
    seen = np.zeros((2, BUCKETS))
    for words, label in zip(texts, labels, strict=True):
        seen[int(label), np.unique(words)] += 1
    return seen


def _start(seen: np.ndarray, rng: np.random.Generator) -> Network:
    """A network whose embeddings begin with how much oftener toxic documents have the word."""
    totals = np.maximum(seen[:, 0], 1)  # every text has the empty word
    share = (seen + 2 * seen.sum(axis=0) / totals.sum() * totals[:, None] / totals.mean() * 0.5
             + 0.5) / (totals[:, None] + 1)
    odds = np.log(share[1] / share[0]) - math.log((totals[0] + 1) / (totals[1] + 1))
    known = np.where(seen.sum(axis=0) >= 3, odds, 0)
    embeddings = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embeddings[:, 0] = np.clip(known, -3, 3) / 3
    embeddings[0] = 0
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weight in filters:
        weight[:, 0] += 0.5
    n = len(WIDTHS) * FILTERS
    return Network(embeddings, filters, np.full(n, -0.2, np.float32),
                   np.full(n, 4 / n, np.float32))


def parameters(net: Network) -> list[np.ndarray]:
    return [net.embeddings, *net.filters, net.biases, net.weights]


def first_speeds(net: Network) -> list[np.ndarray]:
    """Sums of squared steps, which slow Adagrad down: one for each word and other parameter."""
    return [np.full((BUCKETS, 1), 1e-3, np.float32),
            *(np.full(p.shape, 1e-3, np.float32) for p in parameters(net)[1:])]


def train(net: Network, speed: list[np.ndarray], texts: list[np.ndarray], labels: np.ndarray,
          weights: np.ndarray) -> None:
    """Fit a network to padded texts in one pass of stochastic gradient descent with Adagrad."""
    parts = parameters(net)
    for first in range(0, len(texts), BATCH):
        chosen = slice(first, first + BATCH)
        words = np.concatenate(texts[chosen])
        ends = np.cumsum([len(t) for t in texts[chosen]])
        starts = np.concatenate([[0], ends[:-1]])
        x, answers = net.answers(words)
        best = [np.stack([a[s:e].argmax(axis=0) + s for s, e in zip(starts, ends, strict=True)])
                for a in answers]
        pooled = np.concatenate([np.take_along_axis(a, b, axis=0)
                                 for a, b in zip(answers, best, strict=True)], axis=1)
        active = np.maximum(pooled + net.biases, 0)
        error = 1 / (1 + np.exp(-(active @ net.weights + net.offset))) - labels[chosen]
        error = (error * weights[chosen] / len(starts)).astype(np.float32)
        back = error[:, None] * net.weights * (active > 0)
        steps = [None, *(np.zeros_like(f) for f in net.filters), back.sum(axis=0), active.T @ error]
        touched, pulls = [], []
        for k, (width, b) in enumerate(zip(WIDTHS, best, strict=True)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            for j in range(width):
                at = np.minimum(b + j, len(words) - 1)
                steps[k + 1][j] = np.einsum("tf,tfd->df", own, x[at])
                touched.append(words[at].ravel())
                pulls.append((own[:, :, None] * net.filters[k][j].T).reshape(-1, SIZE))
        rows, where = np.unique(np.concatenate(touched), return_inverse=True)
        pull = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(pull, where, np.concatenate(pulls))
        pull[rows == 0] = 0
        speed[0][rows] += (pull ** 2).mean(axis=1, keepdims=True)
        net.embeddings[rows] -= RATE * pull / np.sqrt(speed[0][rows])
        for part, step, fast in list(zip(parts, steps, speed, strict=True))[1:]:
            fast += step ** 2
            part -= RATE * step / np.sqrt(fast)
        net.offset -= RATE * float(error.sum())


def best_cut(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float | None:
    """The logit that tells the labels apart with the best F1 score, each text counted
    ``weights`` times; None without both labels."""
    if not 0 < labels.sum() < len(labels):
        return None
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + hits[-1])
    f1[:-1][np.diff(logits[order]) == 0] = -1  # equal logits are on one side
    top = np.flatnonzero(f1 >= f1.max() - 1e-12)[-1]
    below = logits[order[top + 1]] if top + 1 < len(order) else logits[order[top]] - 1
    return float((logits[order[top]] + below) / 2)


def _on_parts(rows: DataFrame, work) -> list[list[np.ndarray]]:
    """What ``work`` returns for the (texts, labels, weights) of each of up to ``COPIES`` parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for batch in batches:
                if batch.num_rows:
                    mixed = np.random.default_rng(batch.num_rows).permutation(batch.num_rows)
                    words = batch.column("words")
                    yield ([np.frombuffer(words[i].as_py(), dtype=np.int32) for i in mixed.tolist()],
                           *(batch.column(c).to_numpy()[mixed] for c in ("toxic", "weight")))
        found = work(read())
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    return [pickle.loads(r[0]) for r in rows.select("words", "toxic", "weight").coalesce(COPIES)
            .mapInArrow(run, "found binary").collect()]


def _count(parts) -> np.ndarray | None:
    return sum((_seen(texts, labels) for texts, labels, _ in parts), np.zeros((2, BUCKETS)))


def _one_pass(rows: DataFrame, net: Network, speed: list[np.ndarray]) -> None:
    """Train copies of the network on all rows and move it by the mean of what they changed; a
    word's embedding by the mean of the copies that met it."""
    model = rows.sparkSession.sparkContext.broadcast((net, speed))

    def work(parts):
        own, fast = copy.deepcopy(model.value)
        for part in parts:
            train(own, fast, *part)
        old, before = model.value
        if own.offset == old.offset:
            return None  # no rows
        met = np.flatnonzero(fast[0] != before[0])
        moved = [a - b for a, b in zip(parameters(own) + fast, parameters(old) + before, strict=True)]
        n = len(before)
        return met, moved[0][met], moved[n][met], moved[1:n] + moved[n + 1:], own.offset - old.offset

    found = _on_parts(rows, work)
    times = np.zeros((BUCKETS, 1), np.float32)
    for met, *_ in found:
        times[met] += 1
    for met, words, fast, rest, offset in found:
        net.embeddings[met] += words / times[met]
        speed[0][met] += fast / times[met]
        for part, change in zip(parameters(net)[1:] + speed[1:], rest, strict=True):
            part += change / len(found)
        net.offset += offset / len(found)


def fit(labelled: DataFrame, seed: int = 1) -> Network:
    """Train on all rows but every fifth text, which calibrate the cuts.  ``labelled`` has text,
    lang and what :func:`sample_labels` returns."""
    schema = pa.schema([("words", pa.binary()), ("lang", pa.string()), ("toxic", pa.int32()),
                        ("weight", pa.float64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                flat, starts = _padded(part.column("text"))
                texts = np.split(flat, starts[1:]) if part.num_rows else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([t.tobytes() for t in texts], pa.binary()),
                     *(part.column(c) for c in ("lang", "toxic", "weight"))], schema=schema)

    rows = cut_lineage(labelled.select("text", F.col("lang").cast("string").alias("lang"),
                                       F.col("toxic").cast("int").alias("toxic"), "weight")
                       .mapInArrow(hashed, "words binary, lang string, toxic int, weight double")
                       .withColumn("aside", F.pmod(F.xxhash64("words"), F.lit(5)) == 0))
    learned, aside = rows.where("NOT aside"), rows.where("aside")
    seen = sum(_on_parts(learned, _count), np.zeros((2, BUCKETS)))
    net = _start(seen, np.random.default_rng(seed))
    if not seen[:, 0].all():  # nothing to learn from
        net.weights[:] = 0
        net.offset = 5.0 if seen[1, 0] else -5.0
        return net
    speed = first_speeds(net)
    for _ in range(EPOCHS):
        _one_pass(learned, net, speed)
    model = rows.sparkSession.sparkContext.broadcast(net)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(w, dtype=np.int32) for w in batch.column("words").to_pylist()]
            logits = [model.value.logits(t, np.array([0]))[0] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.round(logits, 2), pa.float64()),
                 *(batch.column(c) for c in ("lang", "toxic", "weight"))],
                ["logit", "lang", "toxic", "weight"])

    # hundredths of a logit: few rows, however many texts
    found = (aside.select("words", F.coalesce("lang", F.lit("")).alias("lang"), "toxic", "weight")
             .mapInArrow(judged, "logit double, lang string, toxic int, weight double")
             .groupBy("logit", "lang", "toxic")
             .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("texts")).collect())
    logits, labels, weights, texts = (np.array([r[c] for r in found], dtype=np.float64)
                                      for c in ("logit", "toxic", "weight", "texts"))
    langs = np.array([r["lang"] for r in found])
    cut = best_cut(logits, labels, weights)
    move = math.log(CUT / (1 - CUT)) - (cut or 0.0)
    net.offset += move
    for lang in sorted(set(langs.tolist())):
        here = langs == lang
        if (labels * texts)[here].sum() >= 20:
            own = best_cut(logits[here], labels[here], weights[here])
            if own is not None:
                net.cuts[lang] = 1 / (1 + math.exp(-(own + move)))
    return net


def sample_labels(labels: DataFrame, most: int | None = None, seed: int = 3) -> DataFrame:
    """All rows whose toxic is 0 or 1, or about ``most`` of each value, stored, with the weight of
    a row: how many it stands for.  ``labels`` has doc_id and toxic."""
    labels = labels.where(F.col("toxic").isin(0, 1))
    if most is None:
        return cut_lineage(labels.withColumn("weight", F.lit(1.0)))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    weight = F.when(F.col("toxic") == 1, max(1.0, counts.get(1, 0) / most)).otherwise(
        max(1.0, counts.get(0, 0) / most))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    return cut_lineage(labels.withColumn("weight", weight).where(draw * F.col("weight") < 1))


def may_have_label(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows of ``docs`` with a label and a few others.

    Most texts have none.  A bit for the hash of each labelled doc_id rules these out, so that a join
    with the labels need not move their texts."""
    size = 1 << 15  # bits of one value of bitmap_construct_agg
    bits = min(MOST_BITS, BITS * labels.count() + size)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(bits))
    marks = (labels.select(place.alias("_place")).groupBy(F.shiftright("_place", 15).alias("_part"))
             .agg(F.bitmap_construct_agg(F.col("_place") % size).alias("_bits")))
    at = (F.col("_place") % size).cast("int")
    byte = F.substr("_bits", F.shiftright(at, 3) + 1, F.lit(1))
    return (docs.withColumn("_place", place).withColumn("_part", F.shiftright("_place", 15))
            .join(F.broadcast(marks), "_part")
            .where(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), at % 8) == 1)
            .select(docs.columns))


def score(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id, lang and score of every row of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast(net)  # a few megabytes, whatever the input
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 18):
                logits = model.value.logits(*_padded(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"),
                     pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())],
                    ["doc_id", "lang", "score"])

    return docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        scored, f"doc_id {doc_id}, lang string, score double")


def is_toxic(net: Network, lang: Column, value: Column) -> Column:
    """Whether a score reaches the cut of its language, or ``CUT`` where there is no own one."""
    cut = F.lit(CUT)
    for name, own in net.cuts.items():
        cut = F.when(lang == name, own).otherwise(cut)
    return value >= cut
