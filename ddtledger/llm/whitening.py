"""Whiten embeddings: project them on their leading components, scaled to unit variance.

The covariance is never formed, as that would lose half of the digits.  Each task reduces its
centred rows to a triangle, block by block (QR); triangles are merged in rounds until one is
left.  It is bidiagonalised by Householder reflections, dqds finds its singular values and
twisted factorisations their directions.

Components are written as whole numbers, ``floor(scale * c)``; each distinct vector counts once.
Vectors that are null, or hold null or non-finite components, have no result, nor do vectors
of another length than most.  Components without variance are left out, so a table of
equal vectors, or none, gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.session import cut_lineage

#: Triangles that one task merges into one.
MERGED = 16
TINY = np.finfo(float).eps


# -- singular values and directions of a triangle ----------------------------------------------

def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector whose reflection turns x into a multiple of the first axis, and that
    multiple."""
    size = math.copysign(np.linalg.norm(x), x[0])
    v = x.copy()
    v[0] += size
    length = np.linalg.norm(v)
    return (v / length if length else v), -size


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b and right reflections V: r = U B V'."""
    r, n = r.copy(), len(r)
    right = np.eye(n)
    for k in range(n):
        v, _ = _reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k < n - 2:
            v, _ = _reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def _step(q: list, e: list, shift: float) -> tuple[list, list, bool]:
    """One differential quotient-difference transform; false if the shift was too large, in
    which case the last entry of q holds by how much (if only that one is negative)."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(e)):
        if d < 0:
            return [-math.inf], [], False
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if new_q[i] else q[i + 1] - shift
    return [*new_q, d], new_e, d >= 0


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> list[float]:
    """Those of the bidiagonal matrix, by dqds with shifts that keep all entries positive."""
    todo, found = [((a * a).tolist(), (b * b).tolist(), 0.0)], []
    while todo:
        q, e, known = todo.pop()
        while e:
            small = [i for i, x in enumerate(e) if x <= (TINY / 4) ** 2 * (known + q[i])
                     or x <= (TINY / 4) ** 2 * (known + q[i + 1])]
            if small:  # two independent parts
                todo.append((q[:small[-1] + 1], e[:small[-1]], known))
                q, e = q[small[-1] + 1:], e[small[-1] + 1:]
                continue
            upper, lower, cross = q[-2] + (e[-2] if len(e) > 1 else 0), q[-1] + e[-1], q[-2] * e[-1]
            half = (upper - lower) / 2
            guess = lower - cross / (half + math.copysign(math.hypot(half, math.sqrt(cross)), half))
            for shift in (min(guess, q[-1]), None, guess / 4, 0.0):
                if shift is None:  # what the failed attempt left is a close lower bound
                    shift = tried + left[0][-1] * (1 + 4 * TINY)
                if not 0 <= shift < math.inf:
                    continue
                left, tried = _step(q, e, shift), shift
                if left[2]:
                    break
            q, e, known = left[0], left[1], known + tried
        found += [x + known for x in q]
    return sorted(found, reverse=True)


def _twisted(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The direction of a squared singular value, orthogonal to ``others``.

    Factorisations from the top and from the bottom meet where the remainder is least; there
    the equations are solved outwards.  Of directions with equal values, the next best
    meeting place gives another one."""
    n, tiny = len(a), TINY * value + np.finfo(float).tiny
    top, bottom = np.full(n, -value), np.zeros(n)
    down, up = np.zeros(n), np.zeros(n)
    for i in range(n - 1):
        pivot = top[i] + a[i] ** 2 or tiny
        down[i] = a[i] * b[i] / pivot
        top[i + 1] = b[i] ** 2 * top[i] / pivot - value
    bottom[-1] = a[-1] ** 2 - value
    for i in range(n - 2, -1, -1):
        pivot = b[i] ** 2 + bottom[i + 1] or tiny
        up[i] = a[i] * b[i] / pivot
        bottom[i] = bottom[i + 1] * a[i] ** 2 / pivot - value
    best = np.zeros(n)
    for meet in np.argsort(np.abs(top + bottom + value)):
        z = np.zeros(n)
        z[meet] = 1
        for i in range(meet - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(meet, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        left = z - sum((o * (o @ z) for o in others), np.zeros(n))
        if np.linalg.norm(left) > np.linalg.norm(best):
            best = left
        if np.linalg.norm(best) > 0.5:
            break
    return best / np.linalg.norm(best)


def principal(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a triangle, falling, and their right directions
    (columns); those lost in rounding are left out."""
    a, b, right = bidiagonal(r)
    values = [v for v in squared_singular_values(a, b)[:most]
              if v > (len(r) * TINY) ** 2 * (r * r).sum()]
    found: list[np.ndarray] = []
    for value in values:
        found.append(_twisted(a, b, value, found))
    return np.array(values), right @ np.array(found).reshape(-1, len(r)).T


# -- distributed part ------------------------------------------------------------------------

def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * c) of each component; null unless all of them are finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(rows: DataFrame, width: int) -> tuple[int, list]:
    """Number of rows in column x and their sum in each dimension."""
    kind = rows.schema["x"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [len(batch), *_matrix(batch.column("x"), width).sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(range(-1, width), pa.int32()),
                                              pa.array(sums, batch.column("x").type.value_type)],
                                             ["at", "part"])

    total = {r["at"]: r["total"] for r in rows.select("x").mapInArrow(add, f"at int, part {kind}")
             .groupBy("at").agg(F.sum("part").alias("total")).collect()}  # a row per dimension
    return int(total.get(-1, 0)), [total.get(i, 0) for i in range(width)]


def triangle(rows: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The triangular factor of all rows of column x less their mean."""
    width = len(mean)

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], ["r"])

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(_matrix(b.column("x"), width) - mean for b in batches)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(_matrix(b.column("r"), width) for b in batches)

    rows = rows.select("x")
    parts = rows.rdd.getNumPartitions()
    found = rows.mapInArrow(centred, "r array<double>")
    while parts > 1:
        parts = math.ceil(parts / MERGED)
        found = found.repartition(parts).mapInArrow(merged, "r array<double>")
    r = np.array([x for row in found.collect() for x in row["r"]], dtype=float).reshape(-1, width)
    return np.vstack([np.linalg.qr(r, mode="r"), np.zeros((width, width))])[:width]


@dataclass
class Whitening:
    """A fitted projection: number and sums of the distinct vectors, and for each component its
    direction over the standard deviation and its share of the variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / max(self.n, 1)) @ self.directions

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n x - sums)**2, exactly; null where a long cannot hold it."""
        size = ((x.astype(float) * self.n - self.sums) ** 2).sum(axis=1)
        away = x * self.n - self.sums
        return pa.array((away * away).sum(axis=1), pa.int64(), mask=~(size < 2.0 ** 62))


def fit(distinct: DataFrame, width: int, components: int) -> Whitening:
    """Fit to the vectors in column x, each of ``width`` whole numbers."""
    n, sums = _sums(distinct, width)
    sums = np.array(sums, dtype=np.int64)
    if not n or not width:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0))
    r = triangle(distinct, sums / n)
    values, directions = principal(r, components)
    return Whitening(n, sums, directions / np.sqrt(values / n), values / (r * r).sum())


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest entry."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = fitted.project(_matrix(batch.column("x"), len(fitted.sums)))
            yield pa.RecordBatch.from_arrays([pa.array(list(white), pa.list_(pa.float64()))], ["x"])

    white, count = distinct.select("x").mapInArrow(project, "x array<double>"), len(fitted.explained)
    r = triangle(white, np.array(_sums(white, count)[1]) / fitted.n)
    return float(np.abs(r.T @ r / fitted.n - np.eye(count)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = 4, scale: int = 256) -> DataFrame:
    """key, component (from 1, by falling variance), n (distinct vectors), deviation (exact sum of
    squares of n times the distance from the mean), whitened, explained (share of the variance)
    and identity_error (of the whole table): a row for each vector and component."""
    rows = vectors.select(F.col(key), whole_numbers(F.col(vector), scale).alias("x")).where(
        F.col("x").isNotNull())
    distinct = cut_lineage(rows.select("x").distinct())
    most = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = most["width"] if most else 0
    distinct = distinct.where(F.size("x") == width)
    fitted = fit(distinct, width, components)
    count = len(fitted.explained)
    error = identity_error(distinct, fitted) if count else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not count or not len(batch):
                continue
            x = _matrix(batch.column("x"), width)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(row), pa.array(np.tile(np.arange(1, count + 1), len(x)),
                                                       pa.int32()),
                 pa.array(np.full(len(row), fitted.n), pa.int64()),
                 fitted.deviations(x).take(row), pa.array(fitted.project(x).ravel()),
                 pa.array(np.tile(fitted.explained, len(x)))],
                [key, "component", "n", "deviation", "whitened", "explained"])

    kind = vectors.schema[key].dataType.simpleString()
    return (rows.where(F.size("x") == width)
            .mapInArrow(apply, f"`{key}` {kind}, component int, n long, deviation long, "
                               "whitened double, explained double")
            .withColumn("identity_error", F.lit(error)))
