"""Link embeddings by cosine similarity with a forest of random-projection trees.

Each level of a tree projects the vectors on a random direction and splits every node at its
median.  Vectors close to the split go to both sides, so near neighbours rarely part.  Vectors
are compared within leaves, exactly and in double precision.  Depth, overlap and number of
trees follow from how often pairs at the threshold, built from a sample, are parted, and from
what it costs to send a vector to one more leaf instead of comparing it in a larger one.  The less
such pairs stand out from the rest, as where all vectors share a common direction, the more
trees it takes; where that costs more than comparing all vectors, all are compared.

The medians are fitted on a sample of up to ``SAMPLE`` vectors; every vector is indexed.
Leaves of any size are compared in blocks of bounded size, equal vectors only once, and a pair
counts in the first leaf that both share.

Vectors that are null, zero or have a null or non-finite component, or another length than
most of the sample, are linked with nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.llm.groups import block_pairs, by_block, link_classes, merge_roots
from ddtledger.session import cut_lineage

SAMPLE = 20_000
LEAF = 512
#: Most vectors that are compared with each other in one block, and how many of them at once.
BLOCK, STRIP = 16_384, 256
#: What it costs to send one number to a block, in comparisons of two vectors.
SENT = 32
#: Half the width of the overlap, in standard deviations of the projections: widths to try.
OVERLAPS = (0.0, 0.1, 0.2, 0.4)
#: Trees on which the leaves of a vector are counted to try a width.
TRIED = 4
#: Pairs at the threshold on which recall is measured.
PROBES = 4000
#: Fewest sample vectors that fit a median; smaller nodes take that of the sample.
FEWEST = 16


@dataclass
class Tree:
    """directions: levels x dimensions; per level, the medians of all nodes and half the
    overlap."""

    directions: np.ndarray
    medians: list[np.ndarray]
    margins: np.ndarray


def threshold_pairs(sample: np.ndarray, threshold: float,
                    rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in pairs whose cosine is ``threshold``, spread like the sample: from a
    vector towards the one whose cosine with it comes nearest the threshold."""
    first = sample[rng.permutation(len(sample))[:PROBES]]
    other = np.empty_like(first)
    for at in range(0, len(first), 256):
        cosines = first[at:at + 256] @ sample.T
        cosines[cosines > 1 - 1e-9] = -np.inf  # the vector itself
        other[at:at + 256] = sample[np.abs(cosines - threshold).argmin(axis=1)]
    across = other - (other * first).sum(axis=1, keepdims=True) * first
    length = np.linalg.norm(across, axis=1)
    first, across = first[length > 1e-6], across[length > 1e-6] / length[length > 1e-6, None]
    return first, threshold * first + math.sqrt(max(0.0, 1 - threshold ** 2)) * across


def grow_tree(sample: np.ndarray, levels: int, overlap: float, rng: np.random.Generator) -> Tree:
    """A tree of random directions, split at the medians of the sample."""
    directions = rng.normal(size=(levels, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    medians, margins = [], np.zeros(levels)
    node = np.zeros(len(sample), dtype=np.int64)
    for level, at in enumerate(directions @ sample.T):
        margins[level] = overlap * at.std()
        ordered = at[np.lexsort((at, node))]
        sizes = np.bincount(node, minlength=2 ** level)
        starts = np.minimum(np.cumsum(sizes) - sizes, len(at) - 1)
        middle = (ordered[starts + np.maximum(sizes - 1, 0) // 2]
                  + ordered[np.minimum(starts + sizes // 2, len(at) - 1)]) / 2
        medians.append(np.where(sizes >= FEWEST, middle, np.median(at)))
        node = node * 2 + (at > medians[-1][node])
    return Tree(directions, medians, margins)


def shared_nodes(tree: Tree, a: np.ndarray,
                 b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level from the root, (row, node) of all nodes that hold both vectors of a row of
    ``a`` and ``b``."""
    row, node = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    yield row, node
    for direction, medians, margin in zip(tree.directions, tree.medians, tree.margins, strict=True):
        one = a @ direction
        two = one if b is a else b @ direction
        low = np.maximum(one, two)[row] - medians[node] <= margin
        high = np.minimum(one, two)[row] - medians[node] > -margin
        row, node = (np.concatenate([row[low], row[high]]),
                     np.concatenate([node[low] * 2, node[high] * 2 + 1]))
        yield row, node


def cost(rows: int, size: int, levels: int, trees: float, copies: float) -> float:
    """About what a vector costs, in comparisons: those in all blocks that it goes to, and the
    numbers sent there, with ``copies`` leaves in each tree."""
    leaf = rows * copies / 2 ** levels
    blocks = trees * copies * max(1.0, 2 * leaf / BLOCK - 1)
    return blocks * (SENT * (size + trees * copies) + min(leaf, BLOCK))


def fit_forest(sample: np.ndarray, rows: int, threshold: float, recall: float,
               seed: int = 11) -> list[Tree]:
    """Trees for an index of ``rows`` unit vectors.

    For each overlap, trees are grown until of the pairs at the threshold at most half as many as
    allowed share no leaf.  This is watched at every depth, and the cheapest forest is taken.
    A single tree without levels compares all vectors; it is taken where trees cost more."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    deepest = max(0, math.ceil(math.log2(max(rows, 1) / LEAF)))
    best, forest = cost(rows, size, 0, 1, 1), [grow_tree(sample, 0, 0.0, rng)]
    first, second = threshold_pairs(sample, threshold, rng)
    for overlap in OVERLAPS if len(first) else ():
        trees, copies = [], np.zeros(deepest + 1)
        parted = np.ones((deepest + 1, len(first)), dtype=bool)
        while True:
            mean = copies / min(len(trees), TRIED) if trees else copies + 1
            levels = [n for n in range(1, deepest + 1)
                      if cost(rows, size, n, len(trees) + 1, mean[n]) < best]
            if not levels:
                break
            trees.append(grow_tree(sample, levels[-1], overlap, rng))
            left = np.flatnonzero(parted[levels[-1]])
            for n, (row, _) in enumerate(shared_nodes(trees[-1], first[left], second[left])):
                parted[n, left[row]] = False
            if len(trees) <= TRIED:
                copies[:levels[-1] + 1] += [len(row) / len(first) for row, _ in
                                            shared_nodes(trees[-1], first, first)]
            for n in levels:
                price = cost(rows, size, n, len(trees), copies[n] / min(len(trees), TRIED))
                if parted[n].mean() <= (1 - recall) / 2 and price < best:
                    best, forest = price, [Tree(t.directions[:n], t.medians[:n], t.margins[:n])
                                           for t in trees]
    return forest


def leaves(forest: list[Tree], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) pairs in the order of rows and leaves, numbered on from tree to tree."""
    rows, found = [], []
    for t, tree in enumerate(forest):
        *_, (row, node) = shared_nodes(tree, vectors, vectors)
        rows.append(row)
        found.append(node + (t << len(tree.medians)))
    row, leaf = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def _unit(column: pa.Array, size: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)  # squares neither over- nor underflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _close_pairs(x: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Strip by strip, the pairs of rows (the smaller first) with a cosine of at least
    ``threshold``.  Single precision finds them; where it leaves doubt, double precision decides."""
    rough, doubt = x.astype(np.float32), (x.shape[1] + 8) * 2.0 ** -23
    for at in range(0, len(x), STRIP):
        cosines = rough[at:at + STRIP] @ rough[at:].T
        one, two = np.nonzero(cosines >= threshold - doubt)
        one, two = one[one < two], two[one < two]
        unsure = np.flatnonzero(cosines[one, two] <= threshold + doubt)
        one, two = one + at, two + at
        linked = np.ones(len(one), dtype=bool)
        for i in range(0, len(unsure), BLOCK):
            some = unsure[i:i + BLOCK]
            linked[some] = np.einsum("ij,ij->i", x[one[some]], x[two[some]]) >= threshold
        yield one[linked], two[linked]


def _compare(size: int, threshold: float):
    def compare(block: pa.Table) -> pa.Table | None:
        column = {c: block[c].combine_chunks() for c in block.column_names}
        here = column["group"][0].as_py()
        part, own_pairs, copies = (column[c].to_numpy(zero_copy_only=False)
                                   for c in ("part", "own_pairs", "copies"))
        n, in_leaf = len(part), column["leaves"].flatten().to_numpy().astype(np.int64)
        lengths = column["leaves"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        before = np.add.reduceat(in_leaf < here, starts)  # leaves of earlier blocks come first
        places = (np.repeat(np.arange(n), lengths) << 32) + in_leaf
        root, links, met = np.arange(n), np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
        for one, two in _close_pairs(_unit(column["vector"], size), threshold):
            met[one] = met[two] = True
            root = merge_roots(root, one, two)
            new = (part[one] != part[two]) | own_pairs[one]
            one, two = one[new], two[new]
            counts, k = [], 0
            while len(one):  # pairs that share one of the earlier leaves are counted there
                done = before[one] <= k
                counts.append((one[done], two[done]))
                one, two = one[~done], two[~done]
                place = (two << 32) + in_leaf[starts[one] + k]
                at = np.minimum(np.searchsorted(places, place), len(places) - 1)
                one, two = one[places[at] != place], two[places[at] != place]
                k += 1
            for a, b in counts:
                links += np.bincount(a, copies[b], n).astype(np.int64)
                links += np.bincount(b, copies[a], n).astype(np.int64)
        member = column["member"].to_numpy()
        return pa.table({"class": member[met], "links": links[met], "root": member[root][met]})
    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999) -> DataFrame:
    """vec_id, n_links (other vectors with a cosine of at least ``threshold``) and component_id
    (the smallest vec_id that links lead to) of every row; ``vectors`` has vec_id and
    embedding."""
    whole = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = whole.where(finite & F.exists("vector", lambda x: x != 0))
    classes = cut_lineage(usable.groupBy("vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("class", F.monotonically_increasing_id()))
    rows = classes.count()
    share = int(min(1.0, SAMPLE / max(rows, 1)) * (1 << 30))
    sample = [r[0] for r in classes.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) <= share)
              .select("vector").limit(2 * SAMPLE).collect()]
    if not sample:
        return whole.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                            F.col("vec_id").alias("component_id"))
    size = Counter(map(len, sample)).most_common(1)[0][0]
    fitted = _unit(pa.array([v for v in sample if len(v) == size]), size)
    forest = fit_forest(fitted, rows, threshold, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, leaf = leaves(forest, _unit(batch.column("vector"), size))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                          pa.array(leaf, pa.int32()))],
                [*batch.schema.names, "leaves"])

    # blocks get the vectors as given: single precision takes half the space
    given = vectors.schema["embedding"].dataType.simpleString()
    given = given if given == "array<float>" else "array<double>"
    placed = cut_lineage(classes.where(F.size("vector") == size)
                         .select(F.col("class").alias("member"), "copies",
                                 F.col("vector").cast(given).alias("vector"))
                         .mapInArrow(place, f"member long, copies long, vector {given}, "
                                     "leaves array<int>"))
    members = placed.withColumn("group", F.explode("leaves"))
    sizes = cut_lineage(placed.select(F.explode("leaves").alias("group")).groupBy("group")
                        .agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    found = (block_pairs(members, sizes, BLOCK).repartition("block").sortWithinPartitions("block")
             .mapInArrow(by_block(_compare(size, threshold)), "class long, links long, root long"))
    linked = link_classes(classes, found).join(classes.select("class", "vector"), "class")
    return whole.join(linked, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
