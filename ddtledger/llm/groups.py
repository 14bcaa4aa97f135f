"""Helpers for finding similar rows: comparing the members of groups of any size in bounded
blocks, and joining links to connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.session import cut_lineage


def block_pairs(members: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """Deal the members of each group to blocks in which any two of them meet at least once.

    ``members`` has group and member, ``sizes`` the group_size of the groups to compare.  A
    group of up to ``most`` is one block.  A larger one is cut into parts of about half that
    size, and each pair of parts is a block of its own, so that no task holds a whole large
    group.  Adds the columns block, part and own_pairs, see :func:`pairs_that_count`."""
    parts = F.when(F.col("group_size") > most, F.ceil(F.col("group_size") * 2 / most)).otherwise(1)
    return (members.join(sizes, "group")
            .withColumn("parts", parts.cast("int"))
            .withColumn("part", F.pmod(F.xxhash64(F.lit(3), "member"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .where((F.col("parts") == 1) | (F.col("other") != F.col("part")))
            .withColumn("block", F.xxhash64("group", F.least("part", "other"),
                                            F.greatest("part", "other")))
            .withColumn("own_pairs", F.col("other") == (F.col("part") + 1) % F.col("parts"))
            .drop("group_size", "parts", "other"))


def pairs_that_count(part: np.ndarray, own_pairs: np.ndarray) -> np.ndarray:
    """Of the members of one block, a matrix of the pairs that count in it: all between two
    parts, and those within a part only where the block says so, as they meet repeatedly."""
    return (part[:, None] != part[None, :]) | own_pairs[:, None]


def by_block(compare: Callable[[pa.Table], pa.Table | None]
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mapInArrow function that calls ``compare`` with all rows of each block in turn; its
    input is sorted by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column("block").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), batch.num_rows]
            if rest and rest[-1].column("block")[0].as_py() != block[0]:
                yield from results(rest)
                rest = []
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                rest.append(batch.slice(first, last - first))
                if last < batch.num_rows:
                    yield from results(rest)
                    rest = []
        if rest:
            yield from results(rest)

    def results(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = compare(pa.Table.from_batches(parts).combine_chunks())
        if found is not None:
            yield from found.to_batches()

    return run


def roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each row is connected with."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root))
        least = np.minimum(root, near)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def merge_roots(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Add links to components, given as the smallest index that each row is connected with."""
    root = root.copy()
    while True:
        a, b = root[one], root[two]
        apart = a != b
        if not apart.any():
            return root
        one, two = one[apart], two[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b): the smallest node that
    links lead to.

    Each step links every node to the smallest of its neighbours, first those above it, then
    those below, until all links of a component meet in its smallest node.  Long chains shrink
    by half or more in a step.  The links are stored after each, so lineage stays short."""
    links = cut_lineage(_distinct(links.select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b"))))
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            break
        state = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                         F.col("least").alias("b"))
        up = cut_lineage(_distinct(up))
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a")
        links = cut_lineage(_distinct(down.select("b", "least").toDF("a", "b").unionAll(
            least.select("a", F.col("least").alias("b")))))
    component = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return component.unionAll(links.select("b", "b").distinct().toDF("node", "component"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a != b").distinct()


def link_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Links and components of classes of equal rows.

    ``classes`` has class, copies and least (the smallest id of its rows); ``found`` has class,
    links (rows linked with it in some block) and root (a class it is connected with).  Returns
    class, n_links (other rows that a row of the class is linked with) and component_id (the
    smallest id that links lead to)."""
    found = cut_lineage(found)
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    placed = (classes.select("class", "copies", "least").join(links, "class", "left")
              .join(joined.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return placed.join(names, "component").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id")
