"""Join documents whose sets of word n-grams are similar (Jaccard), with MinHash bands.

Each document's MinHash signature is cut into bands, here called trees, of which one hash each
is kept, the prefix.  Documents are compared where they share a prefix in some tree.  All
prefixes have one length, the longest at which a pair just at the threshold shares one in some
tree with the target recall.  Every pair compared is then verified on its whole sets of n-grams.

Documents with the same words in the same order are one class and are compared once.  Groups
under one prefix are compared in blocks of bounded size, and a pair counts in the first tree
that it shares, so links are counted without listing pairs.

Words are runs of letters and digits in lower case.  A text with fewer words than ``n`` has
one n-gram, all of it.  Texts without words, and null, are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.llm.groups import block_pairs, by_block, link_classes, pairs_that_count, roots
from ddtledger.llm.text import ALPHANUMERIC, mix, slices, window_hashes, word_hashes
from ddtledger.session import cut_lineage

TREES = 14
LONGEST_PREFIX = 8
#: Documents of usual length (BLOCK_WORDS) compared in one block.
BLOCK = 1024
BLOCK_WORDS = 600
_ROLL = 0x9FB21C651E98DF25


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix that a pair at the threshold shares in some tree with probability
    ``recall``; each of its hashes agrees with a probability equal to the similarity."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of all texts, and each text's boundaries in them."""
    sizes = np.diff(bounds)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], counts) + np.repeat(bounds[:-1], counts)
    rolled = window_hashes(np.concatenate([words, np.zeros(n - 1, np.uint64)]), n, _ROLL)
    grams = rolled[place]
    for i in np.flatnonzero((sizes > 0) & (sizes < n)):
        grams[ends[i]] = window_hashes(words[bounds[i]:bounds[i + 1]], int(sizes[i]), _ROLL)[0]
    return grams, ends


def _sign(n: int, depth: int):
    """Add to each row a hash of its word sequence, its number of words and the prefixes of its
    signature in all trees."""
    factors = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, bounds = word_hashes(part.column("text"), ALPHANUMERIC)
                grams, ends = _shingles(words, bounds, n)
                full = np.flatnonzero(np.diff(bounds))
                prefixes = np.zeros((len(full), TREES), dtype=np.uint64)
                sequence = np.zeros((part.num_rows, 2), dtype=np.uint64)
                if len(full):
                    for i, factor in enumerate(factors):
                        least = np.minimum.reduceat(grams * factor, ends[full])
                        prefixes[:, i // depth] = mix(prefixes[:, i // depth] + least)
                    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
                    for i, salt in enumerate((0x1B873593, 0xCC9E2D51)):
                        spot = mix(place.astype(np.uint64) + np.uint64(salt))
                        sequence[full, i] = np.add.reduceat(mix(words ^ spot), bounds[full])
                where = np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)]) * TREES
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row"),
                     pa.array([x.tobytes() for x in sequence], pa.binary()),
                     pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(where, pa.int32()), pa.array(
                         prefixes.reshape(-1).view(np.int64), pa.int64()))],
                    ["doc_id", "row", "sequence", "n_words", "prefixes"])
    return sign


def _compare(n: int, threshold: float):
    """Verify all pairs of a block; per class, its links counted here and a class it is
    connected with."""
    def compare(block: pa.Table) -> pa.Table | None:
        column = {c: block[c].combine_chunks() for c in block.column_names}
        grams, ends = _shingles(*word_hashes(column["text"], ALPHANUMERIC), n)
        rows = len(block)
        owner = np.repeat(np.arange(rows), np.diff(ends))
        order = np.lexsort((owner, grams))
        grams, owner = grams[order], owner[order]
        once = np.ones(len(grams), dtype=bool)
        once[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        grams, owner = grams[once], owner[once]
        sizes = np.bincount(owner, minlength=rows)
        _, gram, shared = np.unique(grams, return_inverse=True, return_counts=True)
        number = np.cumsum(shared > 1) - 1
        owner, gram = owner[shared[gram] > 1], number[gram[shared[gram] > 1]]
        common = np.zeros((rows, rows), dtype=np.float32)
        step = 4096  # n-grams at a time
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, step):
            some = slice(*np.searchsorted(gram, [first, first + step]))
            has = np.zeros((rows, min(step, int(number[-1]) + 1 - first)), dtype=np.float32)
            has[owner[some], gram[some] - first] = 1
            common += has @ has.T
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        prefixes = column["prefixes"].flatten().to_numpy().reshape(rows, TREES)
        tree = int(column["tree"][0].as_py())
        counted = linked & pairs_that_count(*(column[c].to_numpy(zero_copy_only=False)
                                              for c in ("part", "own_pairs")))
        for earlier in range(tree):
            counted &= prefixes[:, None, earlier] != prefixes[None, :, earlier]
        root = roots(linked)
        keep = linked.any(axis=1)
        member = column["member"].to_numpy()
        copies = column["copies"].to_numpy()
        return pa.table({"class": member[keep], "links": (counted @ copies)[keep],
                         "root": member[root][keep]})
    return compare


def join_near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5,
                         recall: float = 0.999) -> DataFrame:
    """doc_id, row (a hash of doc_id and text), class_id (the smallest doc_id that links lead
    to) and n_links (other rows at or above the threshold) of every row of ``docs``, which needs
    doc_id and text."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    signed = cut_lineage(docs.mapInArrow(
        _sign(n, prefix_length(threshold, recall)),
        f"doc_id {doc_id}, row long, sequence binary, n_words long, prefixes array<long>"))
    classes = cut_lineage(
        signed.where("n_words > 0").groupBy("sequence").agg(
            F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"),
            F.first("n_words").alias("n_words"), F.first("prefixes").alias("prefixes"),
            F.min("row").alias("row"))
        .withColumn("class", F.monotonically_increasing_id()))
    members = (classes.select(F.col("class").alias("member"), "n_words",
                              F.posexplode("prefixes").alias("tree", "prefix"))
               .withColumn("group", F.xxhash64("tree", "prefix")))
    # groups of the same members in several trees are compared in the first of them
    same = ["size", "members", "members_too", "group_size"]
    groups = (members.groupBy("group").agg(
        F.min("tree").alias("tree"), F.count(F.lit(1)).alias("size"),
        F.bit_xor(F.xxhash64("member")).alias("members"),
        F.bit_xor(F.xxhash64(F.lit(1), "member")).alias("members_too"),
        F.sum(1 + F.floor(F.col("n_words") / BLOCK_WORDS)).alias("group_size"))
        .where("size > 1").groupBy(same).agg(F.min(F.struct("tree", "group")).alias("first"))
        .select("first.group", "group_size"))
    blocks = cut_lineage(block_pairs(members.drop("n_words", "prefix"), groups, BLOCK))
    compared = classes.join(blocks.select(F.col("member").alias("class")).distinct(), "class")
    texts = (docs.join(compared.select("class", "copies", "prefixes", "row"), "row")
             .dropDuplicates(["class"]).select(F.col("class").alias("member"), "copies", "prefixes",
                                               "text"))
    found = (blocks.join(texts, "member").repartition("block").sortWithinPartitions("block")
             .mapInArrow(by_block(_compare(n, threshold)), "class long, links long, root long"))
    linked = link_classes(classes, found).join(classes.select("class", "sequence"), "class")
    return (signed.join(linked, "sequence", "left")
            .select("doc_id", "row", F.coalesce("component_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each class, the one with the smallest doc_id; texts without words
    all stay."""
    own = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    stay = (join_near_duplicates(docs, **options).where(F.col("class_id").eqNullSafe(F.col("doc_id")))
            .select(F.col("row").alias("_row")).distinct())
    return own.join(stay, "_row").dropDuplicates(["_row"]).select(docs.columns)
