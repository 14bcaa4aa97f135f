"""Mix the sources of a document table to target weights, in whole documents.

Only DataFrame functions are used.  A source whose target is 2.3 times its size gives every
document twice and a third copy to three documents in ten; a seeded hash of the document
decides which.  Independent draws would miss the target by the size of a few long documents,
so the draws are weighed first: the documents' hashes are summed up in narrow bins, and the
cut below which a document gets the extra copy lies where the words come nearest the target.

Rows with a null source form a source of their own, the last in order.  Documents without
words take no part of the target.  Rows that repeat an id share their draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Hash bins per source for weighing the draws.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of blank-separated words; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source its size and target words, from columns source and size.

    ``weights`` repeat over the sources in code point order.  The targets share out the size
    of all sources; none exceeds ``most`` times its source, and what is cut off goes to the
    others by weight.  That fills all sources to one level of words per weight, which is the
    level at which the targets sum up to the whole."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("limit", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    most_words = F.lit(float(most)) * F.col("source_size")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("limit", most_words / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum(most_words).over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(most_words, F.coalesce("level", F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def mix_sources(docs: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1),
                most: float = 3, seed: int = 17) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies (how often the mix takes
    the document); existing columns of these names are replaced.

    ``docs`` needs doc_id and source.  ``size`` is the number of words of a row."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sized = docs.withColumn("size", size)
    bins = cut_lineage(sized.groupBy("source", F.floor(draw * BINS).alias("bin"))
                       .agg(F.sum("size").alias("size")))
    targets = source_targets(bins, weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    cuts = (bins.withColumn("reached", reached)
            .join(targets.withColumn("whole", F.floor(rate + F.lit(1e-9)))
                  .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("short", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("cut", F.when((F.col("size") > 0) & (F.col("short") - F.col("reached")
                                                             >= F.col("size") / 2),
                                      (F.col("bin") + 1) / BINS))
            .groupBy(F.col("of").alias("_source")).agg(
                F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                F.first("whole").alias("_whole"),
                F.coalesce(F.max("cut"), F.lit(0.0)).alias("_cut")))
    rates = cut_lineage(cuts)  # one row per source; its written size tells the planner how to join
    return (sized.drop("source_size", "target", "copies")
            .join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.col("_whole") + F.when(draw < F.col("_cut"), 1).otherwise(0))
                        .cast("int"))
            .drop("_source", "_whole", "_cut"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each row as many times as its column copies says, without that column."""
    return (mixed.where("copies > 0")
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies"))
