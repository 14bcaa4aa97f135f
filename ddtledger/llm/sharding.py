"""Put documents into shards in a random order that reruns repeat.

Only DataFrame functions are used, in two passes.  The first scatters the rows by a seeded
hash into buckets that fit in memory; the second applies a Fisher-Yates shuffle to each
bucket.  The buckets in a row form one random order of all documents, which is dealt out to
the shards in turn, so their row counts differ by one at most.

A row's place depends on its id and ``content`` alone.  Rows that repeat both share a bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of documents in a bucket.
BUCKET_BYTES = 16 << 20
#: What a row takes besides its text.
ROW_BYTES = 16


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and a fixed share for its row; null: the share alone."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(ROW_BYTES)).cast("long")


def shuffle_into_shards(docs: DataFrame, shards: int, size: Column, content: Column,
                        seed: int = 29, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (the place in the shard, from 0);
    existing columns of these names are replaced.

    ``size`` is the number of bytes of a row, ``content`` anything that tells apart rows of
    one doc_id, such as a checksum of the text."""
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), content)
    scattered = docs.select(place.alias("place"), F.pmod(place, F.lit(buckets)).alias("bucket"),
                            F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    starts = (scattered.groupBy("bucket").count()
              .select(F.col("bucket").alias("of"), (F.sum("count").over(Window.orderBy("bucket"))
                                                    - F.col("count")).alias("start")))
    shuffled = (scattered.repartition("bucket").sortWithinPartitions("bucket", "place")
                .groupBy("bucket").agg(F.shuffle(F.collect_list("row"), F.lit(seed)).alias("rows"))
                .select("bucket", F.posexplode("rows").alias("at", "row")))
    at = F.col("start") + F.col("at")
    return (shuffled.join(starts, F.col("bucket") == F.col("of"))
            .select("row.*", (at % shards).cast("int").alias("_shard"),
                    F.floor(at / shards).cast("long").alias("_slot"))
            .drop("shard", "slot").withColumnsRenamed({"_shard": "shard", "_slot": "slot"}))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in the order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
