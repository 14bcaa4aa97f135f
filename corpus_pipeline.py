"""From a table of raw documents to shuffled training shards, in stages.

Each stage reads what the one before kept, stored as Parquet, and returns documents with the
same columns; the last one adds shard and slot.

    python corpus_pipeline.py FOLDER    # FOLDER holds documents.parquet and benchmark.parquet
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger.llm import contamination, language, mixing, near_duplicates, sharding
from ddtledger.session import build_session, cut_lineage

SHARDS = 40
#: Documents whose language is less sure are left out; one word is mostly enough to pass.
SURE = 0.4


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the table marks; those without letters go."""
    found = language.identify(docs.select(F.struct(*docs.columns).alias("of"), "text"),
                              language.fit(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN)
                       & (F.col("score") >= SURE)).select("of.*")


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    rows = docs.select(F.struct(*docs.columns).alias("of"), "doc_id", "source")
    taken = mixing.mix_sources(rows, mixing.word_count(F.col("of.text")))
    return mixing.repeat_documents(taken).select("of.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in random order, dealt to shards."""
    return sharding.shuffle_into_shards(docs, SHARDS, sharding.document_bytes(F.col("text")),
                                        F.xxhash64("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identified),
    ("near-duplicates", distinct),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy("shard").count().orderBy("shard").show(SHARDS)
