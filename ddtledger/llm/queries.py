"""One job per operator over the tables of a folder: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger.llm import (contamination, context_trees, embeddings, fill_middle, language,
                           mixing, near_duplicates, pages, passages, secrets, sharding, toxicity,
                           whitening)
from ddtledger.session import cut_lineage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, its source's size and target."""
    words = mixing.word_count(F.col("text"))
    mixed = cut_lineage(mixing.mix_sources(_table(spark, folder, "documents"), words)
                        .withColumn("row", F.monotonically_increasing_id()))
    taken = mixing.repeat_documents(mixed).groupBy("row").agg(F.sum(words).alias("taken"))
    return mixed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        "source", "copies")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document; row counts of shards differ by one at most."""
    size = sharding.document_bytes(F.col("text"))
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return (sharding.shuffle_into_shards(_table(spark, folder, "documents"), shards, size, checksum)
            .select("doc_id", size.alias("size"), checksum.alias("text_crc32"),
                    F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_ratio(secrets.labelled_samples(docs)))
    counts = [secrets.of_kind(F.col("base_spans"), rule.kind).alias(f"n_{rule.kind}")
              for rule in secrets.RULES]
    return found.select("doc_id", *counts,
                        F.sha2(secrets.written(F.col("base_spans")), 256).alias("base_sha256"),
                        secrets.written(F.col("secret_spans")).alias("spans"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand somewhere earlier."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_words", gone.alias("n_removed"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' words and the benchmark items whose phrases they hold."""
    found = contamination.contamination(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most of their word n-grams: class, number of links and which stay."""
    found = near_duplicates.join_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "n_links",
                        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by cosine similarity, their components and which of each stays."""
    return embeddings.link_embeddings(_table(spark, folder, "embeddings")).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _hash_class(divisor: int) -> Column:
    """CRC-32 of the doc_id as text, modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, folder, "documents")
    learned = toxicity.sample_labels(_table(spark, folder, "labels").select("doc_id", "toxic")
                                     .where(_hash_class(4) != 2))
    texts = toxicity.may_have_label(docs.select("doc_id", "text", "lang"), learned)
    net = toxicity.fit(texts.join(learned, "doc_id"))
    return toxicity.score(docs, net).select(
        "doc_id", (_hash_class(4) == 2).alias("held_out"), "score",
        (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"),
        toxicity.is_toxic(net, F.col("lang"), F.col("score")).alias("toxic_for_language"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the marked ones of two thirds of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_hash_class(3) != 1))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (_hash_class(3) == 1).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return pages.extract_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").alias("n_chars"))


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with checksums of the result
    and of the text restored from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return fill_middle.move_middles(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components, scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _hash_class(5) == 1
    return context_trees.score_texts(docs.withColumn("learns", ~held_out), "learns").select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
