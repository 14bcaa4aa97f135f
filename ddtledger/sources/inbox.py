"""The inbox: listing valid delivery-note files and splitting them into pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger.functions import patterns as P
from ddtledger.functions import text as TX

FORM_FEED = "\f"  # a literal form feed: a one-character split needs no regex


def read_inbox_dir(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read an inbox folder of drop sub-folders as (path, modification_time, length,
    content) with Spark's binary-file source.  Only ``*.pdf*`` names are listed; the
    name rule itself is applied by :func:`inbox_scan`."""
    raw = (spark.read.format("binaryFile")
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.pdf*")
           .load(inbox_dir))
    return raw.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length"),
        F.col("content"))


def _named(inbox: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the files with their source: a column of that name, else the base name."""
    source = F.col("source") if "source" in inbox.columns else TX.base_name(F.col("path"))
    return inbox.select("path", source.alias("source"), *columns)


def with_stranded(inbox: DataFrame) -> DataFrame:
    """The inbox with files left claimed by a stopped run under their valid source name, so that a
    recording pass takes them along; ``stranded`` marks them and ``path`` stays as stored."""
    name = TX.base_name(F.col("path"))
    stranded = name.rlike(P.CLAIMED_FILE_NAME)
    return inbox.withColumn("stranded", stranded).withColumn("source", F.when(
        stranded, F.regexp_replace(name, r"\.recording$", "")).otherwise(name))


def inbox_scan(inbox: DataFrame) -> DataFrame:
    """Files whose base name follows the delivery-note naming rule (case-sensitive).

    Output: path, source (base name), modification_time, length.  The same name arriving
    in two drop folders gives two rows.
    """
    named = _named(inbox, "modification_time", "length")
    return named.filter(TX.is_valid_file_name(F.col("source")))


def valid_files(inbox: DataFrame) -> DataFrame:
    """Like :func:`inbox_scan` but keeps the content for page splitting."""
    named = _named(inbox, "modification_time", "length", "content")
    return named.filter(TX.is_valid_file_name(F.col("source")))


def page_explode(inbox: DataFrame) -> DataFrame:
    """One row per page of every valid file: path, source, page (from 1), text, plus the
    file's modification_time for processing order.

    Content is decoded as UTF-8 and split on form feeds; an empty file has no pages, a
    blank page still gives a row.  The split is narrow (no shuffle): a file is the unit
    of parallelism for decoding.
    """
    files = valid_files(inbox).filter(F.col("length") > 0)
    decoded = files.select(
        "path", "source", "modification_time",
        F.split(TX.decode_utf8(F.col("content")), FORM_FEED, -1).alias("pages"))
    exploded = decoded.select(
        "path", "source", "modification_time",
        F.posexplode("pages").alias("pos", "text"))
    pages = exploded.select(
        "path", "source", (F.col("pos") + 1).cast("int").alias("page"), "text",
        "modification_time")
    return spread_pages(pages, files.rdd.getNumPartitions())


PAGES_SCHEMA = ("path string, source string, page int, text string, "
                "modification_time timestamp_ntz")


def page_explode_with(inbox: DataFrame, decoder) -> DataFrame:
    """Pages of every valid file through a caller's decoder (for example a PDF text
    extractor): ``decoder(content: bytes) -> list[str]`` returns the page texts in order.

    The decoder runs in Python workers on Arrow batches of whole files; pages are numbered
    from 1 and an empty file gives no pages, as in :func:`page_explode`."""

    def explode(batches):
        import pandas as pd
        for batch in batches:
            out = {"path": [], "source": [], "page": [], "text": [], "modification_time": []}
            for row in batch.itertuples(index=False):
                for number, text in enumerate(decoder(bytes(row.content)) if row.length else [],
                                              start=1):
                    out["path"].append(row.path)
                    out["source"].append(row.source)
                    out["page"].append(number)
                    out["text"].append(text)
                    out["modification_time"].append(row.modification_time)
            yield pd.DataFrame(out)

    files = valid_files(inbox)
    pages = files.mapInPandas(explode, PAGES_SCHEMA)
    return spread_pages(pages, files.rdd.getNumPartitions())


def spread_pages(pages: DataFrame, input_partitions: int) -> DataFrame:
    """Spread pages over the cluster's cores when the inbox was read into fewer
    partitions than that (a few large files, or a listing stored in a few row groups);
    otherwise keep the narrow plan and extract where the file was read."""
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if input_partitions >= cores:
        return pages
    return pages.repartition(cores, "path", "page")


def stranded_files(inbox: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Files left claimed ('<valid name>.recording') by a run that stopped, and whether
    any of their pages already reached the ledger (some ledger row has that source).

    The check is a left-semi style existence join on the ledger's sources; only the
    source column of the ledger is scanned.
    """
    claimed = (inbox.select("path", TX.base_name(F.col("path")).alias("name"))
               .filter(F.col("name").rlike(P.CLAIMED_FILE_NAME))
               .select("path", F.regexp_replace("name", r"\.recording$", "").alias("source")))
    recorded = (deliveries.select("source").filter(F.col("source").isNotNull())
                .join(claimed.select("source").distinct(), "source", "left_semi")
                .distinct()
                .withColumn("recorded", F.lit(True)))
    return (claimed.join(recorded, "source", "left")
            .select("path", "source", F.coalesce("recorded", F.lit(False)).alias("recorded")))


def reclaim_stranded(inbox: DataFrame) -> DataFrame:
    """Files left claimed by a stopped run, handed back under their valid names (the
    '.recording' ending dropped) so the next recording pass reads them.  Pages of theirs
    that already reached the ledger are then caught by the provenance check and are not
    recorded twice."""
    claimed = inbox.withColumn("_name", TX.base_name(F.col("path"))).filter(
        F.col("_name").rlike(P.CLAIMED_FILE_NAME))
    return claimed.select(F.regexp_replace("path", r"\.recording$", "").alias("path"),
                          "modification_time", "length", "content")


# Independent DuckDB statements of the same results (RE2 patterns, ASCII digits).

INBOX_SCAN_SQL = r"""
SELECT path, regexp_extract(path, '[^/]*$') AS source, modification_time, length
FROM inbox_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
                        '[0-9]{4}_[0-9]{2}_DDT_[0-9]{4}_[0-9]{4}(_P[0-9]{3})*\.pdf')"""

LINEAGE_KEY_SQL = r"""
SELECT DISTINCT source,
       regexp_replace(source, '(_P[0-9]{3})(_P[0-9]{3})+', '\1', 'g') AS lineage_key
FROM (""" + INBOX_SCAN_SQL + ")"

STRANDED_FILES_SQL = r"""
WITH claimed AS (
    SELECT path, regexp_replace(regexp_extract(path, '[^/]*$'), '\.recording$', '') AS source
    FROM inbox_files
    WHERE regexp_full_match(regexp_extract(path, '[^/]*$'),
                            '[0-9]{4}_[0-9]{2}_DDT_[0-9]{4}_[0-9]{4}(_P[0-9]{3})*\.pdf\.recording')
)
SELECT path, source, EXISTS (SELECT 1 FROM deliveries d WHERE d.source = c.source) AS recorded
FROM claimed c"""
