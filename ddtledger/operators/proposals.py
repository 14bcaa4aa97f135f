"""Proposals for quarantined pages whose number could not be read.

Notes are scanned in the order of their numbers, so a page's number lies between those of the pages
before and after it in the same file.  Where a single number in between is still free, it must
be the page's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.operators.sequences import BUCKET, sequence_keys
from ddtledger.session import cut_lineage

#: The name of a quarantined page: its file's name and its page number.
PAGE_NAME = r"(?s)^(.*)_P([0-9]{3,})\.pdf\z"


def recorded_neighbours(pages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """file, page, low, high for distinct ``pages``: doc_number and doc_date on the nearest
    recorded pages before and after it.  Of several ledger rows on a page the oldest counts."""
    rows = (deliveries.select(F.col("source").alias("file"), F.col("page").cast("long").alias("page"),
                              "id", "doc_number", "doc_date")
            .where(F.col("page").isNotNull())
            .join(pages.select("file").distinct(), "file", "left_semi")
            .groupBy("file", "page")
            .agg(F.min_by(F.struct("doc_number", "doc_date"), "id").alias("row")))
    order = Window.partitionBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(pages.withColumn("asked", F.lit(True)), ["file", "page"], "full")
            .select("file", "page", "asked",
                    F.last("row", ignorenulls=True).over(order.orderBy("page")).alias("low"),
                    F.last("row", ignorenulls=True).over(order.orderBy(F.desc("page"))).alias("high"))
            .where("asked").drop("asked"))


def free_before(keys: DataFrame) -> DataFrame:
    """Distinct taken numbers (year, doc_number) with ``free``, which grows from one to the next by
    the free numbers between them: consecutive numbers share it."""
    held = keys.withColumn("bucket", F.floor(F.col("doc_number") / BUCKET))
    before = Window.partitionBy("year").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (held.groupBy("year", "bucket").agg(F.count(F.lit(1)).alias("rows"))
              .select("year", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier")))
    place = F.row_number().over(Window.partitionBy("year", "bucket").orderBy("doc_number"))
    return (held.withColumn("place", place).join(counts, ["year", "bucket"])
            .select("year", "doc_number",
                    (F.col("doc_number") - F.col("earlier") - F.col("place")).alias("free")))


def quarantine_proposals(quarantine: DataFrame, deliveries: DataFrame) -> DataFrame:
    """id, source, candidates, doc_number, doc_date of open quarantine rows without a number.

    ``candidates`` counts the numbers between the page's neighbours that neither the ledger nor an
    open quarantine row holds; the number is proposed if there is one, and the date if both
    neighbours have the same."""
    still_open = quarantine.where("is_open")
    rows = still_open.where(F.col("doc_number").isNull()).select(
        "id", "source",
        F.concat(F.nullif(F.regexp_extract("source", PAGE_NAME, 1), F.lit("")), F.lit(".pdf")).alias("file"),
        F.regexp_extract("source", PAGE_NAME, 2).try_cast("long").alias("page"))
    pages = rows.select("file", "page").where("file IS NOT NULL AND page IS NOT NULL").distinct()
    near = cut_lineage(recorded_neighbours(pages, deliveries))
    year = F.year("low.doc_date")
    spans = (near.where((year == F.year("high.doc_date"))
                        & (F.col("low.doc_number") < F.col("high.doc_number")))
             .select("file", "page", year.alias("year"), F.col("low.doc_number").alias("low"),
                     F.col("high.doc_number").alias("high")))
    taken = free_before(
        sequence_keys(deliveries.select("doc_number", "doc_date").unionByName(
            still_open.select("doc_number", "doc_date")), with_month=False)
        .join(spans.select("year").distinct(), "year", "left_semi"))
    next_free = (taken.groupBy("year", F.col("free").alias("free_low"))
                 .agg((F.max("doc_number") + 1).alias("doc_number")))
    found = (spans.join(taken.select("year", F.col("doc_number").alias("low"),
                                     F.col("free").alias("free_low")), ["year", "low"])
             .join(taken.select("year", F.col("doc_number").alias("high"),
                                F.col("free").alias("free_high")), ["year", "high"])
             .join(next_free, ["year", "free_low"])
             .select("file", "page", (F.col("free_high") - F.col("free_low")).alias("candidates"),
                     "doc_number"))
    date = F.when(F.col("low.doc_date") == F.col("high.doc_date"), F.col("low.doc_date"))
    return (rows.join(near.select("file", "page", date.alias("doc_date")), ["file", "page"], "left")
            .join(found, ["file", "page"], "left")
            .select("id", "source", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("doc_number")).cast("int").alias("doc_number"),
                    "doc_date"))


QUARANTINE_PROPOSALS_SQL = r"""
WITH asked AS (
    SELECT id, source, regexp_extract(source, '^(.+)_P([0-9]{3,})\.pdf$', 1) || '.pdf' AS file,
           TRY_CAST(regexp_extract(source, '^(.+)_P([0-9]{3,})\.pdf$', 2) AS BIGINT) AS page
    FROM quarantine WHERE is_open AND doc_number IS NULL
), recorded AS (
    SELECT source AS file, page, arg_min({'n': doc_number, 'd': doc_date}, id) AS note
    FROM deliveries WHERE page IS NOT NULL GROUP BY ALL
), near AS (
    SELECT a.file, a.page, arg_max(note, r.page) FILTER (r.page < a.page) AS low,
           arg_min(note, r.page) FILTER (r.page > a.page) AS high
    FROM (SELECT DISTINCT file, page FROM asked) a JOIN recorded r ON r.file = a.file GROUP BY ALL
), taken AS (
    SELECT year(doc_date) AS year, doc_number FROM deliveries
    UNION SELECT year(doc_date), doc_number FROM quarantine WHERE is_open
), numbers AS (
    SELECT file, page, year(low.d) AS year, unnest(range(low.n + 1, high.n)) AS doc_number
    FROM near WHERE year(low.d) = year(high.d)
), free AS (
    SELECT file, page, count(*) AS candidates, min(doc_number) AS doc_number
    FROM numbers ANTI JOIN taken USING (year, doc_number) GROUP BY ALL
)
SELECT id, source, coalesce(candidates, 0) AS candidates,
       CAST(CASE WHEN candidates = 1 THEN doc_number END AS INTEGER) AS doc_number,
       CASE WHEN low.d = high.d THEN low.d END AS doc_date
FROM asked LEFT JOIN near USING (file, page) LEFT JOIN free USING (file, page)"""
