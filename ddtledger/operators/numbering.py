"""A summary of the recorded numbers that runs keep up to date, so that audits need not read the
whole ledger.

Its stored form, the marks, has one row for each stretch of up to 64 consecutive numbers with a
record: one bit per number, the least and greatest of them, and the latest month.  Marks of the
same stretch are merged by taking all their bits, so adding a run's numbers twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Consecutive numbers that one row of the summary covers.
BLOCK = 1000
STRETCH = 64
MARKS = T.StructType([T.StructField(name, T.LongType() if name == "bits" else T.IntegerType()) for name in
                      ("year", "block", "stretch", "bits", "least", "greatest", "month")])


def merged(marks: DataFrame) -> DataFrame:
    """One row for each stretch."""
    return marks.groupBy("year", "block", "stretch").agg(
        F.bit_or("bits").alias("bits"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.max("month").alias("month"))


def number_marks(deliveries: DataFrame) -> DataFrame:
    """The marks of ledger rows (doc_number, doc_date); numbers repeat across types and rows."""
    number, place = F.col("doc_number"), F.pmod("doc_number", F.lit(BLOCK))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % STRETCH).cast("int"))
    return merged(deliveries.where(number.isNotNull() & F.col("doc_date").isNotNull()).select(
        F.year("doc_date").alias("year"), F.floor(number / BLOCK).cast("int").alias("block"),
        F.floor(place / STRETCH).cast("int").alias("stretch"), bit.alias("bits"),
        number.alias("least"), number.alias("greatest"), F.month("doc_date").alias("month")))


def numbering_summary(marks: DataFrame) -> DataFrame:
    """year, block, numbers, least, greatest, month, missing for every block with a record.

    A missing number counts in the block of the next recorded one."""
    blocks = marks.groupBy("year", "block").agg(
        F.sum(F.bit_count("bits")).alias("numbers"), F.min("least").alias("least"),
        F.max("greatest").alias("greatest"), F.max("month").alias("month"))
    before = F.lag("greatest").over(Window.partitionBy("year").orderBy("block"))
    reach = F.col("greatest").cast("long") - F.coalesce(before, F.col("least") - 1)
    return blocks.withColumn("missing", reach - F.col("numbers"))


def missing_ranges(marks: DataFrame) -> DataFrame:
    """year, first_number, last_number of missing numbers, each number in one range."""
    stretches = Window.partitionBy("year", "block").orderBy("stretch")
    blocks = Window.partitionBy("year").orderBy("block")
    edges = (marks.groupBy("year", "block").agg(F.max("greatest").alias("last"))
             .select("year", "block", F.lag("last").over(blocks).alias("block_before")))
    between = (marks.withColumn("before", F.lag("greatest").over(stretches))
               .join(edges, ["year", "block"])
               .select("year", (F.coalesce("before", "block_before") + 1).alias("first_number"),
                       (F.col("least") - 1).alias("last_number"))
               .where("first_number <= last_number"))
    full = F.col("greatest") - F.col("least") + 1 == F.bit_count("bits")
    free = F.filter(F.sequence("least", "greatest"), lambda n: F.getbit(
        F.col("bits"), F.pmod(n, F.lit(BLOCK)) % STRETCH) == 0)
    inside = marks.where(~full).select("year", F.explode(free).alias("first_number"))
    return between.unionByName(inside.withColumn("last_number", F.col("first_number")))


NUMBERING_SUMMARY_SQL = """
WITH numbers AS (
    SELECT year(doc_date) AS year, doc_number, max(month(doc_date)) AS month
    FROM deliveries WHERE doc_number IS NOT NULL AND doc_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, doc_number - lag(doc_number) OVER (PARTITION BY year ORDER BY doc_number) - 1 AS missing
    FROM numbers
)
SELECT CAST(year AS INTEGER) AS year, CAST(floor(doc_number / 1000) AS INTEGER) AS block,
       count(*) AS numbers, min(doc_number) AS least, max(doc_number) AS greatest,
       CAST(max(month) AS INTEGER) AS month, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing
FROM steps GROUP BY 1, 2"""
