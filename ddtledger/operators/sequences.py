"""Document-number audit: ranges per year, missing numbers, their months and alerts.

The sequence key is (year of doc_date, doc_number); the document type plays no part.

A year can hold millions of numbers, so no window runs over a whole year.  Numbers are
cut into fixed buckets of ``BUCKET`` consecutive values; windows run inside a bucket
(bounded by the bucket width) and across the per-bucket summaries of a year (bounded by
2^31 / BUCKET rows).  Each bucket carries the edge values it needs from the buckets
before and after it:

* the next present number after a bucket's last one (to close gaps across buckets);
* the greatest month seen in earlier buckets (for the month of a gap).

Missing numbers are produced as ranges first; expanding a range into numbers is split
into chunks so one wide range does not land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.operators.issues import OPEN_DISCARDS_SQL, OPEN_GAPS_SQL
from ddtledger.operators.numbering import missing_ranges, number_marks

BUCKET = 1 << 16
CHUNK = 1 << 14
#: Consecutive numbers that are compared with the same few drops.
BLOCK = 1 << 10


def sequence_keys(deliveries: DataFrame, with_month: bool = True) -> DataFrame:
    """Distinct (year, doc_number), with the greatest month of doc_date for that number
    when ``with_month``.  Copies of a number collapse map-side, before the shuffle."""
    keys = (deliveries
            .select(F.year("doc_date").alias("year"), "doc_number",
                    F.month("doc_date").alias("month"))
            .filter(F.col("year").isNotNull() & F.col("doc_number").isNotNull()))
    if with_month:
        return keys.groupBy("year", "doc_number").agg(F.max("month").alias("month"))
    return keys.select("year", "doc_number").distinct()


def sequence_bounds(deliveries: DataFrame) -> DataFrame:
    """year, min_number, max_number, rows (repeated rows count)."""
    return (deliveries.select(F.year("doc_date").alias("year"), "doc_number")
            .filter(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.min("doc_number").alias("min_number"), F.max("doc_number").alias("max_number"),
                 F.count(F.lit(1)).alias("rows")))


def _successors(keys: DataFrame, with_month: bool = True) -> DataFrame:
    """Each present number with the next present number of its year (NULL for the last)
    and, when ``with_month``, the greatest month among numbers up to and including it."""
    bucketed = keys.withColumn("bucket", F.floor(F.col("doc_number") / BUCKET).cast("int"))
    in_bucket = Window.partitionBy("year", "bucket").orderBy("doc_number")
    local = bucketed.withColumn("next_local", F.lead("doc_number").over(in_bucket))
    edge_aggs = [F.min("doc_number").alias("first_number")]
    if with_month:
        local = local.withColumn("month_local", F.max("month").over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        edge_aggs.append(F.max("month").alias("bucket_month"))
    across = Window.partitionBy("year").orderBy("bucket")
    # Summaries come from the windowed rows, which are already clustered by (year,
    # bucket): the aggregation reuses that partitioning instead of shuffling the keys.
    edges = (local.groupBy("year", "bucket").agg(*edge_aggs)
             .withColumn("next_bucket_first", F.lead("first_number").over(across)))
    if with_month:
        edges = edges.withColumn("month_before", F.max("bucket_month").over(
            across.rowsBetween(Window.unboundedPreceding, -1)))
    edges = edges.drop("first_number", "bucket_month")
    joined = local.join(edges, ["year", "bucket"])
    cols = ["year", "doc_number",
            F.coalesce("next_local", "next_bucket_first").alias("next_number")]
    if with_month:
        cols.append(F.greatest("month_local", F.coalesce("month_before", F.lit(0)))
                    .alias("month_upto"))
    return joined.select(*cols)


def gap_ranges(deliveries: DataFrame, with_month: bool = True) -> DataFrame:
    """Maximal runs of missing numbers inside each year's range:
    year, first_number, last_number, missing and, when ``with_month``, month (the latest
    month of the year's lower-numbered documents, shared by the whole run)."""
    succ = _successors(sequence_keys(deliveries, with_month), with_month)
    gaps = succ.filter(F.col("next_number") - F.col("doc_number") > 1)
    cols = ["year",
            (F.col("doc_number") + 1).cast("int").alias("first_number"),
            (F.col("next_number") - 1).cast("int").alias("last_number"),
            (F.col("next_number").cast("long") - F.col("doc_number") - 1).alias("missing")]
    if with_month:
        cols.append(F.col("month_upto").cast("int").alias("month"))
    return gaps.select(*cols)


def expand_ranges(ranges: DataFrame) -> DataFrame:
    """One row per number of each (year, first_number..last_number, ...) range.

    Ranges are first cut into chunks of at most ``CHUNK`` numbers and the chunks are
    spread over tasks, so a very wide range is expanded in parallel."""
    chunk_starts = F.sequence(F.col("first_number").cast("long"),
                              F.col("last_number").cast("long"), F.lit(CHUNK).cast("long"))
    chunks = (ranges.withColumn("chunk_start", F.explode(chunk_starts))
              .withColumn("chunk_end", F.least(F.col("chunk_start") + CHUNK - 1,
                                               F.col("last_number").cast("long"))))
    spread = chunks.repartition("year", "chunk_start")
    numbers = (spread.withColumn("_n", F.explode(F.sequence("chunk_start", "chunk_end")))
               .withColumn("doc_number", F.col("_n").cast("int")))
    return numbers.drop("_n", "chunk_start", "chunk_end", "first_number", "last_number",
                        "missing")


def number_series(deliveries: DataFrame) -> DataFrame:
    """year, doc_number for every number between each year's least and greatest."""
    bounds = sequence_bounds(deliveries).select(
        "year", F.col("min_number").alias("first_number"),
        F.col("max_number").alias("last_number"))
    return expand_ranges(bounds).select("year", "doc_number")


def sequence_gaps(deliveries: DataFrame) -> DataFrame:
    """year, doc_number for every number missing strictly inside its year's range."""
    return expand_ranges(gap_ranges(deliveries, with_month=False)).select("year", "doc_number")


def gap_month(deliveries: DataFrame) -> DataFrame:
    """year, doc_number, month: the greatest month among the year's lower numbers."""
    return expand_ranges(gap_ranges(deliveries)).select("year", "doc_number", "month")


def discarded_keys(open_discards: DataFrame) -> DataFrame:
    """Distinct (year, doc_number) named by open discards with a readable number and date."""
    return (open_discards
            .select(F.year("doc_date").alias("year"), "doc_number")
            .filter(F.col("year").isNotNull() & F.col("doc_number").isNotNull())
            .distinct())


def missing_numbers(deliveries: DataFrame, open_discards: DataFrame) -> DataFrame:
    """doc_number, year, month, discarded: every gap once, flagged when an open discard
    of the same number and year explains it."""
    gaps = gap_month(deliveries)
    flagged = discarded_keys(open_discards).withColumn("discarded", F.lit(True))
    return (gaps.join(flagged, ["year", "doc_number"], "left")
            .select("doc_number", "year", "month",
                    F.coalesce("discarded", F.lit(False)).alias("discarded")))


def explain_gaps(deliveries: DataFrame, open_discards: DataFrame) -> DataFrame:
    return missing_numbers(deliveries, open_discards).select("year", "doc_number", "discarded")


def gap_text(doc_number, year):
    return F.format_string("Found gap for doc number %d of year %d", doc_number, year)


def new_gap_alerts(deliveries: DataFrame, open_discards: DataFrame,
                   open_gaps: DataFrame) -> DataFrame:
    """kind 'GAP', text, doc_number, year for each gap not explained by an open discard
    and not already reported by an open gap issue."""
    return alerts_in(gap_ranges(deliveries, with_month=False), open_discards, open_gaps)


def alerts_in(ranges: DataFrame, open_discards: DataFrame, open_gaps: DataFrame) -> DataFrame:
    """Like :func:`new_gap_alerts`, for ranges of missing numbers that are known already."""
    reported = (open_gaps.select("year", "doc_number")
                .filter(F.col("year").isNotNull() & F.col("doc_number").isNotNull()))
    excluded = discarded_keys(open_discards).unionByName(reported)
    gaps = expand_ranges(ranges).join(excluded, ["year", "doc_number"], "left_anti")
    return gaps.select(F.lit("GAP").alias("kind"), gap_text(F.col("doc_number"), F.col("year"))
                       .alias("text"), "doc_number", "year")


def first_inside(ranges: DataFrame) -> DataFrame:
    """From which drop on a number lies inside its year's range: year, block, first_number,
    last_number, since.

    ``ranges`` has the least and greatest number of each year and drop.  What a drop adds to the range
    on either side is cut at multiples of ``BLOCK``, so that a number meets only the drops that added
    something near it, however many there are."""
    upto = Window.partitionBy("year").orderBy("drop")  # a row for each drop at most
    grown = ranges.select("year", "drop", F.min("least").over(upto).alias("least"),
                          F.max("greatest").over(upto).alias("greatest"))
    low, high = F.lag("least").over(upto), F.lag("greatest").over(upto)
    grown = grown.withColumns({"low": low, "high": high})
    least, greatest = F.col("least").cast("long") + 1, F.col("greatest").cast("long") - 1
    below = F.struct(least.alias("first_number"), F.least("low", greatest).alias("last_number"))
    above = F.struct(F.greatest("high", F.col("low") + 1, least).alias("first_number"),
                     greatest.alias("last_number"))
    whole = F.struct(least.alias("first_number"), greatest.alias("last_number"))
    added = F.when(F.col("low").isNull(), F.array(whole)).otherwise(F.array(below, above))
    pieces = (grown.select("year", F.col("drop").alias("since"), F.explode(added).alias("r"))
              .select("year", "since", "r.*").where("first_number <= last_number"))
    blocks = F.sequence(F.floor(F.col("first_number") / BLOCK), F.floor(F.col("last_number") / BLOCK))
    return pieces.withColumn("block", F.explode(blocks))


def gap_alerts_by_drop(deliveries: DataFrame, added: DataFrame, discards: DataFrame,
                       open_gaps: DataFrame, drops: int) -> DataFrame:
    """What :func:`new_gap_alerts` finds after each of several drops, computed together.

    ``added`` holds the records of all drops (doc_number, doc_date, drop from 1 to ``drops``).
    ``discards`` holds the times at which a number is explained: year, doc_number, opened (the drop
    that raised the issue, 0 if it was there before) and closed (NULL: never).

    A number is missing from the drop that extends its year's range beyond it until the drop
    that records it.  It is reported by the first drop in between at which no discard explains
    it, and only once.  Output: kind, text, doc_number, year, drop and filled (a later drop
    records the number)."""
    year, never = F.year("doc_date").alias("year"), F.lit(drops + 1)
    new = added.select(year, "doc_number", "drop")
    known = deliveries.select(year, "doc_number")
    bounds = (known.withColumn("drop", F.lit(0)).unionByName(new).groupBy("year", "drop")
              .agg(F.min("doc_number").alias("least"), F.max("doc_number").alias("greatest")))
    columns = ["doc_number", "doc_date"]
    marks = number_marks(deliveries.select(columns).unionByName(added.select(columns)))
    never_came = expand_ranges(missing_ranges(marks)).withColumn("recorded", F.lit(None).cast("int"))
    came = (new.groupBy("year", "doc_number").agg(F.min("drop").alias("recorded"))
            .join(known, ["year", "doc_number"], "left_anti"))
    missing = (never_came.unionByName(came)
               .withColumn("block", F.floor(F.col("doc_number") / BLOCK))
               .join(first_inside(bounds), ["year", "block"])
               .where("doc_number BETWEEN first_number AND last_number")
               .withColumn("since", F.greatest("since", F.lit(1)))
               .select("year", "doc_number", F.coalesce("recorded", never).alias("until"), "since")
               .where("since < until").join(open_gaps, ["year", "doc_number"], "left_anti"))
    explained = (discards.groupBy("year", "doc_number", "opened")
                 .agg(F.max(F.coalesce("closed", never)).alias("closed"))
                 .groupBy("year", "doc_number")
                 .agg(F.array_sort(F.collect_list(F.struct("opened", "closed"))).alias("times")))
    first = F.aggregate("times", F.col("since"), lambda at, t: F.when(
        (t["opened"] <= at) & (at < t["closed"]), t["closed"]).otherwise(at))
    return (missing.join(explained, ["year", "doc_number"], "left")
            .withColumn("drop", F.coalesce(first, "since")).where("drop < until")
            .select(F.lit("GAP").alias("kind"), gap_text(F.col("doc_number"), F.col("year"))
                    .alias("text"), "doc_number", "year", "drop",
                    (F.col("until") <= drops).alias("filled")))


# Independent DuckDB statements of the same results, over tables registered under their
# names.  Gaps are stated as "series minus present numbers" and months as a correlated
# maximum, unlike the bucketed successor form above.

_BOUNDS_CTE = """
bounds AS (
    SELECT year(doc_date) AS year, min(doc_number) AS min_number,
           max(doc_number) AS max_number, count(*) AS rows
    FROM deliveries WHERE doc_date IS NOT NULL GROUP BY 1
),
series AS (
    SELECT year, CAST(unnest(generate_series(min_number, max_number)) AS INTEGER) AS doc_number
    FROM bounds
),
gaps AS (
    SELECT s.year, s.doc_number FROM series s
    WHERE NOT EXISTS (SELECT 1 FROM deliveries d
                      WHERE year(d.doc_date) = s.year AND d.doc_number = s.doc_number)
),
gap_months AS (
    SELECT g.year, g.doc_number,
           (SELECT CAST(max(month(d.doc_date)) AS INTEGER) FROM deliveries d
            WHERE year(d.doc_date) = g.year AND d.doc_number < g.doc_number) AS month
    FROM gaps g
)"""

SEQUENCE_BOUNDS_SQL = f"WITH {_BOUNDS_CTE} SELECT year, min_number, max_number, rows FROM bounds"

NUMBER_SERIES_SQL = f"WITH {_BOUNDS_CTE} SELECT year, doc_number FROM series"

SEQUENCE_GAPS_SQL = f"WITH {_BOUNDS_CTE} SELECT year, doc_number FROM gaps"

GAP_RANGES_SQL = f"""WITH {_BOUNDS_CTE},
islands AS (
    SELECT year, doc_number,
           doc_number - row_number() OVER (PARTITION BY year ORDER BY doc_number) AS island
    FROM gaps
)
SELECT year, CAST(min(doc_number) AS INTEGER) AS first_number,
       CAST(max(doc_number) AS INTEGER) AS last_number, count(*) AS missing
FROM islands GROUP BY year, island"""

GAP_MONTH_SQL = f"WITH {_BOUNDS_CTE} SELECT year, doc_number, month FROM gap_months"

_DISCARDED_CTE = f""",
open_discards AS ({OPEN_DISCARDS_SQL}),
explained AS (
    SELECT g.year, g.doc_number, g.month,
           EXISTS (SELECT 1 FROM open_discards o
                   WHERE o.doc_number = g.doc_number AND year(o.doc_date) = g.year) AS discarded
    FROM gap_months g
)"""

EXPLAIN_GAPS_SQL = (f"WITH {_BOUNDS_CTE}{_DISCARDED_CTE} "
                    "SELECT year, doc_number, discarded FROM explained")

MISSING_NUMBERS_SQL = (f"WITH {_BOUNDS_CTE}{_DISCARDED_CTE} "
                       "SELECT doc_number, year, month, discarded FROM explained "
                       "ORDER BY year, doc_number")

NEW_GAP_ALERTS_SQL = f"""WITH {_BOUNDS_CTE}{_DISCARDED_CTE},
open_gaps AS ({OPEN_GAPS_SQL})
SELECT 'GAP' AS kind,
       'Found gap for doc number ' || doc_number || ' of year ' || year AS text,
       doc_number, year
FROM explained e
WHERE NOT discarded
  AND NOT EXISTS (SELECT 1 FROM open_gaps o WHERE o.doc_number = e.doc_number AND o.year = e.year)"""
