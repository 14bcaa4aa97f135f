"""How complete the document numbering is: by month, and since when numbers were missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ddtledger.operators.sequences import BUCKET, MISSING_NUMBERS_SQL, expand_ranges, missing_numbers


def month_completeness(deliveries: DataFrame, open_discards: DataFrame,
                       quarantine: DataFrame) -> DataFrame:
    """year, month, recorded, missing, explained, quarantined, complete per document month.

    Missing numbers count in the month that the numbering audit places them in.  Open
    quarantine rows without a date stand in a row of their own, without year and month."""
    def counted(rows: DataFrame, **counts) -> DataFrame:
        return rows.groupBy("year", "month").agg(*[c.alias(k) for k, c in counts.items()])

    month = [F.year("doc_date").alias("year"), F.month("doc_date").alias("month")]
    every = F.count(F.lit(1))
    parts = (counted(deliveries.filter(F.col("doc_date").isNotNull()).select(*month), recorded=every)
             .unionByName(counted(missing_numbers(deliveries, open_discards), missing=every,
                                  explained=F.count_if("discarded")), allowMissingColumns=True)
             .unionByName(counted(quarantine.filter("is_open").select(*month), quarantined=every),
                          allowMissingColumns=True))
    sums = parts.groupBy("year", "month").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in ("recorded", "missing", "explained", "quarantined")])
    return sums.withColumn("complete", (F.col("missing") == 0) & (F.col("quarantined") == 0))


def gap_history(deliveries: DataFrame) -> DataFrame:
    """year, doc_number, missing_from, arrived_at of every number that was ever missing: a
    smaller and a larger number of its year had been recorded, but not the number itself.

    A number is missed from the moment when the earliest of all smaller and the earliest of all
    larger numbers are both there.  Both minima are taken inside buckets of numbers and carried
    from bucket to bucket, so no task sorts a whole year."""
    keys = ["year", "bucket"]
    first = (deliveries.filter(F.col("doc_date").isNotNull())
             .groupBy(F.year("doc_date").alias("year"), "doc_number")
             .agg(F.min("recorded_at").alias("arrived_at"))
             .withColumn("bucket", F.floor(F.col("doc_number") / BUCKET).cast("int")))
    inside = Window.partitionBy(*keys).orderBy("doc_number")
    across = Window.partitionBy("year").orderBy("bucket")
    # Larger numbers come first in a descending order: a running minimum reads each row once,
    # while a frame up to the last row is read again for every row.
    inside_down = Window.partitionBy(*keys).orderBy(F.desc("doc_number"))
    across_down = Window.partitionBy("year").orderBy(F.desc("bucket"))
    before = (Window.unboundedPreceding, -1)
    earliest = F.min("arrived_at")
    local = (first.withColumn("above", earliest.over(inside_down.rowsBetween(*before)))
             .withColumn("below", earliest.over(inside.rowsBetween(*before)))
             .withColumn("next_number", F.lead("doc_number").over(inside)))
    edges = (local.groupBy(*keys).agg(earliest.alias("least"), F.min("doc_number").alias("start"))
             .select(*keys, F.min("least").over(across.rowsBetween(*before)).alias("below_all"),
                     F.min("least").over(across_down.rowsBetween(*before)).alias("above_all"),
                     F.lead("start").over(across).alias("next_start")))
    known = local.join(edges, keys).select(
        "year", "doc_number", "arrived_at", F.least("below", "below_all").alias("below"),
        F.least("above", "above_all").alias("above"),
        F.coalesce("next_number", "next_start").alias("next_number"))
    late = (known.filter(F.col("below").isNotNull() & F.col("above").isNotNull())
            .select("year", "doc_number", F.greatest("below", "above").alias("missing_from"),
                    "arrived_at").filter("arrived_at > missing_from"))
    never = expand_ranges(known.filter("next_number > doc_number + 1").select(
        "year", (F.col("doc_number") + 1).alias("first_number"),
        (F.col("next_number") - 1).alias("last_number"),
        F.greatest(F.least("below", "arrived_at"), "above").alias("missing_from")))
    return late.unionByName(never.withColumn("arrived_at", F.lit(None).cast("timestamp_ntz")))


# Independent DuckDB statements of the same results.

MONTH_COMPLETENESS_SQL = f"""
WITH facts AS (
    SELECT year(doc_date) AS year, month(doc_date) AS month, 1 AS r, 0 AS m, 0 AS e, 0 AS q
    FROM deliveries WHERE doc_date IS NOT NULL
    UNION ALL
    SELECT year, month, 0, 1, CAST(discarded AS INTEGER), 0 FROM ({MISSING_NUMBERS_SQL})
    UNION ALL
    SELECT year(doc_date), month(doc_date), 0, 0, 0, 1 FROM quarantine WHERE is_open
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(sum(r) AS BIGINT) AS recorded, CAST(sum(m) AS BIGINT) AS missing,
       CAST(sum(e) AS BIGINT) AS explained, CAST(sum(q) AS BIGINT) AS quarantined,
       sum(m) + sum(q) = 0 AS complete
FROM facts GROUP BY ALL"""

GAP_HISTORY_SQL = """
WITH known AS (
    SELECT year(doc_date) AS year, doc_number, min(recorded_at) AS arrived_at
    FROM deliveries WHERE doc_date IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT year, CAST(unnest(generate_series(min(doc_number), max(doc_number))) AS INTEGER) AS doc_number
    FROM known GROUP BY year
),
missed AS (
    SELECT year, doc_number, arrived_at,
           min(arrived_at) OVER (PARTITION BY year ORDER BY doc_number
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
           min(arrived_at) OVER (PARTITION BY year ORDER BY doc_number
                                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS above
    FROM series LEFT JOIN known USING (year, doc_number)
)
SELECT CAST(year AS INTEGER) AS year, doc_number, greatest(below, above) AS missing_from, arrived_at
FROM missed
WHERE below IS NOT NULL AND above IS NOT NULL
  AND (arrived_at IS NULL OR arrived_at > greatest(below, above))"""
