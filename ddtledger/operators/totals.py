"""Delivered quantities by unit: totals per day and statements per customer.

The ledger keeps a quantity without its unit; ``delivery_units`` names the unit of each ledger
row.  Litres and kilograms are never converted.  What has no unit, or another one, is
``unassigned``, so that the three sums always add up to the ledger's quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.operators.reports import month_calendar

SUMS = ["litres", "kilograms", "unassigned"]


def by_unit(rows: DataFrame) -> DataFrame:
    """``rows`` with their quantity under the name of their unit, and 0 under the others."""
    name = F.when(F.col("unit") == "L", "litres").when(F.col("unit") == "KG", "kilograms")
    return rows.select("*", *[
        F.when(F.coalesce(name, F.lit("unassigned")) == s, F.col("quantity").cast("long"))
        .otherwise(0).alias(s) for s in SUMS])


def with_quantities(deliveries: DataFrame, units: DataFrame) -> DataFrame:
    """Ledger rows with their quantities by unit."""
    unit = units.groupBy(F.col("delivery_id").alias("id")).agg(F.max("unit").alias("unit"))
    return by_unit(deliveries.join(unit, "id", "left"))


def _sums() -> list[Column]:
    return [F.sum(s).alias(s) for s in SUMS]


def daily_sums(rows: DataFrame) -> DataFrame:
    """year, month, day, litres, kilograms, unassigned for every calendar day of each month with a
    delivery; ``rows`` has delivery_date and the quantities by unit."""
    dated = rows.filter(F.col("delivery_date").isNotNull())
    sums = dated.groupBy(F.col("delivery_date").alias("day")).agg(*_sums())
    months = sums.select(F.year("day").alias("year"), F.month("day").alias("month"))
    return (month_calendar(months).join(sums, "day", "left")
            .select("year", "month", "day", *[F.coalesce(s, F.lit(0)).alias(s) for s in SUMS]))


def daily_totals(deliveries: DataFrame, units: DataFrame) -> DataFrame:
    """The sums of each day over the whole ledger; days without deliveries have zeros."""
    return daily_sums(with_quantities(deliveries, units))


def customer_statement(deliveries: DataFrame, units: DataFrame) -> DataFrame:
    """company, year, month (of delivery_date), site, deliveries, litres, kilograms, unassigned:
    one row per site and one for all sites of a company's month, with site NULL.

    The totals are summed from the site rows, so the ledger is aggregated once."""
    month = ["company", "year", "month"]
    sites = (with_quantities(deliveries, units)
             .withColumn("year", F.year("delivery_date")).withColumn("month", F.month("delivery_date"))
             .groupBy(*month, "site").agg(F.count(F.lit(1)).alias("deliveries"), *_sums()))
    totals = (sites.groupBy(*month).agg(F.sum("deliveries").alias("deliveries"), *_sums())
              .withColumn("site", F.lit(None).cast("string")))
    return sites.unionByName(totals)


# Independent DuckDB statements of the same results.

DAILY_TOTALS_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', delivery_date),
                                       last_day(delivery_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT max(delivery_date) AS delivery_date FROM deliveries
          GROUP BY date_trunc('month', delivery_date))
)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, day,
       CAST(coalesce(sum(quantity) FILTER (unit = 'L'), 0) AS BIGINT) AS litres,
       CAST(coalesce(sum(quantity) FILTER (unit = 'KG'), 0) AS BIGINT) AS kilograms,
       CAST(coalesce(sum(quantity) FILTER (coalesce(unit, '') NOT IN ('L', 'KG')), 0) AS BIGINT)
           AS unassigned
FROM days LEFT JOIN deliveries ON delivery_date = day LEFT JOIN delivery_units ON delivery_id = id
GROUP BY day"""

CUSTOMER_STATEMENT_SQL = """
SELECT company, CAST(year(delivery_date) AS INTEGER) AS year,
       CAST(month(delivery_date) AS INTEGER) AS month, site, count(*) AS deliveries,
       CAST(coalesce(sum(quantity) FILTER (unit = 'L'), 0) AS BIGINT) AS litres,
       CAST(coalesce(sum(quantity) FILTER (unit = 'KG'), 0) AS BIGINT) AS kilograms,
       CAST(coalesce(sum(quantity) FILTER (coalesce(unit, '') NOT IN ('L', 'KG')), 0) AS BIGINT)
           AS unassigned
FROM deliveries LEFT JOIN delivery_units ON delivery_id = id
GROUP BY GROUPING SETS ((company, year(delivery_date), month(delivery_date), site),
                        (company, year(delivery_date), month(delivery_date)))"""
