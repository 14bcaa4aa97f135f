"""Reports over the ledger: the monthly overview, day calendars and vehicles' trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.operators.ranking import positions

OVERVIEW_COLUMNS = ["doc_number", "doc_date", "company", "site", "quantity",
                    "delivery_date", "plate"]


def monthly_overview(deliveries: DataFrame, year: int, month: int) -> DataFrame:
    """The seven overview columns of one month of delivery_date, ordered by number.

    The filter is a date range on delivery_date, so it reaches the Parquet scan (and
    prunes year/month partitions of a partitioned ledger)."""
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    rows = deliveries.filter((F.col("delivery_date") >= first)
                             & (F.col("delivery_date") < F.add_months(first, 1)))
    return rows.select(*OVERVIEW_COLUMNS).orderBy("doc_number")


def monthly_listing(deliveries: DataFrame) -> DataFrame:
    """year, month of delivery_date and the seven overview columns, one row per ledger row."""
    return deliveries.select(F.year("delivery_date").alias("year"),
                             F.month("delivery_date").alias("month"), *OVERVIEW_COLUMNS)


def in_months(deliveries: DataFrame, months: DataFrame) -> DataFrame:
    """Ledger rows whose delivery_date falls in one of ``months`` (year, month).

    The first and last of the months bound delivery_date, which lets the scan skip files and
    row groups outside them; a semi join then selects the months themselves."""
    wanted = months.select("year", "month").distinct()
    first = F.make_date("year", "month", F.lit(1))
    span = wanted.agg(F.min(first).alias("first"), F.add_months(F.max(first), 1).alias("end")).first()
    if span["first"] is None:
        return deliveries.limit(0)
    near = deliveries.filter((F.col("delivery_date") >= F.lit(span["first"]))
                             & (F.col("delivery_date") < F.lit(span["end"])))
    listed = wanted.select(F.col("year").alias("_year"), F.col("month").alias("_month"))
    return near.join(listed, (F.year("delivery_date") == F.col("_year"))
                     & (F.month("delivery_date") == F.col("_month")), "left_semi")


def monthly_report(deliveries: DataFrame) -> DataFrame:
    """The listing clustered by month and sorted by number inside each task: ready to be
    written with ``partitionBy('year', 'month')``."""
    listing = monthly_listing(deliveries)
    return (listing.repartitionByRange("year", "month", "doc_number")
            .sortWithinPartitions("year", "month", "doc_number"))


def touched_months(deliveries: DataFrame, day=None) -> DataFrame:
    """Distinct (year, month) of doc_date among rows recorded on ``day``; by default the
    calendar day of the latest recorded_at (a one-row aggregate joined back, so nothing
    passes through the Spark driver)."""
    recorded = deliveries.select("doc_date", F.to_date("recorded_at").alias("recorded_day"))
    if day is None:
        target = deliveries.agg(F.to_date(F.max("recorded_at")).alias("recorded_day"))
    else:
        target = deliveries.sparkSession.range(1).select(
            F.lit(day).cast("date").alias("recorded_day"))
    return (recorded.join(F.broadcast(target), "recorded_day", "left_semi")
            .select(F.year("doc_date").alias("year"), F.month("doc_date").alias("month"))
            .distinct())


def month_calendar(months: DataFrame) -> DataFrame:
    """year, month, day for every calendar day of each (year, month) given."""
    first = F.make_date("year", "month", F.lit(1))
    return (months.select("year", "month").distinct()
            .select("year", "month",
                    F.explode(F.sequence(first, F.last_day(first))).alias("day")))


def number_trips(deliveries: DataFrame) -> DataFrame:
    """id, year (of doc_date), plate, n: each vehicle's trips numbered within a year by
    delivery date, then site (binary order), number, type and id.

    Positions are computed with a distributed sort, so one busy vehicle does not end up
    in a single task."""
    trips = deliveries.select("id", F.year("doc_date").alias("year"), "plate",
                              "delivery_date", "site", "doc_number", "doc_type")
    numbered = positions(trips, ["year", "plate"],
                         ["delivery_date", "site", "doc_number", "doc_type", "id"], name="n")
    return numbered.select("id", "year", "plate", F.col("n").cast("int").alias("n"),
                           "delivery_date", "site")


def lead_plates(fleet: DataFrame) -> list[str | None]:
    """The fleet plates with priority 1 and 2 (None where absent): two scalars read from
    the bounded fleet table."""
    found = {r.priority: r.plate for r in
             fleet.filter(F.col("priority").isin(1, 2)).select("priority", "plate").collect()}
    return [found.get(1), found.get(2)]


def align_trips(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """year, n, date_1, site_1, site_2, date_2: the n-th trips of the two lead vehicles
    side by side; the side with fewer trips is NULL.

    Only the two vehicles' rows are numbered; the sides are paired with one full outer
    join on (year, n)."""
    plates = lead_plates(fleet)
    rows = deliveries.filter(F.col("plate").isin([p for p in plates if p is not None]))
    numbered = number_trips(rows)
    one = numbered.filter(F.col("plate") == F.lit(plates[0])).select(
        "year", "n", F.col("delivery_date").alias("date_1"), F.col("site").alias("site_1"))
    two = numbered.filter(F.col("plate") == F.lit(plates[1])).select(
        "year", "n", F.col("delivery_date").alias("date_2"), F.col("site").alias("site_2"))
    return (one.join(two, ["year", "n"], "full_outer")
            .select("year", "n", "date_1", "site_1", "site_2", "date_2"))


def fleet_trips(deliveries: DataFrame, fleet: DataFrame, vehicles: int = 4) -> DataFrame:
    """The n-th trips of the first ``vehicles`` fleet plates (by priority) side by side:
    year, n, then date_k and site_k for k = 1..vehicles (NULL where a vehicle has fewer
    trips).  One pivot on the vehicle's rank replaces a chain of outer joins."""
    ranked = (fleet.filter(F.col("priority").isNotNull())
              .select("plate", "priority").orderBy("priority").limit(vehicles).collect())
    rank_of = {r.plate: k for k, r in enumerate(ranked, start=1)}
    if not rank_of:
        return deliveries.sparkSession.createDataFrame(
            [], "year int, n int" + "".join(f", date_{k} date, site_{k} string"
                                            for k in range(1, vehicles + 1)))
    rows = deliveries.filter(F.col("plate").isin(list(rank_of)))
    numbered = number_trips(rows)
    rank = F.create_map(*[x for p, k in rank_of.items() for x in (F.lit(p), F.lit(k))])
    pivoted = (numbered.withColumn("k", rank[F.col("plate")])
               .groupBy("year", "n").pivot("k", list(range(1, vehicles + 1)))
               .agg(F.first("delivery_date").alias("date"), F.first("site").alias("site")))
    cols = []
    for k in range(1, vehicles + 1):
        cols += [F.col(f"{k}_date").alias(f"date_{k}"), F.col(f"{k}_site").alias(f"site_{k}")]
    return pivoted.select("year", "n", *cols)


def vehicle_month_summary(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """plate, year, month (of delivery_date), trips, quantity (sum, litres and kilograms
    together as the ledger keeps them), in_fleet - one row per vehicle and month, hired
    vehicles included.  The aggregation combines map-side, so a busy vehicle costs no
    more than a quiet one; the bounded fleet is broadcast after its size check."""
    known = fleet.select("plate", F.lit(True).alias("_known"))
    per_month = (deliveries
                 .select("plate", F.year("delivery_date").alias("year"),
                         F.month("delivery_date").alias("month"), "quantity")
                 .groupBy("plate", "year", "month")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.sum("quantity").alias("quantity")))
    return (per_month.join(known, "plate", "left")
            .select("plate", "year", "month", "trips", "quantity",
                    F.col("_known").isNotNull().alias("in_fleet")))


def trips_report(deliveries: DataFrame, fleet: DataFrame) -> DataFrame:
    """The aligned trips with an always-NULL spacer between the sides, sorted by n
    inside each year: ready to be written with ``partitionBy('year')``."""
    aligned = align_trips(deliveries, fleet)
    return (aligned.select("year", "n", "date_1", "site_1",
                           F.lit(None).cast("string").alias("spacer"), "site_2", "date_2")
            .repartitionByRange("year", "n").sortWithinPartitions("year", "n"))


# Independent DuckDB statements of the same results.

MONTHLY_OVERVIEW_SQL = """
SELECT doc_number, doc_date, company, site, quantity, delivery_date, plate
FROM deliveries
WHERE year(delivery_date) = 2024 AND month(delivery_date) = 6
ORDER BY doc_number"""

MONTHLY_REPORT_SQL = """
SELECT CAST(year(delivery_date) AS INTEGER) AS year, CAST(month(delivery_date) AS INTEGER) AS month,
       doc_number, doc_date, company, site, quantity, delivery_date, plate
FROM deliveries"""

TOUCHED_MONTHS_SQL = """
SELECT DISTINCT CAST(year(doc_date) AS INTEGER) AS year, CAST(month(doc_date) AS INTEGER) AS month
FROM deliveries
WHERE CAST(recorded_at AS DATE) = (SELECT CAST(max(recorded_at) AS DATE) FROM deliveries)"""

MONTH_CALENDAR_SQL = """
WITH months AS (
    SELECT DISTINCT year(delivery_date) AS year, month(delivery_date) AS month
    FROM deliveries WHERE delivery_date IS NOT NULL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(unnest(generate_series(make_date(year, month, 1),
                                   last_day(make_date(year, month, 1)),
                                   INTERVAL 1 DAY)) AS DATE) AS day
FROM months"""

_TRIPS_CTE = """
trips AS (
    SELECT id, CAST(year(doc_date) AS INTEGER) AS year, plate, delivery_date, site,
           CAST(row_number() OVER (PARTITION BY year(doc_date), plate
                                   ORDER BY delivery_date, site, doc_number, doc_type, id)
                AS INTEGER) AS n
    FROM deliveries
)"""

NUMBER_TRIPS_SQL = f"WITH {_TRIPS_CTE} SELECT id, year, plate, n FROM trips"

_ALIGN_SQL = f"""WITH {_TRIPS_CTE},
one AS (SELECT t.* FROM trips t JOIN fleet f ON f.plate = t.plate AND f.priority = 1),
two AS (SELECT t.* FROM trips t JOIN fleet f ON f.plate = t.plate AND f.priority = 2),
aligned AS (
    SELECT coalesce(one.year, two.year) AS year, coalesce(one.n, two.n) AS n,
           one.delivery_date AS date_1, one.site AS site_1,
           two.site AS site_2, two.delivery_date AS date_2
    FROM one FULL OUTER JOIN two ON one.year = two.year AND one.n = two.n
)"""

ALIGN_TRIPS_SQL = f"{_ALIGN_SQL} SELECT year, n, date_1, site_1, site_2, date_2 FROM aligned"

TRIPS_REPORT_SQL = (f"{_ALIGN_SQL} SELECT year, n, date_1, site_1, CAST(NULL AS VARCHAR) AS spacer,"
                    " site_2, date_2 FROM aligned ORDER BY year, n")

VEHICLE_MONTH_SUMMARY_SQL = """
SELECT d.plate, CAST(year(d.delivery_date) AS INTEGER) AS year,
       CAST(month(d.delivery_date) AS INTEGER) AS month, count(*) AS trips,
       sum(d.quantity) AS quantity,
       EXISTS (SELECT 1 FROM fleet f WHERE f.plate = d.plate) AS in_fleet
FROM deliveries d
GROUP BY d.plate, year(d.delivery_date), month(d.delivery_date)"""

DISPLAY_VALUES_SQL = """
SELECT id, CAST(doc_number AS VARCHAR) AS number_text, strftime(doc_date, '%d/%m') AS doc_date_text,
       company, site, format('{:,}', quantity) AS quantity_text,
       strftime(delivery_date, '%d/%m') AS delivery_date_text, plate
FROM deliveries"""

FORMATTED_EXPORT_SQL = """
SELECT coalesce(format('{:,}', id), '') AS id,
       coalesce(format('{:,}', doc_number), '') AS doc_number,
       coalesce(doc_type, '') AS doc_type,
       coalesce(strftime(doc_date, '%d/%m/%Y'), '') AS doc_date,
       coalesce(company, '') AS company, coalesce(site, '') AS site,
       coalesce(format('{:,}', quantity), '') AS quantity,
       coalesce(strftime(delivery_date, '%d/%m/%Y'), '') AS delivery_date,
       coalesce(plate, '') AS plate, coalesce(driver, '') AS driver,
       coalesce(source, '') AS source, coalesce(format('{:,}', page), '') AS page,
       coalesce(strftime(recorded_at, '%d/%m/%Y %-H:%M:%S'), '') AS recorded_at
FROM deliveries"""
