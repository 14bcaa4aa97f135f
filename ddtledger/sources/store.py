"""The ledger store: stored tables plus the committed deltas of every run.

Layout under ``root`` (a shared folder):

* ``deliveries/``        appended ledger rows, partitioned by year, month (of delivery_date)
                         and batch;
* ``issues/``            appended issues, partitioned by batch;
* ``issue_status/``      (id, is_open) changes of issues, partitioned by batch;
* ``quarantine/``        appended quarantine rows, partitioned by batch;
* ``quarantine_status/`` (id, is_open) changes of quarantine rows, partitioned by batch;
* ``rejected/``          rejected pages for review, partitioned by batch;
* ``outcomes/``          the outcome of every page, partitioned by batch;
* ``delivery_units/``    the unit of each appended ledger row, partitioned by batch;
* ``numbering/``         the marks of the numbers each batch recorded, partitioned by batch;
* ``removed/``           the records that roll-backs removed, partitioned by batch;
* ``reports/daily/``     the totals of each day, partitioned by year and month;
* ``reports/monthly/``   the monthly listing, partitioned by year and month;
* ``reports/trips/``     the side-by-side trips sheet, partitioned by year;
* ``commits/``           one row per committed batch, written last.

A batch writes all its deltas under its own ``batch`` partition with dynamic partition
overwrite, so a retried batch replaces its earlier partial output instead of adding to it,
and only then records its commit.  Readers only see committed batches, so a batch's
writes become visible together.  Updates by id (closing an issue or a quarantine row)
are status rows; the current flag of an id is its latest status.  A removal or a status counts
only for records of earlier batches, so ids may be given again after a roll-back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ddtledger import schemas
from ddtledger.operators import numbering, reports, rollback, totals
from ddtledger.operators.issues import cascade_status, resolve_issues
from ddtledger.plans.ingest import RecordingPass, resumed_pass
from ddtledger.session import cut_lineage, lineage_scope
from ddtledger.sources.tables import read_table

COMMITS = T.StructType([
    T.StructField("batch", T.StringType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("run_start", T.TimestampNTZType(), False),
])
#: year and month say which reports a removed ledger row was in.  A removed run has its number as id.
REMOVED = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
#: ``whole`` marks cover the entire ledger and replace those of earlier batches.
MARKS = T.StructType([*numbering.MARKS.fields, T.StructField("whole", T.BooleanType(), False)])
SEQ = T.StructField("_seq", T.LongType(), False)
NO_RUN = dt.datetime(1970, 1, 1)
STATUS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("is_open", T.BooleanType(), False),
    T.StructField("batch", T.StringType(), False),
])


@dataclass
class LedgerStore:
    """Committed state = the base tables in ``base`` + committed deltas under ``root``."""

    spark: SparkSession
    base: str
    root: str

    # -- reading --------------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        return path.getFileSystem(conf).exists(path)

    def commits(self) -> DataFrame:
        """One small row for each run.  Joins broadcast it, so that scans skip the partitions of
        other batches: a retry replaces their files while it runs."""
        if not self._exists("commits"):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(self._path("commits"))

    def committed(self, batch: str) -> bool:
        return not self.commits().filter(F.col("batch") == batch).isEmpty()

    def _delta(self, name: str, schema: T.StructType, partitions: tuple[str, ...] = (),
               where: Column | None = None) -> DataFrame:
        """Committed rows of a delta folder with the number of their batch, ``_seq``, in place of
        partition columns; ``where`` may name these, so that other partitions are not read."""
        if not self._exists(name):
            return self.spark.createDataFrame([], T.StructType([*schema.fields, SEQ]))
        stored = T.StructType(
            [f for f in schema.fields if f.name not in partitions]
            + [T.StructField(p, T.IntegerType()) for p in partitions]
            + [T.StructField("batch", T.StringType())])
        rows = self.spark.read.schema(stored).parquet(self._path(name))
        rows = rows if where is None else rows.where(where)
        rows = rows.join(F.broadcast(self.commits().select("batch", F.col("seq").alias("_seq"))), "batch")
        return rows.select([F.col(f.name).cast(f.dataType) for f in [*schema.fields, SEQ]])

    def _table(self, name: str, partitions: tuple[str, ...] = (), where: Column | None = None,
               key: str = "id") -> DataFrame:
        """The rows of a base table and its committed deltas that no roll-back removed."""
        base = read_table(self.spark, self.base, name).withColumn("_seq", F.lit(0).cast("long"))
        delta = self._delta(name, schemas.TABLES[name], partitions, where)
        removed_from = "deliveries" if name == "delivery_units" else name
        return self._remaining(base.unionByName(delta), removed_from, key)

    def _remaining(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """``rows`` without those that a later batch removed."""
        if not self._exists("removed"):
            return rows
        removed = (self._delta("removed", REMOVED).where(F.col("table_name") == name)
                   .groupBy(F.col("id").alias("_id")).agg(F.max("_seq").alias("_removed")))
        return (rows.join(removed, F.col(key) == F.col("_id"), "left")
                .where(F.col("_removed").isNull() | (F.col("_removed") < F.col("_seq")))
                .drop("_id", "_removed"))

    def _with_status(self, rows: DataFrame, status_name: str) -> DataFrame:
        """Apply the latest committed status of each id."""
        if not self._exists(status_name):
            return rows.drop("_seq")
        status = (self.spark.read.schema(STATUS).parquet(self._path(status_name))
                  .join(F.broadcast(self.commits().select("batch", "seq")), "batch")
                  .groupBy("id").agg(F.max_by("is_open", "seq").alias("_status"),
                                     F.max("seq").alias("_changed")))
        own = F.when(F.col("_changed") >= F.col("_seq"), F.col("_status"))
        return (rows.join(status, "id", "left").withColumn("is_open", F.coalesce(own, "is_open"))
                .drop("_status", "_changed", "_seq"))

    def deliveries(self) -> DataFrame:
        return self._table("deliveries", ("year", "month")).drop("_seq")

    def deliveries_in(self, months: DataFrame) -> DataFrame:
        """Ledger rows delivered in ``months`` (year, month); only partitions between the first and
        the last of them are read."""
        number = F.col("year") * 12 + F.col("month")
        span = months.agg(F.min(number).alias("first"), F.max(number).alias("last")).first()
        near = (number >= F.lit(span["first"])) & (number <= F.lit(span["last"]))
        return reports.in_months(self._table("deliveries", ("year", "month"), near).drop("_seq"), months)

    def issues(self) -> DataFrame:
        return self._with_status(self._table("issues"), "issue_status")

    def quarantine(self) -> DataFrame:
        return self._with_status(self._table("quarantine"), "quarantine_status")

    def units(self) -> DataFrame:
        return self._table("delivery_units", key="delivery_id").drop("_seq")

    def fleet(self) -> DataFrame:
        return read_table(self.spark, self.base, "fleet")

    def marks(self) -> DataFrame | None:
        """The marks of all recorded numbers, or None if no batch has stored them yet."""
        rows = self._delta("numbering", MARKS)
        first = rows.where("whole").agg(F.max("_seq")).first()[0]
        return None if first is None else numbering.merged(rows.where(F.col("_seq") >= first))

    def outcomes(self) -> DataFrame:
        """What became of each page, without the runs taken back."""
        schema = T.StructType([T.StructField(n, t) for n, t in [
            ("path", T.StringType()), ("source", T.StringType()), ("page", T.IntegerType()),
            ("outcome", T.StringType()), ("reason", T.StringType())]])
        return self._remaining(self._delta("outcomes", schema), "runs", "_seq").drop("_seq")

    def state(self) -> dict[str, DataFrame]:
        return {"deliveries": self.deliveries(), "issues": self.issues(),
                "quarantine": self.quarantine(), "fleet": self.fleet(), "marks": self.marks()}

    # -- writing ----------------------------------------------------------------------

    def _write(self, df: DataFrame, name: str, batch: str, partition_by: list[str]) -> None:
        (df.withColumn("batch", F.lit(batch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, "batch").parquet(self._path(name)))

    def _status(self, ids: DataFrame, is_open: bool) -> DataFrame:
        return ids.select(F.col("id").cast("long"), F.lit(is_open).alias("is_open"))

    def _publish(self, batch: str, run_start: dt.datetime) -> None:
        """Record the commit of a batch under the next number: later batches win."""
        last = self.commits().agg(F.max("seq")).first()[0] or 0
        marker = self.spark.createDataFrame([(batch, last + 1, run_start)], COMMITS)
        marker.coalesce(1).write.mode("append").parquet(self._path("commits"))

    def commit_run(self, run: RecordingPass, batch: str, checked: bool = False) -> None:
        """Write every delta of ``run`` under ``batch``, then publish the commit.

        Safe to call again after a failure anywhere: each write replaces the batch's
        partitions, and the commit row is written last.  A committed batch is skipped
        (``checked`` says the caller has just looked).  The shared intermediates are
        materialised first; the independent writes then run as concurrent Spark jobs."""
        if not checked and self.committed(batch):
            return
        for shared in ("decisions", "new_rows", "closed_quarantine", "closed_issue_ids"):
            getattr(run, shared)
        ledger = run.ledger_rows.select(*[f.name for f in schemas.DELIVERIES.fields])
        ledger = (ledger.withColumn("year", F.year("delivery_date"))
                  .withColumn("month", F.month("delivery_date")))
        writes = [
            (ledger, "deliveries", ["year", "month"]),
            (run.new_units, "delivery_units", []),
            (run.issue_append(), "issues", []),
            (self._status(run.closed_issue_ids, False), "issue_status", []),
            (run.quarantine_append(), "quarantine", []),
            (self._status(run.closed_quarantine, False), "quarantine_status", []),
            (run.rejected_page_export(), "rejected", []),
            (run.outcome_rows(), "outcomes", []),
            (run.marks_after.withColumn("whole", F.lit(True)) if run.marks is None else
             numbering.number_marks(run.kept).withColumn("whole", F.lit(False)), "numbering", []),
        ]
        self._write_all(writes, batch)
        self._publish(batch, run.run_start)

    def _write_all(self, writes: list[tuple[DataFrame, str, list[str]]], batch: str) -> None:
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            done = [pool.submit(self._write, df, name, batch, parts) for df, name, parts in writes]
            for future in done:
                future.result()

    def record_status(self, table: str, changes: DataFrame, batch: str) -> None:
        """Commit (id, is_open) changes of ``issues`` or ``quarantine`` as one batch: an
        update by id, visible through :meth:`issues` / :meth:`quarantine` once committed.
        Used for closing filled gaps (resolve_issues) and copying issue states to
        quarantine rows (cascade_status)."""
        if self.committed(batch):
            return
        name = {"issues": "issue_status", "quarantine": "quarantine_status"}[table]
        self._write(changes.select(F.col("id").cast("long"), F.col("is_open").cast("boolean")),
                    name, batch, [])
        self._publish(batch, NO_RUN)

    def resolve_filled_gaps(self, batch: str) -> None:
        """Close the open gap issues whose number has reached the ledger."""
        was_open = self.issues().filter("is_open").select("id")
        closed = resolve_issues(self.issues(), self.deliveries()).filter(~F.col("is_open"))
        self.record_status("issues", closed.join(was_open, "id", "left_semi"), batch)

    def cascade_quarantine_status(self, batch: str) -> None:
        """Give quarantine rows the open flag of the issue they belong to."""
        changed = cascade_status(self.quarantine(), self.issues()).filter("changed")
        self.record_status("quarantine", changed, batch)

    def roll_back(self, since: dt.datetime, batch: str) -> None:
        """Take back all runs started at or after ``since``, then rebuild the reports of the months
        that lose rows.  All changes become visible with the commit of ``batch``.

        The next run takes the files again, under a batch name of its own."""
        with lineage_scope(self.spark):
            if not self.committed(batch):
                ledger = self.deliveries()
                changes = cut_lineage(rollback.roll_back_runs(ledger, self.issues(), self.quarantine(),
                                                              since))
                gone = changes.where("action = 'remove'").select("table_name", "id")
                months = ledger.select(F.lit("deliveries").alias("table_name"), "id",
                                       F.year("delivery_date").alias("year"),
                                       F.month("delivery_date").alias("month"))
                runs = (self.commits().where(F.col("run_start") >= F.lit(since).cast("timestamp_ntz"))
                        .select(F.lit("runs").alias("table_name"), F.col("seq").alias("id")))
                kept = ledger.join(gone.where("table_name = 'deliveries'"), "id", "left_anti")
                reopened = changes.where("action = 'reopen'")
                self._write_all([
                    (gone.join(months, ["table_name", "id"], "left")
                     .unionByName(runs, allowMissingColumns=True), "removed", []),
                    (self._status(reopened.where("table_name = 'issues'"), True), "issue_status", []),
                    (self._status(reopened.where("table_name = 'quarantine'"), True),
                     "quarantine_status", []),
                    (numbering.number_marks(kept).withColumn("whole", F.lit(True)), "numbering", []),
                ], batch)
                self._publish(batch, NO_RUN)
            self.refresh_reports(batch)

    def refresh_reports(self, batch: str) -> None:
        """Rewrite the listing and the daily totals of the months in which a committed batch added
        or removed ledger rows, from the committed ledger."""
        months = None
        for name in ("deliveries", "removed"):
            if self._exists(name):
                rows = (self.spark.read.schema("year int, month int, batch string")
                        .parquet(self._path(name)).where((F.col("batch") == batch) & F.col("year").isNotNull())
                        .select("year", "month"))
                months = rows if months is None else months.unionByName(rows)
        if months is None or months.isEmpty():
            return
        months = months.distinct()
        rows = self.deliveries_in(months)
        listing, days = reports.monthly_listing(rows), totals.daily_totals(rows, self.units())
        write_monthly_report(listing, self._path("reports/monthly"))
        write_daily_totals(days, self._path("reports/daily"))
        for year, month in months.join(listing, ["year", "month"], "left_anti").collect():
            for report, name in ((listing, "monthly"), (days, "daily")):
                part = f"reports/{name}/year={year}/month={month}"
                if self._exists(part):  # an empty file in place of the rows that are gone
                    (report.where("false").drop("year", "month").write.mode("overwrite")
                     .parquet(self._path(part)))


def write_monthly_report(listing: DataFrame, path: str) -> None:
    """Write (year, month, ...) rows, replacing exactly the months present in ``listing``;
    other months' partitions stay as they are.  Range partitioning on (year, month,
    number) lets a busy month be written by several tasks, each file sorted by number."""
    (listing.repartitionByRange("year", "month", "doc_number")
     .sortWithinPartitions("year", "month", "doc_number")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def write_daily_totals(days: DataFrame, path: str) -> None:
    """Write (year, month, day, ...) rows, replacing exactly the months present in ``days``."""
    (days.repartition("year", "month").sortWithinPartitions("year", "month", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def write_trips_report(trips: DataFrame, path: str) -> None:
    """Write one partition per year that has trips; a rewritten year replaces its own.
    A year's rows are range-split over tasks, so few years still use many writers."""
    (trips.repartitionByRange("year", "n").sortWithinPartitions("year", "n")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(path))


def write_text_export(formatted: DataFrame, path: str) -> None:
    """Delimited text files with one header line of column names; an empty value is
    written as nothing between the delimiters."""
    (formatted.write.mode("overwrite").option("header", True).option("emptyValue", "")
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def run_batch(store: LedgerStore, inbox: DataFrame, run_start: dt.datetime, batch: str) -> bool:
    """One committed recording pass of ``inbox``, see :func:`commit_pass`."""
    def record(state: dict[str, DataFrame]) -> RecordingPass:
        return RecordingPass(inbox, run_start=run_start, **state)

    return commit_pass(store, record, batch)


def resume_batch(store: LedgerStore, inbox: DataFrame, run_start: dt.datetime, batch: str) -> bool:
    """Like :func:`run_batch`, taking along the files that a stopped run left claimed.  Once
    committed, these files have outcomes, and no later run takes them again."""
    def record(state: dict[str, DataFrame]) -> RecordingPass:
        done = store.outcomes().select("path").where(F.col("path").endswith(".recording")).distinct()
        return resumed_pass(inbox.join(done, "path", "left_anti"), run_start=run_start, **state)

    return commit_pass(store, record, batch)


def commit_pass(store: LedgerStore, record: Callable[[dict[str, DataFrame]], RecordingPass],
                batch: str) -> bool:
    """Commit what ``record`` makes of the store's state (deliveries, issues, quarantine, fleet),
    then refresh the touched monthly report partitions.  The pass's own intermediate tables are
    removed once the batch is committed.  Returns False when the batch was already committed;
    its months are then refreshed all the same, as an earlier run may have stopped in between."""
    fresh = not store.committed(batch)
    with lineage_scope(store.spark):
        if fresh:
            store.commit_run(record(store.state()), batch, checked=True)
        store.refresh_reports(batch)
    return fresh
