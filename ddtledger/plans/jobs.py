"""Ready-to-run jobs: each takes a SparkSession and a folder of tables and returns a
DataFrame.  The folder holds ``inbox_files``, ``deliveries``, ``issues``, ``quarantine``
and ``fleet`` as Parquet.  Parameters default to the values a daily run would use and
can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger.functions import display
from ddtledger.operators import (audits, dedup, extract, history, plates, proposals, repair, reports,
                                 rollback, sequences, totals)
from ddtledger.operators import issues as ops_issues
from ddtledger.plans.ingest import RecordingPass, recording_pass, resumed_pass
from ddtledger.sources import inbox as IB
from ddtledger.session import cut_lineage
from ddtledger.sources.tables import read_inbox, read_state, read_table, search

# Start time of the run the jobs below simulate; one value for the whole run.
RUN_START = dt.datetime(2026, 2, 1, 0, 0, 0)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return IB.page_explode(read_inbox(spark, folder))


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted fields of every page, written once to the checkpoint folder: jobs that
    filter on the failure reason would otherwise re-run every pattern inside the filter."""
    return cut_lineage(extract.extract_fields(_pages(spark, folder), keep=("modification_time",)))


def _run(spark: SparkSession, folder: str, run_start: dt.datetime = RUN_START) -> RecordingPass:
    return recording_pass(read_state(spark, folder), run_start)


# -- inbox and extraction ---------------------------------------------------------------

def inbox_scan(spark: SparkSession, folder: str) -> DataFrame:
    return IB.inbox_scan(read_inbox(spark, folder))


def page_explode(spark: SparkSession, folder: str) -> DataFrame:
    return _pages(spark, folder).select("path", "source", "page", "text")


def extract_header(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_header(_pages(spark, folder))


def extract_site(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_site(_pages(spark, folder))


def extract_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_quantity(_pages(spark, folder))


def extract_plate(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_plate(_pages(spark, folder))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    return extract.extract_fields(_pages(spark, folder))


def classify_failure(spark: SparkSession, folder: str) -> DataFrame:
    return extract.classify_failure(_fields(spark, folder))


def stamp_record(spark: SparkSession, folder: str, run_start=RUN_START) -> DataFrame:
    return extract.stamp_record(_fields(spark, folder), run_start)


def page_name(spark: SparkSession, folder: str) -> DataFrame:
    from ddtledger.functions.text import page_name as name
    return _pages(spark, folder).select("path", "page", name(F.col("source"), F.col("page"))
                                        .alias("name"))


def lineage_key(spark: SparkSession, folder: str) -> DataFrame:
    from ddtledger.functions.text import lineage_key as key
    return (inbox_scan(spark, folder).select("source").distinct()
            .select("source", key(F.col("source")).alias("lineage_key")))


def stranded_files(spark: SparkSession, folder: str) -> DataFrame:
    return IB.stranded_files(read_inbox(spark, folder), read_table(spark, folder, "deliveries"))


# -- plates -------------------------------------------------------------------------------

def plate_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return plates.plate_similarity(_fields(spark, folder), read_table(spark, folder, "fleet")
                                   ).select("observed", "fleet_plate", "score")


def correct_plates(spark: SparkSession, folder: str) -> DataFrame:
    corrected = plates.correct_plates(_fields(spark, folder), read_table(spark, folder, "fleet"))
    return corrected.select("path", "page", "observed", "plate", "score", "matched")


def plate_warnings(spark: SparkSession, folder: str) -> DataFrame:
    corrected = plates.correct_plates(_fields(spark, folder), read_table(spark, folder, "fleet"))
    return plates.plate_warnings(corrected)


# -- duplicates and repair ------------------------------------------------------------------

def _clean_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _fields(spark, folder).filter(F.col("reason").isNull())


def first_wins(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.first_wins(_clean_candidates(spark, folder),
                            read_table(spark, folder, "deliveries"))


def reject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    decided = dedup.reject_duplicates(_clean_candidates(spark, folder),
                                      read_table(spark, folder, "deliveries"))
    return decided.select("path", "page", "duplicate", "matched")


def repairable_rows(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repairable_rows(read_table(spark, folder, "quarantine"))


def repair_from_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return repair.repair_from_quarantine(_fields(spark, folder),
                                         read_table(spark, folder, "quarantine"),
                                         read_table(spark, folder, "deliveries"))


def ledger_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean page records and completed quarantine records, before duplicate checks.
    Completed predecessors count whether the stored ledger already holds them or not."""
    run = _run(spark, folder)
    return run.candidates.select("path", "page", "origin", "doc_number", "doc_type", "doc_date",
                                 "company", "site", "quantity", "delivery_date", "plate")


# -- the recording pass -------------------------------------------------------------------

def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).outcome_rows()


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).ledger_append()


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).ledger_rows.select("path", "page", "id")


def issue_log(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).issue_log()


def issue_append(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).issue_append()


def quarantine_append(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).quarantine_append()


def close_filled_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).filled_gaps.select("id", "doc_number", "year")


def gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).gap_alerts.select("kind", "text", "doc_number", "year")


def monthly_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).monthly_report_refresh()


def rejected_page_export(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).rejected_page_export()


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).ingest_summary()


def quarantine_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).quarantine_resolution()


def resume_run(spark: SparkSession, folder: str, run_start=RUN_START) -> DataFrame:
    """Outcome of every page when the run also takes the files that a stopped run left claimed."""
    state = read_state(spark, folder)
    return resumed_pass(state.pop("inbox_files"), run_start=run_start, **state).outcome_rows()


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).duplicate_conflicts()


def daily_totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).daily_totals_refresh(read_table(spark, folder, "delivery_units"))


def numbering_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and block of 1,000 numbers, what is recorded and missing once the run is over."""
    return _run(spark, folder).numbering_summary()


# -- sequences and gaps -----------------------------------------------------------------

def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def sequence_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sequence_bounds(_deliveries(spark, folder))


def number_series(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.number_series(_deliveries(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.sequence_gaps(_deliveries(spark, folder))


def gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.gap_ranges(_deliveries(spark, folder), with_month=False)


def gap_month(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.gap_month(_deliveries(spark, folder))


def _open_discards(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.open_discards(read_table(spark, folder, "issues"))


def explain_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.explain_gaps(_deliveries(spark, folder), _open_discards(spark, folder))


def missing_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return (sequences.missing_numbers(_deliveries(spark, folder), _open_discards(spark, folder))
            .orderBy("year", "doc_number"))


def new_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    issues = read_table(spark, folder, "issues")
    return sequences.new_gap_alerts(_deliveries(spark, folder), ops_issues.open_discards(issues),
                                    ops_issues.open_gaps(issues))


# -- issue log and quarantine maintenance -------------------------------------------------

def open_discards(spark: SparkSession, folder: str) -> DataFrame:
    return _open_discards(spark, folder)


def open_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.open_gaps(read_table(spark, folder, "issues"))


def render_issue(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.render_issue(read_table(spark, folder, "issues"))


def resolve_issues(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.resolve_issues(read_table(spark, folder, "issues"),
                                     _deliveries(spark, folder))


def cascade_status(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.cascade_status(read_table(spark, folder, "quarantine"),
                                     read_table(spark, folder, "issues"))


def orphan_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.orphan_quarantine(read_table(spark, folder, "quarantine"),
                                        read_table(spark, folder, "issues"))


def issue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.issue_backlog(read_table(spark, folder, "issues"))


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return ops_issues.quarantine_backlog(read_table(spark, folder, "quarantine"),
                                         read_table(spark, folder, "issues"))


def quarantine_proposals(spark: SparkSession, folder: str) -> DataFrame:
    return proposals.quarantine_proposals(read_table(spark, folder, "quarantine"),
                                          _deliveries(spark, folder))


def roll_back_runs(spark: SparkSession, folder: str,
                   since: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The records to change to take back all runs since a moment; ``LedgerStore.roll_back``
    applies them."""
    return rollback.roll_back_runs(_deliveries(spark, folder), read_table(spark, folder, "issues"),
                                   read_table(spark, folder, "quarantine"), since)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return audits.check_constraints(_deliveries(spark, folder),
                                    read_table(spark, folder, "quarantine"))


def ledger_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ledger_duplicate_audit(_deliveries(spark, folder))


def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return history.month_completeness(_deliveries(spark, folder), _open_discards(spark, folder),
                                      read_table(spark, folder, "quarantine"))


def gap_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.gap_history(_deliveries(spark, folder))


# -- reports -------------------------------------------------------------------------------

def monthly_overview(spark: SparkSession, folder: str, year: int = 2024,
                     month: int = 6) -> DataFrame:
    return reports.monthly_overview(_deliveries(spark, folder), year, month)


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_report(_deliveries(spark, folder))


def touched_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.touched_months(_deliveries(spark, folder))


def month_calendar(spark: SparkSession, folder: str) -> DataFrame:
    listing = reports.monthly_listing(_deliveries(spark, folder)).filter(F.col("year").isNotNull())
    return reports.month_calendar(listing)


def number_trips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.number_trips(_deliveries(spark, folder)).select("id", "year", "plate", "n")


def align_trips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.align_trips(_deliveries(spark, folder), read_table(spark, folder, "fleet"))


def fleet_trips(spark: SparkSession, folder: str, vehicles: int = 4) -> DataFrame:
    return reports.fleet_trips(_deliveries(spark, folder), read_table(spark, folder, "fleet"),
                               vehicles)


def vehicle_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vehicle_month_summary(_deliveries(spark, folder),
                                         read_table(spark, folder, "fleet"))


def trips_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trips_report(_deliveries(spark, folder), read_table(spark, folder, "fleet"))


def display_values(spark: SparkSession, folder: str) -> DataFrame:
    d = _deliveries(spark, folder)
    return d.select("id", F.col("doc_number").cast("string").alias("number_text"),
                    display.day_month(F.col("doc_date")).alias("doc_date_text"),
                    "company", "site",
                    display.grouped_int(F.col("quantity")).alias("quantity_text"),
                    display.day_month(F.col("delivery_date")).alias("delivery_date_text"),
                    "plate")


def formatted_export(spark: SparkSession, folder: str) -> DataFrame:
    return display.formatted(_deliveries(spark, folder))


def table_export(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """Any table of the folder as display text, ready for ``sources.store.write_text_export``."""
    return display.formatted(spark.read.parquet(f"{folder}/{table}.parquet"))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.daily_totals(_deliveries(spark, folder),
                               read_table(spark, folder, "delivery_units"))


def customer_statement(spark: SparkSession, folder: str) -> DataFrame:
    return totals.customer_statement(_deliveries(spark, folder),
                                     read_table(spark, folder, "delivery_units"))


SITE_SEARCH = """
SELECT d.id, d.doc_number, d.doc_date, d.company, d.site, d.quantity, u.unit, d.delivery_date, d.plate
FROM {deliveries} d LEFT JOIN {delivery_units} u ON u.delivery_id = d.id
WHERE d.site = :site AND d.delivery_date BETWEEN :first AND :last"""


def ledger_search(spark: SparkSession, folder: str, site: str | None = None,
                  first=dt.date(2024, 1, 1), last=dt.date(2024, 12, 31)) -> DataFrame:
    """The deliveries to a site in a period; by default to the busiest site whose name has an
    apostrophe."""
    if site is None:
        busiest = (_deliveries(spark, folder).where(F.col("site").contains("'")).groupBy("site")
                   .count().orderBy(F.desc("count"), "site").first())
        site = busiest and busiest["site"]
    return search(spark, folder, SITE_SEARCH, {"site": site, "first": first, "last": last})
