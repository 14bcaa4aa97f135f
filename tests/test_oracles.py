"""Every job with an SQL statement of its result is compared with DuckDB on each scale."""

from __future__ import annotations

import pytest

from ddtledger.operators import (audits, history, issues, numbering, proposals, repair, reports,
                                 rollback, sequences, totals)
from ddtledger.plans import jobs
from ddtledger.sources import inbox
from ddtledger.sources.tables import read_table
from tests.oracle_util import assert_same


def stored_numbering(spark, folder):
    """The summary of the ledger as it is, without a run."""
    return numbering.numbering_summary(numbering.number_marks(read_table(spark, folder, "deliveries")))


def gaps_by_marks(spark, folder):
    marks = numbering.number_marks(read_table(spark, folder, "deliveries"))
    return sequences.expand_ranges(numbering.missing_ranges(marks)).select("year", "doc_number")


CASES = {
    "numbering_summary": (stored_numbering, numbering.NUMBERING_SUMMARY_SQL),
    "gaps_by_marks": (gaps_by_marks, sequences.SEQUENCE_GAPS_SQL),
    "quarantine_proposals": (jobs.quarantine_proposals, proposals.QUARANTINE_PROPOSALS_SQL),
    "roll_back_runs": (jobs.roll_back_runs, rollback.ROLL_BACK_RUNS_SQL),
    "inbox_scan": (jobs.inbox_scan, inbox.INBOX_SCAN_SQL),
    "lineage_key": (jobs.lineage_key, inbox.LINEAGE_KEY_SQL),
    "stranded_files": (jobs.stranded_files, inbox.STRANDED_FILES_SQL),
    "sequence_bounds": (jobs.sequence_bounds, sequences.SEQUENCE_BOUNDS_SQL),
    "number_series": (jobs.number_series, sequences.NUMBER_SERIES_SQL),
    "sequence_gaps": (jobs.sequence_gaps, sequences.SEQUENCE_GAPS_SQL),
    "gap_ranges": (jobs.gap_ranges, sequences.GAP_RANGES_SQL),
    "gap_month": (jobs.gap_month, sequences.GAP_MONTH_SQL),
    "explain_gaps": (jobs.explain_gaps, sequences.EXPLAIN_GAPS_SQL),
    "missing_numbers": (jobs.missing_numbers, sequences.MISSING_NUMBERS_SQL),
    "new_gap_alerts": (jobs.new_gap_alerts, sequences.NEW_GAP_ALERTS_SQL),
    "open_discards": (jobs.open_discards, issues.OPEN_DISCARDS_SQL),
    "open_gaps": (jobs.open_gaps, issues.OPEN_GAPS_SQL),
    "render_issue": (jobs.render_issue, issues.RENDER_ISSUE_SQL),
    "resolve_issues": (jobs.resolve_issues, issues.RESOLVE_ISSUES_SQL),
    "cascade_status": (jobs.cascade_status, issues.CASCADE_STATUS_SQL),
    "orphan_quarantine": (jobs.orphan_quarantine, issues.ORPHAN_QUARANTINE_SQL),
    "issue_backlog": (jobs.issue_backlog, issues.ISSUE_BACKLOG_SQL),
    "quarantine_backlog": (jobs.quarantine_backlog, issues.QUARANTINE_BACKLOG_SQL),
    "check_constraints": (jobs.check_constraints, audits.CHECK_CONSTRAINTS_SQL),
    "ledger_duplicate_audit": (jobs.ledger_duplicate_audit, audits.LEDGER_DUPLICATE_AUDIT_SQL),
    "repairable_rows": (jobs.repairable_rows, repair.REPAIRABLE_ROWS_SQL),
    "monthly_overview": (jobs.monthly_overview, reports.MONTHLY_OVERVIEW_SQL),
    "monthly_report": (jobs.monthly_report, reports.MONTHLY_REPORT_SQL),
    "touched_months": (jobs.touched_months, reports.TOUCHED_MONTHS_SQL),
    "month_calendar": (jobs.month_calendar, reports.MONTH_CALENDAR_SQL),
    "number_trips": (jobs.number_trips, reports.NUMBER_TRIPS_SQL),
    "align_trips": (jobs.align_trips, reports.ALIGN_TRIPS_SQL),
    "trips_report": (jobs.trips_report, reports.TRIPS_REPORT_SQL),
    "vehicle_month_summary": (jobs.vehicle_month_summary, reports.VEHICLE_MONTH_SUMMARY_SQL),
    "display_values": (jobs.display_values, reports.DISPLAY_VALUES_SQL),
    "formatted_export": (jobs.formatted_export, reports.FORMATTED_EXPORT_SQL),
    "month_completeness": (jobs.month_completeness, history.MONTH_COMPLETENESS_SQL),
    "gap_history": (jobs.gap_history, history.GAP_HISTORY_SQL),
    "daily_totals": (jobs.daily_totals, totals.DAILY_TOTALS_SQL),
    "customer_statement": (jobs.customer_statement, totals.CUSTOMER_STATEMENT_SQL),
}

ORDERED = {"missing_numbers": ["year", "doc_number"], "monthly_overview": ["doc_number"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder), folder, sql, ORDERED.get(name))
