"""Physical plans: pushed-down month filters, no nested-loop joins, one scan per pattern."""

from __future__ import annotations

import pytest

from ddtledger.functions import patterns as P
from ddtledger.operators import history
from ddtledger.plans import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_month_filter_reaches_the_scan(spark, data_dir):
    text = plan(jobs.monthly_overview(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(delivery_date,2024-06-01)" in text
    assert "LessThan(delivery_date,2024-07-01)" in text


@pytest.mark.parametrize("name", [
    "inbox_scan", "extract_fields", "sequence_gaps", "gap_month", "missing_numbers",
    "new_gap_alerts", "open_discards", "render_issue", "resolve_issues", "cascade_status",
    "orphan_quarantine", "issue_backlog", "quarantine_backlog", "check_constraints",
    "ledger_duplicate_audit", "monthly_report", "number_trips", "align_trips", "first_wins",
    "repair_from_quarantine", "stranded_files", "fleet_trips"])
def test_no_nested_loop_joins(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_plate_pairs_use_the_broadcast_fleet_only(spark, data_dir):
    text = plan(jobs.plate_similarity(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" in text and "CartesianProduct" not in text


def test_each_page_is_scanned_once_per_pattern(spark, data_dir):
    text = plan(jobs.extract_fields(spark, f"{data_dir}/sf0.001"))
    for pattern in (P.HEADER, P.SITE_DELIVERY, P.SITE_DEPARTURE, P.QUANTITY, P.PLATE):
        scans = text.count(pattern + ", 0)")
        assert scans == 1, (pattern, scans)


def test_all_groups_of_a_pattern_come_from_one_more_match(spark, data_dir):
    text = plan(jobs.extract_fields(spark, f"{data_dir}/sf0.001"))
    for pattern in (P.HEADER, P.SITE_DELIVERY, P.SITE_DEPARTURE, P.QUANTITY, P.PLATE):
        assert text.count(pattern) == 2, pattern


def test_gap_history_reads_each_number_once_per_window(spark):
    rows = spark.sql("""SELECT DATE '2024-01-01' AS doc_date, CAST(id AS INT) AS doc_number,
                               TIMESTAMP_NTZ '2024-02-01 00:00:00' AS recorded_at FROM range(5)""")
    text = plan(history.gap_history(rows)).lower()
    assert "unboundedpreceding" in text and "unboundedfollowing" not in text
