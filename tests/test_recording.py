"""The recording pass against the page-by-page model, on real tables and built cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from pyspark.sql import functions as F

from ddtledger.operators import conflicts, dedup, sequences
from ddtledger.plans.ingest import recording_pass, resumed_pass
from ddtledger.sources.tables import read_state, search
from tests import models

RUN_START = dt.datetime(2026, 2, 1)


def tables_pd(folder):
    return {t: pd.read_parquet(f"{folder}/{t}.parquet")
            for t in ["inbox_files", "deliveries", "issues", "quarantine", "fleet"]}


def plain(v):
    if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def as_rows(df, cols):
    return Counter(tuple(plain(v) for v in r) for r in df[cols].itertuples(index=False))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run_and_model(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    run = recording_pass(read_state(spark, folder), RUN_START)
    return run, models.recording_pass(tables_pd(folder), RUN_START)


def test_every_page_gets_the_model_outcome(run_and_model):
    run, expected = run_and_model
    got = as_rows(run.outcome_rows().toPandas(), ["path", "source", "page", "outcome", "reason"])
    assert got == Counter(expected["outcomes"])


def test_ledger_rows_match(run_and_model):
    run, expected = run_and_model
    cols = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity",
            "delivery_date", "plate", "driver", "source", "page", "recorded_at"]
    got = as_rows(run.ledger_append().toPandas(), cols)
    want = Counter(tuple(r[c] for c in cols) for r in expected["ledger"])
    assert got == want


def test_raised_issues_match(run_and_model):
    run, expected = run_and_model
    log = run.issue_log().toPandas()
    got = as_rows(log[log.kind != "GAP"], ["kind", "text", "path", "page"])
    assert got == Counter(expected["raised"])
    gaps = as_rows(run.gap_alerts.toPandas(), ["kind", "text", "doc_number", "year"])
    assert gaps == Counter(expected["gaps"])


def test_appended_ids_are_new_and_unique(run_and_model, spark):
    run, _ = run_and_model
    for new, old in [(run.ledger_rows, run.deliveries), (run.issue_append(), run.issues),
                     (run.quarantine_append(), run.quarantine)]:
        ids = [r.id for r in new.select("id").collect()]
        assert len(ids) == len(set(ids))
        assert not set(ids) & {r.id for r in old.select("id").collect()}


def test_closures_match(run_and_model):
    run, expected = run_and_model
    assert {r.id for r in run.closed_quarantine.collect()} == expected["closed_quarantine"]
    assert {r.id for r in run.closed_issue_ids.collect()} == expected["closed_issues"]


def test_review_rows_summary_and_resolution_match(run_and_model):
    run, expected = run_and_model
    got = as_rows(run.rejected_page_export().toPandas(), ["path", "page", "name", "text", "reason"])
    assert got == Counter(expected["rejected"])
    got = as_rows(run.ingest_summary().toPandas(), ["path", "source", "pages", "discarded"])
    assert got == Counter(tuple(r) for r in expected["summary"])
    got = as_rows(run.quarantine_resolution().toPandas(), ["id", "source", "state"])
    assert got == Counter(expected["resolution"])


def test_monthly_refresh_lists_touched_months(run_and_model):
    run, expected = run_and_model
    touched = {(r["delivery_date"].year, r["delivery_date"].month) for r in expected["ledger"]}
    stored = run.deliveries.select("doc_number", "doc_date", "company", "site", "quantity",
                                   "delivery_date", "plate").toPandas().to_dict("records")
    cols = ["doc_number", "doc_date", "company", "site", "quantity", "delivery_date", "plate"]
    want = Counter((r["delivery_date"].year, r["delivery_date"].month, *[r[c] for c in cols])
                   for r in stored + expected["ledger"]
                   if (r["delivery_date"].year, r["delivery_date"].month) in touched)
    got = as_rows(run.monthly_report_refresh().toPandas(), ["year", "month", *cols])
    assert got == want


def test_duplicates_are_compared_with_their_blockers(run_and_model):
    run, expected = run_and_model
    got = [(r.path, r.page, r.blockers, r.identical, tuple(r.differing))
           for r in run.duplicate_conflicts().collect()]
    assert sorted(got) == sorted(set(expected["conflicts"]))
    assert got and all(not (r[3] and r[4]) for r in got)


def test_misread_numbers_show_in_the_differing_values(spark):
    day = dt.date(2025, 3, 1)
    ledger = [("a.pdf", 1, 7, "AA", day, "ACME", "ROMA", 10, "AB123CD"),
              ("b.pdf", 1, 7, "AA", day, "ACME", "BARI", 20, "AB123CD"),
              (None, None, 8, "AA", day, "ACME", "BARI", 20, "AB123CD")]
    cols = ("source string, page int, doc_number int, doc_type string, doc_date date, company string, "
            "site string, quantity int, plate string")
    new = [("c.pdf", 1, 7, "AA", day, "OTHER", "ROMA", 20, "XY987ZW"),  # another delivery, misread
           ("a.pdf", 1, 7, "AA", day, "ACME", "ROMA", 10, "AB123CD"),  # sent again
           ("d.pdf", 1, 9, "AA", day, "ACME", "ROMA", 1, "AB123CD"),
           ("d.pdf", 2, 9, "AA", day, "ACME", "PISA", 1, "AB123CD")]  # blocked by the page before
    pages = spark.createDataFrame(new, cols).withColumn("path", F.concat(F.lit("/in/"), "source")) \
        .withColumn("modification_time", F.lit(RUN_START))
    stored = spark.createDataFrame(ledger, cols)
    found = conflicts.duplicate_conflicts(dedup.reject_duplicates(pages, stored), stored)
    assert sorted((r.path, r.page, r.blockers, r.identical, r.differing) for r in found.collect()) == [
        ("/in/a.pdf", 1, 2, True, []), ("/in/c.pdf", 1, 2, False, ["company", "plate"]),
        ("/in/d.pdf", 2, 1, False, ["site"])]


def test_daily_totals_of_touched_months(run_and_model, spark, data_dir, request):
    run, expected = run_and_model
    units = run.deliveries.select(F.col("id").alias("delivery_id"), F.lit("KG").alias("unit"))
    got = run.daily_totals_refresh(units).collect()
    months = {(r["delivery_date"].year, r["delivery_date"].month) for r in expected["ledger"]}
    assert {(r.year, r.month) for r in got} == months
    listed = run.monthly_report_refresh().groupBy("year", "month").agg(F.sum("quantity").alias("all"))
    for row in listed.collect():
        of = [r for r in got if (r.year, r.month) == (row.year, row.month)]
        assert sum(r.litres + r.kilograms + r.unassigned for r in of) == row["all"]
    assert sum(r.litres for r in got) > 0


def test_resumed_run_finishes_a_stranded_file(spark, data_dir):
    """A stopped run had recorded the first page and discarded the second; the third was left."""
    state = read_state(spark, f"{data_dir}/sf0.001")
    name = "2025_01_DDT_9001_9003.pdf"
    path = f"/inbox/2025-01-10/{name}.recording"
    text = "\f".join(["one", "two", "three"]).encode()
    stranded = spark.createDataFrame([(path, dt.datetime(2025, 1, 10), len(text), text)],
                                     "path string, modification_time timestamp_ntz, length long, "
                                     "content binary")
    inbox = state.pop("inbox_files")
    inbox = inbox.where(~F.col("path").endswith(".recording"))
    plain_rows = as_rows(recording_pass({"inbox_files": inbox, **state}, RUN_START).outcome_rows()
                         .toPandas(), ["path", "page", "outcome", "reason"])
    same = resumed_pass(inbox, run_start=RUN_START, **state).outcome_rows().toPandas()
    assert as_rows(same, ["path", "page", "outcome", "reason"]) == plain_rows
    state["deliveries"] = state["deliveries"].unionByName(
        state["deliveries"].limit(1).withColumn("source", F.lit(name)).withColumn("page", F.lit(1)))
    issue = models.discard_text(2, name, "PATTERN_SEDE", 5, "AA", None)
    state["issues"] = state["issues"].unionByName(state["issues"].limit(1).select(
        F.lit(10 ** 9).cast("long").alias("id"), F.lit("DISCARD").alias("kind"),
        F.lit(issue).alias("text"), "created_at", F.lit(False).alias("is_open")))
    run = resumed_pass(stranded, run_start=RUN_START, **state)
    assert sorted((r.path, r.source, r.page, r.outcome) for r in run.outcome_rows().collect()) == [
        (path, name, 1, "finished"), (path, name, 2, "finished"), (path, name, 3, "quarantined")]
    assert [r.page for r in run.rejected_page_export().collect()] == [3]


def test_search_binds_values_as_literals(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    query = "SELECT site FROM {deliveries} WHERE site = :site"
    assert search(spark, folder, query, {"site": "x' OR '1' = '1"}).count() == 0
    site = read_state(spark, folder)["deliveries"].first()["site"]
    assert {r.site for r in search(spark, folder, query, {"site": site}).collect()} == {site}


def test_the_audit_of_a_run_compares_stretches_of_numbers(spark, data_dir, monkeypatch):
    monkeypatch.delattr(sequences, "gap_ranges")  # compares each number with the next
    run = recording_pass(read_state(spark, f"{data_dir}/sf0.001"), RUN_START)
    assert not run.gap_alerts.isEmpty()
