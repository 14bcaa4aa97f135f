"""Committed writes: replays, crashes inside a batch, partition rewrites and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ddtledger.operators import numbering, rollback
from ddtledger.plans.ingest import RecordingPass
from ddtledger.sources import store as S
from ddtledger.sources.tables import read_inbox
from ddtledger.operators.issues import cascade_status, resolve_issues
from ddtledger.sources.inbox import page_explode
from ddtledger.streaming.incremental import drop_of, incremental_ingest, record_drops
from tests import models

RUN_START = dt.datetime(2026, 2, 1)


def snapshot(store):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())
    return (rows(store.deliveries()), rows(store.issues()), rows(store.quarantine()),
            rows(store.outcomes()))


def first_drops(spark, folder, count):
    inbox = read_inbox(spark, folder).withColumn("drop", drop_of(F.col("path")))
    order = (inbox.groupBy("drop").agg(F.min("modification_time").alias("first"))
             .orderBy("first", "drop").limit(count).collect())
    return inbox, [(r["drop"], r["first"]) for r in order]


def test_replayed_and_crashed_batches_write_once(spark, data_dir, scratch_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    inbox = read_inbox(spark, folder)
    clean = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "clean"))
    assert S.run_batch(clean, inbox, RUN_START, "run-1")
    assert not S.run_batch(clean, inbox, RUN_START, "run-1")
    expected = snapshot(clean)
    assert len(expected[0]) > spark.read.parquet(f"{folder}/deliveries.parquet").count()

    crashed = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "crashed"))
    real_write = S.LedgerStore._write

    def failing_write(self, df, name, batch, partition_by):
        if name == "quarantine":
            raise RuntimeError("simulated loss of the job in the middle of a batch")
        real_write(self, df, name, batch, partition_by)

    monkeypatch.setattr(S.LedgerStore, "_write", failing_write)
    with pytest.raises(RuntimeError):
        S.run_batch(crashed, inbox, RUN_START, "run-1")
    assert not crashed.committed("run-1")
    assert crashed.deliveries().count() == spark.read.parquet(f"{folder}/deliveries.parquet").count()
    monkeypatch.setattr(S.LedgerStore, "_write", real_write)
    S.run_batch(crashed, inbox, RUN_START, "run-1")
    assert snapshot(crashed) == expected


def test_monthly_partitions_are_replaced_one_by_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "monthly")
    cols = "year int, month int, doc_number int"
    S.write_monthly_report(spark.createDataFrame([(2024, 1, 1), (2024, 1, 2), (2024, 2, 3)], cols),
                           path)
    S.write_monthly_report(spark.createDataFrame([(2024, 1, 9)], cols), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "month", "doc_number")
                 .collect())
    assert got == [(2024, 1, 9), (2024, 2, 3)]


def stage(spark, inbox, drops, listing):
    for i, (name, first) in enumerate(drops):
        target = os.path.join(listing, f"{i:04d}")
        if os.path.exists(target):
            continue
        inbox.filter(F.col("drop") == name).drop("drop").coalesce(1).write.parquet(target)
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (first.timestamp(), first.timestamp()))


def model_steps(listing):
    """(rows, run start) of each drop, in order of arrival."""
    drops = listing.groupby(listing["path"].str.extract(r"^(.*)/[^/]*$")[0])
    order = sorted(drops, key=lambda d: (d[1]["modification_time"].min(), d[0]))
    return [(models.rows_of(rows), rows["modification_time"].max().to_pydatetime())
            for _, rows in order]


def test_drops_recorded_together_equal_drops_one_after_another(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    store = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "together"))
    record_drops(store)(read_inbox(spark, folder), 0)
    tables = {t: pd.read_parquet(f"{folder}/{t}.parquet")
              for t in ["inbox_files", "deliveries", "issues", "quarantine", "fleet"]}
    steps = model_steps(tables["inbox_files"])
    expected = models.recording_drops(tables, steps)
    assert len(steps) > 9 and len({row[3] for row in expected}) > 3
    assert sorted(map(tuple, store.outcomes().collect()), key=str) == sorted(expected, key=str)


def test_stream_restarts_equal_one_uninterrupted_run(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    inbox, drops = first_drops(spark, folder, 3)
    runs = {}
    for label, steps in {"whole": [3], "stopped": [1, 3]}.items():
        root = os.path.join(scratch_dir, label)
        listing = os.path.join(root, "listing")
        store = S.LedgerStore(spark, folder, os.path.join(root, "store"))
        for upto in steps:
            stage(spark, inbox, drops[:upto], listing)
            incremental_ingest(spark, f"{listing}/*", store, os.path.join(root, "progress"))
        runs[label] = snapshot(store)
    assert runs["whole"] == runs["stopped"]
    outcomes = runs["whole"][3]
    assert len({(o[0], o[2]) for o in outcomes}) == len(outcomes) > 0
    tables = {t: pd.read_parquet(f"{folder}/{t}.parquet")
              for t in ["inbox_files", "deliveries", "issues", "quarantine", "fleet"]}
    listing = tables["inbox_files"]
    folders = listing["path"].str.extract(r"^(.*)/[^/]*$")[0]
    steps = model_steps(listing[folders.isin([name for name, _ in drops])])
    expected = models.recording_drops(tables, steps)
    assert sorted(outcomes, key=str) == sorted(expected, key=str)


def test_committed_run_removes_its_own_lineage_tables(spark, data_dir, scratch_dir):
    from ddtledger.session import checkpoint_dir
    folder = f"{data_dir}/sf0.001"
    local = checkpoint_dir(spark).replace("file:", "")
    before = set(os.listdir(local)) if os.path.isdir(local) else set()
    store = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "tidy"))
    assert S.run_batch(store, read_inbox(spark, folder), RUN_START, "run-1")
    after = set(os.listdir(local))
    assert after - before == set()
    assert store.outcomes().count() > 0


def test_trips_years_are_replaced_one_by_one_and_text_export_has_a_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "trips")
    cols = "year int, n int, site_1 string"
    S.write_trips_report(spark.createDataFrame([(2023, 1, "A"), (2024, 1, "B"), (2024, 2, "C")],
                                               cols), path)
    S.write_trips_report(spark.createDataFrame([(2024, 1, "Z")], cols), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("year", "n", "site_1").collect())
    assert got == [(2023, 1, "A"), (2024, 1, "Z")]
    text = os.path.join(scratch_dir, "export")
    S.write_text_export(spark.createDataFrame([("1,234", ""), (' say "so" ', "x")],
                                               "id string, driver string"), text)
    files = [open(os.path.join(text, f)).read().splitlines()
             for f in sorted(os.listdir(text)) if f.endswith(".csv")]
    assert all(lines[0] == "id,driver" for lines in files if lines)
    assert sorted(line for lines in files for line in lines[1:]) == ['" say ""so"" ",x', '"1,234",']


def test_status_changes_are_written_back_by_id(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.01"
    store = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "status"))
    filled = {r.id for r in resolve_issues(store.issues(), store.deliveries())
              .filter("not is_open").join(store.issues().filter("is_open").select("id"), "id").collect()}
    changed = {r.id: r.is_open for r in cascade_status(store.quarantine(), store.issues())
               .filter("changed").collect()}
    assert True in changed.values()  # rows are reopened, too
    for _ in range(2):  # a second run changes nothing
        store.resolve_filled_gaps("gaps")
        store.cascade_quarantine_status("cascade")
        still_open = {r.id for r in store.issues().filter("is_open").select("id").collect()}
        assert not filled & still_open
        now = {r.id: r.is_open for r in store.quarantine().select("id", "is_open").collect()}
        assert all(now[i] == flag for i, flag in changed.items())


def test_files_that_reach_a_drop_later_are_recorded(spark, data_dir, scratch_dir):
    """Reads the files themselves; the drop's second file arrives after the first is recorded."""
    folder = f"{data_dir}/sf0.001"
    text = {r.source: r.text for r in page_explode(read_inbox(spark, folder)).limit(20).collect()}
    (one, first), (two, second) = sorted(text.items())[:2]
    drop = os.path.join(scratch_dir, "inbox", "2026-02-01")
    os.makedirs(drop)
    store = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "late"))
    for name, page in ((one, first), (two, second)):
        with open(os.path.join(drop, name), "w", encoding="utf-8", newline="") as file:
            file.write(page)
        incremental_ingest(spark, os.path.join(scratch_dir, "inbox"), store,
                           os.path.join(scratch_dir, "late-progress"), binary=True)
    assert sorted(r.source for r in store.outcomes().collect()) == [one, two]


def test_runs_are_taken_back_and_recorded_again(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    inbox = read_inbox(spark, folder)
    half = inbox.agg(F.percentile_approx("modification_time", 0.5)).first()[0]
    early, late = (inbox.where(F.col("modification_time") <= half),
                   inbox.where(F.col("modification_time") > half))
    store = S.LedgerStore(spark, folder, os.path.join(scratch_dir, "store"))
    assert store.marks() is None

    def audit():
        """The stored summary equals one built anew; the months of the reports equal the ledger's."""
        fresh = numbering.numbering_summary(numbering.number_marks(store.deliveries()))
        stored = numbering.numbering_summary(store.marks())
        assert sorted(stored.collect()) == sorted(fresh.collect()) != []

    def report():
        rows = spark.read.parquet(os.path.join(scratch_dir, "store", "reports", "monthly"))
        return sorted(map(str, rows.collect()))

    S.run_batch(store, early, RUN_START, "early")
    audit()
    before, units, listed = snapshot(store), sorted(store.units().collect()), report()
    full_audit = store.state() | {"marks": None}
    later = dt.datetime(2026, 2, 2)
    alerts = [sorted(RecordingPass(late, run_start=later, **state).gap_alerts.collect())
              for state in (store.state(), full_audit)]
    assert alerts[0] == alerts[1]
    S.run_batch(store, late, later, "late")
    audit()
    after = snapshot(store)
    assert len(after[0]) > len(before[0])
    for _ in range(2):  # a second call changes nothing
        store.roll_back(later, "back")
        assert snapshot(store) == before
        assert sorted(store.units().collect()) == units
    audit()
    months = {(r.year, r.month) for r in store.deliveries().select(
        F.year("delivery_date").alias("year"), F.month("delivery_date").alias("month")).collect()}
    rows = spark.read.parquet(os.path.join(scratch_dir, "store", "reports", "monthly"))
    assert {(r.year, r.month) for r in rows.collect()} <= months
    assert set(listed) <= set(report())
    changes = rollback.roll_back_runs(store.deliveries(), store.issues(), store.quarantine(), later)
    assert changes.isEmpty()
    S.run_batch(store, late, later, "late again")
    assert snapshot(store) == after  # ids are given again
    audit()
