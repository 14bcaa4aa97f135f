"""Hand-built cases for each routing and audit rule, plus brute-force property checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ddtledger import schemas
from ddtledger.functions.similarity import similarity
from ddtledger.operators import dedup, plates, ranking, reports, sequences
from ddtledger.operators import issues as ops_issues

D = dt.date
T0 = dt.datetime(2025, 1, 1)

LEDGER_ROW = dict(driver=None, company="C", site="S", quantity=1, plate="GS745WH",
                  recorded_at=dt.datetime(2024, 12, 1))


def ledger(spark, rows):
    full = [dict(LEDGER_ROW, id=i + 1, delivery_date=r["doc_date"], **r) for i, r in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.DELIVERIES.fields)
                                  for r in full], schemas.DELIVERIES)


CAND_SCHEMA = ("path string, page int, modification_time timestamp_ntz, source string, "
               "doc_number int, doc_type string, doc_date date")


def test_duplicates_follow_arrival_order(spark):
    deliveries = ledger(spark, [dict(doc_number=1, doc_type="AB", doc_date=D(2024, 1, 5),
                                     source="a", page=1)])
    rows = [("/in/a", 1, T0, "a", 2, "AB", D(2024, 2, 1)),
            ("/in/b", 1, T0, "b", 2, "AB", D(2024, 2, 1)),
            ("/in/b", 2, T0, "b", 2, "AB", D(2024, 2, 1)),
            ("/in/b", 3, T0, "b", 1, "AB", D(2024, 3, 1)),
            ("/in/b", 4, T0, "b", 1, "CD", D(2024, 3, 1)),
            ("/in/b", 5, T0, "b", 1, "AB", D(2025, 3, 1))]
    out = {(r.path, r.page): (r.duplicate, r.matched) for r in
           dedup.reject_duplicates(spark.createDataFrame(rows, CAND_SCHEMA), deliveries).collect()}
    assert out == {("/in/a", 1): (True, "provenance"), ("/in/b", 1): (False, None),
                   ("/in/b", 2): (True, "business"), ("/in/b", 3): (True, "business"),
                   ("/in/b", 4): (False, None), ("/in/b", 5): (False, None)}


def test_rejected_pages_block_nothing_across_rounds(spark):
    empty = ledger(spark, [])
    t = [T0 + dt.timedelta(minutes=i) for i in range(4)]
    rows = [("/in/x", 1, t[0], "x", 1, "AB", D(2024, 1, 1)),   # accepted
            ("/in/y", 1, t[1], "x", 2, "AB", D(2024, 1, 1)),   # shares x#1: duplicate
            ("/in/z", 1, t[2], "z", 2, "AB", D(2024, 1, 1)),   # only blocked by a duplicate
            ("/in/w", 1, t[3], "w", 2, "AB", D(2024, 1, 1))]   # blocked by z
    out = {r.path: r.duplicate for r in
           dedup.reject_duplicates(spark.createDataFrame(rows, CAND_SCHEMA), empty).collect()}
    assert out == {"/in/x": False, "/in/y": True, "/in/z": False, "/in/w": True}


def sequential(rows, ledger_prov, ledger_biz):
    prov, biz, out = set(ledger_prov), set(ledger_biz), {}
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        p, b = (r[3], r[1]), (r[4], r[5], r[6].year)
        out[(r[0], r[1])] = p in prov or b in biz
        if not out[(r[0], r[1])]:
            prov.add(p)
            biz.add(b)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(1, 3), st.integers(0, 6),
                          st.integers(1, 4), st.sampled_from(["AB", "CD"]),
                          st.sampled_from([2023, 2024])), min_size=1, max_size=40))
def test_parallel_rounds_equal_the_sequential_loop(spark, raw):
    rows, seen = [], set()
    for f, page, minute, number, kind, year in raw:
        if (f, page) in seen:
            continue
        seen.add((f, page))
        rows.append((f"/in/{f}", page, T0 + dt.timedelta(minutes=minute), f"s{f % 3}",
                     number, kind, D(year, 1, 1)))
    deliveries = ledger(spark, [dict(doc_number=1, doc_type="AB", doc_date=D(2024, 6, 1),
                                     source="s0", page=2)])
    got = {(r.path, r.page): r.duplicate for r in dedup.reject_duplicates(
        spark.createDataFrame(rows, CAND_SCHEMA), deliveries).collect()}
    assert got == sequential(rows, {("s0", 2)}, {(1, "AB", 2024)})


def test_gap_months_discards_and_alerts(spark):
    deliveries = ledger(spark, [dict(doc_number=n, doc_type="AB", doc_date=D(2024, m, 1),
                                     source="f", page=n) for n, m in
                                [(1, 1), (2, 3), (3, 2), (6, 2), (8, 4)]])
    issues = spark.createDataFrame([
        (1, "DISCARD", "Page 1 of doc f.pdf discarded for error on PATTERN_TARGA "
                       "[numero: 5, genere: AB, data: 2024-02-01]", T0, True),
        (2, "GAP", "Found gap for doc number 7 of year 2024", T0, True)], schemas.ISSUES)
    discards = ops_issues.open_discards(issues)
    gaps = {(r.doc_number, r.month, r.discarded) for r in
            sequences.missing_numbers(deliveries, discards).collect()}
    assert gaps == {(4, 3, False), (5, 3, True), (7, 3, False)}
    alerts = sequences.new_gap_alerts(deliveries, discards, ops_issues.open_gaps(issues)).collect()
    assert [(a.doc_number, a.text) for a in alerts] == [(4, "Found gap for doc number 4 of year 2024")]


@pytest.mark.parametrize("numbers", [
    [1, 65535, 65536, 65538, 131071, 200000, 200003],
    [5, 5, 6, 9],
    [7],
])
def test_gap_ranges_across_buckets_match_brute_force(spark, numbers):
    deliveries = ledger(spark, [dict(doc_number=n, doc_type="AB", doc_date=D(2024, 1 + i % 12, 1),
                                     source="f", page=i + 1) for i, n in enumerate(numbers)])
    present = set(numbers)
    missing = [n for n in range(min(present), max(present) + 1) if n not in present]
    got = sorted(r.doc_number for r in sequences.sequence_gaps(deliveries).collect())
    assert got == missing
    ranges = sequences.gap_ranges(deliveries).collect()
    assert sum(r.missing for r in ranges) == len(missing)
    months = {r.doc_number: r.month for r in sequences.gap_month(deliveries).collect()}
    for n in missing[:50] + missing[-50:]:
        assert months[n] == max(1 + i % 12 for i, m in enumerate(numbers) if m < n)


def test_a_number_meets_only_the_drops_that_extend_the_range_near_it(spark):
    rng = random.Random(5)
    drops = [(2024, i, low := rng.randint(5000 - 9 * i, 5000 + 9 * i), low + rng.randint(0, 40))
             for i in range(400)]
    ranges = spark.createDataFrame(drops, "year int, drop int, least int, greatest int")
    found, least, greatest = {}, 10 ** 6, 0
    for _, drop, low, high in drops:
        least, greatest = min(least, low), max(greatest, high)
        for number in range(least + 1, greatest):
            found.setdefault(number, drop)
    pieces = sequences.first_inside(ranges).collect()
    numbers = [(n, r.since) for r in pieces for n in range(r.first_number, r.last_number + 1)
               if n // sequences.BLOCK == r.block]
    assert sorted(numbers) == sorted(found.items())
    assert len(pieces) < 2 * len({r.since for r in pieces}) + 10


def test_positions_equal_row_number_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 9)}"), rng.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = ranking.positions(df, ["g"], ["v", "id"], name="n", num_partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_trips_pair_nth_trips(spark):
    one = [(D(2024, 1, 2), "COMO"), (D(2024, 1, 2), "ASTI"), (D(2024, 1, 5), "LODI")]
    two = [(D(2024, 1, 3), "PAVIA")]
    rows = ([dict(doc_number=i, doc_type="AB", doc_date=d, site=s, plate="GS745WH", source="f",
                  page=i) for i, (d, s) in enumerate(one, start=1)]
            + [dict(doc_number=9, doc_type="AB", doc_date=d, site=s, plate="KD065ZW", source="f",
                    page=9) for d, s in two])
    deliveries = ledger(spark, rows)
    fleet = spark.createDataFrame([("GS745WH", 1), ("KD065ZW", 2)], schemas.FLEET)
    got = sorted((r.n, r.site_1, r.site_2) for r in reports.align_trips(deliveries, fleet).collect())
    assert got == [(1, "ASTI", "PAVIA"), (2, "COMO", None), (3, "LODI", None)]


def test_month_calendar_counts_leap_days(spark):
    months = spark.createDataFrame([(2024, 2), (2023, 2)], "year int, month int")
    counts = {r.year: r["count"] for r in
              reports.month_calendar(months).groupBy("year").count().collect()}
    assert counts == {2024: 29, 2023: 28}


PLATE_CASES = [("G5745WH", "GS745WH", True), ("KD065ZN", "KD065ZW", True),
               ("GS74XXX", "GS745WH", True), ("GS7XXXX", "GS7XXXX", False),
               ("KD745ZH", "GS745WH", True), ("XXXGS74", "GS745WH", True),
               ("AB123CD", "AB123CD", False), ("GS745WH", "GS745WH", True)]


def test_plate_correction_table(spark):
    fleet = spark.createDataFrame([("GS745WH", 1), ("KD065ZW", 2)], schemas.FLEET)
    fields = spark.createDataFrame(
        [(f"/in/p{i}", 1, "p.pdf", plate) for i, (plate, _, _) in enumerate(PLATE_CASES)],
        "path string, page int, source string, plate string")
    out = {r.observed: (r.plate, r.matched) for r in plates.correct_plates(fields, fleet).collect()}
    assert out == {o: (p, m) for o, p, m in PLATE_CASES}
    warnings = plates.plate_warnings(plates.correct_plates(fields, fleet)).collect()
    assert sorted(w.text for w in warnings) == [
        "Had similarity crash for AB123CD on page 1 of doc p.pdf",
        "Had similarity crash for GS7XXXX on page 1 of doc p.pdf"]


def test_plates_are_scored_in_several_tasks(spark):
    fleet = spark.createDataFrame([("GS745WH", 1), ("KD065ZW", 2)], schemas.FLEET)
    fields = spark.range(500).selectExpr("concat('GS', id, 'XX') AS plate")
    assert plates.plate_similarity(fields, fleet).rdd.getNumPartitions() > 4


def test_similarity_examples():
    assert similarity("AB123CD", "A8123CD") == pytest.approx(6 / 7)
    assert similarity("AB123CD", "AB12XXX") == pytest.approx(4 / 7)
    assert similarity("AB123CD", "XXXAB12") == pytest.approx(4 / 7)
    assert similarity("AB123CD", "ZZ999ZZ") == 0.0


def test_fleet_trips_agrees_with_the_two_vehicle_sheet(spark, data_dir):
    from ddtledger.sources.tables import read_table
    folder = f"{data_dir}/sf0.001"
    deliveries = read_table(spark, folder, "deliveries")
    fleet = read_table(spark, folder, "fleet")
    wide = reports.fleet_trips(deliveries, fleet, vehicles=3)
    assert wide.columns == ["year", "n", "date_1", "site_1", "date_2", "site_2", "date_3", "site_3"]
    two = {(r.year, r.n, r.date_1, r.site_1, r.site_2, r.date_2)
           for r in reports.align_trips(deliveries, fleet).collect()}
    from_wide = {(r.year, r.n, r.date_1, r.site_1, r.site_2, r.date_2) for r in wide.collect()
                 if r.date_1 is not None or r.date_2 is not None}
    assert from_wide == two
