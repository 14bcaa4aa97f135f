"""Issue texts: rendering and parsing are inverse, on the stored log and on built texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ddtledger import schemas
from ddtledger.functions.issues import parse_discard
from ddtledger.operators import issues as ops_issues
from ddtledger.sources.tables import read_table


def test_parse_then_render_is_stable(spark, data_dir):
    issues = read_table(spark, f"{data_dir}/odd", "issues")
    rendered = ops_issues.render_issue(issues)
    again = ops_issues.render_issue(
        issues.join(rendered.select("id", "rendered"), "id")
        .withColumn("text", F.col("rendered")).drop("rendered"))
    assert again.filter(~F.col("matches")).count() == 0


def test_missing_values_and_odd_texts(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [  # made-up issue texts for the test
        (1, "DISCARD", "Page 3 of doc a.pdf discarded for error on PATTERN_NUMERO_DATA "
                       "[numero: None, genere: None, data: None]", t0, True),
        (2, "DISCARD", "Page 4 of doc b.pdf discarded for error on PATTERN_SEDE  "
                       "[numero: 12, genere: AB, data: 2024-02-30]", t0, True),
        (3, "DISCARD", "not a template at all", t0, True),
        (4, "GAP", "Found gap for doc number x of year 2024", t0, True),
        (5, "DISCARD", "Page 9 of doc c.pdf discarded for error on PATTERN_TARGA "
                       "[numero: 7, genere: CD, data: 2024-01-31]", t0, False),
    ]
    issues = spark.createDataFrame(rows, schemas.ISSUES)
    got = {r.id: r for r in ops_issues.open_discards(issues).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].doc_number, got[1].doc_type, got[1].doc_date, got[1].page) == (None, None, None, 3)
    assert got[2].reason == "PATTERN_SEDE" and got[2].doc_date is None and got[2].doc_number == 12
    assert all(v is None for k, v in got[3].asDict().items() if k != "id")
    gaps = {r.id: (r.doc_number, r.year) for r in ops_issues.open_gaps(issues).collect()}
    assert gaps == {4: (None, 2024)}
    rendered = {r.id: r for r in ops_issues.render_issue(issues).collect()}
    assert rendered[1].matches and not rendered[2].matches and not rendered[4].matches


def test_the_reason_none_is_null(spark):
    text = ("Page 5 of doc f.pdf discarded for error on None "
            "[numero: 5, genere: AB, data: None]")
    row = (spark.createDataFrame([(text,)], "text string")
           .select(*[c.alias(k) for k, c in parse_discard(F.col("text")).items()]).first())
    assert (row.reason, row.doc_date, row.doc_number) == (None, None, 5)
