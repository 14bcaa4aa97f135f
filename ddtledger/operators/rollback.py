"""What has to change in the stored tables to take back all runs since a given moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import issues as IS
from ddtledger.functions import text as TX
from ddtledger.session import ntz


def _freed(deliveries: DataFrame, gone: Column, **keys: Column) -> DataFrame:
    """Keys that only removed ledger rows have."""
    return (deliveries.groupBy(*[key.alias(name) for name, key in keys.items()])
            .agg(F.bool_and(gone).alias("gone")).where("gone").drop("gone"))


def roll_back_runs(deliveries: DataFrame, issues: DataFrame, quarantine: DataFrame,
                   since: dt.datetime) -> DataFrame:
    """table_name, id, action for every record to change.

    Removed are ledger rows and issues written at or after ``since``, and quarantine rows of such
    issues.  Reopened are gap issues whose number only removed rows hold, and quarantine rows,
    with their issues, whose page only removed rows had replaced."""
    def late(column: str) -> Column:
        return F.coalesce(F.col(column) >= ntz(since), F.lit(False))

    def change(table: str, rows: DataFrame, action: str) -> DataFrame:
        return rows.select(F.lit(table).alias("table_name"), "id", F.lit(action).alias("action"))

    gone = late("recorded_at")
    new_issues = issues.where(late("created_at")).select(F.col("id").alias("issue_id")).distinct()
    closed = issues.where(~late("created_at") & ~F.col("is_open"))
    gap = IS.parse_gap(F.col("text"))
    gaps = (closed.where(F.col("kind") == IS.KIND_GAP)
            .select("id", gap["doc_number"].alias("doc_number"), gap["year"].alias("year"))
            .join(_freed(deliveries, gone, doc_number=F.col("doc_number"), year=F.year("doc_date")),
                  ["doc_number", "year"], "left_semi"))
    waiting = (quarantine.join(new_issues, "issue_id", "left_anti")
               .join(_freed(deliveries, gone, source=TX.lineage_key(F.col("source"))),
                     "source", "left_semi"))
    discards = (closed.where(F.col("kind") == IS.KIND_DISCARD)
                .join(waiting.select(F.col("issue_id").alias("id")), "id", "left_semi"))
    return (change("deliveries", deliveries.where(gone), "remove")
            .unionByName(change("issues", issues.where(late("created_at")), "remove"))
            .unionByName(change("quarantine", quarantine.join(new_issues, "issue_id", "left_semi"),
                                "remove"))
            .unionByName(change("issues", gaps.unionByName(discards.select("id"),
                                                           allowMissingColumns=True), "reopen"))
            .unionByName(change("quarantine", waiting.where(~F.col("is_open")), "reopen")))


ROLL_BACK_RUNS_SQL = r"""
WITH moment AS (SELECT TIMESTAMP '2024-07-01 00:00:00' AS m),
removed AS (SELECT * FROM deliveries, moment WHERE recorded_at >= m),
remaining AS (SELECT * FROM deliveries, moment WHERE (recorded_at >= m) IS NOT TRUE),
removed_issues AS (SELECT id FROM issues, moment WHERE created_at >= m),
old_issues AS (SELECT * FROM issues, moment WHERE (created_at >= m) IS NOT TRUE),
old_quarantine AS (
    SELECT * FROM quarantine q WHERE NOT EXISTS (SELECT 1 FROM removed_issues r WHERE r.id = q.issue_id)
), gaps AS (
    SELECT id, TRY_CAST(regexp_extract(text, 'doc number (.*?) of year ', 1) AS INTEGER) AS n,
           TRY_CAST(regexp_extract(text, ' of year (.*)$', 1) AS INTEGER) AS y
    FROM old_issues WHERE kind = 'GAP' AND NOT is_open
), freed AS (
    SELECT regexp_replace(source, '(_P[0-9]{3})(_P[0-9]{3})+', '\1', 'g') AS source FROM removed
    EXCEPT SELECT regexp_replace(source, '(_P[0-9]{3})(_P[0-9]{3})+', '\1', 'g') FROM remaining
), waiting AS (SELECT * FROM old_quarantine SEMI JOIN freed USING (source))
SELECT 'deliveries' AS table_name, id, 'remove' AS action FROM removed
UNION ALL SELECT 'issues', id, 'remove' FROM removed_issues
UNION ALL SELECT 'quarantine', id, 'remove' FROM quarantine WHERE issue_id IN (FROM removed_issues)
UNION ALL SELECT 'issues', id, 'reopen' FROM gaps
    WHERE EXISTS (SELECT 1 FROM removed WHERE doc_number = n AND year(doc_date) = y)
      AND NOT EXISTS (SELECT 1 FROM remaining WHERE doc_number = n AND year(doc_date) = y)
UNION ALL SELECT 'issues', id, 'reopen' FROM old_issues
    WHERE kind = 'DISCARD' AND NOT is_open AND id IN (SELECT issue_id FROM waiting)
UNION ALL SELECT 'quarantine', id, 'reopen' FROM waiting WHERE NOT is_open"""
