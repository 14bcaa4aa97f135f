"""The issue log: reading open issues back, re-rendering, closing and backlog counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import issues as IS
from ddtledger.schemas import BUSINESS_FIELDS


def open_discards(issues: DataFrame) -> DataFrame:
    """id, doc_number, doc_type, doc_date, reason, source, page of open DISCARD issues."""
    rows = issues.filter((F.col("kind") == IS.KIND_DISCARD) & F.col("is_open"))
    parsed = IS.parse_discard(F.col("text"))
    return rows.select("id", *[parsed[k].alias(k) for k in
                               ("doc_number", "doc_type", "doc_date", "reason", "source", "page")])


def discarded_pages(issues: DataFrame) -> DataFrame:
    """source, page of every page that a DISCARD issue names, open or closed."""
    parsed = IS.parse_discard(F.col("text"))
    return (issues.filter(F.col("kind") == IS.KIND_DISCARD)
            .select(parsed["source"].alias("source"), parsed["page"].alias("page")))


def open_gaps(issues: DataFrame) -> DataFrame:
    """id, doc_number, year of open GAP issues."""
    rows = issues.filter((F.col("kind") == IS.KIND_GAP) & F.col("is_open"))
    parsed = IS.parse_gap(F.col("text"))
    return rows.select("id", parsed["doc_number"].alias("doc_number"),
                       parsed["year"].alias("year"))


def render_issue(issues: DataFrame) -> DataFrame:
    """id, rendered, matches for every open DISCARD and GAP issue: the text rebuilt from
    its parsed values and whether the stored text equals it."""
    rows = issues.filter(F.col("kind").isin(IS.KIND_DISCARD, IS.KIND_GAP) & F.col("is_open"))
    d = IS.parse_discard(F.col("text"))
    g = IS.parse_gap(F.col("text"))
    rendered = (F.when(F.col("kind") == IS.KIND_DISCARD,
                       IS.discard_text(d["page"], d["source"], d["reason"], d["doc_number"],
                                       d["doc_type"], d["doc_date"]))
                .otherwise(IS.gap_text(g["doc_number"], g["year"])))
    return (rows.select("id", "text", rendered.alias("rendered"))
            .select("id", "rendered", (F.col("rendered") == F.col("text")).alias("matches")))


def resolve_issues(issues: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The whole issue log with open GAP issues closed when their number has reached the
    ledger.  Idempotent: a closed issue stays closed, other rows are unchanged."""
    keys = (deliveries.select("doc_number", F.year("doc_date").alias("year"))
            .filter(F.col("doc_number").isNotNull() & F.col("year").isNotNull()))
    filled = (open_gaps(issues).join(keys, ["doc_number", "year"], "left_semi")
              .select("id").distinct().withColumn("filled", F.lit(True)))
    return (issues.join(filled, "id", "left")
            .select("id", "kind", "text", "created_at",
                    (F.col("is_open") & F.col("filled").isNull()).alias("is_open")))


def cascade_status(quarantine: DataFrame, issues: DataFrame) -> DataFrame:
    """id, issue_id, is_open, changed: each quarantine row takes the open flag of the
    DISCARD issue it points to; rows without such an issue keep their own flag."""
    discards = (issues.filter(F.col("kind") == IS.KIND_DISCARD)
                .select(F.col("id").alias("issue_id"), F.col("is_open").alias("issue_open")))
    joined = quarantine.select("id", "issue_id", "is_open").join(discards, "issue_id", "left")
    new_open = F.when(F.col("issue_open").isNotNull(), F.col("issue_open")).otherwise(
        F.col("is_open"))
    return joined.select("id", "issue_id", new_open.alias("is_open"),
                         (~new_open.eqNullSafe(F.col("is_open"))).alias("changed"))


def orphan_quarantine(quarantine: DataFrame, issues: DataFrame) -> DataFrame:
    """Quarantine rows whose issue_id matches no issue id (a NULL matches nothing)."""
    return (quarantine.select("id", "issue_id", "source")
            .join(issues.select(F.col("id").alias("issue_id")), "issue_id", "left_anti")
            .select("id", "issue_id", "source"))


def issue_backlog(issues: DataFrame) -> DataFrame:
    """Open issues per kind, discard reason, year and month of creation, with the oldest
    creation time of each group."""
    reason = F.when(F.col("kind") == IS.KIND_DISCARD, IS.parse_discard(F.col("text"))["reason"])
    return (issues.filter(F.col("is_open"))
            .select("kind", reason.alias("reason"), F.year("created_at").alias("year"),
                    F.month("created_at").alias("month"), "created_at")
            .groupBy("kind", "reason", "year", "month")
            .agg(F.count(F.lit(1)).alias("issues"), F.min("created_at").alias("oldest")))


def quarantine_backlog(quarantine: DataFrame, issues: DataFrame) -> DataFrame:
    """Open quarantine rows per discard reason (read from the linked issue's text) and
    completeness, with the oldest linked issue's creation time."""
    linked = issues.select(F.col("id").alias("issue_id"),
                           IS.parse_discard(F.col("text"))["reason"].alias("reason"),
                           F.col("created_at").alias("issue_created"))
    complete = None
    for c in BUSINESS_FIELDS:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    return (quarantine.filter(F.col("is_open"))
            .select("issue_id", complete.alias("complete"))
            .join(linked, "issue_id", "left")
            .groupBy("reason", "complete")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("issue_created").alias("oldest_issue")))


# Independent DuckDB statements of the same results, over tables registered under their
# names.  Values are cut out with strpos/substr instead of Spark's instr/locate.

DISCARD_PARSE_SQL_TEMPLATE = """
    SELECT id,
           TRY_CAST(NULLIF({doc_number}, 'None') AS INTEGER) AS doc_number,
           NULLIF({doc_type}, 'None') AS doc_type,
           CAST(TRY_STRPTIME(NULLIF({doc_date}, 'None'), '%Y-%m-%d') AS DATE) AS doc_date,
           trim(NULLIF({reason}, 'None')) AS reason,
           NULLIF({source}, 'None') AS source,
           TRY_CAST(NULLIF({page}, 'None') AS INTEGER) AS page
    FROM issues WHERE kind = 'DISCARD' AND is_open"""


def between_sql(column: str, left: str, right: str) -> str:
    """DuckDB text between the first ``left`` and the next ``right`` (NULL if missing)."""
    start = f"(strpos({column}, '{left}') + {len(left)})"
    rest = f"substr({column}, {start})"
    return (f"CASE WHEN strpos({column}, '{left}') > 0 AND strpos({rest}, '{right}') > 0 "
            f"THEN substr({column}, {start}, strpos({rest}, '{right}') - 1) END")


OPEN_DISCARDS_SQL = DISCARD_PARSE_SQL_TEMPLATE.format(
    page=between_sql("text", "Page ", " of doc "),
    source=between_sql("text", "of doc ", " discarded"),
    reason=between_sql("text", "for error on ", "[numero: "),
    doc_number=between_sql("text", "[numero: ", ", genere: "),
    doc_type=between_sql("text", ", genere: ", ", data: "),
    doc_date=between_sql("text", ", data: ", "]"))

OPEN_GAPS_SQL = f"""
    SELECT id,
           TRY_CAST(NULLIF({between_sql("text", "doc number ", " of year ")}, 'None') AS INTEGER)
               AS doc_number,
           TRY_CAST(CASE WHEN strpos(text, ' of year ') > 0
                         THEN NULLIF(substr(text, strpos(text, ' of year ') + 9), 'None') END
                    AS INTEGER) AS year
    FROM issues WHERE kind = 'GAP' AND is_open"""


_PARSED_CTE = f"open_discards AS ({OPEN_DISCARDS_SQL}), open_gaps AS ({OPEN_GAPS_SQL})"

RENDER_ISSUE_SQL = f"""WITH {_PARSED_CTE},
rendered AS (
    SELECT id,
           'Page ' || coalesce(CAST(page AS VARCHAR), 'None') || ' of doc ' ||
           coalesce(source, 'None') || ' discarded for error on ' || coalesce(reason, 'None') ||
           ' [numero: ' || coalesce(CAST(doc_number AS VARCHAR), 'None') || ', genere: ' ||
           coalesce(doc_type, 'None') || ', data: ' ||
           coalesce(strftime(doc_date, '%Y-%m-%d'), 'None') || ']' AS rendered
    FROM open_discards
    UNION ALL
    SELECT id, 'Found gap for doc number ' || coalesce(CAST(doc_number AS VARCHAR), 'None') ||
               ' of year ' || coalesce(CAST(year AS VARCHAR), 'None')
    FROM open_gaps
)
SELECT r.id, r.rendered, r.rendered = i.text AS matches
FROM rendered r JOIN issues i ON i.id = r.id"""

RESOLVE_ISSUES_SQL = f"""WITH {_PARSED_CTE}
SELECT i.id, i.kind, i.text, i.created_at,
       i.is_open AND NOT EXISTS (
           SELECT 1 FROM open_gaps g JOIN deliveries d
             ON d.doc_number = g.doc_number AND year(d.doc_date) = g.year
           WHERE g.id = i.id) AS is_open
FROM issues i"""

CASCADE_STATUS_SQL = """
SELECT q.id, q.issue_id, coalesce(i.is_open, q.is_open) AS is_open,
       coalesce(i.is_open, q.is_open) IS DISTINCT FROM q.is_open AS changed
FROM quarantine q LEFT JOIN (SELECT id, is_open FROM issues WHERE kind = 'DISCARD') i
  ON i.id = q.issue_id"""

ORPHAN_QUARANTINE_SQL = """
SELECT q.id, q.issue_id, q.source FROM quarantine q
WHERE NOT EXISTS (SELECT 1 FROM issues i WHERE i.id = q.issue_id)"""

ISSUE_BACKLOG_SQL = f"""WITH {_PARSED_CTE}
SELECT i.kind, o.reason, CAST(year(i.created_at) AS INTEGER) AS year,
       CAST(month(i.created_at) AS INTEGER) AS month, count(*) AS issues,
       min(i.created_at) AS oldest
FROM issues i LEFT JOIN open_discards o ON o.id = i.id
WHERE i.is_open
GROUP BY ALL"""

_ALL_REASONS_SQL = OPEN_DISCARDS_SQL.replace("WHERE kind = 'DISCARD' AND is_open", "")

QUARANTINE_BACKLOG_SQL = f"""WITH reasons AS ({_ALL_REASONS_SQL})
SELECT r.reason,
       (q.doc_number IS NOT NULL AND q.doc_type IS NOT NULL AND q.doc_date IS NOT NULL
        AND q.company IS NOT NULL AND q.site IS NOT NULL AND q.quantity IS NOT NULL
        AND q.delivery_date IS NOT NULL AND q.plate IS NOT NULL) AS complete,
       count(*) AS rows, min(i.created_at) AS oldest_issue
FROM quarantine q
LEFT JOIN issues i ON i.id = q.issue_id
LEFT JOIN reasons r ON r.id = q.issue_id
WHERE q.is_open
GROUP BY ALL"""
