"""Audits of the stored tables: declared table rules and keys the ledger does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length limits of the declared table rules, in characters.
LENGTH_LIMITS = {"doc_type": 2, "plate": 7, "company": 255, "site": 255, "driver": 255,
                 "source": 255}

LEDGER_NOT_NULL = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity",
                   "delivery_date", "plate", "recorded_at"]
QUARANTINE_NOT_NULL = ["issue_id", "source", "is_open"]


def _violations(rules: list[tuple[str, Column]]) -> Column:
    """The names of the broken rules of a row, as an array (empty when valid)."""
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]))


def _length_rules() -> list[tuple[str, Column]]:
    return [(f"{c} length", F.coalesce(F.length(c) > limit, F.lit(False)))
            for c, limit in LENGTH_LIMITS.items()]


def check_constraints(deliveries: DataFrame, quarantine: DataFrame) -> DataFrame:
    """table_name, id, rule for every broken rule of every ledger and quarantine row.

    Each table is scanned once; the rules of a row are evaluated together and exploded,
    so the job is a single narrow pass per table."""
    positive = lambda c: (f"{c} > 0", F.coalesce(F.col(c) <= 0, F.lit(False)))
    ledger_rules = ([(f"{c} not null", F.col(c).isNull()) for c in LEDGER_NOT_NULL]
                    + [positive(c) for c in ("doc_number", "quantity", "page")]
                    + _length_rules())
    quarantine_rules = ([(f"{c} not null", F.col(c).isNull()) for c in QUARANTINE_NOT_NULL]
                        + [positive(c) for c in ("doc_number", "quantity")]
                        + _length_rules())
    ledger = deliveries.select(F.lit("deliveries").alias("table_name"), "id",
                               F.explode(_violations(ledger_rules)).alias("rule"))
    held = quarantine.select(F.lit("quarantine").alias("table_name"), "id",
                             F.explode(_violations(quarantine_rules)).alias("rule"))
    return ledger.unionByName(held)


def ledger_duplicate_audit(deliveries: DataFrame) -> DataFrame:
    """Groups of two or more ledger rows sharing the business key or a non-NULL
    provenance key: kind, key_text, rows, ids (ascending).

    Only keys that occur more than once are collected: the counts are aggregated first
    (with map-side combine), and ids are gathered only for the repeated keys."""
    business = deliveries.select(
        "id", F.lit("business").alias("kind"),
        F.format_string("%s/%s/%s", "doc_number", "doc_type", F.year("doc_date")).alias("key_text"))
    provenance = (deliveries.filter(F.col("source").isNotNull() & F.col("page").isNotNull())
                  .select("id", F.lit("provenance").alias("kind"),
                          F.format_string("%s#%s", "source", "page").alias("key_text")))
    keys = business.unionByName(provenance)
    repeated = (keys.groupBy("kind", "key_text").agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1))
    return (keys.join(repeated, ["kind", "key_text"], "left_semi")
            .groupBy("kind", "key_text")
            .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids")))


# Independent DuckDB statements of the same results, one SELECT per rule.

def _rule_sql(table: str, rule: str, condition: str) -> str:
    return f"SELECT '{table}' AS table_name, id, '{rule}' AS rule FROM {table} WHERE {condition}"


def _check_constraints_sql() -> str:
    parts = [_rule_sql("deliveries", f"{c} not null", f"{c} IS NULL") for c in LEDGER_NOT_NULL]
    parts += [_rule_sql("deliveries", f"{c} > 0", f"{c} <= 0")
              for c in ("doc_number", "quantity", "page")]
    parts += [_rule_sql("quarantine", f"{c} not null", f"{c} IS NULL")
              for c in QUARANTINE_NOT_NULL]
    parts += [_rule_sql("quarantine", f"{c} > 0", f"{c} <= 0") for c in ("doc_number", "quantity")]
    for table in ("deliveries", "quarantine"):
        parts += [_rule_sql(table, f"{c} length", f"length({c}) > {limit}")
                  for c, limit in LENGTH_LIMITS.items()]
    return "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _check_constraints_sql()

LEDGER_DUPLICATE_AUDIT_SQL = """
SELECT 'business' AS kind,
       doc_number || '/' || doc_type || '/' || year(doc_date) AS key_text,
       count(*) AS rows, list(id ORDER BY id) AS ids
FROM deliveries GROUP BY doc_number, doc_type, year(doc_date) HAVING count(*) > 1
UNION ALL
SELECT 'provenance', source || '#' || page, count(*), list(id ORDER BY id)
FROM deliveries WHERE source IS NOT NULL AND page IS NOT NULL
GROUP BY source, page HAVING count(*) > 1"""
