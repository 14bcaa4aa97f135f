"""Quarantine repair: promoting completed quarantine rows when their page is resubmitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import text as TX
from ddtledger.schemas import BUSINESS_FIELDS

QUARANTINE_VALUES = BUSINESS_FIELDS + ["driver"]


def complete(prefix: str = "") -> F.Column:
    """True when none of the eight business fields is NULL."""
    cond = None
    for c in BUSINESS_FIELDS:
        term = F.col(prefix + c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def repairable_rows(quarantine: DataFrame) -> DataFrame:
    """Open quarantine rows a person has completed (issue id and business fields set)."""
    return (quarantine.filter(F.col("is_open") & F.col("issue_id").isNotNull() & complete())
            .select("id", "issue_id", "source", *BUSINESS_FIELDS))


def open_rows_by_source(quarantine: DataFrame) -> DataFrame:
    """For each source, its open quarantine row with the lowest id, with the values under
    ``q_`` names.  One aggregation with map-side combine: a source with many rows costs
    no more than one with a single row."""
    row = F.struct(*[F.col(c).alias(f"q_{c}") for c in ["id", "issue_id", *QUARANTINE_VALUES]])
    return (quarantine.filter(F.col("is_open"))
            .groupBy(F.col("source").alias("lineage_key"))
            .agg(F.min_by(row, F.col("id")).alias("q"))
            .select("lineage_key", "q.*"))


def lookup_predecessors(failing: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Failing pages with their lineage key and the matched open quarantine row's values
    (``q_id`` NULL when there is none) and ``q_complete``."""
    keyed = failing.withColumn("lineage_key", TX.lineage_key(F.col("source")))
    return (keyed.join(open_rows_by_source(quarantine), "lineage_key", "left")
            .withColumn("q_complete", F.col("q_id").isNotNull() & complete("q_")))


def repair_from_quarantine(fields: DataFrame, quarantine: DataFrame,
                           deliveries: DataFrame) -> DataFrame:
    """path, page, quarantine_id, outcome for each failing page, against the stored ledger
    only: 'quarantined' (no open predecessor), 'pending' (predecessor incomplete),
    'duplicate' (its page or the row's business key is in the ledger) or 'repaired'."""
    failing = fields.filter(F.col("reason").isNotNull()).select("path", "source", "page")
    found = lookup_predecessors(failing, quarantine)
    ledger = deliveries.select("source", "page", "doc_number", "doc_type",
                               F.year("doc_date").alias("year"))
    prov = (ledger.select("source", "page").join(found.select("source", "page"),
                                                 ["source", "page"], "left_semi")
            .distinct().withColumn("hit_prov", F.lit(True)))
    biz = (ledger.select(F.col("doc_number").alias("q_doc_number"),
                         F.col("doc_type").alias("q_doc_type"), F.col("year").alias("q_year"))
           .distinct().withColumn("hit_biz", F.lit(True)))
    checked = (found.withColumn("q_year", F.year("q_doc_date"))
               .join(prov, ["source", "page"], "left")
               .join(biz, ["q_doc_number", "q_doc_type", "q_year"], "left"))
    outcome = (F.when(F.col("q_id").isNull(), F.lit("quarantined"))
               .when(~F.col("q_complete"), F.lit("pending"))
               .when(F.col("hit_prov").isNotNull() | F.col("hit_biz").isNotNull(),
                     F.lit("duplicate"))
               .otherwise(F.lit("repaired")))
    return checked.select("path", "page", F.col("q_id").alias("quarantine_id"),
                          outcome.alias("outcome"))


# Independent DuckDB statement of the same result.
REPAIRABLE_ROWS_SQL = """
SELECT id, issue_id, source, doc_number, doc_type, doc_date, company, site, quantity,
       delivery_date, plate
FROM quarantine
WHERE is_open AND issue_id IS NOT NULL AND doc_number IS NOT NULL AND doc_type IS NOT NULL
  AND doc_date IS NOT NULL AND company IS NOT NULL AND site IS NOT NULL
  AND quantity IS NOT NULL AND delivery_date IS NOT NULL AND plate IS NOT NULL"""
