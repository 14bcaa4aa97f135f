"""Duplicate rejection: the ledger's provenance and business keys, first come first served.

A candidate record is a duplicate when the ledger, or an earlier *accepted* candidate,
shares its provenance key (source, page) or its business key (doc_number, doc_type,
year of doc_date).  Rejected candidates block nothing.  Processed one by one this is a
sequential loop; here it is computed in parallel rounds that give the same answer:

* a candidate is accepted in a round when it is the earliest still-undecided candidate of
  both its provenance group and its business group;
* every undecided candidate sharing a key with a newly accepted one is a duplicate.

An accepted candidate is earliest in both of its groups, so everything it rejects comes
after it, and everything before it in those groups is already decided - which is exactly
the order the loop would have decided them in.  Most candidates share no key with another and
need no round: the ledger alone decides them.  For the others, each round is two aggregations (map-side combined, so a hot
key costs no more than a cold one) and two semi joins.  Rounds are checkpointed to keep
lineage short and to survive executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.session import cut_lineage

PROVENANCE = ["source", "page"]
BUSINESS = ["doc_number", "doc_type", "year"]


ARRIVAL = ("modification_time",)


def order_key(order: Sequence[str] = ARRIVAL) -> Column:
    """Processing order: by ``order`` (file arrival time), then path, then page."""
    return F.struct(*order, "path", "page")


def with_keys(candidates: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    return (candidates.withColumn("year", F.year("doc_date"))
            .withColumn("_ord", order_key(order)))


def ledger_hits(cands: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Flag candidates whose provenance or business key is already in the ledger
    (``ledger_prov``, ``ledger_biz``) and count the candidates that share each key
    (``same_prov``, ``same_biz``).

    Candidates are first counted per key; a semi join then reduces the ledger to these keys
    before its own are made distinct, so neither side's repeated rows meet in a join."""
    ledger = deliveries.select("source", "page", "doc_number", "doc_type",
                               F.year("doc_date").alias("year"))
    for keys, name in ((PROVENANCE, "prov"), (BUSINESS, "biz")):
        counts = cands.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"same_{name}"))
        known = (ledger.select(*keys).join(counts, keys, "left_semi").distinct()
                 .withColumn(f"ledger_{name}", F.lit(True)))
        cands = (cands.join(counts.join(known, keys, "left"), keys, "left")
                 .withColumn(f"ledger_{name}", F.coalesce(f"ledger_{name}", F.lit(False))))
    return cands


def _round(undecided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round: (accepted, still undecided).  Both read one checkpoint of the round."""
    first_prov = undecided.groupBy(*PROVENANCE).agg(F.min("_ord").alias("_first_prov"))
    first_biz = undecided.groupBy(*BUSINESS).agg(F.min("_ord").alias("_first_biz"))
    earliest = (F.col("_ord") == F.col("_first_prov")) & (F.col("_ord") == F.col("_first_biz"))
    ranked = cut_lineage(undecided.join(first_prov, PROVENANCE).join(first_biz, BUSINESS)
                         .withColumn("_earliest", earliest)
                         .drop("_first_prov", "_first_biz"))
    accepted = ranked.filter("_earliest").drop("_earliest")
    rest = (ranked.filter(~F.col("_earliest")).drop("_earliest")
            .join(accepted.select(*PROVENANCE), PROVENANCE, "left_anti")
            .join(accepted.select(*BUSINESS), BUSINESS, "left_anti"))
    return accepted, rest


def reject_duplicates(candidates: DataFrame, deliveries: DataFrame,
                      order: Sequence[str] = ARRIVAL) -> DataFrame:
    """Decide every candidate.  ``candidates`` needs path, page, the ``order`` columns, source,
    doc_number, doc_type, doc_date (keys must be non-NULL except source).

    Output: the candidate columns plus year, duplicate, matched ('provenance', 'business',
    'both' - which keys found a blocking row - or NULL when accepted)."""
    cands = cut_lineage(ledger_hits(with_keys(candidates, order), deliveries))
    alone = (F.col("same_prov") == 1) & (F.col("same_biz") == 1)
    contended = cands.filter(~alone)
    undecided = (contended.filter(~F.col("ledger_prov") & ~F.col("ledger_biz"))
                 .select("path", "page", "_ord", "source", *BUSINESS))
    accepted_parts = []
    while not undecided.isEmpty():  # each round decides the earliest undecided candidate at least
        accepted, undecided = _round(undecided)
        accepted_parts.append(accepted)
    if not accepted_parts:
        return _labelled(cands)
    winners = reduce(DataFrame.unionByName, accepted_parts)
    return _labelled(cands.filter(alone)).unionByName(_labelled(_blocked(contended, winners)))


def _blocked(cands: DataFrame, winners: DataFrame) -> DataFrame:
    """Flag the keys of candidates that an earlier accepted one holds, like those in the ledger."""
    for keys, name in ((PROVENANCE, "prov"), (BUSINESS, "biz")):
        first = winners.groupBy(*keys).agg(F.min("_ord").alias("_first"))
        cands = (cands.join(first, keys, "left")
                 .withColumn(f"ledger_{name}", F.col(f"ledger_{name}") | F.coalesce(
                     F.col("_first") < F.col("_ord"), F.lit(False))).drop("_first"))
    return cands


def _labelled(cands: DataFrame) -> DataFrame:
    """Turn the flags of blocked keys into duplicate and matched."""
    prov, biz = F.col("ledger_prov"), F.col("ledger_biz")
    return (cands.withColumn("duplicate", prov | biz)
            .withColumn("matched", F.when(prov & biz, "both").when(prov, "provenance")
                        .when(biz, "business"))
            .drop("_ord", "ledger_prov", "ledger_biz", "same_prov", "same_biz"))


def first_wins(candidates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """New clean candidates (no key in the ledger) with ``first`` marking the earliest of
    each business key in processing order.  One aggregation per key, no window."""
    cands = ledger_hits(with_keys(candidates), deliveries)
    new = cands.filter(~F.col("ledger_prov") & ~F.col("ledger_biz"))
    firsts = new.groupBy(*BUSINESS).agg(F.min("_ord").alias("_first"))
    return (new.join(firsts, BUSINESS)
            .select("path", "page", "doc_number", "doc_type", "year",
                    (F.col("_ord") == F.col("_first")).alias("first")))
