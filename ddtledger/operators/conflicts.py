"""Rejected duplicates against the rows that block them.

A page may be rejected because its number was misread and belongs to another delivery.  What tells
is how its record differs from the ledger's.  Pages and blocking rows are never paired: the values
of all rows under a key are made distinct first, and each page asks whether its own are there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.operators.dedup import ARRIVAL, BUSINESS, PROVENANCE, order_key

COMPARED = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity", "plate"]


def _facts(rows: DataFrame) -> DataFrame:
    """``rows`` with the text of each compared value and, last, of all together."""
    return rows.withColumn("facts", F.array(*[F.col(c).cast("string") for c in COMPARED],
                                            F.to_json(F.struct(*COMPARED))))


def duplicate_conflicts(decisions: DataFrame, deliveries: DataFrame,
                        order: Sequence[str] = ARRIVAL) -> DataFrame:
    """path, page, blockers, identical, differing for each duplicate in ``decisions``.

    Blocking rows share its source and page or its number, type and year, in the ledger or among
    the records accepted earlier.  ``differing`` names the values that none of them has."""
    page = ["path", "page"]
    decided = decisions.withColumn("_ord", order_key(order))
    rejected, accepted = _facts(decided.filter("duplicate")), decided.filter(~F.col("duplicate"))
    ledger = deliveries.withColumn("year", F.year("doc_date"))
    hits, counts = [], []
    for keys, sign in ((PROVENANCE, 1), (BUSINESS, 1), ([*PROVENANCE, *BUSINESS], -1)):
        near = ledger.join(rejected.select(keys), keys, "left_semi")
        counts.append(rejected.select("path", *{*page, *keys} - {"path"})
                      .join(near.groupBy(keys).agg(F.count(F.lit(1)).alias("rows")), keys)
                      .select(*page, (F.col("rows") * sign).alias("rows")))
        if sign > 0:
            at = [*keys, "place", "value"]
            # texts are made of the few rows that are left, not of the whole ledger
            values = _facts(near).select(*keys, F.posexplode("facts").alias("place", "value")).distinct()
            own = rejected.select("path", *{*page, *keys} - {"path"},
                                  F.posexplode("facts").alias("place", "value"))
            hits.append(own.join(values, at, "left_semi").select(*page, "place"))
    # a key is accepted once at most, so each page meets two accepted records at most
    earlier = []
    for keys in (PROVENANCE, BUSINESS):
        near = _facts(accepted.join(rejected.select(keys), keys, "left_semi"))
        other = near.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_ord").alias("by"),
                                F.col("facts").alias("others"))
        earlier.append(rejected.join(other, [F.col(k) == F.col(f"_{k}") for k in keys])
                       .where("by < _ord").select(*page, "by", "facts", "others"))
    met = earlier[0].unionByName(earlier[1]).dropDuplicates([*page, "by"])
    counts.append(met.select(*page, F.lit(1).cast("long").alias("rows")))
    equal = F.filter(F.sequence(F.lit(0), F.lit(len(COMPARED))),
                     lambda i: F.get("facts", i) == F.get("others", i))
    hits.append(met.select(*page, F.explode(equal).alias("place")))
    found = reduce(DataFrame.unionByName, hits).groupBy(page).agg(F.collect_set("place").alias("same"))
    same = F.coalesce("same", F.array().cast("array<int>"))
    names = F.array(*[F.when(~F.array_contains(same, i), F.lit(c)) for i, c in enumerate(COMPARED)])
    return (reduce(DataFrame.unionByName, counts).groupBy(page).agg(F.sum("rows").alias("blockers"))
            .join(found, page, "left")
            .select(*page, "blockers", F.array_contains(same, len(COMPARED)).alias("identical"),
                    F.array_compact(names).alias("differing")))
