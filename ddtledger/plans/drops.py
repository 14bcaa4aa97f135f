"""The recording pass over several drops at once.

A drop is what arrived in one inbox folder.  Recorded one after another, each drop sees what the
earlier ones wrote: the ledger, new and closed quarantine rows, and gap issues.  Here all
drops are recorded together, with the same result:

* records are checked for duplicates in the order of drops, as if they were one long inbox;
* each failing page looks for its predecessor among the quarantine rows open when its drop began.
  Which rows those are depends on the outcome of earlier drops, so the search and the
  duplicate check are repeated until no page finds another predecessor.  Only chains of
  resubmissions within the batch need more than two turns;
* the numbering audit tells for every missing number after which drop it was first missing and
  unexplained, instead of running once for each drop.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import issues as IS
from ddtledger.functions import text as TX
from ddtledger.operators import dedup, repair, sequences
from ddtledger.operators import issues as ops_issues
from ddtledger.plans.ingest import RecordingPass
from ddtledger.session import cut_lineage, ntz

#: Stands for the id of a quarantine row that an earlier drop of the batch wrote.  Such a row lacks
#: the field its page failed on, so its values are never used.
NEW_ROW = -1


@dataclass
class DropsPass(RecordingPass):
    """A recording pass whose ``extracted`` pages name their drop, counted from 1."""

    #: Start time of each drop's run.
    starts: list[dt.datetime] = field(default_factory=list)

    order: ClassVar[tuple[str, ...]] = ("drop", "modification_time")

    @property
    def started(self) -> Column:
        return F.get(F.array(*[ntz(s) for s in self.starts]), F.col("drop") - 1)

    # -- routing ------------------------------------------------------------------------

    @cached_property
    def _settled(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Failing pages with their predecessors, decided records, and the quarantine rows with
        the drops that opened and closed them."""
        failing = self.fields.filter(F.col("reason").isNotNull())
        held = self.quarantine.filter("is_open").withColumn("opened", F.lit(0))
        rows, before = held.withColumn("closed", F.lit(None).cast("int")), None
        while True:
            found = cut_lineage(self._predecessors(failing, rows))
            if before is not None and self._same(before[0], found):
                return *before, rows
            decided = cut_lineage(dedup.reject_duplicates(self.candidates_of(found),
                                                          self.deliveries, self.order))
            before = found, decided
            rows = cut_lineage(self._closed(held, found, decided))

    def _predecessors(self, failing: DataFrame, rows: DataFrame) -> DataFrame:
        """The oldest quarantine row of each failing page's lineage open when its drop began."""
        values = F.struct(*[F.col(c).alias(f"q_{c}")
                            for c in ["id", "issue_id", *repair.QUARANTINE_VALUES]])
        age = F.struct("opened", "id")
        oldest = (rows.groupBy(F.col("source").alias("lineage_key"), "opened", "closed")
                  .agg(F.min(age).alias("age"), F.min_by(values, age).alias("row")))
        is_open = (F.col("opened") < F.col("drop")) & (
            F.col("closed").isNull() | (F.col("closed") >= F.col("drop")))
        keys = ["lineage_key", "drop"]
        found = (failing.select(keys).distinct().join(oldest, "lineage_key").where(is_open)
                 .groupBy(keys).agg(F.min_by("row", "age").alias("row")).select(*keys, "row.*"))
        return (failing.join(found, keys, "left")
                .withColumn("q_complete", F.col("q_id").isNotNull() & repair.complete("q_")))

    @staticmethod
    def _same(before: DataFrame, now: DataFrame) -> bool:
        old = before.select("path", "page", F.col("q_id").alias("old"))
        return now.join(old, ["path", "page"]).where(~F.col("q_id").eqNullSafe(F.col("old"))).isEmpty()

    def _closed(self, held: DataFrame, found: DataFrame, decided: DataFrame) -> DataFrame:
        """The stored rows and those of newly quarantined pages, with the drop that closes them:
        a repair closes its predecessor, an accepted page all rows of its lineage."""
        new = found.where(F.col("q_id").isNull()).select(
            F.lit(NEW_ROW).cast("long").alias("id"), "path", "page", F.col("drop").alias("opened"),
            TX.page_name(F.col("source"), F.col("page")).alias("source"))
        kept = decided.filter(~F.col("duplicate"))
        repaired = (kept.filter(F.col("origin") == "quarantine")
                    .groupBy(F.col("quarantine_id").alias("id")).agg(F.min("drop").alias("repaired")))
        accepted = (kept.filter(F.col("origin") == "page")
                    .join(self.fields.select("path", "page", "lineage_key"), ["path", "page"])
                    .groupBy(F.col("lineage_key").alias("source"))
                    .agg(F.collect_set("drop").alias("accepted")))
        later = F.array_min(F.filter("accepted", lambda d: d > F.col("opened")))
        return (held.unionByName(new, allowMissingColumns=True).join(repaired, "id", "left")
                .join(accepted, "source", "left")
                .withColumn("closed", F.least("repaired", later)).drop("repaired", "accepted"))

    @property
    def predecessors(self) -> DataFrame:
        return self._settled[0]

    @property
    def decisions(self) -> DataFrame:
        return self._settled[1]

    # -- state after the drops ----------------------------------------------------------

    @cached_property
    def gap_alerts(self) -> DataFrame:
        """The gap issues that the audit after each drop raises."""
        closed = self._settled[2].where(F.col("closed").isNotNull())
        old = (self.issues.filter("is_open").withColumn("opened", F.lit(0))
               .join(closed.groupBy(F.col("issue_id").alias("id")).agg(F.min("closed").alias("closed")),
                     "id", "left"))
        new = (self.raised_issues.withColumn("opened", F.col("drop"))
               .join(closed.where(F.col("opened") > 0).select("path", "page", "closed"),
                     ["path", "page"], "left"))
        columns = ["kind", "text", "opened", "closed"]
        parsed = IS.parse_discard(F.col("text"))
        discards = (old.select(columns).unionByName(new.select(columns))
                    .where(F.col("kind") == IS.KIND_DISCARD)
                    .select(F.year(parsed["doc_date"]).alias("year"),
                            parsed["doc_number"].alias("doc_number"), "opened", "closed"))
        return cut_lineage(sequences.gap_alerts_by_drop(
            self.deliveries, self.kept, discards, ops_issues.open_gaps(self.issues), len(self.starts)))

    @cached_property
    def closed_quarantine(self) -> DataFrame:
        """Rows that the batch closes, its own included."""
        closed = self._settled[2].where(F.col("closed").isNotNull())
        new = self.quarantine_rows.join(closed.where(F.col("opened") > 0), ["path", "page"], "left_semi")
        return cut_lineage(closed.where(F.col("opened") == 0).select("id", "issue_id")
                           .unionByName(new.select("id", "issue_id")))

    @cached_property
    def closed_issue_ids(self) -> DataFrame:
        """Issues that the batch closes, its own included."""
        filled = (self.issue_rows.where(F.col("_rank") == 1)
                  .join(self.gap_alerts.where("filled"), ["year", "doc_number"], "left_semi"))
        return cut_lineage(self.closed_quarantine.select(F.col("issue_id").alias("id"))
                           .where(F.col("id").isNotNull()).unionByName(self.filled_gaps.select("id"))
                           .unionByName(filled.select("id")).distinct())
