"""The recording pass over an inbox: pages -> ledger rows, issues and quarantine rows.

Every page of every valid file gets exactly one outcome:

* ``accepted``    - a clean page whose record is new;
* ``duplicate``   - a clean page, or a repaired record, whose provenance or business key
                    the ledger or an earlier accepted record of this run already holds;
* ``repaired``    - a failing page whose quarantined predecessor (by lineage name) has been
                    completed by a person; the completed values are recorded;
* ``pending``     - a failing page whose predecessor is still incomplete;
* ``quarantined`` - a failing page with no open predecessor.

Pages are processed in order of file arrival time, path and page; only accepted and
repaired records block later ones.  The state read is the ledger, issue log and
quarantine as of the start of the run.  Nothing is written here: :class:`RecordingPass`
holds the deltas as DataFrames and :mod:`ddtledger.sources.store` commits them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import issues as IS
from ddtledger.functions import patterns as P
from ddtledger.functions import text as TX
from ddtledger.operators import (conflicts, dedup, extract, numbering, plates, repair, reports,
                                 sequences, totals)
from ddtledger.operators import issues as ops_issues
from ddtledger.operators.ranking import positions
from ddtledger.session import cut_lineage, ntz
from ddtledger.sources import inbox as IB

RECORD = ["doc_number", "doc_type", "doc_date", "company", "site", "quantity",
          "delivery_date", "plate", "driver"]


def _max_ids(tables: dict[str, DataFrame]) -> dict[str, int]:
    """The greatest id of each table (0 when empty), read in one job: new ids start above."""
    ids = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table"), F.col("id"))
        ids = part if ids is None else ids.unionByName(part)
    found = {r["table"]: r["top"] for r in ids.groupBy("table").agg(F.max("id").alias("top"))
             .collect()}
    return {name: int(found.get(name) or 0) for name in tables}


def extracted_fields(pages: DataFrame) -> DataFrame:
    """The fields of ``pages`` as read, stored: all patterns run here and nowhere else."""
    return cut_lineage(extract.extract_fields(pages, keep=("modification_time",)))


@dataclass
class RecordingPass:
    """One run of the recording pass.  Attributes are lazy DataFrames; the heavy
    intermediates (page fields, decisions) are checkpointed once and shared."""

    inbox: DataFrame
    deliveries: DataFrame
    issues: DataFrame
    quarantine: DataFrame
    fleet: DataFrame
    run_start: dt.datetime
    #: What :func:`extracted_fields` returns for the inbox, if the caller has it already.
    extracted: DataFrame | None = None
    #: The stored marks of all recorded numbers (``operators.numbering``), if there are any.
    marks: DataFrame | None = None

    #: Columns that order pages, before path and page.
    order: ClassVar[tuple[str, ...]] = ("modification_time",)

    @property
    def started(self) -> Column:
        """Start time of the run that a page belongs to."""
        return ntz(self.run_start)

    # -- pages and fields ---------------------------------------------------------------

    @cached_property
    def files(self) -> DataFrame:
        return IB.inbox_scan(self.inbox)

    @cached_property
    def pages(self) -> DataFrame:
        return IB.page_explode(self.inbox)

    @cached_property
    def fields(self) -> DataFrame:
        """Extracted fields of every page, with the corrected plate (``plate``), the plate
        as read (``observed``), ``matched`` and the lineage key.  The fields are stored before
        plates are corrected: the patterns run once per run."""
        raw = self.extracted if self.extracted is not None else extracted_fields(self.pages)
        return cut_lineage(plates.with_corrected_plates(raw, self.fleet)
                           .withColumn("lineage_key", TX.lineage_key(F.col("source"))))

    @property
    def plate_warnings(self) -> DataFrame:
        return plates.plate_warnings(self.fields.filter(F.col("observed").isNotNull()))

    # -- routing ------------------------------------------------------------------------

    @cached_property
    def predecessors(self) -> DataFrame:
        failing = self.fields.filter(F.col("reason").isNotNull())
        return repair.lookup_predecessors(failing.drop("lineage_key"), self.quarantine)

    @property
    def candidates(self) -> DataFrame:
        return self.candidates_of(self.predecessors)

    def candidates_of(self, predecessors: DataFrame) -> DataFrame:
        """Records that may enter the ledger: clean pages (origin 'page') and completed
        predecessors of failing pages (origin 'quarantine')."""
        clean = (self.fields.filter(F.col("reason").isNull())
                 .select("path", "source", "page", *self.order,
                         F.lit("page").alias("origin"),
                         "doc_number", "doc_type", "doc_date", "company", "site", "quantity",
                         F.col("doc_date").alias("delivery_date"), "plate",
                         F.lit(None).cast("string").alias("driver"),
                         F.lit(None).cast("long").alias("quarantine_id")))
        repaired = (predecessors.filter("q_complete")
                    .select("path", "source", "page", *self.order,
                            F.lit("quarantine").alias("origin"),
                            *[F.col(f"q_{c}").alias(c) for c in RECORD],
                            F.col("q_id").alias("quarantine_id")))
        return clean.unionByName(repaired)

    @cached_property
    def decisions(self) -> DataFrame:
        return cut_lineage(dedup.reject_duplicates(self.candidates, self.deliveries, self.order))

    @cached_property
    def outcomes(self) -> DataFrame:
        """path, source, page, outcome, reason, plus the values used by the issue texts."""
        decided = self.decisions.select(
            "path", "source", "page", *self.order,
            F.when(F.col("duplicate"), F.lit("duplicate"))
            .when(F.col("origin") == "page", F.lit("accepted"))
            .otherwise(F.lit("repaired")).alias("outcome"),
            F.when(F.col("duplicate"), F.lit(P.REASON_DUPLICATE)).alias("reason"),
            "doc_number", "doc_type", "doc_date")
        waiting = (self.predecessors.filter(~F.col("q_complete"))
                   .select("path", "source", "page", *self.order,
                           F.when(F.col("q_id").isNull(), F.lit("quarantined"))
                           .otherwise(F.lit("pending")).alias("outcome"),
                           "reason", "doc_number", "doc_type", "doc_date"))
        return decided.unionByName(waiting)

    def outcome_rows(self) -> DataFrame:
        return self.outcomes.select("path", "source", "page", "outcome", "reason")

    # -- deltas -------------------------------------------------------------------------

    @cached_property
    def kept(self) -> DataFrame:
        """Records this run appends to the ledger (accepted and repaired), without ids."""
        return self.decisions.filter(~F.col("duplicate")).select(
            "path", *self.order, *RECORD, "source", "page", self.started.alias("recorded_at"))

    @cached_property
    def raised_issues(self) -> DataFrame:
        """DISCARD (quarantined and duplicate pages) and WARNING issues of the run, with
        the page they come from; ids are assigned in :attr:`new_rows`."""
        rejected = self.outcomes.filter(F.col("outcome").isin("quarantined", "duplicate"))
        discards = rejected.select(
            "path", "page", *self.order, F.lit(1).alias("_kind_order"),
            F.lit(IS.KIND_DISCARD).alias("kind"),
            IS.discard_text(F.col("page"), F.col("source"), F.col("reason"), F.col("doc_number"),
                            F.col("doc_type"), F.col("doc_date")).alias("text"))
        warned = (self.fields.filter(F.col("observed").isNotNull() & ~F.col("matched"))
                  .select("path", "page", *self.order, F.lit(0).alias("_kind_order"),
                          F.lit(IS.KIND_WARNING).alias("kind"),
                          plates.warning_text(F.col("observed"), F.col("page"), F.col("source"))
                          .alias("text")))
        return discards.unionByName(warned)

    @cached_property
    def quarantined_fields(self) -> DataFrame:
        """Parsed fields of each quarantined page under its one-page name."""
        quarantined = self.outcomes.filter(F.col("outcome") == "quarantined").select("path", "page")
        return self.fields.join(quarantined, ["path", "page"], "left_semi").select(
            "path", "page", *self.order,
            "doc_number", "doc_type", "doc_date", "company", "site", "quantity",
            F.col("doc_date").alias("delivery_date"), "plate",
            F.lit(None).cast("string").alias("driver"),
            TX.page_name(F.col("source"), F.col("page")).alias("source"),
            F.lit(True).alias("is_open"))

    @cached_property
    def new_rows(self) -> DataFrame:
        """Every row the run appends, to the ledger, the issue log and quarantine, with
        its new id: one past the table's greatest id, counting in processing order (gap
        issues last, by year and number).  One distributed numbering serves all three
        tables, and the result is checkpointed: a retry assigns the same ids."""
        *runs, arrival = self.order
        order_cols = [*runs, "_rank", arrival, "path", "page", "_kind_order", "year", "doc_number"]
        ledger = self.kept.select(F.lit("deliveries").alias("table"), F.lit(0).alias("_rank"),
                                  *self.kept.columns, F.lit(0).alias("_kind_order"),
                                  F.lit(None).cast("int").alias("year"))
        pages = self.raised_issues.select(
            F.lit("issues").alias("table"), F.lit(0).alias("_rank"), "path", "page",
            *self.order, "_kind_order", "kind", "text",
            F.lit(None).cast("int").alias("year"))
        gaps = self.gap_alerts.select(
            F.lit("issues").alias("table"), F.lit(1).alias("_rank"), *runs, "kind", "text",
            "year", "doc_number", F.lit(0).alias("_kind_order"))
        held = self.quarantined_fields.select(
            F.lit("quarantine").alias("table"), F.lit(0).alias("_rank"),
            *self.quarantined_fields.columns, F.lit(0).alias("_kind_order"),
            F.lit(None).cast("int").alias("year"))
        rows = (ledger.unionByName(pages, allowMissingColumns=True)
                .unionByName(gaps, allowMissingColumns=True)
                .unionByName(held, allowMissingColumns=True))
        numbered = positions(rows, ["table"], order_cols, name="_n")
        tops = _max_ids({"deliveries": self.deliveries, "issues": self.issues,
                         "quarantine": self.quarantine})
        base = (F.when(F.col("table") == "deliveries", F.lit(tops["deliveries"]))
                .when(F.col("table") == "issues", F.lit(tops["issues"]))
                .otherwise(F.lit(tops["quarantine"])))
        return numbered.withColumn("id", (base + F.col("_n")).cast("long"))

    @cached_property
    def ledger_rows(self) -> DataFrame:
        """Ledger rows appended by the run, with their new ids."""
        return self.new_rows.filter(F.col("table") == "deliveries").select(
            "id", "path", *self.order, *RECORD, "source", "page", "recorded_at")

    def ledger_append(self) -> DataFrame:
        return self.kept.select(*RECORD, "source", "page", "recorded_at")

    @cached_property
    def issue_rows(self) -> DataFrame:
        """All issues the run appends (page issues, then gaps), open, created at run start."""
        return self.new_rows.filter(F.col("table") == "issues").select(
            "id", "kind", "text", self.started.alias("created_at"),
            F.lit(True).alias("is_open"), "path", "page", "_rank", "year", "doc_number")

    @property
    def page_issue_rows(self) -> DataFrame:
        return self.issue_rows.filter(F.col("_rank") == 0)

    @property
    def gap_issue_rows(self) -> DataFrame:
        return self.issue_rows.filter(F.col("_rank") == 1).select(
            "id", "kind", "text", "created_at", "is_open")

    @cached_property
    def quarantine_rows(self) -> DataFrame:
        """New quarantine rows, tied to the DISCARD issue of their page."""
        discard_ids = (self.page_issue_rows.filter(F.col("kind") == IS.KIND_DISCARD)
                       .select("path", "page", F.col("id").alias("issue_id")))
        held = self.new_rows.filter(F.col("table") == "quarantine").select(
            "id", "path", "page", *[c for c in self.quarantined_fields.columns
                                    if c not in ("path", "page", *self.order)])
        return held.join(discard_ids, ["path", "page"])

    def quarantine_append(self) -> DataFrame:
        return self.quarantine_rows.select(
            "id", "issue_id", "doc_number", "doc_type", "doc_date", "company", "site",
            "quantity", "delivery_date", "plate", "driver", "source", "is_open")

    # -- closures -----------------------------------------------------------------------

    @cached_property
    def closed_quarantine(self) -> DataFrame:
        """Open quarantine rows this run resolves: the predecessor of each repaired page
        and every open row named by the lineage key of an accepted clean page."""
        repaired = (self.decisions.filter(~F.col("duplicate") & (F.col("origin") == "quarantine"))
                    .select(F.col("quarantine_id").alias("id")))
        accepted_keys = (self.decisions.filter(~F.col("duplicate") & (F.col("origin") == "page"))
                         .select("path", "page")
                         .join(self.fields.select("path", "page", "lineage_key"), ["path", "page"])
                         .select(F.col("lineage_key").alias("source")).distinct())
        by_name = (self.quarantine.filter("is_open")
                   .join(accepted_keys, "source", "left_semi").select("id"))
        ids = repaired.unionByName(by_name).distinct()
        return cut_lineage(self.quarantine.join(ids, "id", "left_semi").select("id", "issue_id"))

    @cached_property
    def filled_gaps(self) -> DataFrame:
        """Open GAP issues (as of run start) whose number this run records."""
        added = self.kept.select("doc_number", F.year("doc_date").alias("year")).distinct()
        return ops_issues.open_gaps(self.issues).join(added, ["doc_number", "year"], "left_semi")

    @cached_property
    def closed_issue_ids(self) -> DataFrame:
        from_quarantine = (self.closed_quarantine.select(F.col("issue_id").alias("id"))
                           .filter(F.col("id").isNotNull()))
        return cut_lineage(from_quarantine.unionByName(self.filled_gaps.select("id")).distinct())

    # -- state after the run ------------------------------------------------------------

    @cached_property
    def deliveries_after(self) -> DataFrame:
        """The ledger with the run's records, without ids."""
        return self.deliveries.drop("id").unionByName(self.ledger_append())

    @cached_property
    def gap_alerts(self) -> DataFrame:
        """GAP issues raised at the end of the run, on the updated state: the ledger with
        the run's records, open discards including the run's new ones, and open gap
        issues minus those the run closed.  Ids play no part, so this runs before ids
        are assigned."""
        closed = self.closed_issue_ids.withColumn("_closed", F.lit(True))
        old = (self.issues.join(closed, "id", "left")
               .withColumn("is_open", F.col("is_open") & F.col("_closed").isNull())
               .drop("_closed"))
        new = self.raised_issues.select(F.lit(None).cast("long").alias("id"), "kind", "text",
                                        F.lit(True).alias("is_open"))
        state = old.select("id", "kind", "text", "is_open").unionByName(new)
        return cut_lineage(sequences.alerts_in(
            numbering.missing_ranges(self.marks_after), ops_issues.open_discards(state),
            ops_issues.open_gaps(state)))

    @property
    def marks_after(self) -> DataFrame:
        """The marks of all numbers recorded before and by this run; the ledger is read only if no
        marks are stored."""
        before = self.marks if self.marks is not None else numbering.number_marks(self.deliveries)
        return numbering.merged(before.unionByName(numbering.number_marks(self.kept)))

    def numbering_summary(self) -> DataFrame:
        """The summary of the recorded numbers after the run."""
        return numbering.numbering_summary(self.marks_after)

    def issue_log(self) -> DataFrame:
        """kind, text, path, page of every issue the run raises (gaps without a page)."""
        pages = self.raised_issues.select("kind", "text", "path", "page")
        gaps = self.gap_alerts.select("kind", "text", F.lit(None).cast("string").alias("path"),
                                      F.lit(None).cast("int").alias("page"))
        return pages.unionByName(gaps)

    def issue_append(self) -> DataFrame:
        return self.issue_rows.select("id", "kind", "text", "created_at", "is_open")

    @cached_property
    def issues_after(self) -> DataFrame:
        closed = self.closed_issue_ids.withColumn("_closed", F.lit(True))
        old = (self.issues.join(closed, "id", "left")
               .withColumn("is_open", F.col("is_open") & F.col("_closed").isNull())
               .drop("_closed"))
        return old.unionByName(self.issue_append())

    @cached_property
    def quarantine_after(self) -> DataFrame:
        closed = self.closed_quarantine.select("id", F.lit(True).alias("_closed"))
        old = (self.quarantine.join(closed, "id", "left")
               .withColumn("is_open", F.col("is_open") & F.col("_closed").isNull())
               .drop("_closed"))
        return old.unionByName(self.quarantine_append())

    # -- reports and reviews ------------------------------------------------------------

    @cached_property
    def touched_months(self) -> DataFrame:
        return (self.kept.select(F.year("delivery_date").alias("year"),
                                        F.month("delivery_date").alias("month")).distinct())

    def monthly_report_refresh(self) -> DataFrame:
        """The refreshed listing of every touched month (old and new ledger rows), ordered by
        number within a month."""
        return reports.monthly_report(reports.in_months(self.deliveries_after,
                                                        self.touched_months))

    @property
    def new_units(self) -> DataFrame:
        """delivery_id, unit of the records added to the ledger, as read on their own pages."""
        return (self.ledger_rows.select("path", "page", F.col("id").alias("delivery_id"))
                .join(self.fields.select("path", "page", "unit"), ["path", "page"])
                .select("delivery_id", "unit"))

    def daily_totals_refresh(self, units: DataFrame) -> DataFrame:
        """The daily totals of every touched month, old and new ledger rows together."""
        columns = ["delivery_date", *totals.SUMS]
        old = totals.with_quantities(reports.in_months(self.deliveries, self.touched_months), units)
        new = totals.by_unit(self.kept.join(self.fields.select("path", "page", "unit"),
                                            ["path", "page"]))
        return totals.daily_sums(old.select(columns).unionByName(new.select(columns)))

    def duplicate_conflicts(self) -> DataFrame:
        """How each page rejected as a duplicate differs from the rows that block it."""
        return conflicts.duplicate_conflicts(self.decisions, self.deliveries, self.order)

    def rejected_page_export(self) -> DataFrame:
        """path, page, name, text, reason of every quarantined or duplicate page."""
        rejected = (self.outcomes.filter(F.col("outcome").isin("quarantined", "duplicate"))
                    .select("path", "page", "reason"))
        files = self.inbox.join(rejected.select("path"), "path", "left_semi")
        return (IB.page_explode(files).join(rejected, ["path", "page"])
                .select("path", "page", TX.page_name(F.col("source"), F.col("page")).alias("name"),
                        "text", "reason"))

    def ingest_summary(self) -> DataFrame:
        """path, source, pages, discarded per valid file (files without pages included)."""
        counts = (self.outcomes.groupBy("path")
                  .agg(F.count(F.lit(1)).alias("pages"),
                       F.count_if(F.col("outcome").isin("quarantined", "duplicate"))
                       .alias("discarded")))
        return (self.files.select("path", "source").join(counts, "path", "left")
                .select("path", "source", F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
                        F.coalesce("discarded", F.lit(0)).cast("long").alias("discarded")))

    def quarantine_resolution(self) -> DataFrame:
        """id, source, state for every quarantine row open at run start."""
        open_rows = self.quarantine.filter("is_open").select("id", "source")
        failing = (self.predecessors.filter(F.col("q_id").isNotNull())
                   .join(self.outcomes.select("path", "page", "outcome"), ["path", "page"])
                   .select(F.col("q_id").alias("id"), "outcome"))
        clean = (self.decisions.filter(F.col("origin") == "page")
                 .join(self.fields.select("path", "page", "lineage_key"), ["path", "page"])
                 .select(F.col("lineage_key").alias("source"),
                         F.when(F.col("duplicate"), F.lit("duplicate"))
                         .otherwise(F.lit("repaired")).alias("outcome")))
        clean = open_rows.join(clean, "source").select("id", "outcome")
        rank = (F.when(F.col("outcome") == "repaired", 3)
                .when(F.col("outcome") == "duplicate", 2)
                .when(F.col("outcome") == "pending", 1).otherwise(0))
        best = (failing.unionByName(clean).groupBy("id").agg(F.max(rank).alias("_rank")))
        state = (F.when(F.col("_rank") == 3, "repaired").when(F.col("_rank") == 2, "duplicate")
                 .when(F.col("_rank") == 1, "pending").otherwise("waiting"))
        return open_rows.join(best, "id", "left").select("id", "source", state.alias("state"))


@dataclass
class ResumedPass(RecordingPass):
    """The recording pass after a stopped run.  Pages that it had ``finished`` change nothing."""

    finished: DataFrame | None = None

    def outcome_rows(self) -> DataFrame:
        return super().outcome_rows().unionByName(self.finished.select(
            "path", "source", "page", F.lit("finished").alias("outcome"),
            F.lit(None).cast("string").alias("reason")))


def resumed_pass(inbox: DataFrame, deliveries: DataFrame, issues: DataFrame, quarantine: DataFrame,
                 fleet: DataFrame, run_start: dt.datetime,
                 marks: DataFrame | None = None) -> ResumedPass:
    """Record the inbox and the files that a stopped run left claimed.

    A page of such a file is finished if the ledger holds it or a DISCARD issue names it."""
    inbox = IB.with_stranded(inbox)
    fields = extracted_fields(IB.page_explode(inbox))
    claimed = fields.join(inbox.where("stranded").select("path"), "path", "left_semi")
    known = deliveries.select("source", "page").unionByName(ops_issues.discarded_pages(issues))
    finished = cut_lineage(claimed.select("path", "source", "page")
                           .join(known, ["source", "page"], "left_semi"))
    left = fields.join(finished.select("path", "page"), ["path", "page"], "left_anti")
    return ResumedPass(inbox, deliveries, issues, quarantine, fleet, run_start, left, marks,
                       finished)


def recording_pass(state: dict[str, DataFrame], run_start: dt.datetime) -> RecordingPass:
    """Build the recording pass over ``state`` (inbox_files, deliveries, issues,
    quarantine, fleet)."""
    return RecordingPass(state["inbox_files"], state["deliveries"], state["issues"],
                         state["quarantine"], state["fleet"], run_start)

