"""Incremental recording: the inbox as a file stream.

Each micro-batch holds newly arrived inbox files.  They are grouped by drop folder (the parent
folder of the path) and recorded in one pass that equals recording the drops one after another, in
order of their earliest arrival, each with the drop's latest arrival time as its start.

Restarts are safe at any point:

* the stream's checkpoint remembers which files were consumed, so a restart resumes with
  the first micro-batch that did not finish;
* a micro-batch is committed as a whole; a replay skips a committed one and rewrites (replaces)
  the partial output of an unfinished one.

By default a micro-batch takes all files that have arrived, so that no drop is split.  Files that
reach a drop later are recorded in a later micro-batch, as a drop of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger import schemas
from ddtledger.plans.drops import DropsPass
from ddtledger.plans.ingest import extracted_fields
from ddtledger.sources.inbox import page_explode
from ddtledger.sources.store import LedgerStore, commit_pass

BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def drop_of(path) -> F.Column:
    """The drop folder: the path without the file name."""
    return F.regexp_extract(path, r"^(.*)/[^/]*\z", 1)


def read_inbox_stream(spark: SparkSession, listing_dir: str, files_per_trigger: int | None = None,
                      binary: bool = False) -> DataFrame:
    """Inbox files as a stream.  ``binary=True`` reads the files themselves (one drop
    sub-folder per arrival) with the binary-file source; otherwise ``listing_dir`` holds
    Parquet listings with the inbox schema, one file per arrival."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    if binary:
        raw = (spark.readStream.format("binaryFile").schema(BINARY_FILES)
               .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.pdf*")
               .options(**limit).load(listing_dir))
        return raw.select("path", F.col("modificationTime").cast("timestamp_ntz")
                          .alias("modification_time"), "length", "content")
    return spark.readStream.schema(schemas.INBOX).options(**limit).parquet(listing_dir)


def record_drops(store: LedgerStore, name: str = ""):
    """A ``foreachBatch`` function recording all drops of a micro-batch in one pass, as the batch
    called ``name`` and the micro-batch's number."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        drops = (batch.groupBy(drop_of(F.col("path")).alias("folder"))
                 .agg(F.min("modification_time").alias("first"),
                      F.max("modification_time").alias("last"))
                 .orderBy("first", "folder").collect())  # one row per folder
        numbers = store.spark.createDataFrame(
            [(d["folder"], i) for i, d in enumerate(drops, start=1)], "folder string, drop int")

        def record(state: dict[str, DataFrame]) -> DropsPass:
            fields = extracted_fields(page_explode(batch)).withColumn("folder", drop_of(F.col("path")))
            return DropsPass(batch, run_start=drops[-1]["last"], starts=[d["last"] for d in drops],
                             extracted=fields.join(numbers, "folder").drop("folder"), **state)

        if drops:
            commit_pass(store, record, f"{name}{epoch_id}")

    return handle


def incremental_ingest(spark: SparkSession, listing_dir: str, store: LedgerStore,
                       checkpoint: str, binary: bool = False,
                       files_per_trigger: int | None = None, name: str = ""):
    """Record every inbox file not yet consumed, then stop (``availableNow``).

    ``checkpoint`` is the stream's own progress folder (on shared storage).  To record files again
    after a roll-back, start with a new progress folder and another ``name``.  Returns the
    finished streaming query."""
    stream = read_inbox_stream(spark, listing_dir, files_per_trigger, binary)
    query = (stream.writeStream.foreachBatch(record_drops(store, name))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def final_outcomes(store: LedgerStore) -> DataFrame:
    """path, source, page, outcome, reason of every page recorded so far."""
    return store.outcomes()

