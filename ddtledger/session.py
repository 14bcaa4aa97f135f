"""Spark session settings and lineage checkpoints used by the jobs."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC wall-clock semantics for the timestamp-free columns,
# adaptive execution for runtime broadcast and skew handling, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ddtledger",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster, pass ``master=None`` and let spark-submit decide; ``extra_conf`` can set
    ``spark.checkpoint.dir`` to a shared folder and size ``spark.sql.shuffle.partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    On a cluster the setting must name a shared folder.  A local session without the
    setting gets a fresh scratch folder of its own, since all its tasks share one disk."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and spark.sparkContext.master.startswith("local"):
            folder = tempfile.mkdtemp(prefix="ddtledger-checkpoints-")
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a "
                               "shared folder to cut lineage")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def ntz(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


_SCOPES: list[list[str]] = []


@contextmanager
def lineage_scope(spark: SparkSession):
    """Remove, on exit, the lineage tables that :func:`cut_lineage` wrote inside the scope.

    Only tables made in this scope are removed (their names are fresh uuids), so a
    long-running job does not leave one set of intermediates behind per batch.  Nothing
    read inside the scope may be used after it ends."""
    made: list[str] = []
    _SCOPES.append(made)
    try:
        yield
    finally:
        _SCOPES.remove(made)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)


def cut_lineage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it
    back, so later stages and retries after a lost executor restart from it instead of
    recomputing the whole plan.

    A written table is computed once (an eager RDD checkpoint computes its input twice
    unless cached) and carries real size statistics, which lets the planner choose
    broadcast joins for small intermediates up front.  ``compression`` names a Parquet codec
    other than the session's, for large tables that are worth the effort."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/ddtledger-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    if _SCOPES:
        _SCOPES[-1].append(path)
    return spark.read.parquet(path)
