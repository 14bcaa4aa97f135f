"""Reading the stored tables of a ledger folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ddtledger import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema of ``name``.

    Columns are read by name and cast to the declared types, so a file written with a
    looser nullability still reads under the same schema.  Column pruning and filters
    still reach the Parquet scan because the casts are plain projections.
    """
    schema = schemas.TABLES[name]
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """The inbox listing (path, modification_time, length, content)."""
    return spark.read.schema(schemas.INBOX).parquet(f"{folder}/inbox_files.parquet")


def read_state(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five tables of a folder, keyed by name."""
    state = {name: read_table(spark, folder, name) for name in
             ("deliveries", "issues", "quarantine", "fleet")}
    state["inbox_files"] = read_inbox(spark, folder)
    return state


def search(spark: SparkSession, folder: str, query: str, values: dict[str, object]) -> DataFrame:
    """Answer a caller's query over the stored tables.

    The query names tables in braces and values with a colon, for example
    ``SELECT * FROM {deliveries} WHERE site = :site``.  A value is bound as a literal and never
    becomes part of the query's text."""
    tables = {name: read_table(spark, folder, name) for name in schemas.TABLES
              if f"{{{name}}}" in query}
    return spark.sql(query, args=values, **tables)
