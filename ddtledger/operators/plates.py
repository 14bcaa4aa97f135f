"""Plate correction against the fleet with the Ratcliff/Obershelp similarity ratio.

Only distinct plates that are not fleet plates are scored, so the Python scorer runs
once per (misread plate, fleet plate) pair, not once per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddtledger.functions import similarity as SIM

# Scores above this are corrected to the fleet plate; exactly one half is not enough.
THRESHOLD = 0.5


def observed_plates(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """Distinct non-NULL plates read from pages that are not fleet plates."""
    plates = fields.select(F.col("plate").alias("observed")).filter(F.col("observed").isNotNull())
    return (plates.distinct()
            .join(fleet.select(F.col("plate").alias("observed")), "observed", "left_anti"))


def _scored(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """Plates are few bytes but much work, so they are dealt to a fixed number of tasks, which
    adaptive execution does not merge by size."""
    tasks = 4 * fields.sparkSession.sparkContext.defaultParallelism
    pairs = observed_plates(fields, fleet).repartition(tasks, "observed").crossJoin(
        F.broadcast(fleet.select(F.col("plate").alias("fleet_plate"), "priority")))
    return pairs.select("observed", "fleet_plate", "priority",
                        SIM.similarity_udf("fleet_plate", "observed").alias("score"))


def plate_similarity(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """observed, fleet_plate, score (and the fleet priority) for every misread plate,
    against every plate of the fleet."""
    return _scored(fields, fleet)


def _best(scored: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("fleet_plate", "score"), F.struct("score", -F.col("priority")))
    return (scored.groupBy("observed").agg(best.alias("best"))
            .select("observed", F.col("best.fleet_plate").alias("best_plate"),
                    F.col("best.score").alias("best_score")))


def plate_lookup(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """What each plate read from the pages stands for: observed, corrected, score, matched.
    A fleet plate stands for itself with score 1.0; a misread one for the best fleet plate when
    its score is above one half; any other for itself, unmatched."""
    close = F.col("best_score") > THRESHOLD
    misread = (observed_plates(fields, fleet).join(_best(_scored(fields, fleet)), "observed", "left")
               .select("observed", F.when(close, F.col("best_plate")).otherwise(F.col("observed"))
                       .alias("corrected"), F.col("best_score").alias("score"),
                       F.coalesce(close, F.lit(False)).alias("matched")))
    own = fleet.select(F.col("plate").alias("observed"), F.col("plate").alias("corrected"),
                       F.lit(1.0).alias("score"), F.lit(True).alias("matched"))
    return misread.unionByName(own)


def with_corrected_plates(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """All pages, with observed (the plate as read), plate (corrected), score and matched; all
    four are NULL on pages without a plate.  ``fields`` is read twice and best stored."""
    return (fields.withColumnRenamed("plate", "observed")
            .join(plate_lookup(fields, fleet), "observed", "left")
            .withColumnRenamed("corrected", "plate"))


def correct_plates(fields: DataFrame, fleet: DataFrame) -> DataFrame:
    """The pages with a plate, see :func:`with_corrected_plates`."""
    return with_corrected_plates(fields.filter(F.col("plate").isNotNull()), fleet)


def warning_text(plate, page, source):
    return F.format_string("Had similarity crash for %s on page %d of doc %s",
                           F.upper(plate), page, source)


def plate_warnings(corrected: DataFrame) -> DataFrame:
    """One WARNING per page whose plate is still unknown after correction."""
    return (corrected.filter(~F.col("matched"))
            .select("path", "page", F.lit("WARNING").alias("kind"),
                    warning_text(F.col("observed"), F.col("page"), F.col("source"))
                    .alias("text")))
