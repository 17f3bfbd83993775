"""Hours in which an entity is edited far more than usual for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.sinks import scratch_dir, store
from reelspark.streaming.changes import match_entities_job

ENTITY = ["kind", "imdb_id", "imdb_name"]


def edits_per_hour(matches: DataFrame) -> DataFrame:
    """Matched edits of each entity in each UTC clock hour that has any."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return matches.groupBy(*ENTITY, hour.alias("hour")).agg(F.count(F.lit(1)).alias("edits"))


def entity_spikes(hourly: DataFrame, min_edits: int = 3, min_deviations: int = 3) -> DataFrame:
    """Hours of ``edits_per_hour`` that lie over ``min_deviations`` standard deviations above the entity's mean.

    The series of every entity spans the hours from the first to the last edit of any of them. Most of
    these hours are empty; they never become rows, but enter the mean and the sample deviation through
    the number of hours. The comparison is made in whole numbers, so a score of exactly the limit
    never passes by rounding. A span of one hour has no spikes.
    """
    second = F.unix_seconds("hour")
    hours = hourly.agg(((F.max(second) - F.min(second)) / 3600 + 1).cast("long")).scalar()
    own = Window.partitionBy(*ENTITY)
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    rows = hourly.select(*ENTITY, "hour", "edits", hours.alias("h"), F.sum("edits").over(own).alias("total"),
                         F.sum(F.col("edits") * F.col("edits")).over(own).alias("squares"))
    # Both are multiplied by the number of hours: the distance from the mean, and the squared deviations.
    rows = rows.withColumn("above", whole("h") * whole("edits") - whole("total")).withColumn(
        "spread", whole("h") * whole("squares") - whole("total") * whole("total"))
    high = rows.where((F.col("edits") >= min_edits) & (F.col("above") > 0) & (
        F.col("above") * F.col("above") * (whole("h") - 1) > min_deviations**2 * whole("h") * F.col("spread")))
    deviation = F.sqrt(F.try_divide(F.col("spread").cast("double"), F.col("h") * (F.col("h") - 1).cast("double")))
    return high.where("h > 1").select(
        *ENTITY, "hour", "edits", (F.col("total") / F.col("h")).alias("mean_edits"),
        F.try_divide(F.col("above").cast("double") / F.col("h"), deviation).alias("z_score"))


# Jobs over a catalogue folder.

def entity_spikes_job(spark, data_dir: str) -> DataFrame:
    return entity_spikes(store(edits_per_hour(match_entities_job(spark, data_dir)), scratch_dir(spark, "hours")))
