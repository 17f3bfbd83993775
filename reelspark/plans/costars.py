"""How many shared films separate actors from the busiest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.plans.catalog import Catalog
from reelspark.plans.populations import acting_credits, feature_titles
from reelspark.sources.sinks import scratch_dir, store_bucketed, write_observed

_LEVELS = "nconst string, via_film string, via_person string, distance int"


def costar_distance(cast: DataFrame, people: DataFrame, out_dir: str) -> DataFrame:
    """(nconst, primaryName, distance, via_film, via_person) for everyone in ``cast`` (tconst, nconst).

    People are linked if they share a film. The search starts from the person with most films (ties:
    smallest nconst) and goes one link further at a time, each distance a table under ``out_dir``. A
    person's ``via_film`` is their smallest film with somebody one link closer to the start, and
    ``via_person`` the smallest of those people. All three are null where no link leads, the last two
    for the start as well.

    The cast is stored twice, by film and by person, so a step moves only the people reached last. They
    can't be further than two steps from anyone they share a film with, so new people are told apart by
    the last two distances alone.
    """
    by_film, _ = store_bucketed(cast.select("tconst", "nconst").dropna().distinct(), f"{out_dir}/by_film", "tconst")
    by_person, _ = store_bucketed(by_film, f"{out_dir}/by_person", "nconst")
    films_each = by_person.groupBy("nconst").agg(F.count("*").alias("films"))
    reached = films_each.orderBy(F.desc("films"), "nconst").limit(1).select(
        "nconst", F.lit(None).cast("string").alias("via_film"), F.lit(None).cast("string").alias("via_person"))
    spark, levels, distance = cast.sparkSession, f"{out_dir}/levels", 0
    last = [spark.createDataFrame([], "nconst string")] * 2
    while write_observed(reached, f"{levels}/distance={distance}")["rows"]:
        last = [last[1], spark.read.parquet(f"{levels}/distance={distance}").select("nconst")]
        films = by_person.join(last[1], "nconst").groupBy("tconst").agg(F.min("nconst").alias("via_person"))
        near = by_film.join(films, "tconst").groupBy("nconst").agg(F.min(F.struct("tconst", "via_person")).alias("via"))
        reached = near.join(last[0].union(last[1]), "nconst", "left_anti").select(
            "nconst", F.col("via.tconst").alias("via_film"), "via.via_person")
        distance += 1
    found = spark.read.schema(_LEVELS).parquet(levels)
    return films_each.select("nconst").join(found, "nconst", "left").join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "distance", "via_film", "via_person")


def costar_distance_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return costar_distance(acting_credits(feature_titles(c.titles), c.credits), c.people, out_dir or scratch_dir(spark, "costars"))
