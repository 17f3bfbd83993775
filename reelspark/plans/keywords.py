"""Words that set the synopses of a genre apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.ranking import top_k_per_group
from reelspark.plans.enrichment import enriched_films_job


def words(text: str) -> F.Column:
    """The distinct words of a text: its longest runs of letters in any script, lower-cased."""
    return F.array_distinct(F.transform(F.regexp_extract_all(F.col(text), F.lit(r"(\p{L}+)"), F.lit(1)), F.lower))


def genre_keywords(films: DataFrame, k: int = 10, min_films: int = 5) -> DataFrame:
    """Per genre, the ``k`` words whose share of its films is greatest against their share of all films.

    ``films`` holds enriched films, a row for each of a film's genres. Each word counts once per film,
    among its genres and once among all films; both counts come from one pass over the synopses.
    Words in fewer than ``min_films`` films of the genre take no part. Ties go to words of more films,
    then in code-point order; the lifts are compared as whole numbers, so ties are exact.
    """
    told = films.where("synopsis is not null").groupBy("tconst").agg(
        F.collect_set("genre").alias("genres"), F.first("synopsis").alias("synopsis"))
    # A null genre stands for all films, a null word for the films themselves.
    every = F.concat("genres", F.array(F.lit(None).cast("string")))
    seen = told.select(F.explode(F.concat(words("synopsis"), F.array(F.lit(None).cast("string")))).alias("word"), every.alias("genres"))
    counts = seen.select("word", F.explode("genres").alias("genre")).groupBy("word", "genre").agg(F.count(F.lit(1)).alias("films"))
    anywhere = counts.where("genre is null and word is not null").select("word", F.col("films").alias("all_films"))
    genres = counts.where("genre is not null and word is null").select("genre", F.col("films").alias("in_genre"))
    total = counts.where("genre is null and word is null").select("films").scalar()
    rows = counts.where((F.col("films") >= min_films) & F.col("genre").isNotNull()).join(anywhere, "word")
    share = F.expr("cast(films as decimal(19,0)) * 1000000000000000000 div all_films")
    top = top_k_per_group(rows.withColumn("share", share), ["genre"], [F.desc("share"), F.desc("films"), F.col("word")], k)
    lift = (F.col("films") / F.col("in_genre")) / (F.col("all_films") / total)
    return top.join(genres, "genre").select("genre", "rank", "word", "films", lift.alias("lift"))


# Jobs over a catalogue folder.

def genre_keywords_job(spark, data_dir: str) -> DataFrame:
    return genre_keywords(enriched_films_job(spark, data_dir))
