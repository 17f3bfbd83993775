"""Acting careers that peaked early: best film in the early half, early films rated higher."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelspark.operators.ranking import quantile_by_place, with_place
from reelspark.operators.stats import bucket_counts
from reelspark.plans.catalog import CLEANED_CATALOG_SQL, Catalog
from reelspark.plans.populations import acting_credits, feature_titles, rated_titles
from reelspark.sources.sinks import scratch_dir, store


def early_peak_actors(titles: DataFrame, credits: DataFrame, ratings: DataFrame,
                      people: DataFrame, min_votes: int = 100, min_years: int = 20,
                      min_movies: int = 15) -> DataFrame:
    """Careers of >= min_movies films over >= min_years whose best film is early and early > late.

    The midpoint is first year + span / 2 (fractional) and belongs to the early half. The best
    film is the highest rated, then the earliest, then the smallest id. Films are first summed per
    person and year, so the longest career is a row per year when its halves are compared; ratings
    are summed in tenths, which keeps the comparison of means exact. The films are stored, so the tasks
    that read the credits needn't sort titles and ratings again for each use.
    """
    films = rated_titles(feature_titles(titles), ratings, min_votes).select(
        "tconst", "startYear", F.round(F.col("averageRating") * 10).cast("long").alias("tenths"), F.struct(
            (-F.col("averageRating")).alias("place"), F.col("startYear").alias("best_year"), "tconst",
            F.col("primaryTitle").alias("best_movie"), F.col("averageRating").alias("best_rating")).alias("film"))
    films = store(films, scratch_dir(films.sparkSession, "films"))
    years = acting_credits(films, credits).join(films, "tconst").groupBy("nconst", "startYear").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("tenths"), F.min("film").alias("film"))
    career = Window.partitionBy("nconst")
    years = years.withColumns({"first_year": F.min("startYear").over(career), "last_year": F.max("startYear").over(career)})
    early = 2 * F.col("startYear") <= F.col("first_year") + F.col("last_year")
    careers = years.groupBy("nconst", "first_year", "last_year").agg(
        F.sum("n").alias("n_movies"), F.min("film").alias("best"), *(
            F.sum(F.when(half, F.col(of))).alias(f"{name}_{of}")
            for name, half in (("early", early), ("late", ~early)) for of in ("n", "tenths")))
    span = F.col("last_year") - F.col("first_year")
    best_early = 2 * F.col("best.best_year") <= F.col("first_year") + F.col("last_year")
    # Difference of the two means as one fraction of whole numbers.
    drop = F.col("early_tenths") * F.col("late_n") - F.col("late_tenths") * F.col("early_n")
    found = careers.where((F.col("n_movies") >= min_movies) & (span >= min_years) & best_early & (drop > 0))
    return found.join(people.select("nconst", "primaryName"), "nconst", "left").select(
        "nconst", "primaryName", "n_movies", "first_year", "last_year", span.alias("span_years"),
        "best.best_movie", "best.best_year", "best.best_rating",
        (F.col("early_tenths") / (10 * F.col("early_n"))).alias("early_avg"),
        (F.col("late_tenths") / (10 * F.col("late_n"))).alias("late_avg"),
        (drop / (10 * F.col("early_n") * F.col("late_n"))).alias("rating_drop"))


def early_peak_summary(careers: DataFrame) -> DataFrame:
    """One row: careers, medians of films, span and drop (interpolated), careers peaking in their first year."""
    return with_place(careers, "rating_drop").agg(
        F.count(F.lit(1)).alias("careers"),
        F.median("n_movies").alias("median_movies"),
        F.median("span_years").alias("median_span"),
        quantile_by_place("rating_drop", 0.5, interpolate=True).alias("median_drop"),
        F.count_if(F.col("best_year") == F.col("first_year")).alias("best_in_first_year"),
    )


def rating_drop_histogram(careers: DataFrame) -> DataFrame:
    """Careers per rating-drop bin (0-0.25 including 0, then right-closed), empty bins at 0."""
    return bucket_counts(careers, "rating_drop", [0, 0.25, 0.5, 1, 2, 10],
                         ["0-0.25", "0.25-0.5", "0.5-1", "1-2", "2-10"], "people", "drop",
                         include_lowest=True)


# Jobs over a catalogue folder.

def early_peak_actors_job(spark, data_dir: str) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return early_peak_actors(c.titles, c.credits, c.ratings, c.people)


def early_peak_summary_job(spark, data_dir: str) -> DataFrame:
    return early_peak_summary(early_peak_actors_job(spark, data_dir))


def rating_drop_histogram_job(spark, data_dir: str) -> DataFrame:
    return rating_drop_histogram(early_peak_actors_job(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables as views).

EARLY_PEAK_ACTORS_SQL = f"""WITH {CLEANED_CATALOG_SQL},
films AS (SELECT f.tconst, f.primaryTitle, f.startYear, r.averageRating
          FROM features f JOIN ratings r USING (tconst) WHERE r.numVotes >= 100),
acts AS (SELECT DISTINCT tconst, nconst FROM credits WHERE category IN ('actor', 'actress')),
rows AS (SELECT a.nconst, f.* FROM acts a JOIN films f USING (tconst)),
b AS (SELECT nconst, count(*) AS n_movies, min(startYear) AS first_year, max(startYear) AS last_year
      FROM rows GROUP BY nconst),
k AS (SELECT *, last_year - first_year AS span_years FROM b
      WHERE n_movies >= 15 AND last_year - first_year >= 20),
x AS (SELECT r.*, k.n_movies, k.first_year, k.last_year, k.span_years,
             r.startYear <= k.first_year + k.span_years / 2 AS early
      FROM rows r JOIN k USING (nconst)),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nconst
           ORDER BY averageRating DESC, startYear, tconst) AS rn FROM x) WHERE rn = 1),
agg AS (SELECT nconst, sum(CAST(averageRating AS DECIMAL(4,1))) FILTER (WHERE early) AS es,
               count(*) FILTER (WHERE early) AS en,
               sum(CAST(averageRating AS DECIMAL(4,1))) FILTER (WHERE NOT early) AS ls,
               count(*) FILTER (WHERE NOT early) AS ln
        FROM x GROUP BY nconst)
SELECT b.nconst, p.primaryName, b.n_movies, b.first_year, b.last_year, b.span_years,
       b.primaryTitle AS best_movie, b.startYear AS best_year, b.averageRating AS best_rating,
       CAST(es AS DOUBLE) / en AS early_avg, CAST(ls AS DOUBLE) / ln AS late_avg,
       CAST(es AS DOUBLE) / en - CAST(ls AS DOUBLE) / ln AS rating_drop
FROM best b JOIN agg USING (nconst) LEFT JOIN people p USING (nconst)
WHERE b.early AND es * ln > ls * en"""
