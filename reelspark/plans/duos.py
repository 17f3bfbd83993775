"""Director-actor duos: do pairs do better together than apart?

Two separate measures: ``duo_lift`` compares the joint mean with the plain mean of each
member's average apart (features, crew directors), and the group effects compare it with the
pooled mean of both members' other films within a decade or genre (credits only).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.levels import fitted_sums
from reelspark.operators.pairs import pair_lift, pair_totals, pooled_effect
from reelspark.operators.ranking import quantile_by_place, with_place
from reelspark.operators.stats import bucket_counts, pearson
from reelspark.plans.catalog import CLEANED_CATALOG_SQL, Catalog
from reelspark.sources.sinks import scratch_dir, store
from reelspark.plans.populations import (
    ACTING,
    acting_credits,
    director_credits,
    explode_genres,
    feature_titles,
    rated_titles,
)

PAIR_COLUMNS = ["director", "actor", "director_name", "actor_name", "n_films", "first_year",
                "last_year", "duo_avg", "director_other_avg", "actor_other_avg", "baseline", "lift"]


def _credited_films(titles: DataFrame, crew: DataFrame, credits: DataFrame, ratings: DataFrame,
                    min_votes: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rated features, and who directed and who acted in them.

    All three are small beside the catalogue and used several times, so they are stored; otherwise one task
    would sort titles, ratings and credits again for each use.
    """
    films = rated_titles(feature_titles(titles).select("tconst", "startYear"), ratings, min_votes)
    folder = scratch_dir(films.sparkSession, "credited-films")
    films = store(films.select("tconst", F.col("averageRating").alias("rating"), F.col("startYear").alias("year")),
                  f"{folder}/films")
    return (films, store(director_credits(films, crew).withColumnRenamed("nconst", "director"), f"{folder}/directed"),
            store(acting_credits(films, credits).withColumnRenamed("nconst", "actor"), f"{folder}/acted"))


def duo_lift(titles: DataFrame, crew: DataFrame, credits: DataFrame, ratings: DataFrame,
             people: DataFrame, min_votes: int = 1000, min_films: int = 3,
             min_others: int = 2) -> DataFrame:
    """Director-actor pairs with >= min_films joint films and >= min_others films apart each."""
    films, directed, acted = _credited_films(titles, crew, credits, ratings, min_votes)
    totals = pair_totals(directed, acted, films, "director", "actor", min_joint=min_films,
                         min_member_films=min_films + min_others, allow_self=False)
    lifted = pair_lift(totals, min_others)
    names = people.select("nconst", "primaryName")
    return (
        lifted.join(names.toDF("director", "director_name"), "director", "left")
        .join(names.toDF("actor", "actor_name"), "actor", "left")
        .select("director", "actor", "director_name", "actor_name",
                F.col("j_n").alias("n_films"), "first_year", "last_year", "duo_avg",
                F.col("a_other_avg").alias("director_other_avg"),
                F.col("b_other_avg").alias("actor_other_avg"), "baseline", "lift")
    )


def duo_fixed_effects(titles: DataFrame, crew: DataFrame, credits: DataFrame, ratings: DataFrame,
                      duos: DataFrame, min_votes: int = 1000) -> DataFrame:
    """The pairs of ``duos`` against what the levels of both people predict.

    Every director and every actor has a level, and the levels of all of them are fitted together to
    the rating of each film by each director and actor in it. So a pair isn't praised for working with
    people who make good films with everyone. ``effect`` is the pair's mean rating less the sum of
    its two levels; over everything a person made, these differences cancel out.
    """
    films, directed, acted = _credited_films(titles, crew, credits, ratings, min_votes)
    seen = directed.join(acted, "tconst").where("director != actor").join(films, "tconst")
    cells = seen.groupBy("director", "actor").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    fitted = fitted_sums(cells, "director", "actor").select("director", "actor", F.col("expected").alias("expected_avg"))
    return duos.select("director", "actor", "n_films", "duo_avg").join(fitted, ["director", "actor"]).withColumn(
        "effect", F.col("duo_avg") - F.col("expected_avg"))


def size_bucket(n: str = "n_films") -> F.Column:
    """Joint-film-count bucket of a pair: '3', '4-5' or '6+'."""
    return (F.when(F.col(n) == 3, "3").when(F.col(n).between(4, 5), "4-5")
            .when(F.col(n) >= 6, "6+"))


def duo_lift_by_size(duos: DataFrame) -> DataFrame:
    """Per joint-film bucket: pairs, mean ratings, mean and median lift, percent with positive lift."""
    sized = duos.select(size_bucket().alias("films_together"), "duo_avg", "baseline", "lift")
    return with_place(sized.where(F.col("films_together").isNotNull()), "lift", ["films_together"]).groupBy("films_together").agg(
        F.count(F.lit(1)).alias("n_duos"),
        F.avg("duo_avg").alias("avg_duo_rating"),
        F.avg("baseline").alias("avg_baseline"),
        F.avg("lift").alias("avg_lift"),
        quantile_by_place("lift", 0.5).alias("median_lift"),
        (F.avg((F.col("lift") > 0).cast("double")) * 100).alias("pct_duos_better"),
    )


def group_films(titles: DataFrame, ratings: DataFrame, by: str, min_votes: int = 1000) -> DataFrame:
    """Movies with a year and >= min_votes votes (no runtime or adult filter), with a group key.

    ``by`` is 'decade' (floor(year / 10) * 10) or 'genre' (one row per genre).
    """
    movies = titles.where((F.col("titleType") == "movie") & F.col("startYear").isNotNull())
    films = rated_titles(movies.select("tconst", "startYear", "genres"), ratings, min_votes)
    films = films.select("tconst", "genres", F.col("averageRating").alias("rating"),
                         F.col("startYear").alias("year"))
    if by == "decade":
        return films.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int")).drop("genres")
    if by == "genre":
        return explode_genres(films).drop("genres")
    raise ValueError(f"unknown grouping {by!r}")


def duo_effects(titles: DataFrame, credits: DataFrame, ratings: DataFrame, by: str = "decade",
                min_joint: int = 2, min_separate: int = 2, min_votes: int = 1000) -> DataFrame:
    """Per group and (director, actor): joint mean minus the pooled mean of their other films."""
    films = group_films(titles, ratings, by, min_votes)
    ids = films.select("tconst")
    directors = acting_credits(ids, credits, ("director",)).withColumnRenamed("nconst", "director")
    actors = acting_credits(ids, credits, ACTING).withColumnRenamed("nconst", "actor")
    totals = pair_totals(directors, actors, films, "director", "actor", group=[by],
                         min_joint=min_joint, min_member_films=min_joint, allow_self=True)
    return pooled_effect(totals, min_separate)


def duo_effect_summary(effects: DataFrame, by: str) -> DataFrame:
    """Per group: pairs, mean and median effect, share of positive effects, mean joint films."""
    return with_place(effects.select(by, "effect", "j_n"), "effect", [by]).groupBy(by).agg(
        F.count(F.lit(1)).alias("duos"),
        F.avg("effect").alias("mean_effect"),
        quantile_by_place("effect", 0.5).alias("median_effect"),
        F.avg((F.col("effect") > 0).cast("double")).alias("share_positive"),
        F.avg("j_n").alias("avg_joint_films"),
    )


def lift_significance(duos: DataFrame, z: float = 1.96) -> DataFrame:
    """Pair and member counts, mean lift with a 95% interval, signs and the sign-test statistic."""
    n = F.count(F.lit(1))
    s = F.stddev_samp("lift")
    half = z * s / F.sqrt(n)
    pos, neg = F.count_if(F.col("lift") > 0), F.count_if(F.col("lift") < 0)
    return duos.agg(
        n.alias("pairs"),
        F.count_distinct("director").alias("directors"),
        F.count_distinct("actor").alias("actors"),
        F.avg("lift").alias("mean_lift"),
        (F.avg("lift") - half).alias("ci_low"),
        (F.avg("lift") + half).alias("ci_high"),
        pos.alias("positive"), neg.alias("negative"),
        F.count_if(F.col("lift") == 0).alias("zero"),
        F.when(pos + neg > 0, (pos - neg) / F.sqrt(pos + neg)).alias("sign_z"),
    )


def lift_diagnostics(duos: DataFrame) -> DataFrame:
    """Shares above or below both apart averages, large lifts, and correlations of lift."""
    d, a1, a2 = F.col("duo_avg"), F.col("director_other_avg"), F.col("actor_other_avg")

    def pct(cond):
        return F.avg(cond.cast("double")) * 100

    return duos.agg(
        pct((d > a1) & (d > a2)).alias("pct_above_both"),
        pct((d < a1) & (d < a2)).alias("pct_below_both"),
        pct(F.col("lift") >= 1).alias("pct_lift_ge_1"),
        pearson("lift", "n_films").alias("corr_lift_films"),
        pearson("lift", "baseline").alias("corr_lift_baseline"),
    )


def lift_by_baseline_quartile(duos: DataFrame) -> DataFrame:
    """Mean lift per baseline quartile; interpolated edges, right-closed bins, first includes min."""
    duos = with_place(duos.select("baseline", "lift"), "baseline")
    quartiles = [quantile_by_place("baseline", p, interpolate=True) for p in (0.25, 0.5, 0.75)]
    edges = duos.agg(F.array(F.min("baseline"), *quartiles, F.max("baseline"))).scalar()
    # The subquery is attached once as a column, so the plan holds one copy of it.
    rows = duos.select("baseline", "lift", edges.alias("__e"))
    e = [F.get("__e", i) for i in range(5)]
    b = F.col("baseline")
    quartile = (F.when((b >= e[0]) & (b <= e[1]), 1).when((b > e[1]) & (b <= e[2]), 2)
                .when((b > e[2]) & (b <= e[3]), 3).when((b > e[3]) & (b <= e[4]), 4))
    binned = rows.select(quartile.alias("baseline_quartile"), "__e", "lift").select(
        "baseline_quartile", F.get("__e", F.col("baseline_quartile") - 1).alias("low"),
        F.get("__e", F.col("baseline_quartile")).alias("high"), "lift")
    return (binned.where(F.col("baseline_quartile").isNotNull())
            .groupBy("baseline_quartile", "low", "high")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("lift").alias("lift")))


def lift_by_decade(duos: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Per decade of the first joint film, with enough pairs: pairs, mean lift, percent positive."""
    decade = (F.floor(F.col("first_year") / 10) * 10).cast("int")
    return duos.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("duos"),
        F.avg("lift").alias("avg_lift"),
        (F.avg((F.col("lift") > 0).cast("double")) * 100).alias("pct_better"),
    ).where(F.col("duos") >= min_pairs)


def extreme_pairs(duos: DataFrame, min_films: int = 5, k: int = 10) -> DataFrame:
    """The k highest and k lowest lifts among pairs with enough joint films, with their decade."""
    big = duos.where(F.col("n_films") >= min_films)
    hi = big.orderBy(F.col("lift").desc(), "director", "actor").limit(k).withColumn("side", F.lit("highest"))
    lo = big.orderBy(F.col("lift").asc(), "director", "actor").limit(k).withColumn("side", F.lit("lowest"))
    decade = (F.floor(F.col("first_year") / 10) * 10).cast("int").alias("decade")
    return hi.unionByName(lo).select("side", *PAIR_COLUMNS, decade)


def pairs_per_director(duos: DataFrame, k: int = 5) -> DataFrame:
    """The k directors with the most qualifying pairs (ties by id)."""
    per = duos.groupBy("director").agg(
        F.count(F.lit(1)).alias("duos"), F.max("director_name").alias("director_name"))
    return per.orderBy(F.col("duos").desc(), "director").limit(k).select("director", "director_name", "duos")


def lift_histogram(duos: DataFrame) -> DataFrame:
    """Pairs per left-closed lift bin from -10 to 10, empty bins at 0."""
    return bucket_counts(duos, "lift", [-10, -1, -0.5, 0, 0.5, 1, 10],
                         ["-10 to -1", "-1 to -0.5", "-0.5 to 0", "0 to 0.5", "0.5 to 1", "1 to 10"],
                         "duos", "lift", right_closed=False)


# Jobs over a catalogue folder.

def _pairs(spark, data_dir: str) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people)


def duo_lift_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pair table and its by-size summary; return the stored pairs."""
    out = out_dir or scratch_dir(spark, "duos")
    pairs = store(_pairs(spark, data_dir), f"{out}/duo_lift")
    store(duo_lift_by_size(pairs), f"{out}/duo_lift_by_size")
    return pairs


def duo_fixed_effects_job(spark, data_dir: str) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return duo_fixed_effects(c.titles, c.crew, c.credits, c.ratings, _pairs(spark, data_dir))


def duo_lift_by_size_job(spark, data_dir: str) -> DataFrame:
    return duo_lift_by_size(_pairs(spark, data_dir))


def duo_effects_run(spark, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write the per-decade and per-genre effect summaries; return both stored tables."""
    out = out_dir or scratch_dir(spark, "duo-effects")
    c = Catalog.open(spark, data_dir)
    return {by: store(duo_effect_summary(duo_effects(c.titles, c.credits, c.ratings, by), by),
                      f"{out}/duo_effect_by_{by}") for by in ("decade", "genre")}


def duo_effect_by_decade_job(spark, data_dir: str) -> DataFrame:
    return duo_effects_run(spark, data_dir)["decade"]


def duo_effect_by_genre_job(spark, data_dir: str) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return duo_effect_summary(duo_effects(c.titles, c.credits, c.ratings, "genre"), "genre")


def lift_significance_job(spark, data_dir: str) -> DataFrame:
    return lift_significance(_pairs(spark, data_dir))


def lift_diagnostics_job(spark, data_dir: str) -> DataFrame:
    return lift_diagnostics(_pairs(spark, data_dir))


def lift_by_baseline_quartile_job(spark, data_dir: str) -> DataFrame:
    return lift_by_baseline_quartile(_pairs(spark, data_dir))


def lift_by_decade_job(spark, data_dir: str) -> DataFrame:
    return lift_by_decade(_pairs(spark, data_dir))


def extreme_pairs_job(spark, data_dir: str) -> DataFrame:
    return extreme_pairs(_pairs(spark, data_dir))


def pairs_per_director_job(spark, data_dir: str) -> DataFrame:
    return pairs_per_director(_pairs(spark, data_dir))


def lift_histogram_job(spark, data_dir: str) -> DataFrame:
    return lift_histogram(_pairs(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables as views): a brute-force version that computes
# each member's films apart by anti-joining the pair's joint films.

DUO_LIFT_SQL = f"""WITH {CLEANED_CATALOG_SQL},
films AS (SELECT f.tconst, f.startYear AS year, r.averageRating AS rating
          FROM features f JOIN ratings r USING (tconst) WHERE r.numVotes >= 1000),
directed AS (SELECT DISTINCT c.tconst, d.id AS director
             FROM crew c, unnest(string_split(c.directors, ',')) AS d(id)
             WHERE d.id <> '' AND c.tconst IN (SELECT tconst FROM films)),
acted AS (SELECT DISTINCT tconst, nconst AS actor FROM credits
          WHERE category IN ('actor', 'actress') AND tconst IN (SELECT tconst FROM films)),
joint AS (SELECT d.director, a.actor, f.tconst, f.rating, f.year
          FROM directed d JOIN acted a USING (tconst) JOIN films f USING (tconst)
          WHERE d.director <> a.actor),
pairs AS (SELECT director, actor, count(*) AS n_films, min(year) AS first_year, max(year) AS last_year,
                 avg(rating) AS duo_avg FROM joint GROUP BY ALL HAVING count(*) >= 3),
d_other AS (SELECT p.director, p.actor, count(*) AS n, avg(f.rating) AS m
            FROM pairs p JOIN directed d ON d.director = p.director JOIN films f ON f.tconst = d.tconst
            WHERE NOT EXISTS (SELECT 1 FROM joint j WHERE j.director = p.director AND j.actor = p.actor
                              AND j.tconst = d.tconst)
            GROUP BY ALL),
a_other AS (SELECT p.director, p.actor, count(*) AS n, avg(f.rating) AS m
            FROM pairs p JOIN acted a ON a.actor = p.actor JOIN films f ON f.tconst = a.tconst
            WHERE NOT EXISTS (SELECT 1 FROM joint j WHERE j.director = p.director AND j.actor = p.actor
                              AND j.tconst = a.tconst)
            GROUP BY ALL)
SELECT p.director, p.actor, dn.primaryName AS director_name, an.primaryName AS actor_name,
       p.n_films, p.first_year, p.last_year, p.duo_avg, d.m AS director_other_avg,
       a.m AS actor_other_avg, (d.m + a.m) / 2 AS baseline, p.duo_avg - (d.m + a.m) / 2 AS lift
FROM pairs p JOIN d_other d USING (director, actor) JOIN a_other a USING (director, actor)
LEFT JOIN people dn ON dn.nconst = p.director LEFT JOIN people an ON an.nconst = p.actor
WHERE d.n >= 2 AND a.n >= 2"""

DUO_EFFECT_BY_DECADE_SQL = f"""WITH {CLEANED_CATALOG_SQL},
films AS (SELECT t.tconst, CAST(floor(t.startYear / 10) * 10 AS INTEGER) AS decade, r.averageRating AS rating
          FROM titles t JOIN ratings r USING (tconst)
          WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL AND r.numVotes >= 1000),
dirs AS (SELECT DISTINCT c.tconst, c.nconst AS director, f.decade, f.rating FROM credits c
         JOIN films f USING (tconst) WHERE c.category = 'director'),
acts AS (SELECT DISTINCT c.tconst, c.nconst AS actor, f.decade, f.rating FROM credits c
         JOIN films f USING (tconst) WHERE c.category IN ('actor', 'actress')),
dir_t AS (SELECT decade, director, count(*) AS n, sum(rating) AS s FROM dirs GROUP BY ALL),
act_t AS (SELECT decade, actor, count(*) AS n, sum(rating) AS s FROM acts GROUP BY ALL),
jt AS (SELECT d.decade, d.director, a.actor, count(*) AS n, sum(d.rating) AS s
       FROM dirs d JOIN acts a ON a.tconst = d.tconst AND a.decade = d.decade GROUP BY ALL
       HAVING count(*) >= 2),
e AS (SELECT jt.decade, jt.n AS joint_n, jt.s / jt.n - (dir_t.s + act_t.s - 2 * jt.s) / (dir_t.n + act_t.n - 2 * jt.n) AS effect
      FROM jt JOIN dir_t USING (decade, director) JOIN act_t USING (decade, actor)
      WHERE dir_t.n + act_t.n - 2 * jt.n >= 2)
SELECT decade, count(*) AS duos, avg(effect) AS mean_effect, quantile_disc(effect, 0.5) AS median_effect,
       avg(CASE WHEN effect > 0 THEN 1.0 ELSE 0.0 END) AS share_positive, avg(joint_n) AS avg_joint_films
FROM e GROUP BY decade"""

LIFT_SIGNIFICANCE_SQL = f"""WITH d AS ({DUO_LIFT_SQL})
SELECT count(*) AS pairs, count(DISTINCT director) AS directors, count(DISTINCT actor) AS actors,
       avg(lift) AS mean_lift, avg(lift) - 1.96 * stddev_samp(lift) / sqrt(count(*)) AS ci_low,
       avg(lift) + 1.96 * stddev_samp(lift) / sqrt(count(*)) AS ci_high,
       count(*) FILTER (WHERE lift > 0) AS positive, count(*) FILTER (WHERE lift < 0) AS negative,
       count(*) FILTER (WHERE lift = 0) AS zero,
       CASE WHEN count(*) FILTER (WHERE lift <> 0) > 0 THEN
         (count(*) FILTER (WHERE lift > 0) - count(*) FILTER (WHERE lift < 0))
         / sqrt(count(*) FILTER (WHERE lift <> 0)) END AS sign_z
FROM d"""

DUO_LIFT_BY_SIZE_SQL = f"""WITH d AS ({DUO_LIFT_SQL}),
b AS (SELECT *, CASE WHEN n_films = 3 THEN '3' WHEN n_films BETWEEN 4 AND 5 THEN '4-5' ELSE '6+' END AS s FROM d)
SELECT s AS films_together, count(*) AS n_duos, avg(duo_avg) AS avg_duo_rating,
       avg(baseline) AS avg_baseline, avg(lift) AS avg_lift, quantile_disc(lift, 0.5) AS median_lift,
       100.0 * avg(CASE WHEN lift > 0 THEN 1.0 ELSE 0.0 END) AS pct_duos_better
FROM b GROUP BY s"""

DUO_EFFECT_BY_GENRE_SQL = f"""WITH {CLEANED_CATALOG_SQL},
films AS (SELECT t.tconst, unnest(string_split(t.genres, ',')) AS genre, r.averageRating AS rating
          FROM titles t JOIN ratings r USING (tconst)
          WHERE t.titleType = 'movie' AND t.startYear IS NOT NULL AND r.numVotes >= 1000
            AND t.genres IS NOT NULL),
dirs AS (SELECT DISTINCT c.tconst, c.nconst AS director, f.genre, f.rating FROM credits c
         JOIN films f USING (tconst) WHERE c.category = 'director'),
acts AS (SELECT DISTINCT c.tconst, c.nconst AS actor, f.genre, f.rating FROM credits c
         JOIN films f USING (tconst) WHERE c.category IN ('actor', 'actress')),
dir_t AS (SELECT genre, director, count(*) AS n, sum(rating) AS s FROM dirs GROUP BY ALL),
act_t AS (SELECT genre, actor, count(*) AS n, sum(rating) AS s FROM acts GROUP BY ALL),
jt AS (SELECT d.genre, d.director, a.actor, count(*) AS n, sum(d.rating) AS s
       FROM dirs d JOIN acts a ON a.tconst = d.tconst AND a.genre = d.genre GROUP BY ALL
       HAVING count(*) >= 2),
e AS (SELECT jt.genre, jt.n AS joint_n,
             jt.s / jt.n - (dir_t.s + act_t.s - 2 * jt.s) / (dir_t.n + act_t.n - 2 * jt.n) AS effect
      FROM jt JOIN dir_t USING (genre, director) JOIN act_t USING (genre, actor)
      WHERE dir_t.n + act_t.n - 2 * jt.n >= 2)
SELECT genre, count(*) AS duos, avg(effect) AS mean_effect, quantile_disc(effect, 0.5) AS median_effect,
       avg(CASE WHEN effect > 0 THEN 1.0 ELSE 0.0 END) AS share_positive, avg(joint_n) AS avg_joint_films
FROM e GROUP BY genre"""
