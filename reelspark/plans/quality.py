"""Catalogue quality: column profiles, the 23 checks, and audits of what cleaning changed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.operators.quality import null_profile, orphan_counts
from reelspark.plans.catalog import CATALOG_KEYS, CLEANING_ORDER, Catalog
from reelspark.sources.catalog import CATALOG_SCHEMAS
from reelspark.sources.sinks import scratch_dir, store

# Start years after this are future-dated.
LAST_VALID_YEAR = 2026


def catalog_profile(catalog: Catalog) -> DataFrame:
    """Null and blank profile of every column of the seven raw tables."""
    return reduce(DataFrame.unionByName,
                  [null_profile(catalog.raw(t), t) for t in CLEANING_ORDER])


def filled_columns(df: DataFrame, table: str) -> DataFrame:
    """Per column of a loaded table: its rows, and the values that are neither null nor blank."""
    filled = F.col("rows") - F.col("null_count") - F.col("empty_count")
    return null_profile(df, table).select("table", "column", "rows", filled.alias("filled"))


def top_missing_columns(profile: DataFrame, n: int = 5) -> DataFrame:
    """The n profile rows with the highest missing percentage (ties by table, column)."""
    return profile.orderBy(F.col("missing_pct").desc_nulls_last(), "table", "column").limit(n)


def _checks(df: DataFrame, table: str, rules: Sequence[tuple[str, F.Column, str]] = ()) -> DataFrame:
    """Repeated keys of one table and all its row rules, counted in a single scan."""
    keys = CATALOG_KEYS[table]
    issues = [("duplicate key " + ",".join(keys), F.count(F.lit(1)) - F.count_distinct(F.struct(*keys)), "")]
    issues += [(issue, F.count_if(F.coalesce(broken, F.lit(False))), detail) for issue, broken, detail in rules]
    counted = df.agg(*[count.alias(f"n{i}") for i, (_, count, _) in enumerate(issues)])
    rows = F.array(*[F.struct(F.lit(issue).alias("issue"), F.col(f"n{i}").alias("count"), F.lit(detail).alias("detail"))
                     for i, (issue, _, detail) in enumerate(issues)])
    return counted.select(F.lit(table).alias("table"), F.inline(rows))


def quality_report(catalog: Catalog, last_year: int = LAST_VALID_YEAR) -> DataFrame:
    """All 23 checks as (table, issue, count, detail) rows, in one lazy plan.

    Orphans count distinct non-null child ids absent from the parent key; duplicates count rows
    minus distinct keys; rules count rows, with a null comparison not counting. One scan of each
    table serves its repeated keys and all its rules.
    """
    r = catalog.raw
    titles, people = r("title_basics"), r("name_basics")
    orphan = "distinct orphan ids"
    # Checks sharing a parent run as one pass: each parent's keys are shuffled once.
    to_titles = [
        ("title_akas|titleId missing in title_basics", r("title_akas"), "titleId", False),
        ("title_crew|tconst missing in title_basics", r("title_crew"), "tconst", False),
        ("title_episode|tconst missing in title_basics", r("title_episode"), "tconst", False),
        ("title_episode|parentTconst missing in title_basics", r("title_episode"), "parentTconst", False),
        ("title_principals|tconst missing in title_basics", r("title_principals"), "tconst", False),
        ("title_ratings|tconst missing in title_basics", r("title_ratings"), "tconst", False),
        ("name_basics|knownForTitles missing in title_basics", people, "knownForTitles", True),
    ]
    to_people = [
        ("title_principals|nconst missing in name_basics", r("title_principals"), "nconst", False),
        ("title_crew|directors ids missing in name_basics", r("title_crew"), "directors", True),
        ("title_crew|writers ids missing in name_basics", r("title_crew"), "writers", True),
    ]
    orphans = orphan_counts(to_titles, titles, "tconst").unionByName(
        orphan_counts(to_people, people, "nconst"))
    checks = [orphans.select(
        F.split_part(F.col("check"), F.lit("|"), F.lit(1)).alias("table"),
        F.split_part(F.col("check"), F.lit("|"), F.lit(2)).alias("issue"),
        F.col("count").cast("bigint").alias("count"), F.lit(orphan).alias("detail"))]
    c = F.col
    rules = {
        "title_basics": [
            ("endYear < startYear", c("endYear") < c("startYear"), ""),
            ("runtimeMinutes <= 0 or > 1000", (c("runtimeMinutes") <= 0) | (c("runtimeMinutes") > 1000), ""),
            (f"startYear > {last_year}", c("startYear") > last_year, "future-dated titles")],
        "name_basics": [("deathYear < birthYear", c("deathYear") < c("birthYear"), "")],
        "title_ratings": [("averageRating outside [1,10]", (c("averageRating") < 1) | (c("averageRating") > 10), "")],
        "title_principals": [("ordering is null", c("ordering").isNull(), "")],
    }
    checks += [_checks(r(t), t, rules.get(t, ())) for t in CLEANING_ORDER]
    return reduce(DataFrame.unionByName, checks)


def values_nulled_audit(catalog: Catalog) -> DataFrame:
    """Non-null values before minus after cleaning, for the three columns cleaning may null."""
    specs = [("title_basics", "runtimeMinutes", "<= 0 or > 1000 min"),
             ("title_basics", "endYear", "endYear < startYear"),
             ("name_basics", "deathYear", "deathYear < birthYear")]
    out = []
    for table, col, rule in specs:
        before = catalog.raw(table).agg(F.count(col).alias("b"))
        after = catalog.cleaned(table).agg(F.count(col).alias("a"))
        out.append(before.select(
            F.lit(table).alias("table"), F.lit(col).alias("column"), F.lit(rule).alias("rule"),
            (F.col("b") - after.scalar()).alias("values_set_to_null")))
    return reduce(DataFrame.unionByName, out)


def future_titles_kept(titles: DataFrame, last_year: int = LAST_VALID_YEAR) -> DataFrame:
    """Titles dated after the last valid year, and the latest start year."""
    return titles.agg(
        F.count_if(F.col("startYear") > last_year).alias("future_titles"),
        F.max("startYear").alias("latest_start_year"),
    )


# Jobs over a catalogue folder.

def null_profile_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the column profile as a result table and return it."""
    out = out_dir or scratch_dir(spark, "quality")
    return store(catalog_profile(Catalog.open(spark, data_dir)), f"{out}/null_profile")


def top_missing_columns_job(spark, data_dir: str) -> DataFrame:
    return top_missing_columns(catalog_profile(Catalog.open(spark, data_dir)))


def quality_report_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all 23 checks as one report, write it as a result table and return it."""
    out = out_dir or scratch_dir(spark, "quality")
    return store(quality_report(Catalog.open(spark, data_dir)), f"{out}/quality_report")


def values_nulled_audit_job(spark, data_dir: str) -> DataFrame:
    return values_nulled_audit(Catalog.open(spark, data_dir))


def future_titles_kept_job(spark, data_dir: str) -> DataFrame:
    return future_titles_kept(Catalog.open(spark, data_dir).titles)


def clean_titles_job(spark, data_dir: str) -> DataFrame:
    return Catalog.open(spark, data_dir).titles


def clean_credits_job(spark, data_dir: str) -> DataFrame:
    return Catalog.open(spark, data_dir).full_credits


def clean_ratings_job(spark, data_dir: str) -> DataFrame:
    return Catalog.open(spark, data_dir).ratings


# Reference SQL (DuckDB, over the raw tables as views).

def _profile_sql() -> str:
    parts = []
    for table, schema in CATALOG_SCHEMAS.items():
        for f in schema.fields:
            t = f.dataType.simpleString()
            empty = (f"count(*) FILTER (WHERE trim({f.name}, ' ') = '')" if t == "string" else "0")
            parts.append(
                f"SELECT '{table}' AS \"table\", '{f.name}' AS \"column\", '{t}' AS type, count(*) AS rows, "
                f"count(*) - count({f.name}) AS null_count, {empty} AS empty_count FROM {table}")
    body = "\nUNION ALL ".join(parts)
    return f"""WITH p AS ({body})
SELECT "table", "column", type, rows, null_count, CAST(empty_count AS BIGINT) AS empty_count,
       CASE WHEN rows > 0 THEN 100.0 * null_count / rows END AS null_pct,
       CASE WHEN rows > 0 THEN 100.0 * empty_count / rows END AS empty_pct,
       CASE WHEN rows > 0 THEN 100.0 * (null_count + empty_count) / rows END AS missing_pct
FROM p"""


NULL_PROFILE_SQL = _profile_sql()

QUALITY_REPORT_SQL = """
WITH orphan(tbl, issue, n) AS (
  SELECT 'title_akas', 'titleId missing in title_basics', count(DISTINCT titleId) FROM title_akas
    WHERE titleId IS NOT NULL AND titleId NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_crew', 'tconst missing in title_basics', count(DISTINCT tconst) FROM title_crew
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_episode', 'tconst missing in title_basics', count(DISTINCT tconst) FROM title_episode
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_episode', 'parentTconst missing in title_basics', count(DISTINCT parentTconst)
    FROM title_episode WHERE parentTconst IS NOT NULL
    AND parentTconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_principals', 'tconst missing in title_basics', count(DISTINCT tconst) FROM title_principals
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_ratings', 'tconst missing in title_basics', count(DISTINCT tconst) FROM title_ratings
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
  UNION ALL SELECT 'title_principals', 'nconst missing in name_basics', count(DISTINCT nconst) FROM title_principals
    WHERE nconst IS NOT NULL AND nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)
  UNION ALL SELECT 'title_crew', 'directors ids missing in name_basics', count(DISTINCT id)
    FROM (SELECT unnest(string_split(directors, ',')) AS id FROM title_crew) WHERE id <> ''
    AND id NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)
  UNION ALL SELECT 'title_crew', 'writers ids missing in name_basics', count(DISTINCT id)
    FROM (SELECT unnest(string_split(writers, ',')) AS id FROM title_crew) WHERE id <> ''
    AND id NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)
  UNION ALL SELECT 'name_basics', 'knownForTitles missing in title_basics', count(DISTINCT id)
    FROM (SELECT unnest(string_split(knownForTitles, ',')) AS id FROM name_basics) WHERE id <> ''
    AND id NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)),
dup(tbl, issue, n) AS (
  SELECT 'title_basics', 'duplicate key tconst', count(*) - count(DISTINCT row(tconst)) FROM title_basics
  UNION ALL SELECT 'name_basics', 'duplicate key nconst', count(*) - count(DISTINCT row(nconst)) FROM name_basics
  UNION ALL SELECT 'title_ratings', 'duplicate key tconst', count(*) - count(DISTINCT row(tconst)) FROM title_ratings
  UNION ALL SELECT 'title_crew', 'duplicate key tconst', count(*) - count(DISTINCT row(tconst)) FROM title_crew
  UNION ALL SELECT 'title_episode', 'duplicate key tconst', count(*) - count(DISTINCT row(tconst)) FROM title_episode
  UNION ALL SELECT 'title_principals', 'duplicate key tconst,ordering',
    count(*) - count(DISTINCT row(tconst, ordering)) FROM title_principals
  UNION ALL SELECT 'title_akas', 'duplicate key titleId,ordering',
    count(*) - count(DISTINCT row(titleId, ordering)) FROM title_akas),
rule(tbl, issue, n, detail) AS (
  SELECT 'title_basics', 'endYear < startYear', count(*) FILTER (WHERE endYear < startYear), '' FROM title_basics
  UNION ALL SELECT 'title_basics', 'runtimeMinutes <= 0 or > 1000',
    count(*) FILTER (WHERE runtimeMinutes <= 0 OR runtimeMinutes > 1000), '' FROM title_basics
  UNION ALL SELECT 'title_basics', 'startYear > 2026', count(*) FILTER (WHERE startYear > 2026),
    'future-dated titles' FROM title_basics
  UNION ALL SELECT 'name_basics', 'deathYear < birthYear', count(*) FILTER (WHERE deathYear < birthYear), ''
    FROM name_basics
  UNION ALL SELECT 'title_ratings', 'averageRating outside [1,10]',
    count(*) FILTER (WHERE averageRating < 1 OR averageRating > 10), '' FROM title_ratings
  UNION ALL SELECT 'title_principals', 'ordering is null', count(*) FILTER (WHERE ordering IS NULL), ''
    FROM title_principals)
SELECT tbl AS "table", issue, CAST(n AS BIGINT) AS count, 'distinct orphan ids' AS detail FROM orphan
UNION ALL SELECT tbl, issue, CAST(n AS BIGINT), '' FROM dup
UNION ALL SELECT tbl, issue, CAST(n AS BIGINT), detail FROM rule"""
