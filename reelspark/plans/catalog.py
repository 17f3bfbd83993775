"""The catalogue as a bundle of lazily read tables, raw or cleaned.

Cleaning rules, applied in this order:

1. In every string column, an empty or all-space value becomes null (others stay untrimmed).
2. One row per primary key, keeping the first row when the other columns are sorted ascending
   with nulls last.
3. Titles: a runtime outside (0, 1000] and an endYear before startYear become null; the row stays.
   People: a deathYear before birthYear becomes null.
   Ratings: rows whose rating is null or outside [1, 10] are dropped (after step 2).
4. Children keep only rows whose reference exists in the cleaned parent (null references go):
   ratings, crew, episodes (tconst and parentTconst), credits and alternate titles against
   titles; credits against people. Ids inside list columns are left alone.

Missing values are never imputed. Cleaning a cleaned catalogue changes nothing.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.columns import blank_to_null
from reelspark.operators.dedupe import dealt, dedupe_by_key, drop_orphans, null_if_before, null_outside_range, spread
from reelspark.sources.catalog import CATALOG_KEYS, CATALOG_SCHEMAS, LOG_SCHEMAS, read_table

# The runtime rule keeps (0, 1000] minutes.
RUNTIME_LOW, RUNTIME_HIGH = 0, 1000
#: The columns of credits that questions ask for, in the order in which repeated keys are compared.
CREDIT_COLUMNS = ["tconst", "ordering", "nconst", "category"]
# Valid ratings lie in [1, 10].
RATING_LOW, RATING_HIGH = 1.0, 10.0


def nulls_for_blanks(df: DataFrame) -> DataFrame:
    """Step 1: blank strings become null in every string column."""
    return df.select(*[
        blank_to_null(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def one_row_per_key(df: DataFrame, table: str) -> DataFrame:
    """Steps 1 and 2 for one table."""
    keys = CATALOG_KEYS[table]
    return dedupe_by_key(spread(nulls_for_blanks(df), keys[0]), keys)


def clean_titles(titles: DataFrame) -> DataFrame:
    """Cleaned titles: blanks nulled, one row per tconst, impossible runtimes and end years nulled."""
    t = one_row_per_key(titles, "title_basics")
    return t.withColumns({
        "runtimeMinutes": null_outside_range("runtimeMinutes", RUNTIME_LOW, RUNTIME_HIGH),
        "endYear": null_if_before("endYear", "startYear"),
    })


def clean_people(people: DataFrame) -> DataFrame:
    """Cleaned people: blanks nulled, one row per nconst, a death year before the birth year nulled."""
    p = one_row_per_key(people, "name_basics")
    return p.withColumn("deathYear", null_if_before("deathYear", "birthYear"))


def clean_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Deduplicated ratings inside [1, 10] of known titles; a title whose kept row is bad loses it.

    Joins merge them like the tables of ``spread``, whose hint doesn't outlast the check for known titles.
    """
    r = one_row_per_key(ratings, "title_ratings")
    r = r.where(F.col("averageRating").between(RATING_LOW, RATING_HIGH))
    return drop_orphans(r, "tconst", titles).hint("merge")


def clean_crew(crew: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned crew rows of known titles, one per tconst; the id lists are left as they are."""
    return drop_orphans(one_row_per_key(crew, "title_crew"), "tconst", titles)


def clean_episodes(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned episodes whose own id and parent id are both known titles."""
    e = one_row_per_key(episodes, "title_episode")
    e = drop_orphans(e, "tconst", titles)
    return drop_orphans(e, "parentTconst", titles, "tconst")


def clean_credits(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Cleaned credits: one row per (tconst, ordering), for known titles and known people.

    The title belongs to the key, so unknown titles go before rows are compared; the person doesn't.
    """
    c = drop_orphans(spread(nulls_for_blanks(credits), "tconst"), "tconst", titles)
    return drop_orphans(dedupe_by_key(c, CATALOG_KEYS["title_principals"]), "nconst", people)


def clean_akas(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned alternate titles: one row per (titleId, ordering), for known titles."""
    return drop_orphans(one_row_per_key(akas, "title_akas"), "titleId", titles, "tconst")


class Catalog:
    """Lazily read catalogue tables and their cleaned forms.

    ``raw`` tables are read on first use under their fixed schemas. Cleaned tables are lazy
    plans over them unless ``cleaned`` frames were supplied (for instance read back from a
    written cleaned layer, see ``plans.staging.clean_catalog``), in which case those are used as
    they are. With ``persist`` the cleaned plans are persisted (memory, spilling to disk) on
    first use, for callers answering many questions in one session.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 tables: dict[str, DataFrame] | None = None,
                 cleaned: dict[str, DataFrame] | None = None, persist: bool = False):
        self.spark = spark
        self.root = root
        self._raw = dict(tables or {})
        self._clean = dict(cleaned or {})
        self._stored = set(self._clean)
        self._persist = persist

    @classmethod
    def open(cls, spark: SparkSession, root: str, persist: bool = False) -> Catalog:
        return cls(spark, root, persist=persist)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._raw[name] = read_table(self.spark, self.root, name)
        return self._raw[name]

    def log(self, name: str) -> DataFrame:
        """A lookup log or feed table (no cleaning applies)."""
        if name not in LOG_SCHEMAS:
            raise KeyError(f"{name} is not a lookup log or feed table")
        return self.raw(name)

    def _cleaned(self, name: str, build) -> DataFrame:
        if name not in self._clean:
            df = build()
            self._clean[name] = df.persist(StorageLevel.MEMORY_AND_DISK) if self._persist else df
        return self._clean[name]

    def _keys(self, name: str) -> DataFrame:
        """Keys of a parent table, for orphan checks. Cleaning never changes which keys exist, so
        unless a cleaned table was supplied the raw key column alone is read."""
        key = CATALOG_KEYS[name][0]
        if name in self._stored:
            return self._clean[name].select(key)
        return dealt(nulls_for_blanks(self.raw(name).select(key)).where(F.col(key).isNotNull()), key)

    @property
    def titles(self) -> DataFrame:
        return self._cleaned("title_basics", lambda: clean_titles(self.raw("title_basics")))

    @property
    def people(self) -> DataFrame:
        return self._cleaned("name_basics", lambda: clean_people(self.raw("name_basics")))

    @property
    def ratings(self) -> DataFrame:
        return self._cleaned("title_ratings",
                             lambda: clean_ratings(self.raw("title_ratings"), self._keys("title_basics")))

    @property
    def crew(self) -> DataFrame:
        return self._cleaned("title_crew", lambda: clean_crew(self.raw("title_crew"), self._keys("title_basics")))

    @property
    def episodes(self) -> DataFrame:
        return self._cleaned("title_episode",
                             lambda: clean_episodes(self.raw("title_episode"), self._keys("title_basics")))

    def _credits(self, columns: list[str]) -> DataFrame:
        return clean_credits(self.raw("title_principals").select(columns), self._keys("title_basics"), self._keys("name_basics"))

    @property
    def credits(self) -> DataFrame:
        """Who did what in which title. Rows of a key that differ only in later columns are alike here,
        so job and the long characters texts are neither read nor compared."""
        if "title_principals" in self._clean:
            return self._clean["title_principals"].select(CREDIT_COLUMNS)
        return self._cleaned("credits", lambda: self._credits(CREDIT_COLUMNS))

    @property
    def full_credits(self) -> DataFrame:
        """Credits with all their columns."""
        return self._cleaned("title_principals", lambda: self._credits(CATALOG_SCHEMAS["title_principals"].names))

    @property
    def akas(self) -> DataFrame:
        return self._cleaned("title_akas", lambda: clean_akas(self.raw("title_akas"), self._keys("title_basics")))

    def cleaned(self, name: str) -> DataFrame:
        return {
            "title_basics": lambda: self.titles,
            "name_basics": lambda: self.people,
            "title_ratings": lambda: self.ratings,
            "title_crew": lambda: self.crew,
            "title_episode": lambda: self.episodes,
            "title_principals": lambda: self.full_credits,
            "title_akas": lambda: self.akas,
        }[name]()


CLEANING_ORDER = (
    "title_basics", "name_basics", "title_ratings", "title_crew", "title_episode",
    "title_principals", "title_akas",
)

__all__ = [
    "CATALOG_SCHEMAS",
    "CLEANING_ORDER",
    "Catalog",
    "clean_akas",
    "clean_credits",
    "clean_crew",
    "clean_episodes",
    "clean_people",
    "clean_ratings",
    "clean_titles",
    "nulls_for_blanks",
]


# The cleaned catalogue in DuckDB SQL over the raw tables (as views of the same names), as
# common table expressions that reference queries build on: titles, people, ratings, crew,
# episodes, credits, akas.
CLEANED_CATALOG_SQL = """
b_blank AS (
  SELECT CASE WHEN trim(tconst, ' ') <> '' THEN tconst END AS tconst,
         CASE WHEN trim(titleType, ' ') <> '' THEN titleType END AS titleType,
         CASE WHEN trim(primaryTitle, ' ') <> '' THEN primaryTitle END AS primaryTitle,
         CASE WHEN trim(originalTitle, ' ') <> '' THEN originalTitle END AS originalTitle,
         isAdult, startYear, endYear, runtimeMinutes,
         CASE WHEN trim(genres, ' ') <> '' THEN genres END AS genres
  FROM title_basics),
b_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY titleType NULLS LAST,
      primaryTitle NULLS LAST, originalTitle NULLS LAST, isAdult NULLS LAST, startYear NULLS LAST,
      endYear NULLS LAST, runtimeMinutes NULLS LAST, genres NULLS LAST) AS rn
    FROM b_blank) WHERE rn = 1),
titles AS (
  SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear,
         CASE WHEN endYear < startYear THEN NULL ELSE endYear END AS endYear,
         CASE WHEN runtimeMinutes > 0 AND runtimeMinutes <= 1000 THEN runtimeMinutes END AS runtimeMinutes,
         genres
  FROM b_one),
n_blank AS (
  SELECT CASE WHEN trim(nconst, ' ') <> '' THEN nconst END AS nconst,
         CASE WHEN trim(primaryName, ' ') <> '' THEN primaryName END AS primaryName,
         birthYear, deathYear,
         CASE WHEN trim(primaryProfession, ' ') <> '' THEN primaryProfession END AS primaryProfession,
         CASE WHEN trim(knownForTitles, ' ') <> '' THEN knownForTitles END AS knownForTitles
  FROM name_basics),
people AS (
  SELECT nconst, primaryName, birthYear,
         CASE WHEN deathYear < birthYear THEN NULL ELSE deathYear END AS deathYear,
         primaryProfession, knownForTitles
  FROM (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY primaryName NULLS LAST,
          birthYear NULLS LAST, deathYear NULLS LAST, primaryProfession NULLS LAST,
          knownForTitles NULLS LAST) AS rn FROM n_blank) WHERE rn = 1),
ratings AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY averageRating NULLS LAST,
      numVotes NULLS LAST) AS rn
    FROM (SELECT CASE WHEN trim(tconst, ' ') <> '' THEN tconst END AS tconst, averageRating,
                 numVotes FROM title_ratings))
  WHERE rn = 1 AND averageRating BETWEEN 1 AND 10 AND tconst IN (SELECT tconst FROM titles)),
crew AS (
  SELECT tconst, directors, writers FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY directors NULLS LAST,
      writers NULLS LAST) AS rn
    FROM (SELECT CASE WHEN trim(tconst, ' ') <> '' THEN tconst END AS tconst,
                 CASE WHEN trim(directors, ' ') <> '' THEN directors END AS directors,
                 CASE WHEN trim(writers, ' ') <> '' THEN writers END AS writers FROM title_crew))
  WHERE rn = 1 AND tconst IN (SELECT tconst FROM titles)),
episodes AS (
  SELECT tconst, parentTconst, seasonNumber, episodeNumber FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY parentTconst NULLS LAST,
      seasonNumber NULLS LAST, episodeNumber NULLS LAST) AS rn
    FROM (SELECT CASE WHEN trim(tconst, ' ') <> '' THEN tconst END AS tconst,
                 CASE WHEN trim(parentTconst, ' ') <> '' THEN parentTconst END AS parentTconst,
                 seasonNumber, episodeNumber FROM title_episode))
  WHERE rn = 1 AND tconst IN (SELECT tconst FROM titles)
    AND parentTconst IN (SELECT tconst FROM titles)),
credits AS (
  SELECT tconst, ordering, nconst, category, job, characters FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst, ordering ORDER BY nconst NULLS LAST,
      category NULLS LAST, job NULLS LAST, characters NULLS LAST) AS rn
    FROM (SELECT CASE WHEN trim(tconst, ' ') <> '' THEN tconst END AS tconst, ordering,
                 CASE WHEN trim(nconst, ' ') <> '' THEN nconst END AS nconst,
                 CASE WHEN trim(category, ' ') <> '' THEN category END AS category,
                 CASE WHEN trim(job, ' ') <> '' THEN job END AS job,
                 CASE WHEN trim(characters, ' ') <> '' THEN characters END AS characters
          FROM title_principals))
  WHERE rn = 1 AND tconst IN (SELECT tconst FROM titles)
    AND nconst IN (SELECT nconst FROM people)),
akas AS (
  SELECT titleId, ordering, title, region, language, types, attributes, isOriginalTitle FROM (
    SELECT *, row_number() OVER (PARTITION BY titleId, ordering ORDER BY title NULLS LAST,
      region NULLS LAST, language NULLS LAST, types NULLS LAST, attributes NULLS LAST,
      isOriginalTitle NULLS LAST) AS rn
    FROM (SELECT CASE WHEN trim(titleId, ' ') <> '' THEN titleId END AS titleId, ordering,
                 CASE WHEN trim(title, ' ') <> '' THEN title END AS title,
                 CASE WHEN trim(region, ' ') <> '' THEN region END AS region,
                 CASE WHEN trim(language, ' ') <> '' THEN language END AS language,
                 CASE WHEN trim(types, ' ') <> '' THEN types END AS types,
                 CASE WHEN trim(attributes, ' ') <> '' THEN attributes END AS attributes,
                 isOriginalTitle FROM title_akas))
  WHERE rn = 1 AND titleId IN (SELECT tconst FROM titles)),
features AS (
  SELECT * FROM titles WHERE titleType = 'movie' AND NOT coalesce(isAdult, false)
    AND startYear IS NOT NULL AND runtimeMinutes > 40)
"""

CLEAN_TITLES_SQL = f"WITH {CLEANED_CATALOG_SQL} SELECT * FROM titles"
CLEAN_RATINGS_SQL = f"WITH {CLEANED_CATALOG_SQL} SELECT * FROM ratings"
CLEAN_CREDITS_SQL = f"WITH {CLEANED_CATALOG_SQL} SELECT * FROM credits"
