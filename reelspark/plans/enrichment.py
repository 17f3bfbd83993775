"""Text enrichment with lineage: select films and people, attach looked-up texts, report coverage.

Nothing here makes a request. Lookups are logs of answers already fetched (article links and
page texts); the jobs decide what is still pending, pick the newest answer per id, extract the
useful section and say why a text is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.functions.sections import intro_section, plot_section
from reelspark.operators.dedupe import dedupe_by_key, logged_time
from reelspark.operators.ranking import global_position, top_k_per_group
from reelspark.operators.stats import interpolated_quantile
from reelspark.plans.catalog import CLEANED_CATALOG_SQL, Catalog
from reelspark.plans.populations import explode_genres, feature_titles, rated_titles
from reelspark.sources.sinks import scratch_dir, store, write_observed

FIRST_YEAR, LAST_YEAR = 1980, 2025
NOT_LOOKED_UP = "not looked up yet"
NO_ARTICLE = "no English Wikipedia article"
NO_TEXT = "article found but no usable text"
NO_PLOT = "article found but no Plot section"
LEAD_CATEGORIES = ("actor", "actress", "director")
BATCH = 200


def top_films_per_group(titles: DataFrame, ratings: DataFrame, start: int = FIRST_YEAR,
                        end: int = LAST_YEAR, k: int = 10) -> DataFrame:
    """The k most-voted rated features per (year, genre); ties by id."""
    films = feature_titles(titles).where(F.col("startYear").between(start, end))
    rows = explode_genres(rated_titles(
        films.select("tconst", "primaryTitle", "startYear", "genres"), ratings))
    top = top_k_per_group(rows, ["startYear", "genre"],
                          [F.col("numVotes").desc(), F.col("tconst").asc()], k)
    return top.select("tconst", "primaryTitle", F.col("startYear").alias("year"), "genre",
                      F.col("rank").cast("int"), "averageRating", "numVotes")


def film_people(selected: DataFrame, credits: DataFrame, n: int = 3) -> DataFrame:
    """The first n distinct people per film: actors, actresses and directors first, by ordering."""
    films = selected.select("tconst").distinct()
    c = credits.join(films, "tconst", "left_semi").where(F.col("nconst").isNotNull())
    c = c.withColumn("__class", F.when(F.col("category").isin(*LEAD_CATEGORIES), 0).otherwise(1))
    order = [F.col("__class").asc(), F.col("ordering").asc()]
    best = top_k_per_group(c, ["tconst", "nconst"], order, 1, "__r").drop("__r")
    lead = top_k_per_group(best, ["tconst"], order, n, "__r")
    return lead.select("tconst", "nconst", "category", "ordering")


def popular_entities(titles: DataFrame, ratings: DataFrame, credits: DataFrame,
                     people: DataFrame, n_titles: int = 200, n_people: int = 200) -> DataFrame:
    """The most-voted movies or series and the actors or directors most credited in them."""
    t = rated_titles(titles.where(F.col("titleType").isin("movie", "tvSeries"))
                     .select("tconst", "primaryTitle", "startYear"), ratings)
    top_t = t.orderBy(F.col("numVotes").desc(), F.col("tconst").asc()).limit(n_titles)
    c = (credits.where(F.col("category").isin(*LEAD_CATEGORIES))
         .join(top_t.select("tconst"), "tconst", "left_semi")
         .join(people.select("nconst"), "nconst", "left_semi"))
    top_p = (c.groupBy("nconst").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("nconst").asc()).limit(n_people)
             .join(people.select("nconst", "primaryName"), "nconst"))
    return top_t.select(F.col("tconst").alias("imdb_id"), F.lit("title").alias("kind"),
                        F.col("primaryTitle").alias("imdb_name"),
                        F.col("startYear").cast("string").alias("year")).unionByName(
        top_p.select(F.col("nconst").alias("imdb_id"), F.lit("person").alias("kind"),
                     F.col("primaryName").alias("imdb_name"), F.lit(None).cast("string").alias("year")))


def candidate_page_names(entities: DataFrame) -> DataFrame:
    """Ordered candidate page names (spaces as underscores) for name-based matching."""
    base = F.replace(F.col("imdb_name"), F.lit(" "), F.lit("_"))
    y = F.col("year")

    def form(suffix: str):
        return F.concat(base, F.lit(suffix))

    def year_form(kind: str):
        return F.when(y.isNotNull(), F.concat(base, F.lit("_("), y, F.lit(f"_{kind})")))

    title_forms = F.array_compact(F.array(
        year_form("film"), form("_(film)"), year_form("TV_series"), form("_(TV_series)"), base))
    person_forms = F.array(base, form("_(actor)"), form("_(director)"), form("_(actress)"))
    forms = F.when(F.col("imdb_name").isNull(), F.array().cast("array<string>")).when(
        F.col("kind") == "title", title_forms).otherwise(person_forms)
    return entities.select("imdb_id", "kind", F.posexplode(forms).alias("pos", "page_name")).select(
        "imdb_id", "kind", (F.col("pos") + 1).cast("int").alias("position"), "page_name")


def latest_article_links(links: DataFrame) -> DataFrame:
    """Per looked-up id, its newest logged link (ties: greater article, a null article lowest)."""
    newest = links.groupBy("id").agg(F.max_by(
        F.struct("article", "retrieved_at"), F.struct(logged_time("retrieved_at"), F.col("article"))
    ).alias("l"))
    return newest.select("id", "l.article", "l.retrieved_at")


def latest_pages(pages: DataFrame) -> DataFrame:
    """Per page name, the newest logged page text (ties by text ascending, nulls last)."""
    return dedupe_by_key(pages, ["id"], [logged_time("retrieved_at").desc(), F.col("text").asc_nulls_last()])


def plot_sections(pages: DataFrame) -> DataFrame:
    """The cleaned plot section of every logged page text (repeats kept)."""
    return pages.select("id", "retrieved_at", plot_section("text").alias("plot"))


def texts_with_lineage(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Id to article to cleaned text, with the page's URL and fetch time and a note when missing.

    Title ids take the plot section, person ids the introduction before the first heading.
    """
    lk = latest_article_links(links)
    pg = latest_pages(pages).select(
        F.col("id").alias("article"), "text", "source_url", F.col("retrieved_at").alias("page_at"))
    j = lk.join(pg, "article", "left")
    text = F.when(F.col("id").startswith("tt"), plot_section("text")).otherwise(intro_section("text"))
    j = j.select("id", "article", text.alias("text"), "source_url",
                 F.col("page_at").alias("retrieved_at"))
    note = (F.when(F.col("article").isNull(), F.lit(NO_ARTICLE))
            .when(F.col("text").isNull(), F.lit(NO_TEXT)))
    return j.withColumn("note", note)


def enriched_films(selected: DataFrame, texts: DataFrame) -> DataFrame:
    """Selected films with synopsis, URL, fetch time, and a note exactly when the synopsis is missing."""
    t = texts.select(F.col("id").alias("tconst"), "article", F.col("text").alias("synopsis"),
                     "source_url", "retrieved_at", F.lit(True).alias("__seen"))
    j = selected.join(t, "tconst", "left")
    note = (F.when(F.col("__seen").isNull(), F.lit(NOT_LOOKED_UP))
            .when(F.col("article").isNull(), F.lit(NO_ARTICLE))
            .when(F.col("synopsis").isNull(), F.lit(NO_PLOT)))
    return j.select("tconst", "primaryTitle", "year", "genre", "rank", "averageRating", "numVotes",
                    "synopsis", "source_url", "retrieved_at", note.alias("note"))


def enriched_people(leads: DataFrame, people: DataFrame, texts: DataFrame) -> DataFrame:
    """Lead people with name, years, biography and lineage, and a note exactly when the biography is missing."""
    t = texts.select(F.col("id").alias("nconst"), F.col("text").alias("biography"), "source_url",
                     "retrieved_at", F.col("note").alias("__note"), F.lit(True).alias("__seen"))
    j = (leads.join(people.select("nconst", "primaryName", "birthYear", "deathYear"), "nconst", "left")
         .join(t, "nconst", "left"))
    note = F.when(F.col("__seen").isNull(), F.lit(NOT_LOOKED_UP)).otherwise(F.col("__note"))
    return j.select("tconst", "nconst", "category", "ordering", "primaryName", "birthYear",
                    "deathYear", "biography", "source_url", "retrieved_at", note.alias("note"))


def pending_article_lookups(selected: DataFrame, leads: DataFrame, links: DataFrame,
                            batch: int = BATCH) -> DataFrame:
    """Wanted film and person ids with no logged link yet, batched per kind in id order."""
    wanted = selected.select(F.col("tconst").alias("id"), F.lit("film").alias("kind")).unionByName(
        leads.select(F.col("nconst").alias("id"), F.lit("person").alias("kind"))).distinct()
    todo = wanted.join(links.select("id"), "id", "left_anti")
    pos = global_position(todo, ["id"], "__pos", by=["kind"])
    return pos.select("id", "kind", F.floor(F.col("__pos") / batch).cast("bigint").alias("batch"))


def status(note: str = "note") -> F.Column:
    """Coverage status of a row: its note, or 'ok' when there is none."""
    return F.coalesce(F.col(note), F.lit("ok"))


def films_coverage(films: DataFrame) -> DataFrame:
    """Enriched film-genre rows per status."""
    return films.groupBy(status().alias("status")).agg(F.count(F.lit(1)).alias("count"))


def people_coverage(leads: DataFrame) -> DataFrame:
    """Distinct enriched people per status."""
    return leads.groupBy(status().alias("status")).agg(F.count_distinct("nconst").alias("count"))


def enrichment_sample(films: DataFrame, year: int = 2010, chars: int = 300) -> DataFrame:
    """The rank-1 film of each genre in one year with the start of its synopsis."""
    return films.where((F.col("year") == year) & (F.col("rank") == 1)).select(
        "year", "genre", "primaryTitle", F.substring("synopsis", 1, chars).alias("synopsis_start"),
        "source_url", "note")


def _items(df: DataFrame, names: list[str]) -> DataFrame:
    parts = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return df.select(F.expr(f"stack({len(names)}, {parts}) AS (item, value)"))


def enrichment_scope(films: DataFrame, leads: DataFrame) -> DataFrame:
    """Scope figures of the selection as (item, value) rows."""
    groups = films.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count(F.lit(1)).alias("year_genre_groups"),
        F.count_if(F.col("n") < 10).alias("groups_under_10"))
    rows = films.agg(
        F.count_distinct("genre").alias("genres"),
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(
            F.count_if((F.col("note") == NO_PLOT) & F.col("source_url").isNotNull()).cast("double"),
            F.count_if(F.col("note") == NO_PLOT)).alias("no_plot_url_share"),
    )
    per_film = films.groupBy("tconst").agg(F.max(F.col("synopsis").isNotNull().cast("int")).alias("has"))
    credits = leads.groupBy("tconst").agg(F.count(F.lit(1)).alias("k"))
    film_figs = per_film.join(credits, "tconst", "left").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.coalesce(F.col("k"), F.lit(0)) < 3).alias("films_under_3_credits"),
        F.try_divide(F.sum("has").cast("double"), F.count(F.lit(1))).alias("synopsis_share"))
    people = leads.agg(F.count_distinct("nconst").alias("people"))
    return (_items(rows, ["genres", "rows", "no_plot_url_share"])
            .unionByName(_items(groups, ["year_genre_groups", "groups_under_10"]))
            .unionByName(_items(film_figs, ["films", "films_under_3_credits", "synopsis_share"]))
            .unionByName(_items(people, ["people"])))


def coverage_by_decade(films: DataFrame, leads: DataFrame) -> DataFrame:
    """Per decade of the selected films: films and people, and how many have text."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    fd = films.select("tconst", decade.alias("decade"), "synopsis")
    f = fd.groupBy("decade").agg(
        F.count_distinct("tconst").alias("films"),
        F.count_distinct(F.when(F.col("synopsis").isNotNull(), F.col("tconst"))).alias("with_synopsis"))
    film_decade = fd.select("tconst", "decade").distinct()
    p = leads.join(film_decade, "tconst").groupBy("decade").agg(
        F.count_distinct("nconst").alias("people"),
        F.count_distinct(F.when(F.col("biography").isNotNull(), F.col("nconst"))).alias("with_bio"))
    return f.join(p, "decade", "left").select(
        "decade", "films", "with_synopsis", F.coalesce("people", F.lit(0)).alias("people"),
        F.coalesce("with_bio", F.lit(0)).alias("with_bio"))


def coverage_by_genre(films: DataFrame) -> DataFrame:
    """Per genre, enriched film rows by status in fixed columns, zero-filled."""
    n = F.col("note")
    return films.groupBy("genre").agg(
        F.count_if(n.isNull()).alias("ok"),
        F.count_if(n == NO_PLOT).alias("no_plot_section"),
        F.count_if(n == NO_ARTICLE).alias("no_article"),
        F.count_if(n == NOT_LOOKED_UP).alias("not_looked_up"),
    )


def coverage_by_role(leads: DataFrame) -> DataFrame:
    """Per credit category: distinct people and those with a biography."""
    return leads.groupBy("category").agg(
        F.count_distinct("nconst").alias("people"),
        F.count_distinct(F.when(F.col("biography").isNotNull(), F.col("nconst"))).alias("with_bio"))


def text_length_stats(films: DataFrame, leads: DataFrame) -> DataFrame:
    """Word counts of synopses and biographies, one text per entity; words are non-space runs."""
    def words(c: str) -> F.Column:
        return F.regexp_count(F.col(c), F.lit(r"(?U)\S+"))

    def stats(df: DataFrame, entity: str, c: str) -> DataFrame:
        # Rows of an entity repeat its text; their lengths are compared, the texts stay where they are.
        w = df.where(F.col(c).isNotNull()).select(entity, words(c).alias("w")).distinct()
        return w.agg(
            F.lit(c).alias("text"), F.count(F.lit(1)).alias("count"),
            interpolated_quantile("w", 0.5).alias("median_words"),
            interpolated_quantile("w", 0.1).alias("p10"),
            interpolated_quantile("w", 0.9).alias("p90"),
            F.max("w").cast("bigint").alias("max"))

    return stats(films, "tconst", "synopsis").unionByName(stats(leads, "nconst", "biography"))


def enrichment_run(catalog: Catalog, out_dir: str) -> DataFrame:
    """Select films and lead people, attach their texts, and write all seven tables under ``out_dir``.

    Every table is built on the stored ones before it. Returns (result, path, rows). A text without
    its source or fetch time, or a note beside a text or missing without one, raises.
    """
    root = out_dir.rstrip("/")
    read, rows = catalog.spark.read.parquet, []

    def written(name: str, df: DataFrame, text: str | None = None) -> DataFrame:
        path, checks = f"{root}/{name}", {}
        if text:
            sourced = F.expr("source_url is not null and retrieved_at is not null")
            checks["wrong"] = F.count_if(F.when(F.col(text).isNull(), F.col("note").isNull()).otherwise(F.col("note").isNotNull() | ~sourced))
        seen = write_observed(df, path, **checks)
        if seen.get("wrong"):
            raise ValueError(f"{seen['wrong']} rows of {name} have a text without lineage, or a note that does not fit")
        rows.append((name, path, seen["rows"]))
        return read(path)

    selected = written("selected_films", top_films_per_group(catalog.titles, catalog.ratings))
    leads = written("selected_people", film_people(selected, catalog.credits))
    texts = store(texts_with_lineage(catalog.log("article_links"), catalog.log("page_texts")), scratch_dir(catalog.spark, "texts"))
    films = written("films", enriched_films(selected, texts), "synopsis")
    people = written("people", enriched_people(leads, catalog.people, texts), "biography")
    written("films_coverage", films_coverage(films))
    written("people_coverage", people_coverage(people))
    written("films_sample_2010", enrichment_sample(films))
    return catalog.spark.createDataFrame(rows, "result string, path string, rows long")


# Jobs over a catalogue folder.

def enrichment_run_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return enrichment_run(Catalog.open(spark, data_dir), out_dir or scratch_dir(spark, "enrichment"))


class _Enrichment:
    def __init__(self, spark, data_dir: str):
        self.c = Catalog.open(spark, data_dir)
        self.selected = top_films_per_group(self.c.titles, self.c.ratings)
        self.leads = film_people(self.selected, self.c.credits)

    @property
    def texts(self) -> DataFrame:
        return texts_with_lineage(self.c.log("article_links"), self.c.log("page_texts"))

    @property
    def films(self) -> DataFrame:
        return enriched_films(self.selected, self.texts)

    @property
    def people(self) -> DataFrame:
        return enriched_people(self.leads, self.c.people, self.texts)


def top_films_per_group_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select films and their lead people, write both tables, return the stored films."""
    out = out_dir or scratch_dir(spark, "selection")
    e = _Enrichment(spark, data_dir)
    films = store(e.selected, f"{out}/selected_films")
    store(film_people(films, e.c.credits), f"{out}/selected_people")
    return films


def film_people_job(spark, data_dir: str) -> DataFrame:
    return _Enrichment(spark, data_dir).leads


def popular_entities_job(spark, data_dir: str) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    return popular_entities(c.titles, c.ratings, c.credits, c.people)


def candidate_page_names_job(spark, data_dir: str) -> DataFrame:
    return candidate_page_names(popular_entities_job(spark, data_dir))


def pending_article_lookups_job(spark, data_dir: str) -> DataFrame:
    e = _Enrichment(spark, data_dir)
    return pending_article_lookups(e.selected, e.leads, e.c.log("article_links"))


def latest_article_links_job(spark, data_dir: str) -> DataFrame:
    return latest_article_links(Catalog.open(spark, data_dir).log("article_links"))


def plot_section_job(spark, data_dir: str) -> DataFrame:
    return plot_sections(Catalog.open(spark, data_dir).log("page_texts"))


def texts_with_lineage_job(spark, data_dir: str) -> DataFrame:
    return _Enrichment(spark, data_dir).texts


def enriched_films_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched films table (overwriting) and return it."""
    out = out_dir or scratch_dir(spark, "enrichment")
    return store(_Enrichment(spark, data_dir).films, f"{out}/enriched_films")


def enriched_people_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched people table (overwriting) and return it."""
    out = out_dir or scratch_dir(spark, "enrichment")
    return store(_Enrichment(spark, data_dir).people, f"{out}/enriched_people")


def films_coverage_job(spark, data_dir: str) -> DataFrame:
    return films_coverage(enriched_films_job(spark, data_dir))


def people_coverage_job(spark, data_dir: str) -> DataFrame:
    return people_coverage(enriched_people_job(spark, data_dir))


def enrichment_sample_job(spark, data_dir: str) -> DataFrame:
    return enrichment_sample(enriched_films_job(spark, data_dir))


def enrichment_scope_job(spark, data_dir: str) -> DataFrame:
    e = _Enrichment(spark, data_dir)
    return enrichment_scope(e.films, e.leads)


def coverage_by_decade_job(spark, data_dir: str) -> DataFrame:
    e = _Enrichment(spark, data_dir)
    return coverage_by_decade(e.films, e.people)


def coverage_by_genre_job(spark, data_dir: str) -> DataFrame:
    return coverage_by_genre(enriched_films_job(spark, data_dir))


def coverage_by_role_job(spark, data_dir: str) -> DataFrame:
    return coverage_by_role(enriched_people_job(spark, data_dir))


def text_length_stats_job(spark, data_dir: str) -> DataFrame:
    e = _Enrichment(spark, data_dir)
    return text_length_stats(e.films, e.people)


# Reference SQL (DuckDB, over the raw tables as views).

TOP_FILMS_PER_GROUP_SQL = f"""WITH {CLEANED_CATALOG_SQL},
rows AS (SELECT f.tconst, f.primaryTitle, f.startYear AS year,
                unnest(string_split(f.genres, ',')) AS genre, r.averageRating, r.numVotes
         FROM features f JOIN ratings r USING (tconst)
         WHERE f.startYear BETWEEN 1980 AND 2025 AND f.genres IS NOT NULL)
SELECT tconst, primaryTitle, year, genre, CAST(rank AS INTEGER) AS rank, averageRating, numVotes
FROM (SELECT *, row_number() OVER (PARTITION BY year, genre ORDER BY numVotes DESC, tconst) AS rank
      FROM rows) WHERE rank <= 10"""

FILM_PEOPLE_SQL = f"""WITH sel AS ({TOP_FILMS_PER_GROUP_SQL}),
{CLEANED_CATALOG_SQL},
c AS (SELECT *, CASE WHEN category IN ('actor', 'actress', 'director') THEN 0 ELSE 1 END AS cls
      FROM credits WHERE tconst IN (SELECT tconst FROM sel) AND nconst IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tconst, nconst ORDER BY cls, ordering) AS r
         FROM c) WHERE r = 1)
SELECT tconst, nconst, category, ordering FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY cls, ordering) AS k FROM best) WHERE k <= 3"""

LATEST_ARTICLE_LINKS_SQL = """
SELECT id, article, retrieved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY CAST(retrieved_at AS TIMESTAMP) DESC,
                               article DESC NULLS LAST) AS rn
  FROM article_links) WHERE rn = 1"""

PENDING_ARTICLE_LOOKUPS_SQL = f"""WITH fp AS ({FILM_PEOPLE_SQL}),
sel AS ({TOP_FILMS_PER_GROUP_SQL}),
wanted AS (SELECT DISTINCT tconst AS id, 'film' AS kind FROM sel
           UNION SELECT DISTINCT nconst, 'person' FROM fp),
todo AS (SELECT * FROM wanted WHERE id NOT IN (SELECT id FROM article_links))
SELECT id, kind, CAST((row_number() OVER (PARTITION BY kind ORDER BY id) - 1) // 200 AS BIGINT) AS batch
FROM todo"""

POPULAR_ENTITIES_SQL = f"""WITH {CLEANED_CATALOG_SQL},
tt AS (SELECT t.tconst, t.primaryTitle, t.startYear, r.numVotes FROM titles t JOIN ratings r USING (tconst)
       WHERE t.titleType IN ('movie', 'tvSeries') ORDER BY r.numVotes DESC, t.tconst LIMIT 200),
pp AS (SELECT c.nconst, count(*) AS n FROM credits c
       WHERE c.category IN ('actor', 'actress', 'director') AND c.tconst IN (SELECT tconst FROM tt)
         AND c.nconst IN (SELECT nconst FROM people)
       GROUP BY c.nconst ORDER BY n DESC, c.nconst LIMIT 200)
SELECT tconst AS imdb_id, 'title' AS kind, primaryTitle AS imdb_name, CAST(startYear AS VARCHAR) AS year FROM tt
UNION ALL
SELECT pp.nconst, 'person', p.primaryName, NULL FROM pp JOIN people p USING (nconst)"""

_CLEAN_TEXT_SQL = ("nullif(trim(regexp_replace(regexp_replace({x}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), "
                   "'\\[[0-9]+\\]', '', 'g'), ' '), '')")
_HEADING_SQL = "'(?m)^==+(.+?)==+$'"

PLOT_SECTION_SQL = f"""
WITH p AS (SELECT id, retrieved_at, regexp_split_to_array(text, {_HEADING_SQL}) AS bodies,
                  regexp_extract_all(text, {_HEADING_SQL}, 1) AS heads FROM page_texts),
q AS (SELECT *, list_position(list_transform(heads, lambda h: lower(regexp_replace(h, '^\\s+|\\s+$', '', 'g'))
                 IN ('plot', 'synopsis', 'plot summary', 'premise', 'story')), true) AS pos FROM p)
SELECT id, retrieved_at, CASE WHEN pos > 0 THEN {_CLEAN_TEXT_SQL.format(x='bodies[pos + 1]')} END AS plot
FROM q"""

TEXTS_WITH_LINEAGE_SQL = f"""
WITH lk AS ({LATEST_ARTICLE_LINKS_SQL}),
pg AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
         CAST(retrieved_at AS TIMESTAMP) DESC, text NULLS LAST) AS rn FROM page_texts) WHERE rn = 1),
s AS (SELECT pg.id, pg.source_url, pg.retrieved_at, regexp_split_to_array(pg.text, {_HEADING_SQL}) AS bodies,
             regexp_extract_all(pg.text, {_HEADING_SQL}, 1) AS heads FROM pg),
t AS (SELECT *, list_position(list_transform(heads, lambda h: lower(regexp_replace(h, '^\\s+|\\s+$', '', 'g'))
                 IN ('plot', 'synopsis', 'plot summary', 'premise', 'story')), true) AS pos FROM s),
j AS (SELECT lk.id, lk.article,
             CASE WHEN starts_with(lk.id, 'tt') THEN
                    CASE WHEN t.pos > 0 THEN {_CLEAN_TEXT_SQL.format(x='t.bodies[t.pos + 1]')} END
                  ELSE {_CLEAN_TEXT_SQL.format(x='t.bodies[1]')} END AS text,
             t.source_url, t.retrieved_at
      FROM lk LEFT JOIN t ON t.id = lk.article)
SELECT *, CASE WHEN article IS NULL THEN 'no English Wikipedia article'
               WHEN text IS NULL THEN 'article found but no usable text' END AS note
FROM j"""

ENRICHED_FILMS_SQL = f"""
WITH sel AS ({TOP_FILMS_PER_GROUP_SQL}), twl AS ({TEXTS_WITH_LINEAGE_SQL})
SELECT s.tconst, s.primaryTitle, s.year, s.genre, s.rank, s.averageRating, s.numVotes,
       t.text AS synopsis, t.source_url, t.retrieved_at,
       CASE WHEN t.id IS NULL THEN 'not looked up yet'
            WHEN t.article IS NULL THEN 'no English Wikipedia article'
            WHEN t.text IS NULL THEN 'article found but no Plot section' END AS note
FROM sel s LEFT JOIN twl t ON t.id = s.tconst"""

ENRICHED_PEOPLE_SQL = f"""
WITH fp AS ({FILM_PEOPLE_SQL}), twl AS ({TEXTS_WITH_LINEAGE_SQL}),
{CLEANED_CATALOG_SQL}
SELECT f.tconst, f.nconst, f.category, f.ordering, p.primaryName, p.birthYear, p.deathYear,
       t.text AS biography, t.source_url, t.retrieved_at,
       CASE WHEN t.id IS NULL THEN 'not looked up yet' ELSE t.note END AS note
FROM fp f LEFT JOIN people p USING (nconst) LEFT JOIN twl t ON t.id = f.nconst"""

FILMS_COVERAGE_SQL = f"""WITH e AS ({ENRICHED_FILMS_SQL})
SELECT coalesce(note, 'ok') AS status, count(*) AS count FROM e GROUP BY 1"""

PEOPLE_COVERAGE_SQL = f"""WITH e AS ({ENRICHED_PEOPLE_SQL})
SELECT coalesce(note, 'ok') AS status, count(DISTINCT nconst) AS count FROM e GROUP BY 1"""

COVERAGE_BY_GENRE_SQL = f"""WITH e AS ({ENRICHED_FILMS_SQL})
SELECT genre, count(*) FILTER (WHERE note IS NULL) AS ok,
       count(*) FILTER (WHERE note = 'article found but no Plot section') AS no_plot_section,
       count(*) FILTER (WHERE note = 'no English Wikipedia article') AS no_article,
       count(*) FILTER (WHERE note = 'not looked up yet') AS not_looked_up
FROM e GROUP BY genre"""

COVERAGE_BY_ROLE_SQL = f"""WITH e AS ({ENRICHED_PEOPLE_SQL})
SELECT category, count(DISTINCT nconst) AS people,
       count(DISTINCT nconst) FILTER (WHERE biography IS NOT NULL) AS with_bio
FROM e GROUP BY category"""

ENRICHMENT_SAMPLE_SQL = f"""WITH e AS ({ENRICHED_FILMS_SQL})
SELECT year, genre, primaryTitle, substr(synopsis, 1, 300) AS synopsis_start, source_url, note
FROM e WHERE year = 2010 AND rank = 1"""
