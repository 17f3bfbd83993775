"""Page lookups by name: summary matching and page-extract responses.

Both work on logs of answers already fetched. Summary matching picks, per entity, the first of
its candidate page names whose summary is a standard page describing the entity's kind. Response
resolution flattens raw page-extract responses and maps every returned page back to the name
that was asked for, through the normalisation and redirect hops the service reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.sections import plot_section
from reelspark.operators.dedupe import logged_time
from reelspark.plans.catalog import Catalog
from reelspark.plans.enrichment import candidate_page_names, popular_entities

#: Where the logged pages stand.
BASE_URL = "https://encyclopedia.example.org/wiki/"

# Words a summary's description or extract start must contain for each kind, in any case.
TITLE_HINT = r"film|series|television|miniseries|movie|sitcom|drama"
PERSON_HINT = r"actor|actress|director|filmmaker|producer|screenwriter|comedian|singer|born"
# A summary is relevant on its description plus this many characters of its extract.
EXTRACT_PREFIX = 300

PAGE_SUMMARY = T.StructType([
    T.StructField("page_name", T.StringType()), T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("extract", T.StringType()), T.StructField("revision", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("page_url", T.StringType()),
    T.StructField("fetched_at", T.StringType()),
])

_PAIR = T.ArrayType(T.StructType([T.StructField("from", T.StringType()),
                                  T.StructField("to", T.StringType())]))
PAGE_RESPONSE = T.StructType([T.StructField("query", T.StructType([
    T.StructField("normalized", _PAIR), T.StructField("redirects", _PAIR),
    T.StructField("pages", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()), T.StructField("extract", T.StringType())]))),
]))])


def relevant(kind: F.Column, summary_type: F.Column, description: F.Column,
             extract: F.Column) -> F.Column:
    """Whether a summary is a standard page whose description or extract start fits the entity kind."""
    text = F.concat_ws(" ", F.coalesce(description, F.lit("")),
                       F.substring(F.coalesce(extract, F.lit("")), 1, EXTRACT_PREFIX))
    hint = F.when(kind == "title", text.rlike(f"(?i){TITLE_HINT}")).otherwise(
        text.rlike(f"(?i){PERSON_HINT}"))
    return (summary_type == "standard") & hint


def match_page_summaries(entities: DataFrame, candidates: DataFrame,
                         summaries: DataFrame) -> DataFrame:
    """Per entity, the first relevant candidate's summary with lineage, or status 'not_found'.

    Candidates join the summary log on page name; the first relevant one per entity is a
    ``min_by`` over candidate position, which combines map-side. Of several answers for a name the
    latest counts, and of those fetched at one time the greatest by its columns in order.
    """
    answer = F.struct(*[c for c in summaries.columns if c != "page_name"])
    latest = summaries.groupBy("page_name").agg(F.max_by(answer, F.struct(logged_time("fetched_at"), answer)).alias("s"))
    joined = candidates.join(latest, "page_name").where(
        relevant(F.col("kind"), F.col("s.type"), F.col("s.description"), F.col("s.extract")))
    first = joined.groupBy("imdb_id", "kind").agg(
        F.min_by(F.col("s"), F.col("position")).alias("s"))
    out = entities.join(first, ["imdb_id", "kind"], "left")
    found = F.col("s").isNotNull()
    return out.select(
        "imdb_id", "kind", "imdb_name",
        F.when(found, "ok").otherwise("not_found").alias("status"),
        F.col("s.title").alias("wikipedia_title"), F.col("s.description").alias("description"),
        F.col("s.extract").alias("extract"), F.col("s.page_url").alias("source_url"),
        F.col("s.revision").alias("revision"), F.col("s.timestamp").alias("wiki_timestamp"),
        F.col("s.fetched_at").alias("fetched_at"),
    )


def match_coverage(matched: DataFrame) -> DataFrame:
    """Entities of ``match_page_summaries`` per kind and status."""
    return matched.groupBy("kind", "status").agg(F.count(F.lit(1)).alias("entities"))


def quote_path(c: F.Column) -> F.Column:
    """Percent-encode a page title for a URL path, keeping letters, digits and ``_.-~/``."""
    e = F.url_encode(c)
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("*"), F.lit("%2A"))


def resolve_page_titles(responses: DataFrame, base_url: str, retrieved_at: str = "retrieved_at",
                        plots: bool = False, titles: str | None = None) -> DataFrame:
    """One row per returned page: the name asked for, its text, the page URL and fetch time.

    The asked name follows at most two hops back through the response's normalised and
    redirected names; when several names lead to one page, each gets a row. ``titles`` names the column
    with the names that were asked for; without it, only the ends of these ways count, and a page that
    was asked for by its own title and by another one keeps the other alone. ``plots`` keeps only the
    plot section of each extract (film pages).
    """
    q = F.col("response.query")
    hops = F.filter(F.concat(F.coalesce(q["normalized"], F.array()), F.coalesce(q["redirects"], F.array())),
                    lambda p: p["to"].isNotNull() & p["from"].isNotNull())

    def before(name):
        return F.transform(F.filter("__hops", lambda p: p["to"] == name), lambda p: p["from"])

    def back(name):
        return F.when(F.size(before(name)) > 0, before(name)).otherwise(F.array(name))

    title = F.col("page.title")
    if titles is None:
        names = F.flatten(F.transform(back(title), back))
    else:
        way = F.concat(F.array(title), before(title), F.flatten(F.transform(before(title), before)))
        names = F.filter(way, lambda name: F.array_contains("__asked", name))
    rows = responses.select(retrieved_at, hops.alias("__hops"), (F.lit(None) if titles is None else F.col(titles)).alias("__asked"),
                            F.explode(q["pages"]).alias("page"))
    asked = F.explode(F.array_distinct(names))
    text = F.coalesce(F.col("page.extract"), F.lit(""))
    return rows.select(
        asked.alias("id"),
        (plot_section(text) if plots else text).alias("text"),
        F.concat(F.lit(base_url), quote_path(F.replace(title, F.lit(" "), F.lit("_")))).alias("source_url"),
        F.col(retrieved_at).alias("retrieved_at"),
    )


def match_page_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The popular films and people with the first fitting page of the summary log."""
    c = Catalog.open(spark, data_dir)
    entities = popular_entities(c.titles, c.ratings, c.credits, c.people)
    return match_page_summaries(entities, candidate_page_names(entities), c.log("page_summaries"))


def match_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_coverage(match_page_summaries_job(spark, data_dir))


def resolve_page_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the response log under the names it was asked for by."""
    responses = Catalog.open(spark, data_dir).log("page_responses")
    query = F.struct("normalized", "redirects", "pages")
    return resolve_page_titles(responses.select(F.struct(query.alias("query")).alias("response"), "retrieved_at", "titles"), BASE_URL, titles="titles")
