"""Text cleaning, section extraction, lookups with lineage and enrichment selections."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from reelspark.functions import clean_text, intro_section, plot_section, wiki_language_code
from reelspark.plans import enrichment, pages
from tests.helpers import catalog, credit, movie, rating


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


def test_clean_text(spark):
    assert _one(spark, clean_text, "  A  plot\nline [12] here ") == "A plot line  here"
    assert _one(spark, clean_text, "   ") is None
    assert _one(spark, clean_text, None) is None


def test_plot_section_takes_the_first_plot_heading_up_to_any_heading(spark):
    text = "Intro text.\n== Cast ==\nSomeone\n==  plot summary ==\nThe story [3].\n=== Details ===\nMore\n== Plot ==\nSecond"
    assert _one(spark, plot_section, text) == "The story ."
    assert _one(spark, plot_section, "Only an intro.") is None
    assert _one(spark, plot_section, "Intro\n== Plot ==\n   \n== Cast ==\nX") is None
    assert _one(spark, intro_section, text) == "Intro text."


def test_wiki_language_codes(spark):
    got = [_one(spark, wiki_language_code, v) for v in ("zh-yue", "en-us", "pt-br", None, "fr", "")]
    assert got == ["yue", "en", "pt", None, "fr", None]


def test_film_people_prefers_lead_categories_and_dedupes_people(spark):
    titles = [movie("tt1", year=2000), movie("tt2", year=2000)]
    credits = [credit("tt1", 1, "nm1", "director"), credit("tt1", 2, "nm2", "writer"),
               credit("tt1", 3, "nm3", "actor"), credit("tt1", 4, "nm3", "actor"),
               credit("tt1", 5, "nm4", "actress"), credit("tt1", 6, "nm5", "actor"),
               credit("tt2", 1, "nm6", "self"), credit("tt2", 2, "nm7", "director"),
               credit("tt2", 3, "nm8", "self")]
    people = [{"nconst": f"nm{i}", "primaryName": f"P{i}"} for i in range(1, 9)]
    c = catalog(spark, title_basics=titles, title_ratings=[rating("tt1", 7.0), rating("tt2", 7.0)],
                title_principals=credits, name_basics=people)
    sel = enrichment.top_films_per_group(c.titles, c.ratings)
    got = sorted((r.tconst, r.nconst) for r in enrichment.film_people(sel, c.credits).collect())
    assert got == [("tt1", "nm1"), ("tt1", "nm3"), ("tt1", "nm4"),
                   ("tt2", "nm6"), ("tt2", "nm7"), ("tt2", "nm8")]


def test_pending_lookups_skip_logged_ids_including_misses(spark):
    titles = [movie(f"tt{i}", year=2000) for i in range(1, 4)]
    c = catalog(spark, title_basics=titles, title_ratings=[rating(f"tt{i}", 7.0) for i in range(1, 4)],
                article_links=[{"id": "tt1", "article": "A", "retrieved_at": "t"},
                               {"id": "tt2", "article": None, "retrieved_at": "t"}])
    sel = enrichment.top_films_per_group(c.titles, c.ratings)
    leads = enrichment.film_people(sel, c.credits)
    got = [(r.id, r.kind, r.batch) for r in enrichment.pending_article_lookups(
        sel, leads, c.log("article_links")).collect()]
    assert got == [("tt3", "film", 0)]


def test_texts_with_lineage_and_notes(spark):
    # Made-up page texts for the test.
    pages = [{"id": "Film_A", "text": "Intro\n== Plot ==\nIt happens.", "source_url": "u/A", "retrieved_at": "2026-01-01T00:00:00Z"},
             {"id": "Film_B", "text": "Only intro", "source_url": "u/B", "retrieved_at": "2026-01-01T00:00:00Z"},
             {"id": "Person_C", "text": "Born somewhere.\n== Career ==\nWork", "source_url": "u/C", "retrieved_at": "2026-01-01T00:00:00Z"}]
    links = [{"id": "tt1", "article": "Film_A", "retrieved_at": "2026-01-01T00:00:00Z"},
             {"id": "tt2", "article": "Film_B", "retrieved_at": "2026-01-01T00:00:00Z"},
             {"id": "tt3", "article": None, "retrieved_at": "2026-01-01T00:00:00Z"},
             {"id": "nm1", "article": "Person_C", "retrieved_at": "2026-01-01T00:00:00Z"}]
    c = catalog(spark, page_texts=pages, article_links=links)
    got = {r.id: (r.text, r.note, r.source_url) for r in enrichment.texts_with_lineage(
        c.log("article_links"), c.log("page_texts")).collect()}
    assert got["tt1"] == ("It happens.", None, "u/A")
    assert got["tt2"] == (None, "article found but no usable text", "u/B")
    assert got["tt3"] == (None, "no English Wikipedia article", None)
    assert got["nm1"] == ("Born somewhere.", None, "u/C")


def test_candidate_page_names(spark):
    ents = spark.createDataFrame(
        [("tt1", "title", "The Film", "1979"), ("tt2", "title", "Other", None),
         ("nm1", "person", "Some One", None), ("nm2", "person", None, None)],
        "imdb_id string, kind string, imdb_name string, year string")
    got = [(r.imdb_id, r.position, r.page_name)
           for r in enrichment.candidate_page_names(ents).orderBy("imdb_id", "position").collect()]
    assert got == [
        ("nm1", 1, "Some_One"), ("nm1", 2, "Some_One_(actor)"), ("nm1", 3, "Some_One_(director)"),
        ("nm1", 4, "Some_One_(actress)"),
        ("tt1", 1, "The_Film_(1979_film)"), ("tt1", 2, "The_Film_(film)"),
        ("tt1", 3, "The_Film_(1979_TV_series)"), ("tt1", 4, "The_Film_(TV_series)"), ("tt1", 5, "The_Film"),
        ("tt2", 1, "Other_(film)"), ("tt2", 2, "Other_(TV_series)"), ("tt2", 3, "Other"),
    ]


def test_page_summary_matching(spark):
    ents = spark.createDataFrame(
        [("tt1", "title", "Alien", "1979"), ("nm1", "person", "Jane Roe", None),
         ("tt2", "title", "Nothing", None)],
        "imdb_id string, kind string, imdb_name string, year string")
    # Made-up page summaries for the test.
    rows = [("Alien_(film)", "standard", "Alien (film)", "1979 science fiction horror film",
             "Alien is a 1979 film.", "1", "2026-01-01T00:00:00Z", "https://x/wiki/Alien_(film)", "t"),
            ("Alien_(1979_film)", "disambiguation", "Alien", "may refer to", "", None, None, None, "t"),
            ("Jane_Roe", "standard", "Jane Roe", "A river", "Water.", None, None, None, "t")]
    summaries = spark.createDataFrame(rows, pages.PAGE_SUMMARY)
    cands = enrichment.candidate_page_names(ents)
    got = {r.imdb_id: (r.status, r.source_url, r.revision)
           for r in pages.match_page_summaries(ents, cands, summaries).collect()}
    assert got == {"tt1": ("ok", "https://x/wiki/Alien_(film)", "1"),
                   "nm1": ("not_found", None, None), "tt2": ("not_found", None, None)}


def test_page_responses_map_back_through_two_hops(spark):
    resp = {"query": {"normalized": [{"from": "alien_(film)", "to": "Alien (film)"}],
                      "redirects": [{"from": "Alien (film)", "to": "Alien (1979 film)"}],
                      "pages": [{"title": "Alien (1979 film)", "extract": "Intro\n== Plot ==\nShip."},
                                {"title": "Odd/Name*~", "extract": None}]}}
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("response", pages.PAGE_RESPONSE),
                           T.StructField("retrieved_at", T.StringType())])
    df = spark.createDataFrame([(resp, "2026-01-01")], schema)
    got = {r.id: (r.text, r.source_url) for r in pages.resolve_page_titles(df, "https://x/wiki/", plots=True).collect()}
    assert got["alien_(film)"] == ("Ship.", "https://x/wiki/Alien_%281979_film%29")
    assert got["Odd/Name*~"] == (None, "https://x/wiki/Odd/Name%2A~")


def test_page_jobs_read_every_logged_answer(spark, sf001):
    summaries = spark.read.parquet(f"{sf001}/page_summaries.parquet").collect()
    latest = {r.page_name: r for r in sorted(summaries, key=lambda r: r.fetched_at)}
    entities = enrichment.popular_entities_job(spark, sf001).collect()
    want = {(e.imdb_id, e.kind): None for e in entities}
    for c in sorted(enrichment.candidate_page_names_job(spark, sf001).collect(), key=lambda c: -c.position):
        s = latest.get(c.page_name)
        hint = pages.TITLE_HINT if c.kind == "title" else pages.PERSON_HINT
        if s and s.type == "standard" and re.search(hint, f"{s.description or ''} {(s.extract or '')[:300]}", re.I):
            want[c.imdb_id, c.kind] = (s.title, s.revision, s.fetched_at)
    got = {(r.imdb_id, r.kind): (r.wikipedia_title, r.revision, r.fetched_at) if r.status == "ok" else None
           for r in pages.match_page_summaries_job(spark, sf001).collect()}
    assert got == want and None in want.values() and any(want.values())

    responses = spark.read.parquet(f"{sf001}/page_responses.parquet").collect()
    found = pages.resolve_page_titles_job(spark, sf001).collect()
    assert sorted((r.id, r.retrieved_at) for r in found) == sorted((t, r.retrieved_at) for r in responses for t in r.titles)
