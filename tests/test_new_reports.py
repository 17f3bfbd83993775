"""Edit spikes, genre keywords and typed dumps against plain versions, and the runs that write many tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelspark.plans import enrichment, keywords, report
from reelspark.plans.catalog import Catalog
from reelspark.plans.pages import match_coverage, match_page_summaries, resolve_page_titles
from reelspark.plans.quality import filled_columns
from reelspark.sources.catalog import CATALOG_TABLES, load_layered, read_table, read_typed_tsv
from reelspark.sources.sinks import write_observed, write_typed_tsv
from reelspark.streaming.spikes import edits_per_hour, entity_spikes

START = dt.datetime(2026, 3, 2, 7, tzinfo=dt.UTC)


def test_spikes_equal_a_dense_series(spark):
    rng = np.random.default_rng(8)
    edits = []
    for e in range(12):
        quiet = rng.choice(150, int(rng.integers(1, 30)))
        burst = np.repeat(rng.integers(0, 150), int(rng.integers(0, 9)))
        edits += [(f"e{e}", int(h)) for h in np.concatenate([quiet, burst])]
    edits += [("first", 0), ("last", 149)] + [("even", h) for h in range(150) for _ in range(4)]
    rows = [("title", e, e.upper(), START + dt.timedelta(hours=h, minutes=int(rng.integers(60)))) for e, h in edits]
    got = entity_spikes(edits_per_hour(spark.createDataFrame(rows, "kind string, imdb_id string, imdb_name string, event_time timestamp")))
    want = {}
    for e in {e for e, _ in edits}:
        series = [sum(x == (e, h) for x in edits) for h in range(150)]
        for h, n in enumerate(series):
            if n >= 3 and stdev(series) and (n - mean(series)) / stdev(series) > 3:
                want[e, int(START.timestamp()) + 3600 * h] = (n, mean(series), (n - mean(series)) / stdev(series))
    found = {(r.imdb_id, r.at): (r.edits, r.mean_edits, r.z_score) for r in got.withColumn("at", F.unix_seconds("hour")).collect()}
    assert len(want) > 3 and found.keys() == want.keys() and all(found[k] == pytest.approx(v) for k, v in want.items())


def test_a_score_of_exactly_the_limit_and_a_single_hour_are_no_spikes(spark):
    # One hour of eleven holds all edits: its score is 10 / sqrt(11), just over 3; of ten, 9 / sqrt(10) is under it.
    hours = lambda n: spark.createDataFrame(
        [("title", "a", "A", START, 5), ("title", "b", "B", START + dt.timedelta(hours=n - 1), 1)], "kind string, imdb_id string, imdb_name string, hour timestamp, edits long")
    assert [entity_spikes(hours(n)).count() for n in (1, 10, 11)] == [0, 0, 1]
    assert entity_spikes(hours(11), min_deviations=4).count() == 0 == entity_spikes(hours(11).limit(0)).count()


def test_keywords_agree_with_plain_counts(spark):
    rng = np.random.default_rng(3)
    films, rows = {}, []
    for i in range(120):
        text = None if i % 17 == 0 else " ".join(rng.choice(["Shark", "shark's", "love", "LOVE,", "été", "spy-ring", "x2y", "the"], 6)) + " The"
        films[i] = (text, {str(g) for g in rng.choice(["Drama", "Crime", "War"], 2)})
        rows += [(f"t{i}", g, text) for g in films[i][1]]
    got = keywords.genre_keywords(spark.createDataFrame(rows, "tconst string, genre string, synopsis string"), k=4)
    told = [({w.lower() for w in re.findall(r"[^\W\d_]+", t)}, g) for t, g in films.values() if t]
    everywhere, within, size = Counter(w for ws, _ in told for w in ws), defaultdict(Counter), Counter(g for _, gs in told for g in gs)
    for ws, gs in told:
        for g in gs:
            within[g].update(ws)
    want = set()
    for g, counts in within.items():
        lift = {w: Fraction(n * len(told), size[g] * everywhere[w]) for w, n in counts.items() if n >= 5}
        order = sorted(lift, key=lambda w: (-lift[w], -counts[w], w))[:4]
        want |= {(g, i + 1, w, counts[w], round(float(lift[w]), 9)) for i, w in enumerate(order)}
    assert {(*r[:4], round(r.lift, 9)) for r in got.collect()} == want and len(want) == 12


def test_dumps_keep_every_value(spark, tmp_out):
    # Made-up values that other text formats would quote, trim or drop.
    rows = [('a"b\\', "", None, 1.5, True), ('"q"', "\\N", " x ", None, False), ("#c", "é\t\r\nz", "\\", 0.1, None), ("'", ",", '"', 1e10, True)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d double, e boolean")
    write_typed_tsv(table, f"{tmp_out}/some.table.tsv.gz")
    want = {rows[0], ('"q"', None, " x ", None, False), ("#c", "é   z", "\\", 0.1, None), rows[3]}
    assert {tuple(r) for r in read_typed_tsv(spark, f"{tmp_out}/some.table.tsv.gz", table.schema).collect()} == want
    layers = [f"{tmp_out}/cleaned", tmp_out]
    loaded = load_layered(spark, "some_table", layers, table.schema)
    assert {r.column: (r.rows, r.filled) for r in filled_columns(loaded, "some_table").collect()} == {
        "a": (4, 4), "b": (4, 2), "c": (4, 3), "d": (4, 3), "e": (4, 3)}
    table.limit(1).write.parquet(f"{tmp_out}/cleaned/some_table")
    assert load_layered(spark, "some_table", layers, table.schema).count() == 1


def test_dumps_of_whole_tables_read_back_equal(spark, sf001, tmp_out):
    for name in CATALOG_TABLES:
        table = read_table(spark, sf001, name)
        write_typed_tsv(table, f"{tmp_out}/{name}")
        back = read_typed_tsv(spark, f"{tmp_out}/{name}", table.schema)
        flat = table.select(*[F.translate(c, "\t\r\n", "   ").alias(c) if t == "string" else c for c, t in table.dtypes])
        assert flat.exceptAll(back).count() == 0 == back.exceptAll(flat).count()


def test_figures_are_seen_during_a_write(spark, tmp_out):
    rows = spark.range(10)
    assert write_observed(rows, f"{tmp_out}/a", even=F.expr("count_if(id % 2 = 0)")) == {"rows": 10, "even": 5}
    assert write_observed(rows.where("id > 99"), f"{tmp_out}/b") == {"rows": 0} == write_observed(rows.where("false"), f"{tmp_out}/c")


def test_enrichment_run_writes_seven_tables(spark, sf001, tmp_out):
    c = Catalog.open(spark, sf001)
    rows = {r.result: r for r in enrichment.enrichment_run(c, tmp_out).collect()}
    assert list(rows) == ["selected_films", "selected_people", "films", "people", "films_coverage", "people_coverage", "films_sample_2010"]
    assert all(spark.read.parquet(r.path).count() == r.rows for r in rows.values())
    assert rows["films"].rows == rows["selected_films"].rows > 0 and rows["people"].rows == rows["selected_people"].rows
    again = enrichment.enrichment_run(c, tmp_out).collect()
    assert {r.result: r.rows for r in again} == {k: r.rows for k, r in rows.items()}


def test_enrichment_run_refuses_a_text_without_its_source(spark, tmp_out):
    from tests.helpers import catalog, movie, rating

    page = {"id": "A", "text": "x\n== Plot ==\nA long story.", "source_url": None, "retrieved_at": "2026-01-01"}
    c = catalog(spark, title_basics=[movie("tt1")], title_ratings=[rating("tt1", 8.0)],
                article_links=[{"id": "tt1", "article": "A", "retrieved_at": "2026-01-01"}], page_texts=[page])
    with pytest.raises(ValueError, match="without lineage"):
        enrichment.enrichment_run(c, tmp_out)


def test_report_run_writes_every_table(spark, sf001, tmp_out):
    rows = {r.result: r for r in report.report_run(Catalog.open(spark, sf001), tmp_out).collect()}
    assert len(rows) == 26 and all(spark.read.parquet(r.path).count() == r.rows for r in rows.values())
    assert rows["preparation_rows_removed"].rows == 7 and rows["preparation_values_nulled"].rows == 3
    assert rows["enrichment_per_genre"].rows > 0 and rows["figures"].rows > 40


def test_the_latest_answer_wins_by_time_and_then_by_its_columns(spark):
    entities = spark.createDataFrame([("tt1", "title", "A", None), ("tt2", "title", "B", None)], "imdb_id string, kind string, imdb_name string, year string")
    names = enrichment.candidate_page_names(entities)
    # Made-up answers: the second was fetched later by its offset, the others at one time.
    answers = [("A", "a film, 1", "2026-01-01T12:00:00+02:00"), ("A", "a film, 2", "2026-01-01T11:00:00Z"), ("A", "a film, 3", "2026-01-01T11:00:00Z"), ("A", "a film, 0", "2026-01-01T11:00:00Z")]
    log = spark.createDataFrame([(n, "standard", n, d, None, None, None, None, t) for n, d, t in answers],
                                "page_name string, type string, title string, description string, extract string, revision string, timestamp string, page_url string, fetched_at string")
    matched = match_page_summaries(entities, names, log)
    assert {r.imdb_id: r.description for r in matched.collect()} == {"tt1": "a film, 3", "tt2": None}
    assert {tuple(r) for r in match_coverage(matched).collect()} == {("title", "ok", 1), ("title", "not_found", 1)}


def test_a_page_asked_for_by_its_own_title_and_by_another_keeps_both(spark):
    pair = "array<struct<from:string,to:string>>"
    query = {"normalized": [("Bar_x", "Bar x")], "redirects": [("Bar x", "Foo")], "pages": [("Foo", "text"), ("Other", None)]}
    rows = spark.createDataFrame([({"query": query}, ["Foo", "Bar_x", "Other"], "t")],
                                 f"response struct<query:struct<normalized:{pair},redirects:{pair},pages:array<struct<title:string,extract:string>>>>, titles array<string>, retrieved_at string")
    assert sorted((r.id, r.text) for r in resolve_page_titles(rows, "u/", titles="titles").collect()) == [("Bar_x", "text"), ("Foo", "text"), ("Other", "")]
