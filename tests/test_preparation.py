"""Typed reading, staging, profiling, the quality checks and cleaning."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from reelspark.plans import quality, staging
from reelspark.plans.catalog import CLEANING_ORDER, CATALOG_KEYS, Catalog
from reelspark.sources.catalog import CATALOG_SCHEMAS, read_typed_tsv
from tests.helpers import catalog, credit, frame, movie, person, rating


def _tsv(path, header, rows):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")


def test_typed_tsv_reads_flags_nulls_and_bad_fields(spark, tmp_out):
    p = os.path.join(tmp_out, "title.basics.tsv.gz")
    _tsv(p, [f.name for f in CATALOG_SCHEMAS["title_basics"].fields], [
        ["tt1", "movie", "A \"quoted\" title", "A", "0", "1999", "\\N", "90", "Drama"],
        ["tt2", "movie", "B", "B", "0", "2001", "2003", "abc", "\\N"],
    ])
    df = read_typed_tsv(spark, p, CATALOG_SCHEMAS["title_basics"])
    rows = {r.tconst: r for r in df.collect()}
    assert rows["tt1"].isAdult is False and rows["tt2"].isAdult is False
    assert rows["tt1"].primaryTitle == 'A "quoted" title'
    assert rows["tt2"].runtimeMinutes is None and rows["tt2"].genres is None
    prof = {r.column: r for r in quality.null_profile(df, "title_basics").collect()}
    assert prof["endYear"].null_pct == 50.0 and prof["endYear"].type == "int"


def test_profile_counts_blanks_with_spaces_only(spark):
    c = catalog(spark, name_basics=[{"nconst": "nm1", "primaryName": "  "},
                                    {"nconst": "nm2", "primaryName": "\t"},
                                    {"nconst": "nm3", "primaryName": ""}])
    prof = {r.column: r for r in quality.null_profile(c.raw("name_basics"), "name_basics").collect()}
    assert prof["primaryName"].empty_count == 2 and prof["primaryName"].null_count == 0
    assert prof["birthYear"].empty_count == 0


def _dirty(spark):
    titles = [movie("tt1", year=2000, runtime=-5, endYear=1990), movie("tt2")]
    return catalog(
        spark, title_basics=titles, name_basics=[person("nm1")],
        title_ratings=[rating("tt1", 7.0), rating("tt9", 6.0)],
        title_akas=[{"titleId": "tt9", "ordering": 1, "title": "X"}],
        title_principals=[credit("tt1", 1, "nm1", "actor"), credit("tt1", 2, "nm7", "actor")],
    )


def test_quality_report_finds_orphans_and_rule_violations(spark):
    rep = {(r.table, r.issue): r["count"] for r in quality.quality_report(_dirty(spark)).collect()}
    assert len(rep) == 23
    assert rep[("title_principals", "nconst missing in name_basics")] == 1
    assert rep[("title_ratings", "tconst missing in title_basics")] == 1
    assert rep[("title_basics", "endYear < startYear")] == 1
    assert rep[("title_basics", "runtimeMinutes <= 0 or > 1000")] == 1


def test_clean_catalog_writes_parents_first_and_reports(spark, tmp_out):
    cleaned, report = staging.clean_catalog(_dirty(spark), os.path.join(tmp_out, "clean"))
    rep = {r.table: (r.rows_before, r.rows_after, r.rows_removed) for r in report.collect()}
    assert rep["title_ratings"] == (2, 1, 1) and rep["title_principals"] == (2, 1, 1)
    t1 = [r for r in cleaned.titles.collect() if r.tconst == "tt1"][0]
    assert t1.runtimeMinutes is None and t1.endYear is None
    for name in CLEANING_ORDER:
        assert os.path.isdir(os.path.join(tmp_out, "clean", name))


def test_cleaning_is_idempotent_and_leaves_no_orphans_or_duplicates(spark, data_root):
    c = Catalog.open(spark, os.path.join(data_root, "odd"))
    again = Catalog(spark, tables={n: c.cleaned(n) for n in CLEANING_ORDER})
    for name in CLEANING_ORDER:
        a, b = c.cleaned(name), again.cleaned(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
        keys = CATALOG_KEYS[name]
        assert a.groupBy(*keys).count().where("count > 1").count() == 0, name
    assert c.credits.join(c.people, "nconst", "left_anti").count() == 0
    assert c.episodes.join(c.titles.withColumnRenamed("tconst", "parentTconst"),
                           "parentTconst", "left_anti").count() == 0


def test_staging_twice_gives_identical_tables(spark, data_root, tmp_out):
    c = Catalog.open(spark, os.path.join(data_root, "odd"))
    out = os.path.join(tmp_out, "staged")
    first = {r.table: r.rows for r in staging.stage_catalog(
        spark, {n: c.raw(n) for n in CLEANING_ORDER}, out).collect()}
    second = {r.table: r.rows for r in staging.stage_catalog(
        spark, {n: c.raw(n) for n in CLEANING_ORDER}, out).collect()}
    assert first == second
    for n in CLEANING_ORDER:
        assert first[n] == c.raw(n).count()
        staged = spark.read.parquet(os.path.join(out, n))
        assert staged.exceptAll(c.raw(n)).count() == 0


def test_values_nulled_and_future_titles(spark):
    c = _dirty(spark)
    audit = {r.column: r.values_set_to_null for r in quality.values_nulled_audit(c).collect()}
    assert audit == {"runtimeMinutes": 1, "endYear": 1, "deathYear": 0}
    c2 = catalog(spark, title_basics=[movie("tt1", year=2030), movie("tt2", year=2020)])
    r = quality.future_titles_kept(c2.titles).collect()[0]
    assert (r.future_titles, r.latest_start_year) == (1, 2030)


def test_duplicate_keys_keep_first_by_other_columns(spark):
    c = catalog(spark, title_basics=[movie("tt1", runtime=120), movie("tt1", runtime=95),
                                     movie("tt1", runtime=None)])
    assert [r.runtimeMinutes for r in c.titles.collect()] == [95]
    dup = {(r.table, r.issue): r["count"] for r in quality.quality_report(c).collect()}
    assert dup[("title_basics", "duplicate key tconst")] == 2
    assert c.titles.where(F.col("tconst") == "tt1").count() == 1


def test_exploration_run_writes_every_result_once(spark, data_root, tmp_out):
    from reelspark.plans import exploration

    c = Catalog.open(spark, os.path.join(data_root, "odd"))
    out = os.path.join(tmp_out, "run")
    runs = {r.result: (r.path, r.rows) for r in exploration.exploration_run(c, out).collect()}
    assert {"q1_runtime_outliers", "q2_top_genres_per_year", "q8_multi_talented", "q2_top_genre_frequency",
            "q3_top_vs_rest_summary", "q6_titles_per_language", "q8_role_combination_summary",
            "q8_role_profile_summary"} <= set(runs)
    for path, rows in runs.values():
        assert spark.read.parquet(path).count() == rows
    for name in CLEANING_ORDER:
        assert os.path.isdir(os.path.join(out, "cleaned", name))


def test_cleaned_tables_stay_spread_over_all_partitions(spark):
    """Small-looking partitions aren't merged into one task, whose sorts would hold all their rows."""
    ids = [f"tt{i}" for i in range(200)]
    c = catalog(spark, title_basics=[movie(i) for i in ids], title_ratings=[rating(i, 7.0) for i in ids],
                name_basics=[person(f"nm{i}") for i in range(200)])
    for table in (c.titles, c.ratings, c.people):
        rows = table.groupBy(F.spark_partition_id().alias("part")).count().collect()
        assert len(rows) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r["count"] for r in rows) == 200


def test_joins_with_cleaned_tables_send_none_of_them_whole_to_every_task(spark, tmp_out):
    """Not even tables whose files are small, since a task holds them unpacked."""
    for name, row in (("title_basics", movie("tt1")), ("title_ratings", rating("tt1", 7.0)), ("name_basics", person("nm1")),
                      ("title_principals", credit("tt1", 1, "nm1", "actor"))):
        frame(spark, name, [row]).write.parquet(f"{tmp_out}/{name}.parquet")
    c = Catalog.open(spark, tmp_out)
    joined = c.credits.join(c.people, "nconst").join(c.titles, "tconst").join(c.ratings, "tconst")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1


def test_credits_of_a_frequent_person_are_checked_without_being_sorted(spark, tmp_out):
    """They all meet in one task, which would hold them in memory to sort them."""
    ids = [f"tt{i}" for i in range(50)]
    rows = [credit(i, 1, "nm1", "self") for i in ids] + [credit("tt1", 2, "nm2", "self"), credit("tt1", 3, None, "self")]
    for name, made in (("title_basics", [movie(i) for i in ids]), ("name_basics", [person("nm1")]), ("title_principals", rows)):
        frame(spark, name, made).write.parquet(f"{tmp_out}/{name}.parquet")
    credits = Catalog.open(spark, tmp_out).credits
    plan = credits._jdf.queryExecution().executedPlan().toString()
    assert "Sort [nconst" not in plan and "Broadcast" not in plan
    assert sorted(r.tconst for r in credits.where("nconst = 'nm1'").collect()) == sorted(ids) and credits.count() == 50
