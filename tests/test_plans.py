"""Plan checks: the jobs compile to built-in operators with no Cartesian products or Python."""

from __future__ import annotations

import inspect
import os

import pytest

from reelspark.plans import (
    duos,
    quality,
    report,
    staging,
)
from reelspark.plans.catalog import Catalog
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _exchanges(df):
    """Hash exchanges of a plan, and the tables' buckets that it reads."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), plan.count("Bucketed: true")


def test_cleaned_tables_join_on_titles_without_moving(spark, sf001, tmp_out):
    cleaned, _ = staging.clean_catalog(Catalog.open(spark, sf001), tmp_out)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = cleaned.credits.join(cleaned.titles, "tconst").join(cleaned.ratings, "tconst").join(cleaned.crew, "tconst")
        assert _exchanges(joined) == (0, 4)
        assert _exchanges(cleaned.episodes.groupBy("tconst").count()) == (0, 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    again = spark.read.parquet(f"{tmp_out}/title_principals")
    assert joined.count() > 0 and again.exceptAll(cleaned.full_credits).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("reelspark_")]


def test_questions_read_no_long_texts_of_credits(spark, sf001):
    c = Catalog.open(spark, sf001)
    plan = duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people)._jdf.queryExecution().executedPlan().toString()
    assert "characters" not in plan and "characters" in c.full_credits._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, c.full_credits.select(c.credits.columns).collect())) == sorted(map(tuple, c.credits.collect()))


def test_each_table_is_scanned_once_for_its_keys_and_rules(spark, sf001):
    report = quality.quality_report(Catalog.open(spark, sf001)).where("table = 'title_basics' and detail != 'distinct orphan ids'")
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and report.count() == 4
