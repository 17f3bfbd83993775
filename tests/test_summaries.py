"""Summaries of earlier results on hand-made rows with known answers."""

from __future__ import annotations

import pytest

from reelspark.plans import duos, enrichment


def test_decades_with_too_few_pairs_have_no_row(spark):
    rows = [(1990, 1.0), (1999, -0.5), (1995, 0.0), (1989, 2.0), (2000, 1.0), (2009, 3.0)]
    got = duos.lift_by_decade(spark.createDataFrame(rows, "first_year int, lift double"), min_pairs=2)
    assert {r.decade: (r.duos, r.avg_lift, r.pct_better) for r in got.collect()} == {1990: (3, pytest.approx(0.5 / 3), pytest.approx(100 / 3)), 2000: (2, 2.0, 100.0)}


def test_coverage_and_lengths_count_each_entity_once(spark):
    films = spark.createDataFrame(
        [("t1", 1999, "War", "one two three"), ("t1", 1999, "Drama", "one two three"), ("t2", 1990, "War", None), ("t3", 2001, "War", " a  b\n")],
        "tconst string, year int, genre string, synopsis string")
    people = spark.createDataFrame([("t1", "p", "x y z w"), ("t2", "p", "x y z w"), ("t2", "q", None), ("t3", "p", "x y z w")], "tconst string, nconst string, biography string")
    assert {tuple(r) for r in enrichment.coverage_by_decade(films, people).collect()} == {(1990, 2, 1, 2, 1), (2000, 1, 1, 1, 1)}
    got = {r.text: tuple(r)[1:] for r in enrichment.text_length_stats(films, people).collect()}
    assert got == {"synopsis": (2, 2.5, pytest.approx(2.1), pytest.approx(2.9), 3), "biography": (1, 4.0, 4.0, 4.0, 4)}
