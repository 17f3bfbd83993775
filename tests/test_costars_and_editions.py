"""Distances between actors and catalogue updates against plain versions."""

from __future__ import annotations

import numpy as np

from reelspark.plans.costars import costar_distance
from reelspark.plans.editions import update_catalog, update_table
from tests.helpers import frame, movie, person, rating


def plain_distances(cast):
    """Breadth-first search over sets: person -> (distance, via_film, via_person)."""
    films, people = {}, {}
    for film, who in cast:
        films.setdefault(film, set()).add(who)
        people.setdefault(who, set()).add(film)
    found = {min(people, key=lambda p: (-len(people[p]), p)): (0, None, None)}
    last, distance = set(found), 0
    while last:
        distance += 1
        step = {}
        for p in people.keys() - found.keys():
            if via := sorted(f for f in people[p] if films[f] & last):
                step[p] = (distance, via[0], min(films[via[0]] & last))
        found |= step
        last = set(step)
    return {p: found.get(p, (None, None, None)) for p in people}


def test_distances_equal_a_plain_search(spark, tmp_out):
    rng = np.random.default_rng(2)
    cast = {(f"t{f:02}", f"n{p:02}") for f in range(45) for p in rng.integers(0, 70, int(rng.integers(1, 4)))}
    cast |= {(f"u{i}", f"c{j}") for i in range(5) for j in (i, i + 1)} | {("u0", "n00"), ("alone", "z"), ("t00", "n00")}
    people = frame(spark, "name_basics", [person(p, p.upper()) for p in {p for _, p in cast} if p != "z"] + [person("not cast")])
    rows = spark.createDataFrame([*cast, *list(cast)[:9], (None, "n01"), ("t01", None)], "tconst string, nconst string")
    got = {r.nconst: r for r in costar_distance(rows, people, tmp_out).collect()}
    want = plain_distances(cast)
    assert {p: (r.distance, r.via_film, r.via_person) for p, r in got.items()} == want
    assert max(d for d, *_ in want.values() if d is not None) > 4 and want["z"] == (None, None, None)
    assert got["n00"].primaryName == "N00" and got["z"].primaryName is None


def test_nobody_cast_gives_no_distances(spark, tmp_out):
    none = spark.createDataFrame([], "tconst string, nconst string")
    assert costar_distance(none, frame(spark, "name_basics", [person("n1")]), tmp_out).count() == 0


def test_an_update_stores_the_new_edition_and_accounts_for_it(spark, tmp_out):
    old = [movie("gone"), movie("same"), movie("null same", genres=None), movie("new year"), movie("null before", genres=None),
           movie("null after"), movie(None, title="no id")]
    new = [movie("same"), movie("null same", genres=None), movie("new year", year=2001), movie("null before"),
           movie("null after", genres=None), movie(None, title="no id"), movie("added 1"), movie("added 2")]
    stored = {"title_basics": frame(spark, "title_basics", old), "title_ratings": frame(spark, "title_ratings", [])}
    edition = {"title_basics": frame(spark, "title_basics", new), "title_ratings": frame(spark, "title_ratings", [rating("same", 7.0)])}
    tables, report = update_catalog(stored, edition, f"{tmp_out}/first")
    assert {r.table: tuple(r)[1:] for r in report.collect()} == {"title_basics": (2, 1, 3, 3, 8), "title_ratings": (1, 0, 0, 0, 1)}
    assert sorted(map(str, tables["title_basics"].collect())) == sorted(map(str, edition["title_basics"].collect()))
    again = update_catalog(tables, edition, f"{tmp_out}/second")[1]
    assert {r.table: tuple(r)[1:] for r in again.collect()} == {"title_basics": (0, 0, 0, 8, 8), "title_ratings": (0, 0, 0, 1, 1)}


def test_an_empty_edition_removes_every_row(spark, tmp_out):
    old, none = (frame(spark, "title_ratings", rows) for rows in ([rating("a", 5.0), rating("b", 6.0)], []))
    assert update_table(old, none, ["tconst"], f"{tmp_out}/t") == {"added": 0, "changed": 0, "unchanged": 0, "removed": 2, "rows": 0}
