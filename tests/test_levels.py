"""Additive levels against a dense least-squares solution, and the pairs rated by them."""

from __future__ import annotations

import numpy as np
import pytest

from reelspark.operators.levels import fitted_sums
from reelspark.plans.duos import duo_fixed_effects, duo_lift
from tests.helpers import catalog, credit, movie, person, rating


def dense(cells):
    """Expected sums by solving for all levels at once."""
    a, b = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    x, y = [], []
    for left, right, n, total in cells:
        row = np.zeros(len(a) + len(b))
        row[[a.index(left), len(a) + b.index(right)]] = 1
        x.append(row * n**0.5)
        y.append(total / n * n**0.5)
    level = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
    return {(p, q): level[a.index(p)] + level[len(a) + b.index(q)] for p, q, *_ in cells}


def test_levels_equal_a_dense_solution(spark):
    rng = np.random.default_rng(2)
    pairs = {(f"d{int(rng.zipf(1.7)) % 15}", f"a{int(rng.integers(40))}") for _ in range(90)}
    # A chain that only its ends tie together, one pair on its own, and a star.
    pairs |= {(f"c{i}", f"k{i + j}") for i in range(12) for j in (0, 1)} | {("alone", "too")} | {("hub", f"leaf{i}") for i in range(5)}
    cells = [(p, q, n := int(rng.integers(1, 5)), float(n * rng.uniform(1, 10))) for p, q in sorted(pairs)]
    got = fitted_sums(spark.createDataFrame(cells, "director string, actor string, n long, total double"), "director", "actor").collect()
    want = dense(cells)
    assert len(got) == len(want) and all(r.expected == pytest.approx(want[r.director, r.actor], abs=1e-4) for r in got)
    for side in (0, 1):
        left = {}
        for r in got:
            left[r[side]] = left.get(r[side], 0) + r.total - r.n * r.expected
        assert max(map(abs, left.values())) < 1e-3


def test_levels_without_shared_partners_fit_exactly(spark):
    cells = spark.createDataFrame([("d", "a", 2, 10.0), ("d", "b", 1, 8.0)], "x string, y string, n long, total double")
    assert {r.y: r.expected for r in fitted_sums(cells, "x", "y").collect()} == {"a": 5.0, "b": 8.0}
    assert fitted_sums(cells.limit(0), "x", "y").count() == 0


def test_a_pair_is_rated_against_both_levels(spark):
    # d1 and a1 make three films of 9.0; apart, d1 makes films of 6.0 and a1 plays in films of 5.0.
    made = [("d1", "a1", 9.0)] * 3 + [("d1", "a2", 6.0)] * 2 + [("d2", "a1", 5.0)] * 2 + [("d2", "a2", 4.0)] * 2
    c = catalog(
        spark, title_basics=[movie(f"t{i}") for i in range(len(made))], name_basics=[person(p) for p in ("d1", "d2", "a1", "a2")],
        title_ratings=[rating(f"t{i}", r) for i, (*_, r) in enumerate(made)],
        title_crew=[{"tconst": f"t{i}", "directors": d} for i, (d, *_) in enumerate(made)],
        title_principals=[credit(f"t{i}", 1, a, "actor") for i, (_, a, _) in enumerate(made)])
    pairs = duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people)
    got, = duo_fixed_effects(c.titles, c.crew, c.credits, c.ratings, pairs).collect()
    want = dense([("d1", "a1", 3, 27.0), ("d1", "a2", 2, 12.0), ("d2", "a1", 2, 10.0), ("d2", "a2", 2, 8.0)])["d1", "a1"]
    assert got[:4] == ("d1", "a1", 3, 9.0) and got.expected_avg == pytest.approx(want, abs=1e-5) and got.effect == pytest.approx(9 - want, abs=1e-5)
