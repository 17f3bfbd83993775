"""The questions on small hand-made catalogues with known answers."""

from __future__ import annotations

import pytest

from reelspark.plans import careers, duos, report
from tests.helpers import catalog, credit, movie, person, rating


def test_early_peak_career(spark):
    titles = [movie(f"tt{i}", year=1980 + 2 * i) for i in range(15)]
    ratings = [rating(f"tt{i}", round(9.0 - 0.3 * i, 1), 500) for i in range(15)]
    credits = [credit(f"tt{i}", 1, "nm1", "actress") for i in range(15)]
    c = catalog(spark, title_basics=titles, title_ratings=ratings, title_principals=credits,
                name_basics=[person("nm1")])
    out = careers.early_peak_actors(c.titles, c.credits, c.ratings, c.people).collect()
    assert len(out) == 1 and out[0].best_year == 1980 and out[0].span_years == 28
    assert out[0].rating_drop > 0


def _pair_catalog(spark, joint_rating=8.0, other=6.0, n_joint=3, n_other=2):
    titles, ratings, crew, credits = [], [], [], []
    k = 0
    for i in range(n_joint):
        k += 1
        t = f"tt{k:03d}"
        titles.append(movie(t, year=1995))
        ratings.append(rating(t, joint_rating, 2000))
        crew.append({"tconst": t, "directors": "nm1"})
        credits += [credit(t, 1, "nm2", "actor"), credit(t, 2, "nm1", "director")]
    for i in range(n_other):
        for who in ("nm1", "nm2"):
            k += 1
            t = f"tt{k:03d}"
            titles.append(movie(t, year=1995))
            ratings.append(rating(t, other, 2000))
            if who == "nm1":
                crew.append({"tconst": t, "directors": "nm1"})
                credits.append(credit(t, 1, "nm1", "director"))
            else:
                credits.append(credit(t, 1, "nm2", "actor"))
    return catalog(spark, title_basics=titles, title_ratings=ratings, title_crew=crew,
                   title_principals=credits, name_basics=[person("nm1"), person("nm2")])


def test_pair_lift(spark):
    c = _pair_catalog(spark)
    out = duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people).collect()
    assert [(r.director, r.actor, r.n_films, r.baseline, r.lift) for r in out] == [
        ("nm1", "nm2", 3, 6.0, 2.0)]
    by_size = duos.duo_lift_by_size(duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people))
    assert [r.films_together for r in by_size.collect()] == ["3"]


def test_pair_lift_six_plus_bucket(spark):
    c = _pair_catalog(spark, n_joint=6)
    by_size = duos.duo_lift_by_size(duos.duo_lift(c.titles, c.crew, c.credits, c.ratings, c.people))
    assert [(r.films_together, r.n_duos) for r in by_size.collect()] == [("6+", 1)]


def test_pooled_pair_effect_by_decade(spark):
    c = _pair_catalog(spark, n_joint=2, n_other=1)
    eff = duos.duo_effects(c.titles, c.credits, c.ratings, "decade").collect()
    assert [(r.decade, r.effect) for r in eff] == [(1990, 2.0)]
    summary = duos.duo_effect_summary(duos.duo_effects(c.titles, c.credits, c.ratings, "decade"), "decade")
    assert [(r.duos, r.share_positive) for r in summary.collect()] == [(1, 1.0)]
    assert duos.duo_effects(c.titles, c.credits, c.ratings, "decade", min_joint=3).count() == 0
    assert duos.duo_effects(c.titles, c.credits, c.ratings, "decade", min_separate=3).count() == 0


def test_films_by_period_keep_decades_and_drop_low_votes(spark):
    titles = [movie("tt1", year=1999), movie("tt2", year=2000),
              {"tconst": "tt3", "titleType": "tvSeries", "startYear": 2000},
              movie("tt4", year=2000)]
    ratings = [rating("tt1", 7.0, 2000), rating("tt2", 7.0, 2000), rating("tt3", 7.0, 2000),
               rating("tt4", 7.0, 10)]
    c = catalog(spark, title_basics=titles, title_ratings=ratings)
    got = sorted((r.tconst, r.decade) for r in duos.group_films(c.titles, c.ratings, "decade").collect())
    assert got == [("tt1", 1990), ("tt2", 2000)]


def _pair_rows(spark, n=41, seed=5):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        base = round(rnd.uniform(4, 8), 1) if i % 7 else 6.0  # repeated baselines share a bin
        lift = round(rnd.uniform(-2, 2), 2) if i % 11 else 0.0
        rows.append((f"nm{i % 5}", f"nm{100 + i}", f"D{i % 5}", None, 3 + i % 5, 1990 + i, 2000 + i,
                     base + lift, base + 0.1, base - 0.1, base, lift))
    cols = ("director string, actor string, director_name string, actor_name string, n_films long, "
            "first_year int, last_year int, duo_avg double, director_other_avg double, "
            "actor_other_avg double, baseline double, lift double")
    return spark.createDataFrame(rows, cols)


def test_pair_reports_against_brute_force(spark):
    import numpy as np

    pairs = _pair_rows(spark)
    p = pairs.toPandas()
    b, lift = p.baseline.to_numpy(), p.lift.to_numpy()
    e = [b.min(), *np.percentile(b, [25, 50, 75]), b.max()]
    want = {}
    for q in range(1, 5):
        m = ((b >= e[q - 1]) if q == 1 else (b > e[q - 1])) & (b <= e[q])
        if m.any():
            want[q] = (int(m.sum()), round(float(lift[m].mean()), 9))
    got = {r.baseline_quartile: (r.pairs, round(r.lift, 9))
           for r in duos.lift_by_baseline_quartile(pairs).collect()}
    assert got == want
    edges = [-10, -1, -0.5, 0, 0.5, 1, 10]
    hist = [r.duos for r in duos.lift_histogram(pairs).orderBy("bin_order").collect()]
    assert hist == [int(((lift >= a) & (lift < c)).sum()) for a, c in zip(edges[:-1], edges[1:])]
    sig = duos.lift_significance(pairs).collect()[0]
    pos, neg = int((lift > 0).sum()), int((lift < 0).sum())
    assert (sig.positive, sig.negative, sig.zero) == (pos, neg, int((lift == 0).sum()))
    assert sig.sign_z == pytest.approx((pos - neg) / np.sqrt(pos + neg))
    half = 1.96 * lift.std(ddof=1) / np.sqrt(len(lift))
    assert sig.ci_low == pytest.approx(lift.mean() - half)
    diag = duos.lift_diagnostics(pairs).collect()[0]
    assert diag.corr_lift_baseline == pytest.approx(np.corrcoef(lift, b)[0, 1])
    top = duos.pairs_per_director(pairs).collect()
    assert [r.duos for r in top] == sorted(p.groupby("director").size().tolist(), reverse=True)[:5]
    ext = duos.extreme_pairs(pairs).collect()
    high = sorted(p[p.n_films >= 5].itertuples(), key=lambda r: (-r.lift, r.director, r.actor))[:10]
    assert [r.actor for r in ext if r.side == "highest"] == [r.actor for r in high]


def test_report_has_each_figure_once(spark, sf001):
    rows = report.report_figures_job(spark, sf001).collect()
    names = [r.figure for r in rows]
    assert len(set(names)) == len(names)
    assert {"languages share_with_english", "roles people_with_both", "careers median_drop"} <= set(names)
