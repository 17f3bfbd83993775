"""Report tables over small hand-made results with known answers."""

from __future__ import annotations

from reelspark.plans import careers, quality


def test_missing_columns_are_ranked_with_ties_by_name(spark):
    profile = spark.createDataFrame(
        [("b", "x", 50.0), ("a", "y", 50.0), ("a", "x", 50.0), ("c", "z", None), ("c", "w", 90.0)],
        "table string, column string, missing_pct double")
    found = [(r.table, r["column"]) for r in quality.top_missing_columns(profile, n=4).collect()]
    assert found == [("c", "w"), ("a", "x"), ("a", "y"), ("b", "x")]


def test_early_peaks_are_summed_up_in_one_row(spark):
    schema = "n_movies int, span_years int, rating_drop double, best_year int, first_year int"
    rows = spark.createDataFrame([(5, 10, 0.5, 1990, 1990), (8, 21, 1.0, 1995, 1990)], schema)
    assert tuple(careers.early_peak_summary(rows).first()) == (2, 6.5, 15.5, 0.75, 1)
    assert tuple(careers.early_peak_summary(rows.limit(0)).first()) == (0, None, None, None, 0)
