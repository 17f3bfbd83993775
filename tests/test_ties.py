"""Exact ties of pair lifts and role gains, and names that lead to one page."""

from __future__ import annotations

from decimal import Decimal

import pytest

from reelspark.operators.pairs import pair_lift
from reelspark.plans.pages import resolve_page_titles


@pytest.mark.parametrize("joint, a, b, lift", [("6.3", "6.2", "6.4", 0.0), ("8.2", "7.7", "7.7", 0.5)])
def test_lift_of_equal_means_is_exact(spark, joint, a, b, lift):
    one, two, three = Decimal(joint), Decimal(a), Decimal(b)
    totals = spark.createDataFrame([(3, one + 2 * two, 3, one + 2 * three, 1, one)],
                                   "a_n long, a_sum decimal(14,1), b_n long, b_sum decimal(14,1), j_n long, j_sum decimal(14,1)")
    assert pair_lift(totals).first().lift == lift


def test_two_names_that_redirect_to_one_page_both_get_a_row(spark):
    pair = "array<struct<from:string,to:string>>"
    rows = spark.createDataFrame(
        [({"query": {"normalized": [("a_x", "a x")], "redirects": [("a x", "Page"), ("b", "Page")], "pages": [("Page", "text")]}}, "t")],
        f"response struct<query:struct<normalized:{pair},redirects:{pair},pages:array<struct<title:string,extract:string>>>>, retrieved_at string")
    assert {(r.id, r.text) for r in resolve_page_titles(rows, "u/").collect()} == {("a_x", "text"), ("b", "text")}
