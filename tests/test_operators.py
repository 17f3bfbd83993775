"""Distributed operators against brute-force versions on small inputs with odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from reelspark.operators.dedupe import dedupe_by_key
from reelspark.operators.ranking import global_position, last_value_before, quantile_by_place, top_k_per_group, with_place


def test_quantiles_by_place_match_a_sort(spark):
    rnd = random.Random(11)
    rows = [(g, rnd.choice([None, 0.5, rnd.random(), rnd.random()])) for g in "aaab" for _ in range(75)] + [("c", None), ("d", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    measures = [quantile_by_place("v", 0.5).alias("half"), quantile_by_place("v", 0.25, interpolate=True).alias("quarter")]
    found = {r.g: r for r in with_place(df, "v", ["g"]).groupBy("g").agg(*measures).collect()}
    found["all"] = with_place(df, "v").agg(*measures).first()
    for g, r in found.items():
        values = sorted(v for gg, v in rows if v is not None and g in (gg, "all"))
        if values:
            assert r.half == values[math.ceil(len(values) / 2) - 1]
            assert np.isclose(r.quarter, np.quantile(values, 0.25))
        else:
            assert r.half is None and r.quarter is None
    assert set(found) == {"a", "b", "c", "d", "all"}
    assert with_place(df.limit(0), "v").agg(*measures).first().half is None


def test_global_position_matches_a_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), f"k{rnd.randrange(10**6):07d}") for _ in range(500)]
    rows = list({r[1]: r for r in rows}.values())
    df = spark.createDataFrame(rows, "g string, k string")
    got = {r.k: r.position for r in global_position(df, ["k"], by=["g"], num_ranges=7).collect()}
    for g in "ab":
        keys = sorted(k for gg, k in rows if gg == g)
        assert all(got[k] == i for i, k in enumerate(keys))
    flat = {r.k: r.position for r in global_position(df, ["k"], num_ranges=5).collect()}
    assert sorted(flat.values()) == list(range(len(rows)))


def test_last_value_before_matches_a_scan(spark):
    rnd = random.Random(3)
    rows = []
    for g in ("x", "y"):
        for i in range(200):
            rows.append((g, i * 3 + rnd.randrange(3), f"v{i}" if rnd.random() < 0.1 else None))
    df = spark.createDataFrame(rows, "g string, n long, v string")
    got = {(r.g, r.n): r.last for r in last_value_before(df, ["g"], "n", "v", "last", chunk=17).collect()}
    for g in ("x", "y"):
        last = None
        for _, n, v in sorted(r for r in rows if r[0] == g):
            assert got[(g, n)] == last
            if v is not None:
                last = v


def test_dedupe_keeps_first_by_other_columns_with_nulls_last(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 2, 5), ("a", 2, 3), (None, 1, 1), (None, 0, 1)],
                               "k string, x int, y int")
    got = sorted(dedupe_by_key(df, ["k"]).collect(), key=lambda r: str(r.k))
    assert [(r.k, r.x, r.y) for r in got] == [(None, 0, 1), ("a", 2, 3)]


def test_top_k_per_group(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.v, r["rank"]) for r in got) == [
        (0, 96, 2), (0, 99, 1), (1, 94, 2), (1, 97, 1), (2, 95, 2), (2, 98, 1)]
