"""Ranked search, SimHash groups and periodic runs against plain versions, with odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from reelspark.llm import lexical_search, periodic_runs, simhash

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def texts(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "doc_id long, text string, row string, score int, item_id int")


def some_words(n, seed=1, kinds=60):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{min(int(x), kinds)}" for x in rng.zipf(1.4, int(rng.integers(1, 80)))) for _ in range(n)]


def test_ranked_search_agrees_with_a_plain_one(spark):
    words = some_words(300)
    docs = [*enumerate(words), (300, None), (301, "--- ..."), (302, "W1 w1,É É"), (303, words[5]), (304, words[5]), (305, "w2 " * 30_000)]
    items = [(1, "w1 w2 w2 W9"), (2, "é É"), (3, None), (4, "unseen"), (5, words[5]), (5, words[5]), (6, " ".join(words[:50]))]
    terms = lambda t: TERM.findall((t or "").translate(LOWER))
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    n_docs, total = sum(n > 0 for *_, n in held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    want = set()
    for item, text in dict(items).items():
        scores = []
        for i, c, n in held:
            m = 25 + 75 * n * n_docs // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores += [(-s, i)] if s else []
        want |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:10])}
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = [tuple(r) for r in lexical_search.ranked_search(texts(spark, [*docs, (None, None)]), asked).collect()]
    assert len(got) == len(want) and set(got) == want
    assert lexical_search.ranked_search(texts(spark, []), asked).count() == 0 == lexical_search.ranked_search(texts(spark, docs), asked.limit(0)).count()


def test_items_are_searched_in_blocks(spark, monkeypatch):
    docs, items = texts(spark, enumerate(some_words(100))), spark.createDataFrame(enumerate(some_words(9, 2)), "item_id long, text string")
    whole = {tuple(r) for r in lexical_search.ranked_search(docs, items, k=3).collect()}
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 60)
    assert {tuple(r) for r in lexical_search.ranked_search(docs, items, k=3).collect()} == whole != set()


def test_tiles_stay_exact_beyond_the_range_of_floats():
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 1 << 31, (5, 40))
    weights[2, 7] = 1 << 35  # over 2**53 on its own
    impact = rng.integers(0, 10**6, (40, 8))
    tiles = lexical_search.exact_tiles(weights, 16)
    assert sum(t.shape[1] for t in tiles) == 40 and {t.dtype.kind for t in tiles} == {"i", "f"}
    got = lexical_search.scored(tiles, np.arange(320), impact.ravel(), 8)
    assert got.tolist() == [[sum(int(a) * int(b) for a, b in zip(w, column)) for column in impact.T] for w in weights]


def near_groups(prints, radius):
    label = np.arange(len(prints))
    for p in prints:
        near = np.bitwise_count(prints ^ p) <= radius
        label[np.isin(label, label[near])] = label[near].min()
    return label


def test_simhash_groups_agree_with_all_pairs(spark):
    base = some_words(40, 3, 10_000)
    rows = [(i, t) for i, t in enumerate(t for b in base for t in (b, b.upper(), f"{b} {b} {b} end", f"{b} {b} {b} fin"))]
    rows += [(900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one  TWO"), (905, "x y z " * 30_000)]
    prints = []
    for _, t in rows:
        w = (t or "").translate(LOWER).split()
        h = [xxhash.xxh64_intdigest(" ".join(w[j : j + 4]), 42) for j in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    groups = near_groups(np.array(prints, np.uint64), 4)
    want = {i: (f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, groups)}
    got = simhash.simhash_groups(texts(spark, [*rows, (None, "one two"), (None, "all alone here")])).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id is not None} == want
    assert {r.component_id for r in got if r.doc_id is None} == {903, None} and len(got) == len(rows) + 2
    assert simhash.simhash_groups(texts(spark, [])).count() == 0
    with pytest.raises(ValueError):
        simhash.simhash_groups(texts(spark, rows), radius=5)


def test_trees_find_every_group_of_a_crowded_shard():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flipped = [base ^ np.bitwise_xor.reduce([np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64) for _ in range(k)]) for k in (1, 2, 3, 4, 5, 5, 6) * 6]
    prints = np.unique(np.concatenate([base, *flipped]))
    rng.shuffle(prints)
    # Two trees: the second half searches the first, and the other way round.
    own = np.arange(len(prints)) < len(prints) // 2
    label = np.arange(len(prints))
    place = {int(p): i for i, p in enumerate(prints)}
    for side in (own, ~own):
        for a, b in zip(*simhash.links_within(np.zeros(len(prints), np.int64), prints, side, 4)):
            x, y = label[place[int(a)]], label[place[int(b)]]
            label[label == max(x, y)] = min(x, y)
    want = near_groups(prints, 4)
    assert 30 < len(set(want)) < len(prints) and len({*zip(label, want)}) == len(set(want)) == len(set(label))


def plain_runs(w, least, times):
    runs = []
    for q in range(1, len(w) // times + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(least, times * q) and not any(all(w[x] == w[x + d] for x in range(i, j + q - d)) for d in range(1, q)):
                runs.append((i, j - i + q, q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_agree_with_a_plain_search():
    rng, found = np.random.default_rng(0), 0
    for trial in range(400):
        n = int(rng.integers(0, 150))
        w = rng.integers(0, rng.integers(1, 5), n)
        for _ in range(rng.integers(0, 3) if n > 30 else 0):
            start, period = int(rng.integers(0, n - 20)), int(rng.integers(1, 12))
            end = min(n, start + int(rng.integers(20, 100)))
            w[start:end] = w[start + np.arange(end - start) % min(period, n - start)]
        least, times = ((24, 3), (6, 2), (10, 3), (8, 4))[trial % 4]
        want = plain_runs(w.tolist(), least, times)
        assert periodic_runs.find_runs(w, least, times) == want
        found += len(want)
    assert found > 200


def test_runs_of_odd_texts(spark):
    rows = [(1, "a b " * 20 + "end"), (2, None), (3, ""), (4, " \n"), (5, "z " * 200_000), (6, "a A " * 11), (7, "a b " * 12), (1, "a b " * 20 + "end"), (None, "é " * 24)]
    got = [(r.row.doc_id, [tuple(x) for x in r.found.runs], r.found.strongest and tuple(r.found.strongest), r.found.collapsed)
           for r in periodic_runs.periodic_runs(texts(spark, rows)).collect()]
    first = (1, [(0, 40, 2)], (0, 40, 2), "a b end")
    want = [first, (2, [], None, ""), (3, [], None, ""), (4, [], None, ""), (5, [(0, 200_000, 1)], (0, 200_000, 1), "z"), (6, [], None, ("a A " * 11).strip()),
            (7, [(0, 24, 2)], (0, 24, 2), "a b"), first, (None, [(0, 24, 1)], (0, 24, 1), "é")]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs.periodic_runs(texts(spark, [])).count() == 0
