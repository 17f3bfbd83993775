"""Runs of words that repeat with a period, found by uniting suffixes in order of their common prefixes.

A run of period q starts at positions a and a + q whose suffixes share all but q of the run's words, and
no position between them shares as many. So suffix classes are united by decreasing length of the common
prefix, each class an ordered set of positions, and two positions that become neighbours at a distance
within that length seed a run. The unions are recorded first and then undone from the last: taking a class
out of a linked list shows the neighbours it had, at constant cost for each position moved.

Only positions whose next words occur twice in the text can lie in a run; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from reelspark.llm.frames import annotated
from reelspark.llm.words import mix

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("strongest", RUN), StructField("collapsed", StringType())])


def repeated_starts(words: np.ndarray, size: int) -> np.ndarray:
    """Positions whose next ``size`` words occur at another position too."""
    n = len(words) - size + 1
    if n < 2:
        return np.empty(0, np.int64)
    # Hashes of runs whose length doubles; two of them overlap to make the asked size.
    h, length = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while length < size:
        step = min(length, size - length)
        h = mix(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:])
        length += step
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    return np.sort(order[np.append(same, False) | np.append(False, same)]) if same.any() else np.empty(0, np.int64)


def common_prefixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions ordered by the suffixes that start there, and the words each shares with the next one."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        step, rank = 1 << (len(ranks) - 1), ranks[-1]
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = rank[step:] + 1
        ranks.append(np.unique(rank * (n + 1) + after, return_inverse=True)[1])
    order = np.argsort(ranks[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][a[inside]] == ranks[level][b[inside]]
        for x in (shared, a, b):
            x[same] += 1 << level
    return order, shared


def neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a, b, words in common) whenever a < b become neighbours in a class of suffixes.

    Classes with at least ``least`` common words are united by decreasing number of them.
    """
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    top, members, unions = {}, {}, []
    for a, b, common in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        for x in (a, b):
            if x not in top:
                top[x], members[x] = x, [x]
        a, b = top[a], top[b]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        moved = members.pop(b)
        for x in moved:
            top[x] = a
        members[a] += moved
        unions.append((common, moved))
    before, after = {}, {}

    def chain(positions: list[int]) -> None:
        for a, b in zip([-1, *positions], [*positions, -1]):
            after[a], before[b] = b, a

    for positions in members.values():
        chain(sorted(positions))
    for common, moved in reversed(unions):
        inside = set(moved)
        for x in moved:
            if (a := before[x]) >= 0 and a not in inside:
                yield a, x, common
            if (b := after[x]) >= 0 and b not in inside:
                yield x, b, common
        for x in moved:
            a, b = before[x], after[x]
            after[a], before[b] = b, a
        chain(sorted(moved))


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` words and ``times`` periods, in order.

    ``words`` holds a number for each word. The period of a run is its smallest, and no neighbouring
    word continues it.
    """
    common = -(-least * (times - 1) // times)  # what the two first periods' suffixes share at least
    starts = repeated_starts(words, common)
    if not len(starts):
        return []
    # Everything outside the repeated stretches becomes a word of its own.
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + common, -1)
    inside = np.flatnonzero(np.cumsum(covered[:-1]))
    gap = np.append(np.diff(inside) > 1, True)
    at = np.arange(len(inside)) + np.append(0, np.cumsum(gap)[:-1])
    packed = -np.ones(at[-1] + 2, np.int64)
    packed[at] = words[inside]
    breaks = packed < 0
    packed[breaks] = words.max() + 1 + np.arange(breaks.sum())
    place = np.full(len(packed), -1)
    place[at] = inside
    runs = []
    for a, b, common in neighbours(*common_prefixes(packed), common):
        period = b - a
        if common >= (times - 1) * period and common + period >= least and (a == 0 or packed[a - 1] != packed[b - 1]):
            runs.append((int(place[a]), common + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that follow the first period of any run."""
    if not runs:
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()])


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with most periods, compared exactly; earlier starts and shorter periods first."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def periodic_runs(docs: DataFrame, text_col: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """(row, found) for every row: the row whole, and in ``found`` its ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` holds every maximal stretch with at least ``least`` words and ``times`` periods, by start and
    period; ``strongest`` is the one with most periods (null without runs; ties go to the smaller start,
    then the shorter period); ``collapsed`` is the text with the first period of each run only, its words
    joined by one space. Words are separated by spaces, tabs and line ends, and case counts.

    Null, empty and blank texts have no runs and collapse to an empty text. Texts count whole, however
    long. Repeated rows are alike, and columns of any name stay inside ``row``.
    """
    def read():
        def find(texts: pa.Array) -> pa.Array:
            out = []
            for text in texts.cast(pa.binary()):
                words = text.as_py().split()
                numbers: dict[bytes, int] = {}
                runs = find_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), least, times)
                named = [dict(zip(RUN.names, r)) for r in (*runs, _strongest(runs)) if r]
                out.append({"runs": named[:-1], "strongest": named[-1] if named else None, "collapsed": collapse(words, runs).decode()})
            run = pa.struct([(c, pa.int64()) for c in RUN.names])
            return pa.array(out, pa.struct([("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())]))
        return find

    return annotated(docs, text_col, read, FOUND)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document to compare two runs of a corpus by: id, ``n_runs``, the strongest run's ``start``,
    ``length``, ``period`` and ``exponent_milli`` (thousandths of a period it lasts; null without runs), and
    SHA-256 digests of all runs (a line ``start,length,period`` each) and of the collapsed text."""
    found = periodic_runs(docs.select(F.col(id_col), F.col(text_col)), text_col)
    runs = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col(f"row.{id_col}"), F.size("found.runs").cast("long").alias("n_runs"), "found.strongest.*",
        F.expr("1000 * found.strongest.length div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(runs, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
