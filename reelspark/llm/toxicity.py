"""Toxicity of texts, read through the disguises that hide words from filters.

A word may be written with digits and signs for letters, with its letters spaced out, or with
letters repeated. Each suspicious stretch becomes a lattice of the letters it may stand for, and a
Viterbi search under a character language model picks the likeliest reading. The restored readings
join the text, and the text is scored by its evidence: strings of five and of eight bytes that
labelled toxic texts hold far more often than clean ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from reelspark.llm.frames import annotated, join_stored, portions, stored
from reelspark.llm.language_model import fold, merge_counts

#: Letters that digits and signs stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
GAPS = " ._*-"
#: Log probabilities of the channel: a sign for a letter, a doubled letter for one, a long run for two.
SWAP, DOUBLED, PAIR_OF_MANY = -1.0, -3.0, -1.5
#: Long words are read in pieces of this many characters, which share ``SHARED`` with the next.
PIECE, SHARED = 256, 40
#: Bytes per evidence string: short ones for single words, long ones for word families.
GRAMS = (5, 8)
#: Bytes of text whose strings are packed at once.
PACKED = 1 << 17

_SPACED = re.compile(r"(?<!\S)(?:[a-z0-9@$!|+][ ._*-]){2,}[a-z0-9@$!|+](?![a-z0-9])")
_ODD = re.compile(r"[a-z][01345789@$!|+]|[01345789@$!|+][a-z]|([a-z])\1\1")
_WORD = re.compile(r"(?<![^\s])[a-z]+(?![^\s.,;:?!])")
_RUN = re.compile(r"(.)\1{3,}")
_LETTER, _SIGN, _GAP, _WHITE = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_LETTER[97:123] = True
_SIGN[[ord(c) for c in LEET]] = True
_WHITE[list(b" \t\n\v\f\r")] = True
_GAP[[ord(c) for c in GAPS]] = True
_GAP |= _WHITE
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_WHITE] = 32


class Letters:
    """Character trigram model over a-z; 0 stands for either end of a word."""

    def __init__(self, counts: np.ndarray):
        self.log = np.log((counts + 0.1) / (counts + 0.1).sum(2, keepdims=True)).tolist()

    @staticmethod
    def counted(words: Counter[str]) -> np.ndarray:
        """Trigrams of counted words, as one array of 27 * 27 * 27 places."""
        x = np.frombuffer("".join(f"``{w}`" for w in words).encode(), np.uint8).astype(np.int64) - 96
        times = np.repeat(list(words.values()), [len(w) + 3 for w in words])
        place = (x[:-2] * 27 + x[1:-1]) * 27 + x[2:]
        inside = (x[1:-1] > 0) | (x[2:] > 0)  # the others cross from one word into the next
        return np.bincount(place[inside], times[:-2][inside], 27**3)

    def read(self, written: str) -> str:
        """The likeliest word behind a disguised stretch."""
        best = {(0, 0): (0.0, "")}
        for sign, run in groupby(c for c in written if c not in GAPS):
            n = len(list(run))
            once = (0.0 if n != 2 else DOUBLED, 1)
            twice = (0.0 if n == 2 else PAIR_OF_MANY, 2)
            step: dict[tuple[int, int], tuple[float, str]] = {}
            letters = sign if sign.isalpha() else LEET.get(sign, "")
            for (a, b), (score, word) in best.items():
                for letter in letters:
                    c = ord(letter) - 96
                    for cost, times in (once, twice)[: 1 + (n > 1)]:
                        total = score + cost + (SWAP if letter != sign else 0) + self.log[a][b][c]
                        last = (b, c)
                        if times == 2:
                            total, last = total + self.log[b][c][c], (c, c)
                        if total > step.get(last, (-np.inf,))[0]:
                            step[last] = (total, word + letter * times)
            best = step or best
        return max((score + self.log[a][b][0], word) for (a, b), (score, word) in best.items())[1]


def _spellings(word: str) -> Iterator[str]:
    """What to read of an odd word: runs cut to three, in pieces, and without closing exclamation
    marks too, as those may be letters or not."""
    word = _RUN.sub(r"\1\1\1", re.sub(r"[^a-z0-9@$!|+]", "", word))
    plain = word.rstrip("!")
    for w in (word, plain) if plain != word and _ODD.search(plain) else (word,):
        for at in range(0, max(len(w) - SHARED, 1), PIECE - SHARED):
            yield w[at : at + PIECE]


def restored(text: str, read) -> str:
    """The readings of every disguised stretch of a text, each between spaces."""
    text = text.lower()
    odd = [m.group() for m in _SPACED.finditer(text)] + [w for w in text.split() if _ODD.search(w)]
    return "".join(f" {read(s)} " for w in odd for s in _spellings(w))


def _suspicious(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows that may hold a disguised stretch, by their lower-cased bytes."""
    hit = np.zeros(len(raw), bool)
    letter, sign, gap = _LETTER[raw], _SIGN[raw], _GAP[raw]
    hit[:-1] |= (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
    hit[:-2] |= letter[:-2] & (raw[:-2] == raw[1:-1]) & (raw[1:-1] == raw[2:])
    one = letter | sign
    alone = one[1:-1] & gap[:-2] & gap[2:]
    hit[1:-5] |= alone[:-4] & alone[2:-2] & alone[4:]
    return np.flatnonzero(np.add.reduceat(hit, bounds[:-1], dtype=np.int64) > 0)


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row bounds and bytes of a string column with a space before and after every text."""
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(space, texts.cast(pa.large_string()), space, nothing)
    bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return bounds, np.frombuffer(joined.buffers()[2], np.uint8)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(packed strings, one row per length; row bounds) of successive texts; every text has a space
    at either end, and strings that cross into the next text are 0."""
    bounds, data = _padded(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PACKED, "right")) - 1)
        raw = _PLAIN[data[bounds[row] : bounds[stop]]]
        one, made = np.zeros(len(raw), np.uint64), []
        inner = bounds[row : stop + 1] - bounds[row]
        for j in range(GRAMS[-1]):
            one[: max(len(raw) - j, 0)] |= raw[j:].astype(np.uint64) << np.uint64(8 * j)
            if j + 1 in GRAMS:
                made.append(one.copy())
                for k in range(1, j + 1):
                    made[-1][np.maximum(inner[1:] - k, inner[:-1])] = 0
        yield np.stack(made), inner
        row = stop


class Evidence:
    """Strings that mark toxic texts, with weights, and the scale that turns them into a score."""

    def __init__(self, grams: np.ndarray, weights: np.ndarray, scale: np.ndarray, letters: np.ndarray):
        self.grams, self.weights, self.scale, self.letters = grams, weights, scale, letters
        self.reader = None

    def gathered(self, texts: pa.Array) -> np.ndarray:
        """Per text: the largest weight of its strings, and the log of the sum of all."""
        made = [np.zeros((0, 2))]
        maybe = np.zeros(1 << 20, bool)
        slot = lambda g: (g * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        maybe[slot(self.grams)] = True
        for packed, bounds in _grams(texts):
            best, total = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
            for strings in packed if len(self.grams) else ():
                at = np.flatnonzero(maybe[slot(strings)])
                place = np.minimum(np.searchsorted(self.grams, strings[at]), len(self.grams) - 1)
                hit = np.where(self.grams[place] == strings[at], self.weights[place], 0)
                text = np.searchsorted(bounds, at, "right") - 1
                np.maximum.at(best, text, hit)
                total += np.bincount(text, hit, len(total))
            made.append(np.stack((best, np.log1p(total)), axis=1))
        return np.concatenate(made)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1 of texts and their restored readings."""
        if not len(texts):
            return np.zeros(0)
        if self.reader is None:
            self.reader = lru_cache(1 << 16)(Letters(self.letters).read)
        seen = self.gathered(texts)
        at = suspicious_rows(texts)
        hidden = [restored(texts[int(i)].as_py(), self.reader) for i in at]
        if hidden:
            seen[at] = np.maximum(seen[at], self.gathered(pa.array(hidden, pa.string())))
        return 1 / (1 + np.exp(-np.clip(seen @ self.scale[1:] + self.scale[0], -30, 30)))


def suspicious_rows(texts: pa.Array) -> np.ndarray:
    """Rows of a string column that may hold a disguised stretch."""
    found, row = [], 0
    bounds, data = _padded(texts)
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PACKED, "right")) - 1)
        raw = np.concatenate((_PLAIN[data[bounds[row] : bounds[stop]]], np.full(6, 32, np.uint8)))
        found.append(row + _suspicious(raw, np.append(bounds[row:stop] - bounds[row], len(raw))))
        row = stop
    return np.concatenate(found) if found else np.empty(0, int)


def _held(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct strings of each text."""
    for packed, bounds in _grams(texts):
        for i, j in zip(bounds, bounds[1:]):
            yield np.unique(packed[:, i:j])


def _strings(known: Broadcast | None = None):
    """A task that counts how many of its texts hold each string, or each ``known`` one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def handed(k, c):
            return pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)), pa.array(c)], ["string", "n"])

        keys, counts, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in portions(batches):
            for strings in _held(batch.column("text")):
                strings = strings[strings > 0]
                if known is not None:
                    strings = strings[_places(known.value, strings)[1]]
                keys.append(strings)
                counts.append(np.ones(len(strings), np.int64))
                held += len(strings)
                if held > 2_000_000:
                    k, c = merge_counts(keys, counts)
                    if len(k) > 1_000_000:
                        yield handed(k, c)
                        k, c = k[:0], c[:0]
                    keys, counts, held = [k], [c], len(k)
        yield handed(*merge_counts(keys, counts))
    return run


def _places(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted ``keys`` would hold each asked key, and whether they do."""
    if not len(keys):
        return np.zeros(len(asked), int), np.zeros(len(asked), bool)
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return place, keys[place] == asked


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task that counts the letter trigrams of its plain words."""
    total = np.zeros(27**3)
    for batch in portions(batches):
        words: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            words.update(_WORD.findall(text.lower()))
        if words:
            total += Letters.counted(words)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])


def _points(evidence: Broadcast):
    """A task that gives each text's evidence with its label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            x = evidence.value.gathered(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column("toxic")], ["best", "total", "toxic"])
    return run


def _slopes(scale: np.ndarray, toxic_share: float, clean_share: float):
    """A task that sums up slope and curvature of the loss at ``scale`` over its points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(3), np.zeros((3, 3))
        for batch in batches:
            best, total, toxic, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("best", "total", "toxic", "n"))
            x, share = np.stack((np.ones(len(n)), best, total)), n * np.where(toxic, toxic_share, clean_share)
            p = 1 / (1 + np.exp(-np.clip(scale @ x, -30, 30)))
            slope += x @ ((p - toxic) * share)
            bend += x * (p * (1 - p) * share) @ x.T
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*slope, *bend.ravel())], [f"s{i}" for i in range(12)])
    return run


def _fitted_scale(points: DataFrame, rate: float, n_toxic: int, n_clean: int) -> np.ndarray:
    """Newton steps of a logistic regression on stored points; each step is one sum over all of them.

    The scale travels as data: as a constant of the query, it would make every executor compile and keep
    new code in each step.
    """
    shares = [part / n * (n_toxic + n_clean) for part, n in ((rate, n_toxic), (1 - rate, n_clean))]
    ridge, scale = np.diag([0.1, 1.0, 1.0]), np.zeros(3)
    for _ in range(50):
        sums = points.mapInArrow(_slopes(scale, *shares), ", ".join(f"s{i} double" for i in range(12)))
        sums = np.array(sums.agg(*(F.sum(c) for c in sums.columns)).first())
        step = np.clip(np.linalg.solve(sums[3:].reshape(3, 3) + ridge, sums[:3] + ridge @ scale), -2, 2)
        scale = scale - step
        if np.abs(step).max() < 1e-7:
            break
    return scale


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Evidence:
    """Fit on every labelled document, copies of a text once. Labels of other documents than ``docs``
    count for nothing."""
    docs = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    labels = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("label")).dropna().groupBy("doc").agg(F.max("label").alias("label"))
    labels = stored(labels, "labels")
    n, marked = labels.join(docs.select("doc"), "doc", "left_semi").agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    texts = join_stored(docs, labels, "doc", "inner").groupBy("text").agg((F.min("label") != 0).alias("toxic"))
    return fit(stored(texts, "labelled"), (marked + 1) / (n + 2))


def fit(texts: DataFrame, rate: float) -> Evidence:
    """Learn from all of the distinct ``texts`` (text, toxic: boolean), read several times; ``rate`` is
    the share of toxic texts to expect.

    A string's weight is a cautious log ratio: how much more often toxic texts hold it, less two and
    a half standard errors. Strings of toxic texts are counted first; clean texts are then searched
    only for those that could still be evidence.
    """
    n_toxic, n_clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    sc, text = texts.sparkSession.sparkContext, texts.select("text")
    letters = np.zeros(27**3)
    for place, count in text.mapInArrow(_trigrams, "place long, n double").groupBy("place").agg(F.sum("n")).collect():
        letters[place] = count
    letters = letters.reshape(27, 27, 27)
    if not n_toxic or not n_clean:
        return Evidence(np.empty(0, np.uint64), np.empty(0), np.array([np.log(rate / (1 - rate)), 0, 0]), letters)

    def weigh(n1: Column, n0: Column) -> Column:
        return (F.log((n1 + 0.5) / (n_toxic + 1)) - F.log((n0 + 0.5) / (n_clean + 1))
                - 2.5 * F.sqrt(1 / (n1 + 0.5) + 1 / (n0 + 0.5)))

    def counted(rows: DataFrame, known: Broadcast | None = None) -> DataFrame:
        return rows.select("text").mapInArrow(_strings(known), "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))

    # Strings left out here fall short even if no clean text holds them.
    likely = stored(counted(texts.where("toxic")).where(weigh(F.col("n"), F.lit(0)) > 1), "strings")
    known = sc.broadcast(np.sort(likely.select("string").toArrow().column(0).to_numpy().view(np.uint64)))
    clean = counted(texts.where("not toxic"), known).withColumnRenamed("n", "n0")
    weight = weigh(F.col("n"), F.coalesce("n0", F.lit(0)))
    kept = likely.join(clean, "string", "left").select("string", weight.alias("weight")).where("weight > 1").toArrow()
    grams, weights = kept.column(0).to_numpy().view(np.uint64), kept.column(1).to_numpy()
    order = np.argsort(grams)
    made = Evidence(grams[order], weights[order], np.zeros(3), letters)
    points = texts.select("text", "toxic").mapInArrow(_points(sc.broadcast(made)), "best double, total double, toxic boolean")
    made.scale = _fitted_scale(stored(points.groupBy("best", "total", "toxic").agg(F.count(F.lit(1)).alias("n")), "points"), rate, n_toxic, n_clean)
    return made


def toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """(row, found): every document row whole, and its toxicity from 0 to 1.

    Learns from the labelled documents where ``train`` holds (all by default). Only texts enter a
    score. Null texts count as empty and get the score of a text without evidence; without labels of
    both kinds every text gets the expected rate. Of several labels for one id the largest counts.
    """
    known = docs if train is None else docs.filter(train)
    evidence = docs.sparkSession.sparkContext.broadcast(learn(known, labels, id_col, text_col, label_col))

    def read():
        return lambda texts: pa.array(evidence.value.score(texts), pa.float64())

    return annotated(docs, text_col, read, DoubleType())


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold("doc_id") == 0
    rows = toxicity(docs, labels.select("doc_id", "toxic"), train=~held_out)
    return rows.select("row.doc_id", "found").select(
        "doc_id", held_out.alias("held_out"), F.col("found").alias("score"), (F.col("found") >= 0.5).cast("int").alias("predicted"))
