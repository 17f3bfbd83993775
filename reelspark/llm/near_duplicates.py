"""Groups of near-equal documents, found with SetSketch registers and confirmed on full sets.

A document's set holds the distinct runs of ``shingle`` consecutive words. Each of 128 registers
keeps the smallest of the set's exponentially distributed hashes, rounded to a power of 1.001, so
registers of two sets agree about as often as the sets overlap, and a register of a union is the
larger of the two. Sets that agree on a whole band of four registers become candidates, the
likelihood of their joint registers estimates their similarity, and the full sets decide.

The work has two steps. First each set meets one hub of every band group, which joins most near copies
into components at little cost. Then every band group that still spans several components is searched
whole: all its pairs between components are checked on full sets, block by block within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import components, join_stored, portions, stored
from reelspark.llm.words import mix, shingle_hashes, word_hashes

BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
#: Elements of the sets that one block of a band group holds.
BLOCK = 1 << 18
#: SetSketch parameters: register base, rate of the exponential hashes, largest register.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: A pair goes on to the full check from this far below the threshold (four standard errors).
MARGIN = 0.15
_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    x = (elements >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(low, (x[at : at + 1024, None] * _FACTORS).min(axis=0), out=low)
    smallest = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets (rows of registers, and set sizes)."""
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    part = lambda x: -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)
    more, less = part(u - v * grid), part(v - u * grid)
    same = np.maximum(1 - more - less, 1e-9)
    likely = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(same)
    return grid[np.arange(len(grid)), likely.argmax(1)]


def _sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    for _, words, ends in word_hashes(texts):
        for i in range(len(ends) - 1):
            yield np.unique(shingle_hashes(words[ends[i] : ends[i + 1]], shingle))


def _set_id(elements: np.ndarray) -> int:
    """One 64-bit name for equal sets, whatever their texts."""
    return int(mix(np.array([mix(elements).sum() + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def _sketches(shingle: int):
    def run(batches):
        for batch in portions(batches):
            ids, sizes, names, kept = batch.column(0), [], [], []
            for s in _sets(batch.column(1), shingle):
                sizes.append(len(s))
                names.append(_set_id(s) if len(s) else None)
                kept.append(registers(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(kept, pa.binary())],
                ["doc", "n_shingles", "set_id", "registers"])
    return run


def _named_texts(shingle: int):
    def run(batches):
        for batch in portions(batches):
            names = [_set_id(s) if len(s) else None for s in _sets(batch.column(0), shingle)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column(0)], ["set_id", "text"])
    return run


def _band_keys(batches):
    """Keys of the register bands of each set."""
    bands = np.arange(REGISTERS).reshape(BANDS, BAND_ROWS)
    for batch in batches:
        if batch.num_rows:
            kept = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
            kept = kept.reshape(-1, REGISTERS).astype(np.uint64)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(kept), 1), np.uint64)
            for column in bands.T:
                keys = mix(keys * np.uint64(31) + kept[:, column] + np.uint64(1))
            carried = [pa.array(np.repeat(batch.column(c).to_numpy(), BANDS)) for c in ("set_id", "component", "n")]
            yield pa.RecordBatch.from_arrays([*carried, pa.array(keys.ravel().view(np.int64))], ["set_id", "component", "n", "key"])


def _estimates(least: float):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("registers_a", "registers_b"))
                n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                guess = estimate_similarity(a, b, n_a, n_b)
                out = pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(guess)], ["a", "b", "guess"])
                yield out.filter(pa.array(guess >= least))
    return run


def _confirmed(shingle: int, percent: int):
    def run(batches):
        for batch in portions(batches):
            keep = []
            for x, y in zip(_sets(batch.column("text_a"), shingle), _sets(batch.column("text_b"), shingle)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _hub_pairs(bands: DataFrame) -> DataFrame:
    """Every set of a band group with the group's hub.

    ``key`` orders the ids of a group by XOR, so each group picks its hub anew.
    """
    chosen = bands.select("key", F.col("set_id").bitwiseXOR(F.col("key")).alias("place"))
    hubs = chosen.groupBy("key").agg(F.min("place").alias("hub"), F.max("place").alias("high")).filter("hub != high")
    pairs = chosen.join(hubs, "key").filter("place != hub").select(F.expr("place ^ key").alias("x"), F.expr("hub ^ key").alias("y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def _open_blocks(bands: DataFrame) -> DataFrame:
    """(key, i, j, asks, set_id, component): the band groups that span several components, in blocks.

    Sets outside a group's largest component ask, and all its sets answer. Block (i, j) holds the
    i-th part of those that answer and the j-th part of those that ask, so every pair of sets from
    two components meets in a block, and no block grows with its group.
    """
    groups = bands.groupBy("key", "component").agg(F.sum("n").alias("n")).groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("largest"), F.sum("n").alias("whole"))
    groups = groups.filter("largest < whole").select(
        "key", "main", F.ceil(F.col("whole") / BLOCK).alias("parts"), F.ceil((F.col("whole") - F.col("largest")) / BLOCK).alias("asking"))
    rows = bands.join(groups, "key")
    part = lambda of: F.pmod(F.xxhash64("set_id"), F.col(of))
    every = lambda of: F.sequence(F.lit(0).cast("long"), F.col(of) - 1)
    answer = F.transform(every("asking"), lambda j: F.struct(part("parts").alias("i"), j.alias("j"), F.lit(False).alias("asks")))
    ask = F.transform(every("parts"), lambda i: F.struct(i.alias("i"), part("asking").alias("j"), F.lit(True).alias("asks")))
    places = F.when(F.col("component") == F.col("main"), answer).otherwise(F.concat(answer, ask))
    return rows.select("key", "set_id", "component", F.explode(places).alias("at")).select("key", "at.*", "set_id", "component")


def block_links(asking: list[np.ndarray], ask_of: np.ndarray, answering: list[np.ndarray], answer_of: np.ndarray,
                percent: int) -> list[tuple[int, int]]:
    """Pairs of components that a pair of near sets links; pairs that earlier links imply are left out."""
    ask_of, answer_of, links = ask_of.copy(), answer_of.copy(), []
    known, at = np.unique(np.concatenate(answering), return_inverse=True)
    sizes = np.array([len(s) for s in answering])
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(known), bool)
    for k, s in enumerate(asking):
        if (answer_of == ask_of[k]).all():
            continue
        place = np.minimum(np.searchsorted(known, s), len(known) - 1)
        place = place[known[place] == s]
        held[place] = True
        both = np.add.reduceat(held[at], starts, dtype=np.int64)
        held[place] = False
        for other in np.unique(answer_of[100 * both >= percent * (len(s) + sizes - both)]):
            if other != ask_of[k]:
                links.append((int(ask_of[k]), int(other)))
                answer_of[answer_of == other] = ask_of[k]
                ask_of[ask_of == other] = ask_of[k]
    return links


def _searched(shingle: int, percent: int):
    """Links within blocks, whose rows follow each other."""
    def links(rows):
        parts = [[(s, c) for asks, c, s in rows if asks == side] for side in (True, False)]
        if not all(parts):
            return []
        (asking, ask_of), (answering, answer_of) = (zip(*p) for p in parts)
        return block_links(asking, np.array(ask_of), answering, np.array(answer_of), percent)

    def run(batches):
        block, rows = None, []
        for batch in portions(batches):
            found = []
            names = zip(*(batch.column(c).to_pylist() for c in ("key", "i", "j")))
            for name, asks, component, s in zip(names, batch.column("asks").to_pylist(), batch.column("component").to_pylist(),
                                                _sets(batch.column("text"), shingle)):
                if name != block:
                    found += links(rows)
                    block, rows = name, []
                rows.append((asks, component, s))
            yield _pairs(found)
        yield _pairs(links(rows))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets share at least ``percent`` hundredths of their union;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document that
    carries it. Copies share one set and are compared once.

    Null and empty texts have no set and stand alone. A text shorter than a shingle is one element.
    Rows that repeat an id and text are alike in every column; a null id never names a group unless
    all its ids are null, and then the row is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    sketched = stored(texts.mapInArrow(
        _sketches(shingle), "doc long, n_shingles long, set_id long, registers binary"), "sketches")
    sets = stored(sketched.filter("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "sets")

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("set_id", "component", "n", "registers").mapInArrow(_band_keys, "set_id long, component long, n long, key long")

    def merged(df: DataFrame, links: DataFrame) -> DataFrame:
        names = components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
        return stored(df.join(names, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged"), "sets")

    banded = keyed(sets.withColumn("component", F.col("set_id")))
    shared = banded.groupBy("key").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).filter("x != y")
    grouped = stored(banded.join(shared.select("key"), "key", "left_semi").select("set_id").distinct(), "grouped")
    full = stored(join_stored(
        texts.select("text").mapInArrow(_named_texts(shingle), "set_id long, text string"),
        grouped, "set_id", "left_semi").groupBy("set_id").agg(F.first("text").alias("text")), "texts")
    known = join_stored(sets, grouped, "set_id", "left_semi").withColumn("component", F.col("set_id"))

    side = lambda df, s, *cols: df.select(F.col("set_id").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in cols))
    guessed = (_hub_pairs(keyed(known)).join(side(known, "a", "n", "registers"), "a").join(side(known, "b", "n", "registers"), "b")
               .filter(F.expr(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"))
               .mapInArrow(_estimates(percent / 100 - MARGIN), "a long, b long, guess double"))
    # The likeliest hub of each set is enough here: pairs that stay open are all searched below.
    best = guessed.select("a", "b", "guess").union(guessed.select("b", "a", "guess")).groupBy("a").agg(F.max_by("b", "guess").alias("b"))
    known = merged(known, stored(best.join(side(full, "a", "text"), "a").join(side(full, "b", "text"), "b").mapInArrow(
        _confirmed(shingle, percent), "a long, b long"), "links"))

    blocks = stored(_open_blocks(keyed(known)), "blocks")
    known = merged(known, stored(blocks.join(full, "set_id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(
        _searched(shingle, percent), "a long, b long"), "links"))

    rows = sketched.select("doc", "n_shingles", "set_id")
    rows = rows.join(known.select("set_id", "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = rows.filter("component is not null").groupBy("component").agg(F.min("doc").alias("smallest"))
    return rows.join(smallest, "component", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc")).otherwise(F.col("smallest")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their two-word runs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=2)
