"""Ranked lexical search of every document for a set of items, by dense blocked matrix products.

The terms of the items form a compact vocabulary. A task turns its documents into tiles of integer
impacts (terms by documents) and multiplies the tiles of the items' term weights (items by terms)
with them. The products run in float64, and a tile ends before any sum of it could reach 2**53, so every
partial sum is exact; tiles are added up as 64-bit integers.

The texts are read twice for each block of items: once for the document frequencies of its
vocabulary, once for the scores. Nothing but those counts ever reaches Spark's driver, and a task
returns at most ``k`` documents an item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import stored

#: Everything but digits, ASCII letters and characters beyond ASCII separates terms; A-Z count as a-z.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
#: Items times vocabulary of one block, which bounds what a task and Spark's driver hold of the items.
BLOCK_CELLS = 1 << 24
#: Documents and terms in one tile.
TILE_DOCS, TILE_TERMS = 512, 2048
#: No document's impact of a term reaches this.
TOP_IMPACT = 10**6


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, in order; a null has none."""
    return text.translate(_TERMS).split() if text else []


def _counted(vocabulary: dict[bytes, int]):
    """Document frequencies by term; under -1 the documents with terms, under -2 all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, docs, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(1):
                words = terms(text.as_py())
                docs, total = docs + bool(words), total + len(words)
                found[[i for i in map(vocabulary.get, set(words)) if i is not None]] += 1
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(found[held], [docs, total]))], ["term", "n"])
    return run


def term_weights(items: list[Counter], vocabulary: dict[bytes, int], frequency: np.ndarray, docs: int) -> np.ndarray:
    """Weight of each term for each item (items by terms): rarer and repeated terms weigh more."""
    rare = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * int(n) + 1))) for n in frequency], np.int64)
    out = np.zeros((len(items), len(vocabulary)), np.int64)
    for i, item in enumerate(items):
        at = [vocabulary[t] for t in item]
        out[i, at] = rare[at] * np.fromiter(item.values(), np.int64, len(item))
    return out


def exact_tiles(weights: np.ndarray, most: int = TILE_TERMS) -> list[np.ndarray]:
    """Cut weights (items by terms) so that no sum of weight times impact within a tile reaches 2**53.

    A single term beyond that, repeated hundreds of thousands of times in an item, stays an integer tile.
    """
    tiles, start, bound = [], 0, 0
    highest = [int(x) * TOP_IMPACT for x in weights.max(axis=0, initial=0)]
    for t, high in enumerate([*highest, 0]):
        if t == len(highest) or t - start == most or bound + high >= 1 << 53:
            if t > start:
                tiles.append(weights[:, start:t].astype(np.int64 if bound >= 1 << 53 else float))
            start, bound = t, 0
        bound += high
    return tiles


def impacts(ids: list[np.ndarray], lengths: np.ndarray, docs: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (term times documents of the tile, plus document) and impacts of the terms that occur, in order."""
    place = np.concatenate([i * len(ids) + d for d, i in enumerate(ids)])
    place, tf = np.unique(place, return_counts=True)
    m = 25 + 75 * lengths * docs // total
    return place, 10**9 * tf // (1000 * tf + 8 * m[place % len(ids)])


def scored(tiles: list[np.ndarray], place: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores (items by documents): the tiles of weights times the dense tiles of impacts."""
    scores, first = np.zeros((len(tiles[0]), n_docs), np.int64), 0
    for weights in tiles:
        n = weights.shape[1]
        start, end = np.searchsorted(place, [first * n_docs, (first + n) * n_docs])
        dense = np.zeros(n * n_docs, weights.dtype)
        dense[place[start:end] - first * n_docs] = impact[start:end]
        scores += (weights @ dense.reshape(n, n_docs)).astype(np.int64)
        first += n
    return scores


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores over 0, equal ones by ascending id."""
    near = np.flatnonzero(scores > 0)
    if len(near) > k:
        near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
    return near[np.lexsort((doc_ids[near], -scores[near]))[:k]]


def _ranked(item_ids: np.ndarray, items: list[Counter], vocabulary: dict[bytes, int], frequency: np.ndarray, docs: int, total: int, k: int):
    """The best documents of a task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = exact_tiles(term_weights(items, vocabulary, frequency, docs))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(first, TILE_DOCS)
                words = [terms(text.as_py()) for text in part.column(1)]
                ids = [np.array([i for i in map(vocabulary.get, w) if i is not None], np.int64) for w in words]
                place, impact = impacts(ids, np.array([len(w) for w in words]), docs, total)
                doc_ids = part.column(0).to_numpy()
                for i, found in enumerate(scored(tiles, place, impact, len(ids))):
                    known, held = best[i]
                    if len(held) < k or found.max() >= held[-1]:
                        known, held = np.concatenate([known, doc_ids]), np.concatenate([held, found])
                        top = _best(held, known, k)
                        best[i] = known[top], held[top]
        sizes = [len(known) for known, _ in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(item_ids, sizes)), *(pa.array(np.concatenate([x[j] for x in best])) for j in (0, 1))], ["item_id", "doc_id", "score"])
    return run


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[Counter], dict[bytes, int]]]:
    """Items with their terms and a vocabulary, as many at a time as ``BLOCK_CELLS`` allows."""
    ids, counts, vocabulary = [], [], {}
    for row in items.toLocalIterator():
        found = Counter(terms(bytes(row["text"])))
        if ids and (len(ids) + 1) * (len(vocabulary) + len(found)) > BLOCK_CELLS:
            yield ids, counts, vocabulary
            ids, counts, vocabulary = [], [], {}
        ids.append(row["item"])
        counts.append(found)
        for t in found:
            vocabulary.setdefault(t, len(vocabulary))
    if vocabulary:
        yield ids, counts, vocabulary


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Scores are integers, so ties are exact; they go to the smaller id. Only scores over 0 count, so an
    item may have fewer documents, and one without a term found in any document has none. Null and
    empty texts have no terms. Texts of any length count whole. Repeated rows of an item count once,
    different texts under one item id are ranked as one item of all their terms. Rows without an id
    take no part in the ranking, but documents without one count in the statistics. Other columns
    are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text"))
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")).filter("item is not null and text is not null")
    asked = stored(asked.distinct().groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary").alias("text")), "items")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for ids, counts, vocabulary in _blocks(asked):
        seen = {r["term"]: r["n"] for r in texts.mapInArrow(_counted(vocabulary), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator()}
        if seen.get(-1):
            frequency = np.array([seen.get(i, 0) for i in range(len(vocabulary))])
            ranked = texts.filter("doc is not null").mapInArrow(
                _ranked(np.array(ids), counts, vocabulary, frequency, seen[-1], seen[-2], k), found.schema)
            found = found.union(ranked)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of ``documents`` that match each item of ``benchmark`` best."""
    return ranked_search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
