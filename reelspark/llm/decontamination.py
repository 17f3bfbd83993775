"""Documents that hold benchmark items.

The items form a BM25 index whose weights are scaled so that a passage with all words of an item
scores 1. Every document is read in overlapping passages, each a query. As in block-max WAND, the
largest weight of each word within a block of items bounds what any item of the block can reach;
blocks that cannot reach the threshold are skipped, the items of the others are scored in full, and
all at or above it are checked for the item's word runs and for its question's and answer's words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelspark.llm.frames import annotated
from reelspark.llm.words import shingle_hashes, word_hashes

K1, B = 1.2, 0.75
#: Items per block of the inverted index.
BLOCK = 32
#: Items per index; a larger benchmark is read as several indexes, one after the other.
INDEX_ITEMS = 20_000
#: Words per run when a question is compared with a passage.
RUN = 5


def _words(texts: list[str]) -> list[np.ndarray]:
    return [h[i:j] for _, h, ends in word_hashes(pa.array(texts, pa.string())) for i, j in zip(ends, ends[1:])]


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``start, start + 1, ...`` of the given sizes."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Postings:
    """For each word, sorted places (items, or blocks of items) with their weights."""

    def __init__(self, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, n_terms: int):
        order = np.lexsort((places, terms))
        self.places, self.weights = places[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def totals(self, passages: np.ndarray, terms: np.ndarray, n_places: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of weights per passage and place, as keys ``passage * n_places + place``."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = _spread(self.starts[terms], sizes)
        key = np.repeat(passages, sizes) * n_places + self.places[at]
        order = np.argsort(key, kind="stable")
        key, weight = key[order], self.weights[at][order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.empty(0, int)
        return key[first], np.add.reduceat(weight, first) if len(key) else weight


class Index:
    """Inverted index of (id, question, answer) items."""

    def __init__(self, items: list[tuple[int, str, str]], threshold: float, overlap: float, part_overlap: float):
        self.ids = np.array([i for i, _, _ in items], np.int64)
        self.threshold, self.overlap, self.part_overlap = threshold, overlap, part_overlap
        questions, answers = _words([q for _, q, _ in items]), _words([a for _, _, a in items])
        self.parts = [[np.unique(x) for x in both] for both in zip(questions, answers)]
        words = [np.concatenate(x) for x in zip(questions, answers)]
        self.run_sizes = [min(RUN, len(w)) for w in words]
        self.runs = [np.unique(shingle_hashes(w, RUN)) for w in words]
        self.longest = max(map(len, words))
        sizes = np.array([len(w) for w in words])
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        item = np.repeat(np.arange(len(words)), sizes)
        pair, tf = np.unique(item * len(self.terms) + term, return_counts=True)
        item, term = pair // len(self.terms), pair % len(self.terms)
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((len(words) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[item] / sizes.mean()))
        weight /= np.bincount(item, weight)[item]
        self.items = Postings(term, item, weight, len(self.terms))
        order = np.lexsort((-weight, item // BLOCK, term))
        keep = np.unique((term * len(words) + item // BLOCK)[order], return_index=True)[1]
        top = order[keep]
        self.blocks = Postings(term[top], item[top] // BLOCK, weight[top], len(self.terms))
        self.n_blocks = (len(words) - 1) // BLOCK + 1
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def search(self, words: np.ndarray, ends: np.ndarray) -> list[list[int]]:
        """Ids of the items that each text holds; texts are ``words[ends[i]:ends[i + 1]]``."""
        found: list[list[int]] = [[] for _ in ends[1:]]
        at = np.flatnonzero(self.maybe[(words >> np.uint64(44)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.terms, words[at]), len(self.terms) - 1)
        known = self.terms[term] == words[at]
        at, term = at[known], term[known]
        text = np.searchsorted(ends, at, "right") - 1
        # A passage spans two strides, so an item lies whole within one of them.
        stride = self.longest
        first_passage = np.cumsum([0, *(np.diff(ends) // stride + 1)])
        part = (at - ends[text]) // stride
        late = part > 0
        passage = np.concatenate((first_passage[text] + part, (first_passage[text] + part - 1)[late]))
        pairs = np.unique(passage * len(self.terms) + np.concatenate((term, term[late])))
        passage, term = pairs // len(self.terms), pairs % len(self.terms)

        key, bound = self.blocks.totals(passage, term, self.n_blocks)
        open_blocks = key[bound >= self.threshold]
        kept = np.isin(passage, open_blocks // self.n_blocks)
        key, score = self.items.totals(passage[kept], term[kept], len(self.ids))
        for k in key[score >= self.threshold]:
            passage, item = divmod(int(k), len(self.ids))
            i = int(np.searchsorted(first_passage, passage, "right")) - 1
            start = int(ends[i] + (passage - first_passage[i]) * stride)
            if self.holds(words[start : min(start + 2 * stride, int(ends[i + 1]))], item):
                found[i].append(int(self.ids[item]))
        return [sorted(set(x)) for x in found]

    def holds(self, passage: np.ndarray, item: int) -> bool:
        """Whether the passage has enough of the item's word runs, and of each part's words."""
        share = lambda part, whole: np.isin(part, whole).mean() if len(part) else 1.0
        return (share(self.runs[item], shingle_hashes(passage, self.run_sizes[item])) >= self.overlap
                and all(share(part, passage) >= self.part_overlap for part in self.parts[item] if len(part) >= RUN))


def _reader(index):
    def read():
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([x for _, h, ends in word_hashes(texts) for x in index.value.search(h, ends)], pa.list_(pa.int64()))
        return find
    return read


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "item_id", question_col: str = "question",
                      answer_col: str = "answer", text_col: str = "text", threshold: float = 0.5,
                      overlap: float = 0.8, part_overlap: float = 0.5) -> DataFrame:
    """(row, found): each document row whole, with the sorted ids of the items it holds.

    An item counts when a passage reaches ``threshold`` of its BM25 weight and has ``overlap`` of
    its five-word runs and ``part_overlap`` of the words of its question and of its answer;
    a part of fewer than five words is not judged by itself. Only a bounded number of items is held
    at once: a larger benchmark passes as several indexes over the same rows.

    Items without an id or words match nothing; equal items all match. Null and empty documents hold
    nothing. An empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    items = items.select(F.col(id_col).cast("long").alias("id"), text(question_col).alias("q"), text(answer_col).alias("a")
                         ).filter(r"id is not null and concat(q, a) rlike '[^\\x20\\x09-\\x0D]'")
    parts = -(-items.count() // INDEX_ITEMS)
    out = docs.select(F.struct("*").alias("row"), F.array().cast("array<long>").alias("found"))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("id", "q", "a"), F.lit(parts)) == part).orderBy("id", "q", "a").collect()
        if rows:
            index = spark.sparkContext.broadcast(Index([tuple(r) for r in rows], threshold, overlap, part_overlap))
            earlier = out.select("row.*", F.col("found").alias("_found_before")) if part else docs
            out = annotated(earlier, text_col, _reader(index), ArrayType(LongType()))
            if part:
                out = out.select(F.col("row").dropFields("_found_before").alias("row"),
                                 F.array_sort(F.array_union("row._found_before", "found")).alias("found"))
    return out


def with_answers(benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Split item texts into ``question`` and ``answer``: the last sentence answers the rest. A text
    of one sentence is all question."""
    last = r"^(?s)(.*[.?!])\s+(\S.*)$"
    return benchmark.withColumn("answer", F.regexp_extract(text_col, last, 2)).withColumn(
        "question", F.when(F.col("answer") == "", F.col(text_col)).otherwise(F.regexp_extract(text_col, last, 1)))


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the items of ``benchmark`` it holds, and whether there are any."""
    items = with_answers(spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), items)
    return found.select("row.doc_id", F.col("found").alias("item_ids"), (F.size("found") > 0).alias("contaminated"))
