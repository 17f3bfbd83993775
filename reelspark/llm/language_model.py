"""Interpolated modified Kneser-Ney bigram model of a corpus, and the score it gives every text.

Spark counts words and then word pairs. Tasks hand on sorted arrays of hashed keys with their
counts, one per shard of the vocabulary; each shard's arrays meet in one task, which merges them
into a file of the shared folder. Scoring tasks memory-map those files and look words and pairs up
by binary search, so a worker's own memory does not grow with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.files import map_array, save_array
from reelspark.llm.frames import stored
from reelspark.llm.words import word_hashes
from reelspark.sources.sinks import scratch_dir

#: The token that ends each text, and stands before its first word.
END = np.uint64(0x5DEECE66D5DEECE6)
#: Distinct keys a counting task gathers before it hands them on.
HELD = 3_000_000
_BLOB = "shard int, keys binary, counts binary"


def _streams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of successive rows, each row closed by END, and where each row starts."""
    for _, words, ends in word_hashes(texts):
        yield np.insert(words, ends[1:], END), ends[:-1] + np.arange(len(ends) - 1)


def merge_counts(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their counts."""
    k, c = np.concatenate(keys), np.concatenate(counts)
    if not len(k):
        return k, c
    order = np.argsort(k)
    k, c = k[order], c[order]
    first = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
    return k[first], np.add.reduceat(c, first)


def _blobs(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
    """Sorted keys with their counts, one row per shard; ``shard`` rises with the keys."""
    at = np.flatnonzero(np.concatenate(([True], shard[1:] != shard[:-1]))) if len(shard) else np.empty(0, int)
    cuts = list(zip(at, [*at[1:], len(keys)]))
    return pa.RecordBatch.from_arrays([
        pa.array(shard[at], pa.int32()), pa.array([keys[i:j].tobytes() for i, j in cuts], pa.binary()),
        pa.array([counts[i:j].astype(np.uint32).tobytes() for i, j in cuts], pa.binary())], ["shard", "keys", "counts"])


def _counted(keys_of, shard_of):
    """A task that counts the keys of its texts and hands them on in sorted blobs."""
    def run(batches):
        keys, counts, held = [], [], 0
        for batch in batches:
            for tokens, _ in _streams(batch.column("text")):
                k, c = np.unique(keys_of(tokens), return_counts=True)
                keys.append(k)
                counts.append(c)
                held += len(k)
                if held > 2 * HELD:
                    k, c = merge_counts(keys, counts)
                    if len(k) > HELD:
                        yield _blobs(k, c, shard_of(k))
                        k, c = k[:0], c[:0]
                    keys, counts, held = [k], [c], len(k)
        if keys:
            k, c = merge_counts(keys, counts)
            yield _blobs(k, c, shard_of(k))
    return run


def _gather(blobs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.frombuffer(x, np.uint64) for x in blobs.column("keys").to_pylist()]
    counts = [np.frombuffer(x, np.uint32).astype(np.int64) for x in blobs.column("counts").to_pylist()]
    return merge_counts(keys, counts)


def _vocabulary(folder: str):
    """Store the words of a shard and their counts."""
    def run(key, blobs):
        words, counts = _gather(blobs)
        return pa.Table.from_pylist([{
            "shard": key[0].as_py(), "words": save_array(folder, "words", words),
            "counts": save_array(folder, "counts", counts), "size": len(words), "total": int(counts.sum())}],
            pa.schema([("shard", pa.int32()), ("words", pa.string()), ("counts", pa.string()), ("size", pa.int64()), ("total", pa.int64())]))
    return run


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


class Vocabulary:
    """Memory-mapped words, numbered across shards in the order of their hashes."""

    def __init__(self, folder: str, shards: int, parts: list[dict]):
        self.parts = [(p["shard"], map_array(folder, p["words"]), map_array(folder, p["counts"])) for p in parts]
        self.starts = np.cumsum([0] + [p["size"] for p in parts])
        self.shards = shards
        if self.starts[-1] >= 1 << 32:
            raise ValueError("the vocabulary exceeds 2**32 words")

    def shard_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, ids, "right") - 1

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number (-1 if unknown) and count of each token."""
        order = np.argsort(tokens)
        asked, ids, counts = tokens[order], np.full(len(tokens), -1), np.zeros(len(tokens), np.int64)
        shard = _word_shard(asked, self.shards)
        for k, (name, words, n) in enumerate(self.parts):
            i, j = np.searchsorted(shard, [name, name + 1])
            if i < j:
                at = np.minimum(np.searchsorted(words, asked[i:j]), len(words) - 1)
                known = words[at] == asked[i:j]
                ids[order[i:j]] = np.where(known, at + self.starts[k], -1)
                counts[order[i:j]] = np.where(known, n[at], 0)
        return ids, counts


def _word_shard(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


@lru_cache(maxsize=1)
def _open_vocabulary(folder: str, shards: int, parts: tuple) -> Vocabulary:
    return Vocabulary(folder, shards, [dict(p) for p in parts])


def _pairs(folder: str, shards: int, vocabulary: tuple):
    """Counting of word pairs, keyed by the numbers of the first and the second word."""
    def keys_of(tokens):
        ids = _open_vocabulary(folder, shards, vocabulary).find(tokens)[0].astype(np.uint64)
        end = _open_vocabulary(folder, shards, vocabulary).find(np.array([END]))[0].astype(np.uint64)
        return np.concatenate((end, ids[:-1])) << np.uint64(32) | ids

    def shard_of(keys):
        return _open_vocabulary(folder, shards, vocabulary).shard_of((keys >> np.uint64(32)).astype(np.int64)).astype(np.int32)

    return _counted(keys_of, shard_of)


_PAIRS = pa.schema([("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("pairs", pa.string()),
                    ("pair_counts", pa.string()), ("followers", pa.string()), ("stats", pa.list_(pa.int64()))])


def _pair_shard(folder: str, starts: list[int]):
    """Store a shard's pairs and, per first word, how many followers came once, twice or more;
    hand on how many first words each second word has."""
    def run(key, blobs):
        shard = key[0].as_py()
        pairs, counts = _gather(blobs)
        first = (pairs >> np.uint64(32)).astype(np.int64) - starts[shard]
        size = starts[shard + 1] - starts[shard]
        followers = np.stack([np.bincount(first[m], minlength=size) for m in (counts == 1, counts == 2, counts > 2)])
        made = {"shard": shard, "pairs": save_array(folder, "pairs", pairs),
                "pair_counts": save_array(folder, "pair_counts", counts.astype(np.uint32)),
                "followers": save_array(folder, "followers", followers.astype(np.int32)), "stats": _counts_of_counts(counts)}
        second, n = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
        owner = (np.searchsorted(starts, second.astype(np.int64), "right") - 1).astype(np.int32)
        return pa.Table.from_pylist([made, *_blobs(second, n, owner).to_pylist()], _PAIRS)
    return run


def _continuation(folder: str, starts: list[int]):
    """Store, per word of a shard, the number of distinct words it follows."""
    def run(key, blobs):
        shard = key[0].as_py()
        words, n = _gather(blobs)
        before = np.zeros(starts[shard + 1] - starts[shard], np.int64)
        before[words.astype(np.int64) - starts[shard]] = n
        return pa.Table.from_pylist([{
            "shard": shard, "before": save_array(folder, "before", before), "total": int(before.sum()),
            "stats": _counts_of_counts(before)}],
            pa.schema([("shard", pa.int32()), ("before", pa.string()), ("total", pa.int64()), ("stats", pa.list_(pa.int64()))]))
    return run


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from the numbers of keys
    counted once to four times; 0.5, 1 and 1.5 where too few keys tell."""
    if min(n) == 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    d = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.array([0, *(min(max(x, 0.05), i) for i, x in zip((1, 2, 3), d))])


class Model:
    """A stored model, opened by a scoring task."""

    def __init__(self, folder: str, shards: int, vocabulary: tuple, pairs: tuple, before: tuple):
        self.words = _open_vocabulary(folder, shards, vocabulary)
        self.end = self.words.find(np.array([END]))
        pairs, before = {dict(p)["shard"]: dict(p) for p in pairs}, {dict(p)["shard"]: dict(p) for p in before}
        load = lambda part, name: part and map_array(folder, part[name])
        self.pairs = [[load(pairs.get(k), n) for n in ("pairs", "pair_counts", "followers")] for k in range(len(vocabulary))]
        self.before = [load(before.get(k), "before") for k in range(len(vocabulary))]
        total = lambda parts: [sum(p["stats"][i] for p in parts.values()) for i in range(4)]
        self.cut, self.cut_before = discounts(total(pairs)), discounts(total(before))
        self.n_pairs = sum(p["total"] for p in before.values())
        self.tokens = sum(dict(p)["total"] for p in vocabulary)
        self.size = int(self.words.starts[-1])
        seen = total(before)
        rest = max(self.size - sum(seen[:2]), 0)
        self.spare = float(self.cut_before[1:] @ [*seen[:2], rest]) / max(self.n_pairs, 1) if self.n_pairs else 1.0

    def _by_shard(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Positions of known ids, shard by shard."""
        order = np.argsort(ids)
        cuts = np.searchsorted(ids[order], self.words.starts)
        for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
            if i < j:
                yield k, order[i:j]

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count, and the log10 probabilities by smoothed counts and by the model."""
        ids, counts = self.words.find(tokens)
        base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.size + 1)))
        p = np.full(len(tokens), self.spare / (self.size + 1))
        for k, at in self._by_shard(ids):
            n = self.before[k][ids[at] - self.words.starts[k]]
            p[at] += np.maximum(n - self.cut_before[np.minimum(n, 3)], 0) / self.n_pairs
        last, seen = np.concatenate((self.end[0], ids[:-1])), np.concatenate((self.end[1], counts[:-1]))
        for k, at in self._by_shard(last):
            pairs, n, followers = self.pairs[k]
            p[at] *= self.cut[1:] @ followers[:, last[at] - self.words.starts[k]] / seen[at]
            at = at[ids[at] >= 0]
            asked = last[at].astype(np.uint64) << np.uint64(32) | ids[at].astype(np.uint64)
            order = np.argsort(asked)
            at, asked = at[order], asked[order]
            place = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            hit = np.where(pairs[place] == asked, n[place], 0).astype(np.int64)
            p[at] += np.maximum(hit - self.cut[np.minimum(hit, 3)], 0) / seen[at]
        return counts, base, np.log10(p)


@lru_cache(maxsize=1)
def _open_model(*parts) -> Model:
    return Model(*parts)


def _scores(*model):
    def run(batches):
        for batch in batches:
            made = [np.empty((4, 0))]
            for tokens, starts in _streams(batch.column("text")):
                counts, base, score = _open_model(*model).score(tokens)
                made.append(np.stack([np.diff([*starts, len(tokens)]), np.add.reduceat(counts > 0, starts, dtype=float),
                                      np.add.reduceat(base, starts), np.add.reduceat(score, starts)]))
            n, known, base, score = np.concatenate(made, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("held_out"), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)),
                 pa.array(np.full(len(n), _open_model(*model).tokens, np.int64)), pa.array(base), pa.array(score)],
                ["doc", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def _listed(df: DataFrame) -> tuple:
    """The manifest of a stored model part, one small row per shard, as hashable values."""
    rows = [r.asDict() for r in df.orderBy("shard").collect()]
    return tuple(tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in r.items()) for r in rows)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                shards: int | None = None) -> DataFrame:
    """Score every text with a model learned from the rows where ``held_out`` is not true.

    Returns id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and
    ``score`` (log10 probability by the model); perplexity is ``10 ** (-score / n_tokens)``.
    ``shards`` files hold the vocabulary, by default one per shuffle partition.

    Null and empty texts have one token, the end. With no training rows every token gets
    probability 1. Repeated rows count and are scored each time; other columns are ignored.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_dir(spark, "language-model")
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.filter(~F.col("held_out")).select("text")

    counted = train.mapInArrow(_counted(lambda tokens: tokens, lambda k: _word_shard(k, shards)), _BLOB)
    vocabulary = _listed(stored(counted.groupBy("shard").applyInArrow(
        _vocabulary(folder), "shard int, words string, counts string, size long, total long"), "vocabulary"))
    starts = [0]
    for part in vocabulary:
        starts.append(starts[-1] + dict(part)["size"])

    paired = stored(train.mapInArrow(_pairs(folder, shards, vocabulary), _BLOB).groupBy("shard").applyInArrow(
        _pair_shard(folder, starts), "shard int, keys binary, counts binary, pairs string, pair_counts string, "
        "followers string, stats array<long>"), "pairs")
    pairs = _listed(paired.filter("pairs is not null").select("shard", "pairs", "pair_counts", "followers", "stats"))
    before = _listed(stored(paired.filter("keys is not null").select("shard", "keys", "counts").groupBy("shard").applyInArrow(
        _continuation(folder, starts), "shard int, before string, total long, stats array<long>"), "continuation"))

    return rows.mapInArrow(
        _scores(folder, shards, vocabulary, pairs, before),
        f"doc {rows.schema['doc'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double").withColumnRenamed("doc", id_col)


def fold(id_col: str, folds: int = 5) -> Column:
    """Fold of a row by the checksum of its id as text; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``, with the second of five folds held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, held_out=fold("doc_id") == 1)
