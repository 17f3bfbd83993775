"""Groups of near-equal documents by SimHash fingerprints, searched with BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of all runs of four words. Two
fingerprints within the radius differ in so few bits that, of six blocks of bits, at least two are
equal. So every pair of blocks deals the fingerprints into shards, and each shard has a BK-tree whose
children are keyed by their Hamming distance to the parent; a search follows only the edges within the
radius. A shard beyond ``SHARD`` fingerprints becomes several trees, and its fingerprints are sent to
all of them. The trees of a whole corpus grow with it, so they move to the tasks by shard, not whole.

Only links that join two groups are ever returned, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.frames import components, join_stored, stored

#: Blocks of bits, and how many of them a shard has in common: blocks less these are the largest radius.
BLOCKS, EQUAL = 6, 2
#: Fingerprints of one tree at most, and of the trees that a task searches together.
SHARD = 1 << 15
#: Tree nodes visited at once.
VISITS = 1 << 18
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces; a shorter text is one run."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes; 0 without any."""
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[at : at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _sketched(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(text.as_py() or b"", size)) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc", "print"])
    return run


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of linked places; a group is labelled by its smallest place."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


class Forest:
    """BK-trees over fingerprints held in one array: one tree for each shard number of the ``members``.

    ``label`` names the group of every fingerprint. While the trees grow, each member passes all its
    ancestors, and is linked at once to those within the radius.
    """

    def __init__(self, prints: np.ndarray, shard: np.ndarray, members: np.ndarray, radius: int) -> None:
        self.prints, self.radius, self.label = prints, radius, np.arange(len(prints))
        roots = np.full(shard.max() + 1, -1)
        roots[shard[members[::-1]]] = members[::-1]
        self.root = roots[shard]
        self.parent, edge = self.root.copy(), np.zeros(len(prints), np.int64)
        self.levels, rest = [], members[self.root[members] != members]
        while len(rest):
            edge[rest] = np.bitwise_count(prints[rest] ^ prints[self.parent[rest]])
            near = rest[edge[rest] <= radius]
            _join(self.label, near, self.parent[near])
            # The first fingerprint at each distance becomes a child; the others go on below it.
            _, child, at = np.unique(self.parent[rest] * 65 + edge[rest], return_index=True, return_inverse=True)
            self.levels.append(rest[child])
            below = np.ones(len(rest), bool)
            below[child] = False
            self.parent[rest[below]] = rest[child][at[below]]
            rest = rest[below]
        nodes = np.concatenate([*self.levels, np.empty(0, np.int64)])
        keys = self.parent[nodes] * 65 + edge[nodes]
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], nodes[order]

    def _whole(self) -> np.ndarray:
        """For each node the group that its whole subtree belongs to, or -1."""
        low, high = self.label.copy(), self.label.copy()
        for level in reversed(self.levels):
            np.minimum.at(low, self.parent[level], low[level])
            np.maximum.at(high, self.parent[level], high[level])
        return np.where(low == high, low, -1)

    def link_all(self) -> None:
        """Unite every fingerprint with all those within the radius in the tree of its shard.

        A subtree that belongs to the fingerprint's own group already is left out.
        """
        asks = np.flatnonzero(self.root >= 0)
        for at in range(0, len(asks), VISITS // 16):
            whole, todo = self._whole(), [(q := asks[at : at + VISITS // 16], self.root[q])]
            while todo:
                q, node = todo.pop()
                if len(q) > VISITS:
                    todo += [(q[VISITS:], node[VISITS:])]
                    q, node = q[:VISITS], node[:VISITS]
                apart = whole[node] != self.label[q]
                q, node = q[apart], node[apart]
                far = np.bitwise_count(self.prints[q] ^ self.prints[node]).astype(np.int64)
                near = far <= self.radius
                _join(self.label, q[near], node[near])
                first = np.searchsorted(self.keys, node * 65 + np.maximum(far - self.radius, 0))
                n = np.searchsorted(self.keys, node * 65 + np.minimum(far + self.radius, 64), "right") - first
                if n.any():
                    place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                    todo.append((np.repeat(q, n), self.nodes[place]))


def links_within(shard: np.ndarray, prints: np.ndarray, own: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that join all groups of each shard number.

    The fingerprints marked ``own`` form the shard's tree, the others only search it.
    """
    if not len(shard) or not own.any():
        return prints[:0], prints[:0]
    forest = Forest(prints, shard, np.flatnonzero(own), radius)
    forest.link_all()
    joined = np.flatnonzero(forest.label != np.arange(len(prints)))
    return prints[joined], prints[forest.label[joined]]


def _searched(radius: int):
    """Links within the shards of a task, whose rows follow each other; small shards are searched together."""
    def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard, tree, own, prints = (np.concatenate([p.column(c).to_numpy(zero_copy_only=False) for p in parts]) for c in ("shard", "tree", "own", "print"))
        new = np.append(True, (shard[1:] != shard[:-1]) | (tree[1:] != tree[:-1]))
        shared = ~(new & np.append(new[1:], True))  # a fingerprint alone in its shard has no partner
        a, b = links_within((np.cumsum(new) - 1)[shared], prints[shared].view(np.uint64), own[shared], radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if sum(map(len, held)) >= SHARD:
                last = [held[-1].column(c)[-1].as_py() for c in ("shard", "tree")]
                same = (batch.column("shard").to_numpy() == last[0]) & (batch.column("tree").to_numpy() == last[1])
                held.append(batch.slice(0, int(same.sum())))
                batch = batch.slice(int(same.sum()))
                if batch.num_rows:
                    yield found(held)
                    held = []
            if batch.num_rows:
                held.append(batch)
        if held:
            yield found(held)
    return run


def _shards(prints: DataFrame) -> DataFrame:
    """(shard, tree, own, print): every fingerprint in each of its shards.

    ``own`` marks the fingerprints that form a tree; those of the shard's other trees only ask.
    """
    width = [64 * (i + 1) // BLOCKS - 64 * i // BLOCKS for i in range(BLOCKS)]
    masks = [((1 << w) - 1) << sum(width[:i]) for i, w in enumerate(width)]
    keys = [F.xxhash64(F.lit(n), F.col("print").bitwiseAND(F.lit(int(np.array(sum(m), np.uint64).view(np.int64)))))
            for n, m in enumerate(combinations(masks, EQUAL))]
    dealt = stored(prints.select("print", F.explode(F.array(*keys)).alias("shard")), "shards")
    large = stored(dealt.groupBy("shard").count().filter(F.col("count") > SHARD).select("shard", F.ceil(F.col("count") / SHARD).alias("trees")), "large")
    rows = join_stored(dealt, large, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1).cast("long")))
    rows = rows.select("shard", "print", F.pmod(F.xxhash64("print"), "trees").alias("home"), F.explode(F.expr("sequence(0, trees - 1)")).alias("tree"))
    return rows.select("shard", "tree", (F.col("home") == F.col("tree")).alias("own"), "print")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is the smallest id
    reachable over links. Null, empty and blank texts have fingerprint zero and link like any other.
    Texts count whole, however long. Repeated rows are alike in every column; a null id names a group
    only if all its ids are null. Other columns are ignored.
    """
    if radius > BLOCKS - EQUAL:
        raise ValueError(f"radius is at most {BLOCKS - EQUAL}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").cast("binary").alias("text"))
    sketched = stored(texts.mapInArrow(_sketched(shingle), "doc long, print long"), "fingerprints")
    prints = stored(sketched.groupBy("print").agg(F.min("doc").alias("doc")), "prints")
    links = _shards(prints).repartition("shard", "tree").sortWithinPartitions("shard", "tree").mapInArrow(_searched(radius), "a long, b long")
    joined = components(stored(links.distinct(), "links")).select(F.col("node").alias("print"), "component")
    named = prints.join(joined, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = stored(named.join(smallest, "component").select("print", "component_id"), "named")
    return join_stored(sketched, named, "print", "inner").select(
        F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` whose fingerprints differ in at most four bits."""
    return simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
