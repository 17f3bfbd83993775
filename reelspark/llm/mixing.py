"""Token budgets for a tree of sources, and the documents that meet them.

A budget starts at the root and flows down by weight: domain, language, source. No node can take
more than its texts give in the allowed number of epochs; what it leaves goes to its siblings in
proportion to their weights, and only what all siblings leave returns to the level above. Each leaf
then reads its documents epoch after epoch, every epoch in a seeded order, until its budget is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import join_stored, stored

#: Order values per leaf whose token sums are formed before documents are ordered one by one.
SLOTS = 1 << 14


def _shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, none above its ``room``.

    Children fill up in the order of room per weight; the first that does not fill sets the rate, the
    largest of those that do not, for
    itself and all after it.
    """
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = family.orderBy(F.col("room") / F.col("weight"), *[c for c in nodes.columns if c.startswith("level_")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    open_rate = F.max(F.when(F.col("rate") * F.col("weight") < F.col("room"), F.col("rate"))).over(family)
    return nodes.withColumn("rate", rate).withColumn(
        "budget", F.least("room", F.coalesce(open_rate * F.col("weight"), F.col("room")))).drop("rate")


def leaf_budgets(leaves: DataFrame, levels: int, weights: dict[str, float], budget: Column, epochs: int) -> DataFrame:
    """Budgets of the leaves (``level_0``.., ``tokens``). ``weights`` maps names of any level to
    weights; others weigh 1."""
    named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    made = leaves.withColumn("room", (F.col("tokens") * epochs).cast("double"))
    parents: list[str] = []
    above = None
    for i in range(levels):
        keys = parents + [f"level_{i}"]
        nodes = made.groupBy(*keys).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        weight = F.coalesce(F.try_element_at(named, F.col(f"level_{i}")), F.lit(1.0)) if named is not None else F.lit(1.0)
        if above is None:
            nodes = nodes.withColumn("budget", F.least(budget.cast("double"), F.sum("room").over(Window.partitionBy(F.lit(0)))))
        else:
            nodes = nodes.join(above.select(*parents, "budget"), parents)
        above = _shared_out(nodes.withColumn("weight", weight.cast("double")).filter("weight > 0"), parents)
        parents = keys
    return above.select(*parents, "tokens", F.floor(F.col("budget") + 1e-6).alias("budget"))


def mix_sources(docs: DataFrame, levels: list[Column], weights: dict[str, float], text_col: str = "text", id_col: str = "doc_id",
                tokens: int | None = None, epochs: int = 4, seed: int = 1) -> DataFrame:
    """(row, n_tokens, taken): every chosen document row whole, its number of words, and the words
    to take from it over all epochs.

    ``levels`` name a document's place in the tree, from the root down; nulls form a group
    ``unknown``. ``tokens`` is the whole budget, by default as many words as ``docs`` has. A document
    is read once per full epoch of its leaf and once more if the last, partial epoch reaches it,
    where the one on the edge gives only its first words: ``taken`` sums exactly to the leaf's budget.

    Documents without words are never taken. Rows that repeat an id and text share their place in
    the order and are taken side by side. A weight of 0 leaves a node out.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    order = F.xxhash64(F.col(id_col), F.lit(seed), F.xxhash64(text))
    rows = docs.select(F.struct("*").alias("row"), *(F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels)),
                       words.alias("n_tokens"), order.alias("place")).filter("n_tokens > 0")
    rows = rows.withColumn("slot", F.shiftrightunsigned("place", 64 - SLOTS.bit_length() + 1).cast("int"))

    slots = stored(rows.groupBy(*names, "slot").agg(F.sum("n_tokens").alias("tokens")), "slots")
    leaves = slots.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    whole = F.lit(tokens) if tokens is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    budgets = leaf_budgets(leaves, len(levels), weights, whole, epochs).select(
        *names, F.floor(F.col("budget") / F.col("tokens")).alias("full"), (F.col("budget") % F.col("tokens")).alias("rest"))
    # The slot in which the partial epoch ends, and what is left for it there.
    before = F.sum("tokens").over(Window.partitionBy(*names).orderBy("slot")) - F.col("tokens")
    edges = slots.withColumn("before", before).join(budgets, names).filter("before <= rest and rest < before + tokens").select(
        *names, "full", F.col("slot").alias("edge"), (F.col("rest") - F.col("before")).alias("left"))
    edges = stored(edges, "edges")

    placed = join_stored(rows, edges, names, "inner")
    whole_docs = placed.filter("slot != edge").withColumn("part", F.when(F.col("slot") < F.col("edge"), F.col("n_tokens")).otherwise(0))
    at = Window.partitionBy(*names).orderBy("place", "n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_edge = placed.filter("slot = edge").withColumn("upto", F.sum("n_tokens").over(at)).withColumn(
        "part", F.greatest(F.lit(0), F.least(F.col("n_tokens"), F.col("left") - F.col("upto") + F.col("n_tokens"))))
    cols = ["row", "n_tokens", "full", "part"]
    return whole_docs.select(*cols).unionByName(on_edge.select(*cols)).select(
        "row", "n_tokens", (F.col("full") * F.col("n_tokens") + F.col("part")).alias("taken")).filter("taken > 0")


#: Shares of a general corpus: languages, and kinds of sources.
WEIGHTS = {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0, "bulk": 1.0, "curated": 3.0}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mix documents by domain, language and source. The first source of a crawl is its bulk
    domain; all others count as curated."""
    domain = F.when(F.col("source") == "src0", "bulk").otherwise("curated")
    return mix_sources(docs, [domain, F.col("lang"), F.col("source")], WEIGHTS)


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix as large as ``documents``, with the words to take from each."""
    return mix_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "row.doc_id", "row.lang", "row.source", "n_tokens", "taken")
