"""Joins that check sizes, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from reelspark.sources.sinks import scratch_dir, store

#: Labels of labels that a node follows in one step of the component search.
HOPS = 3
#: Rows that a task works on at once.
PORTION = 1000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, which cuts its lineage."""
    return store(df, scratch_dir(df.sparkSession, label))


def join_stored(big: DataFrame, small: DataFrame, on: str | list[str], how: str,
                max_rows: int = 500_000) -> DataFrame:
    """Join a stored table of a few narrow columns: sent to every task while it has at most
    ``max_rows`` rows, which saves moving ``big``; shuffled like any other join beyond that."""
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the stored ``links`` (a, b: long); a component is named
    by its smallest node.

    Every node, and the node it is named by, takes the smallest label among its neighbours and
    follows it for ``HOPS`` labels of labels, until nothing changes; each step is stored, so a lost
    executor costs a re-read. A node of any degree is only ever aggregated, never gathered.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component")), "labels")
    while True:
        names = labels.select(F.col("node").alias("a"), F.col("component").alias("name"))
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").join(names, "a").select(
            F.explode(F.array("a", "name")).alias("node"), "component", F.lit(None).cast("long").alias("was"))
        step = seen.union(labels.withColumn("was", F.col("component"))).groupBy("node").agg(
            F.min("component").alias("component"), F.max("was").alias("was"))
        for _ in range(HOPS):
            further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
            step = step.join(further, "component").select("node", "was", F.col("further").alias("component"))
        step = stored(step, "labels")
        labels = step.select("node", "component")
        if step.filter("was != component").isEmpty():
            return labels


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones. Spark sends 10,000 rows at once: of whole texts those are
    tens of MB, which every step of a task would copy, and Spark hold once more when they come back."""
    for batch in batches:
        for at in range(0, batch.num_rows, PORTION):
            yield batch.slice(at, PORTION)


def annotated(docs: DataFrame, text_col: str, read: Callable[[], Callable[[pa.Array], pa.Array]],
              found: DataType) -> DataFrame:
    """(row, found) for every row of ``docs``: the row whole, and what ``read`` finds in its text.

    ``read()`` runs once per task and gives the function for a column of texts; ``found`` is the
    type of its result. Packing the row keeps columns of any name apart from the new one.
    """
    packed = docs.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = read()
        for batch in portions(batches):
            rows = batch.column(0)
            texts = pc.fill_null(pc.struct_field(rows, text_col).cast(pa.string()), "")
            yield pa.RecordBatch.from_arrays([rows, find(texts)], ["row", "found"])

    schema = StructType([*packed.schema.fields, StructField("found", found)])
    return packed.mapInArrow(run, schema)
