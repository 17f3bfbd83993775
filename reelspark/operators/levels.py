"""Additive levels: every member of two sides gets a level, so that the sums fit the observations best."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelspark.sources.sinks import scratch_dir, store, write_table

#: Solver steps after which a fit counts as failed; catalogues need some tens.
MAX_STEPS = 1000


def _pulled(cells: DataFrame, vectors: DataFrame) -> DataFrame:
    """(a, pulled): for each member of ``a``, the summed means that its partners in ``b`` have of ``u``.

    Every step joins by merging: a broadcast would pass the vectors through the driver in each of them."""
    means = cells.join(vectors.select("a", "u").hint("merge"), "a").groupBy("b").agg((F.sum(F.col("n") * F.col("u")) / F.sum("n")).alias("mean"))
    return cells.join(means.hint("merge"), "b").groupBy("a").agg(F.sum(F.col("n") * F.col("mean")).alias("pulled"))


def fitted_sums(cells: DataFrame, a: str, b: str, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with ``expected``, the level of its ``a`` plus the level of its ``b`` (column names).

    ``cells`` holds, for each pair observed, the number ``n`` of its observations and their ``total``.
    The levels minimise the squared differences of all observations from the sum of both levels. They
    aren't unique, since a constant can move from one side to the other, but the sums are.

    The levels of ``b`` follow from those of ``a``: the mean of what is left. That leaves a sparse
    system in ``a``, solved by conjugate gradients whose vectors are one stored table. A step is one
    job: it moves the vectors over the cells to ``b`` and back, writes them, and observes on the way
    the three sums that the next step needs. Members of ``b`` with a single partner fit exactly and
    stay out of it. It ends when no member's mean difference exceeds ``tolerance``.
    """
    spark = cells.sparkSession
    folder = scratch_dir(spark, "levels")
    cells = store(cells.select(F.col(a).alias("a"), F.col(b).alias("b"), "n", F.col("total").cast("double")), f"{folder}/cells")
    partners = cells.groupBy("b").agg(F.count(F.lit(1)).alias("partners"), (F.sum("total") / F.sum("n")).alias("mean"))
    shared = store(cells.join(partners.where("partners > 1"), "b").select("a", "b", "n", (F.col("total") - F.col("n") * F.col("mean")).alias("left")),
                   f"{folder}/shared")

    def stepped(vectors: DataFrame, step: int) -> tuple[DataFrame, dict]:
        """Write the vectors with ``w``, the system applied to ``u``, and observe their products."""
        seen = Observation()
        w = vectors.join(_pulled(shared, vectors).hint("merge"), "a").withColumn("w", F.col("m") * F.col("u") - F.col("pulled")).drop("pulled")
        path = f"{folder}/step={step}"
        write_table(w.observe(seen, F.sum(F.col("r") * F.col("u")).alias("ru"), F.sum(F.col("w") * F.col("u")).alias("wu"),
                              F.max(F.abs("u")).alias("worst")), path)
        return spark.read.schema(w.schema).parquet(path), seen.get

    zero = F.lit(0.0)
    start = shared.groupBy("a").agg(F.sum("n").cast("double").alias("m"), F.sum("left").alias("r"))
    vectors, seen = stepped(start.select("a", "m", zero.alias("x"), "r", (F.col("r") / F.col("m")).alias("u"), zero.alias("p"), zero.alias("s")), 0)
    step, alpha, beta = 0, None, 0.0
    while (seen["worst"] or 0) > tolerance:
        step += 1
        if step > MAX_STEPS:
            raise RuntimeError(f"levels still differ by {seen['worst']} after {MAX_STEPS} steps")
        if alpha is not None:
            beta = seen["ru"] / before
        alpha, before = seen["ru"] / (seen["wu"] - (beta * seen["ru"] / alpha if alpha is not None else 0.0)), seen["ru"]
        moved = vectors.select("a", "m", "x", "r", (F.col("u") + beta * F.col("p")).alias("p"), (F.col("w") + beta * F.col("s")).alias("s"))
        moved = moved.select("a", "m", (F.col("x") + alpha * F.col("p")).alias("x"), (F.col("r") - alpha * F.col("s")).alias("r"), "p", "s")
        vectors, seen = stepped(moved.withColumn("u", F.col("r") / F.col("m")), step)

    level = cells.join(vectors.select("a", "x"), "a", "left").withColumn("x", F.coalesce("x", zero))
    others = level.groupBy("b").agg((F.sum(F.col("total") - F.col("n") * F.col("x")) / F.sum("n")).alias("y"))
    return level.join(others, "b").select(F.col("a").alias(a), F.col("b").alias(b), "n", "total", (F.col("x") + F.col("y")).alias("expected"))
