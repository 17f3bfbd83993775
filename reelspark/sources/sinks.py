"""Sinks: staged tables, result tables, CSV reports, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When none is configured and Spark runs in local mode (one machine, so a local folder is
    shared by every task), a fresh temporary folder is registered; on a cluster an unset
    checkpoint folder is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelspark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder, for one run's outputs."""
    return f"{checkpoint_root(spark)}/reelspark-{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing any earlier copy at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def store_bucketed(df: DataFrame, path: str, key: str) -> tuple[DataFrame, int]:
    """Store ``df`` at ``path`` (replacing earlier copies) in buckets of ``key``; return it and its rows.

    Two tables stored like this join on their keys, or aggregate by them, without moving their rows.
    There are as many buckets as shuffle partitions, so that either side fits a shuffled one too. The
    files are plain Parquet; the name that Spark needs to know the buckets by lives for this call only.
    """
    spark, seen, name = df.sparkSession, Observation(), f"reelspark_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, key).observe(seen, F.count(F.lit(1)).alias("rows"))
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name, format="parquet", path=path)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored, seen.get.get("rows", 0)


def write_observed(df: DataFrame, path: str, **figures: Column) -> dict[str, int | None]:
    """Write ``df`` as Parquet like ``write_table`` and return what was seen on the way: its ``rows``, and
    every aggregate in ``figures``. The table isn't read again for it, and a task that Spark repeats
    counts once, because the figures belong to the tasks that write."""
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows"), *(c.alias(name) for name, c in figures.items())), path)
    # A result that turns out empty while it is planned has no figures.
    return {"rows": 0} | dict.fromkeys(figures) | seen.get


def write_results(results: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each result to ``<root>/<name>``, replacing earlier ones: (result, path, rows), a row for each."""
    written = [(name, f"{root}/{name}", write_observed(df, f"{root}/{name}")["rows"]) for name, df in results.items()]
    return next(iter(results.values())).sparkSession.createDataFrame(written, "result string, path string, rows long")


def write_typed_tsv(df: DataFrame, path: str) -> None:
    """Write a table as a tab-separated dump that ``read_typed_tsv`` reads back, replacing earlier copies.

    Nulls are ``\\N``, flags 1 and 0, and nothing is quoted or escaped, so tabs and line breaks inside
    values become spaces. The dump is a folder of gzip parts, each with the header, which many tasks
    write and read at once.
    """
    flat = df.select(*[
        (F.translate(f.name, "\t\r\n", "   ") if f.dataType.simpleString() == "string"
         else F.col(f.name).cast("int") if f.dataType.simpleString() == "boolean" else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])
    line = F.array_join(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in flat.columns]), "\t")
    header = "\t".join(df.columns)
    flat.select(line.alias(header)).write.mode("overwrite").options(
        header="true", sep="\n", quote="", escape="", comment="\x01", emptyValue="", compression="gzip",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def write_result_csv(df: DataFrame, path: str, limit: int | None = None,
                     single_file: bool = False) -> None:
    """Write a result as CSV with a header, optionally limited; one file only on request."""
    if limit is not None:
        df = df.limit(limit)
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("header", "true").csv(path)


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing earlier copies) and return the stored table.

    Reading the table back cuts the lineage, so later steps start from storage rather than
    recomputing the plan, and a lost executor costs a re-read instead of a recomputation.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
