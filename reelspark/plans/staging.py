"""Staging and cleaning runs that write tables: the catalogue's storage layers.

Layers: raw tables (as delivered), staged tables (same rows under the fixed schema, columnar),
cleaned tables (rules in ``plans.catalog``). Each run writes into a folder it is given, or into
a fresh folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.plans.catalog import CLEANING_ORDER, Catalog
from reelspark.sources.catalog import CATALOG_KEYS, CATALOG_SCHEMAS, conform
from reelspark.sources.sinks import scratch_dir, store_bucketed, write_results


def stage_catalog(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table unchanged under its fixed schema to ``<out_dir>/<name>``, replacing copies.

    Staging always reads its source, never an earlier staged copy, so a rerun gives identical
    tables. Returns (table, rows) with the rows written, counted during the write.
    """
    fitted = {name: conform(df, CATALOG_SCHEMAS[name]) for name, df in tables.items()}
    return write_results(fitted, out_dir.rstrip("/")).select(F.col("result").alias("table"), "rows")


def clean_catalog(catalog: Catalog, out_dir: str) -> tuple[Catalog, DataFrame]:
    """Clean all seven tables, parents first, and write them under ``out_dir``.

    Each cleaned parent is written and read back before its children are cleaned against it, so
    children join a stored table instead of recomputing the parent's deduplication. The tables are
    stored in buckets of the title or person they describe, so questions join them in place. Returns the
    cleaned catalogue (read from storage) and the (table, rows_before, rows_after,
    rows_removed) report. Rows are counted while they are written; counting the raw rows reads no
    column of them.
    """
    spark = catalog.spark
    root = out_dir.rstrip("/")
    stored: dict[str, DataFrame] = {}
    counts = []
    for name in CLEANING_ORDER:
        so_far = Catalog(spark, catalog.root, tables=dict(catalog._raw), cleaned=stored)
        path = f"{root}/{name}"
        stored[name], rows = store_bucketed(so_far.cleaned(name), path, CATALOG_KEYS[name][0])
        counts.append((name, catalog.raw(name).count(), rows))
    result = Catalog(spark, catalog.root, tables=dict(catalog._raw), cleaned=dict(stored))
    report = spark.createDataFrame(counts, "table string, rows_before long, rows_after long").withColumn(
        "rows_removed", F.col("rows_before") - F.col("rows_after"))
    return result, report


# Jobs over a catalogue folder.

def stage_catalog_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    c = Catalog.open(spark, data_dir)
    out = out_dir or scratch_dir(spark, "staged")
    return stage_catalog(spark, {n: c.raw(n) for n in CLEANING_ORDER}, out)


def clean_catalog_job(spark, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_dir(spark, "cleaned")
    return clean_catalog(Catalog.open(spark, data_dir), out)[1]
