"""Bringing a stored catalogue up to a newer edition, with an account of what changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelspark.sources.catalog import CATALOG_KEYS
from reelspark.sources.sinks import write_table


def update_table(stored: DataFrame, edition: DataFrame, key: list[str], path: str) -> dict[str, int]:
    """Write ``edition`` at ``path`` and count its rows against ``stored``; both hold a key at most once.

    ``added`` and ``removed`` keys are in one of the two only. Of the others, those are ``changed`` where
    any column differs; null equals null, in keys too. The rows are compared while they are written, and
    what is missing from the new edition follows from the number of stored rows.
    """
    old = stored.select(F.struct(*edition.columns).alias("old"))
    new = edition.select(F.struct(*edition.columns).alias("new"))
    same_key = [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key]
    known, equal, seen = F.col("old").isNotNull(), F.col("old").eqNullSafe(F.col("new")), Observation()
    both = new.join(old, same_key, "left").observe(
        seen, F.count_if(~known).alias("added"), F.count_if(known & ~equal).alias("changed"), F.count_if(known & equal).alias("unchanged"))
    write_table(both.select("new.*"), path)
    found = dict.fromkeys(("added", "changed", "unchanged"), 0) | seen.get
    return found | {"removed": stored.count() - found["changed"] - found["unchanged"], "rows": sum(found.values())}


def update_catalog(stored: Mapping[str, DataFrame], edition: Mapping[str, DataFrame], out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write every table of ``edition`` under ``out_dir``: the tables as stored, and per table the rows
    added, removed, changed, unchanged and stored.

    ``out_dir`` is a new folder. The edition stored before stays as it is, for those who still read it
    and for another try if the update breaks off.
    """
    spark = next(iter(edition.values())).sparkSession
    counts = {name: update_table(stored[name], df, CATALOG_KEYS[name], f"{out_dir}/{name}") for name, df in edition.items()}
    columns = ("added", "removed", "changed", "unchanged", "rows")
    report = spark.createDataFrame([(name, *(n[c] for c in columns)) for name, n in counts.items()],
                                   "table string, added long, removed long, changed long, unchanged long, rows long")
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in edition}, report
