"""Data-quality measures: column profiles, orphan references, duplicate keys, rule violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.functions.columns import list_items


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: type, rows, nulls, blank strings and their percentages.

    A single wide aggregate scans the table once; ``inline`` turns it into rows. Blank means
    empty after removing U+0020 spaces; non-string columns have no blanks. Percentages are null
    for an empty table.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"__e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"__e{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"__n{i}").alias("null_count"),
            F.col(f"__e{i}").alias("empty_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    rows = F.col("rows")

    def pct(c: str) -> Column:
        return F.try_divide(F.col(c) * F.lit(100.0), rows)

    return (
        wide.select(F.col("__rows").alias("rows"), F.inline(entries))
        .select(
            F.lit(table).alias("table"), "column", "type", "rows", "null_count", "empty_count",
            F.when(rows > 0, pct("null_count")).alias("null_pct"),
            F.when(rows > 0, pct("empty_count")).alias("empty_pct"),
            F.when(rows > 0, F.try_divide((F.col("null_count") + F.col("empty_count")) * F.lit(100.0), rows)).alias("missing_pct"),
        )
    )


def orphan_count(child: DataFrame, child_col: str | Column, parent: DataFrame,
                 parent_col: str, is_list: bool = False) -> DataFrame:
    """One-row frame: distinct non-null child ids (or list items) absent from the parent key."""
    c = F.col(child_col) if isinstance(child_col, str) else child_col
    ids = child.select((F.explode(list_items(c)) if is_list else c).alias("__id"))
    ids = ids.where(F.col("__id").isNotNull()).distinct()
    keys = parent.select(F.col(parent_col).alias("__id")).where(F.col("__id").isNotNull())
    return ids.join(keys, "__id", "left_anti").agg(F.count(F.lit(1)).alias("count"))


def duplicate_key_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row frame: rows minus distinct keys, a null key counting as one value."""
    return df.agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("count")
    )


def orphan_counts(children: Sequence[tuple[str, DataFrame, str, bool]], parent: DataFrame,
                  parent_col: str) -> DataFrame:
    """Several orphan checks against one parent key in one pass: (check, count) rows.

    ``children`` holds (check label, child frame, column, is_list). All child ids are tagged
    with their check, deduplicated per check, and anti-joined once against the parent keys; a
    one-row aggregate then counts each check, so checks without orphans report 0.
    """
    tagged = None
    for label, df, col, is_list in children:
        c = F.col(col)
        ids = df.select(F.lit(label).alias("__check"),
                        (F.explode(list_items(c)) if is_list else c).alias("__id"))
        tagged = ids if tagged is None else tagged.unionByName(ids)
    keys = parent.select(F.col(parent_col).alias("__id")).where(F.col("__id").isNotNull())
    orphans = (tagged.where(F.col("__id").isNotNull()).distinct()
               .join(keys, "__id", "left_anti"))
    labels = [label for label, *_ in children]
    counts = orphans.agg(*[F.count_if(F.col("__check") == lab).alias(f"__c{i}")
                           for i, lab in enumerate(labels)])
    parts = ", ".join(f"'{lab}', __c{i}" for i, lab in enumerate(labels))
    return counts.select(F.expr(f"stack({len(labels)}, {parts}) AS (check, count)"))
