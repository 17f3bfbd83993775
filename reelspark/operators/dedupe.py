"""Key-level cleaning: one row per key, orphan removal, value rules, newest-row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None) -> list[Column]:
    if order is not None:
        return list(order)
    return [F.col(f"`{c}`").asc_nulls_last() for c in df.columns if c not in keys]


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions.

    The number is fixed, so Spark doesn't merge small partitions: compressed keys look small, but the
    sorts and hash tables of a task hold them unpacked.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *(F.col(f"`{k}`") for k in keys))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions, for steps that sort or join by them.

    A window over ``keys`` then needs no sort before the shuffle, which would hold a whole input split.
    And the rows are joined by merging: a table that looks small enough to be sent whole to every task
    takes many times its size there.
    """
    return dealt(df, *keys).hint("merge")


def dedupe_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first in ``order`` (default: other columns ascending, nulls last).

    A null key is one group. The ``row_number() = 1`` filter is planned as a partial
    WindowGroupLimit before the shuffle, so a hot key is cut to one row per input partition
    map-side instead of landing whole in one task. Tables whose keys hardly repeat gain nothing
    from that and go through ``spread`` first.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*_order(df, keys, order))
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def drop_orphans(child: DataFrame, child_key: str | Sequence[str], parent: DataFrame,
                 parent_key: str | Sequence[str] | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null reference exists in ``parent`` (a left semi join).

    One reference may be in a large part of all rows, and they all meet in one task. So the keys of
    ``parent`` are hashed and the rows pass by them; sorting both sides would hold these rows in memory.
    Only a child from ``spread``, whose keys hardly repeat, is merged with its parent.
    """
    ck = [child_key] if isinstance(child_key, str) else list(child_key)
    pk = ck if parent_key is None else ([parent_key] if isinstance(parent_key, str) else list(parent_key))
    p = parent.select(*[F.col(a).alias(f"__p{i}") for i, a in enumerate(pk)]).hint("shuffle_hash")
    cond = [child[c] == p[f"__p{i}"] for i, c in enumerate(ck)]
    return child.join(p, cond, "left_semi")


def null_outside_range(c: str, low: float | None, high: float | None,
                       low_inclusive: bool = False, high_inclusive: bool = True) -> Column:
    """``c`` unless it falls outside the range; the default range is ``(low, high]``."""
    col = F.col(c)
    ok = F.lit(True)
    if low is not None:
        ok = ok & ((col >= low) if low_inclusive else (col > low))
    if high is not None:
        ok = ok & ((col <= high) if high_inclusive else (col < high))
    return F.when(ok, col)


def null_if_before(c: str, start: str) -> Column:
    """``c`` unless it is strictly below ``start``; kept when either side is null."""
    return F.when(~F.coalesce(F.col(c) < F.col(start), F.lit(False)), F.col(c))


def logged_time(c: str) -> Column:
    """Sort key of a logged ISO-8601 time: the parsed instant, then the text itself.

    Comparing instants (not their renderings in the session time zone) keeps the order right
    across offsets and daylight-saving changes; text that does not parse sorts below any time.
    """
    return F.struct(F.col(c).try_cast("timestamp").alias("t"), F.col(c).alias("s"))


def latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """All rows of each key whose ``time_col`` is that key's latest logged time.

    The per-key maximum is an aggregate (map-side combined) joined back, which AQE can split
    when one key is hot.
    """
    tagged = df.withColumn("__t", logged_time(time_col))
    latest = tagged.groupBy(*keys).agg(F.max("__t").alias("__t"))
    return tagged.join(latest, [*keys, "__t"], "left_semi").drop("__t")
