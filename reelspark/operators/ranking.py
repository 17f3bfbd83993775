"""Top-k per group and global positions, without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelspark.sources.sinks import checkpoint_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must end with a unique column).

    Planned as a partial WindowGroupLimit before the exchange: each map task keeps at most k
    rows per group, so the shuffle carries at most k x tasks rows for a hot group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def smallest_k_per_group(df: DataFrame, group: Sequence[str], value: str, k: int,
                         out: str, sep: str | None = None) -> DataFrame:
    """Per group, the ``k`` smallest distinct non-null values of ``value`` as a sorted array.

    With ``sep`` the array is joined into one string. Distinct values are formed by an
    aggregate first, then cut to k per group map-side, so no group is ever collected whole.
    """
    distinct = df.where(F.col(value).isNotNull()).select(*group, value).distinct()
    top = top_k_per_group(distinct, group, [F.col(value).asc()], k, "__r")
    agg = top.groupBy(*group).agg(F.array_sort(F.collect_list(value)).alias(out))
    if sep is not None:
        agg = agg.withColumn(out, F.array_join(out, sep))
    return agg


def global_position(df: DataFrame, order: Sequence[str], out: str = "position",
                    by: Sequence[str] = (), num_ranges: int | None = None) -> DataFrame:
    """0-based position of each row in ascending ``order`` (unique per ``by`` group) -- distributed.

    Rows are range-partitioned on (by, order) and tagged with their range, then checkpointed
    to the shared checkpoint folder so that every later step sees the same ranges (the range
    bounds come from sampling). Each range counts its rows per group, a prefix sum over those
    counts (one row per range and group, broadcast) gives each range's offset, and a window
    within each range adds the local position. No step sees all rows in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *order]
    ranged = (df.repartitionByRange(n, *keys).withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy(*by, "__part").agg(F.count(F.lit(1)).alias("__n"))
    prior = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(prior), F.lit(0))).drop("__n")
    local = Window.partitionBy(*by, "__part").orderBy(*order)
    positioned = ranged.withColumn("__local", F.row_number().over(local) - 1)
    return (
        positioned.join(F.broadcast(offsets), [*by, "__part"])
        .withColumn(out, (F.col("__off") + F.col("__local")).cast("bigint"))
        .drop("__part", "__off", "__local")
    )


def with_place(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``place``, the 0-based rank of ``value`` in its group (nulls get negative places), and
    ``places``, the number of non-null values there; both are computed over value ranges, so a group
    of any size is spread over many tasks. Rows with a null in ``by`` are left out.

    Together with ``quantile_by_place`` this gives exact quantiles of columns with many distinct values.
    """
    groups = list(by) or ["__all"]
    df = df if by else df.withColumn("__all", F.lit(0))
    placed = global_position(df, [value], "place", by=groups)
    sizes = placed.groupBy(*groups).agg(F.count(value).alias("places"), F.count_if(F.col(value).isNull()).alias("__nulls"))
    return placed.join(sizes, groups).withColumn("place", F.col("place") - F.col("__nulls")).drop("__nulls", "__all")


def quantile_by_place(value: str, p: float, interpolate: bool = False) -> Column:
    """Aggregate: the quantile ``p`` of a group prepared by ``with_place``; the smallest value with at
    least a fraction ``p`` up to it, or ``interpolate`` linearly between its neighbours."""
    at = lambda place: F.max(F.when(F.col("place") == place, F.col(value)))
    if not interpolate:
        return at(F.greatest(F.ceil(F.col("places") * p), F.lit(1)) - 1)
    exact = (F.col("places") - 1) * p
    part = F.max(exact - F.floor(exact))
    return F.when(part == 0, at(F.floor(exact))).otherwise((1 - part) * at(F.floor(exact)) + part * at(F.ceil(exact)))


def last_value_before(df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
                      chunk: int = 100_000) -> DataFrame:
    """For each row, the latest non-null ``value`` strictly before it within its group.

    A segmented scan: rows are cut into chunks of ``order`` so that no single window spans a
    whole (possibly enormous) group; each chunk's last value is carried into later chunks
    through a small per-chunk table.
    """
    c = F.floor(F.col(order) / chunk).cast("bigint")
    tagged = df.withColumn("__chunk", c)
    inner = (Window.partitionBy(*group, "__chunk").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    tagged = tagged.withColumn("__in", F.last(F.col(value), ignorenulls=True).over(inner))
    tails = (tagged.where(F.col(value).isNotNull()).groupBy(*group, "__chunk")
             .agg(F.max_by(F.col(value), F.col(order)).alias("__tail")))
    # A chunk with no value of its own still needs the values of earlier chunks, so the carry is
    # computed over every chunk; this table has one row per (group, chunk) only.
    chunks = tagged.select(*group, "__chunk").distinct().join(tails, [*group, "__chunk"], "left")
    earlier = (Window.partitionBy(*group).orderBy("__chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.withColumn("__before", F.last(F.col("__tail"), ignorenulls=True).over(earlier))
    return (
        tagged.join(chunks.select(*group, "__chunk", "__before"), [*group, "__chunk"], "left")
        .withColumn(out, F.coalesce(F.col("__in"), F.col("__before")))
        .drop("__chunk", "__in", "__before")
    )
