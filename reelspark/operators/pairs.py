"""Leave-out pair effects: how two people do together against how they do apart.

Both measures subtract a pair's joint sums from each member's totals instead of anti-joining
every pair against every film, so the work is two aggregates and two joins on person ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATING = "decimal(4,1)"


def _member_totals(rows: DataFrame, who: str, group: Sequence[str], prefix: str) -> DataFrame:
    return rows.groupBy(*group, who).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.sum(F.col("rating").cast(RATING)).alias(f"{prefix}_sum"),
    )


def pair_totals(a: DataFrame, b: DataFrame, films: DataFrame, a_col: str, b_col: str,
                group: Sequence[str] = (), min_joint: int = 1, min_member_films: int = 0,
                allow_self: bool = True) -> DataFrame:
    """Joint and member totals for every (a, b) pair sharing films, per group.

    ``a`` and ``b`` hold (tconst, person) rows; ``films`` holds tconst, rating, year and the
    group columns. Members with fewer than ``min_member_films`` films in a group cannot qualify
    and are pruned before the pair join, which keeps the pair join near the size of its output.
    """
    fa = a.join(films, "tconst")
    fb = b.join(films, "tconst")
    ta = _member_totals(fa, a_col, group, "a")
    tb = _member_totals(fb, b_col, group, "b")
    if min_member_films:
        ta = ta.where(F.col("a_n") >= min_member_films)
        tb = tb.where(F.col("b_n") >= min_member_films)
    # Member totals ride along the credit rows (an inner join also prunes members who cannot
    # qualify), so the pair aggregate carries them and no second join with the totals is needed.
    fa = fa.join(ta, [*group, a_col])
    fb = fb.select("tconst", *group, b_col).join(tb, [*group, b_col])
    joint = fa.join(fb, ["tconst", *group])
    if not allow_self:
        joint = joint.where(F.col(a_col) != F.col(b_col))
    return joint.groupBy(*group, a_col, b_col, "a_n", "a_sum", "b_n", "b_sum").agg(
        F.count(F.lit(1)).alias("j_n"),
        F.sum(F.col("rating").cast(RATING)).alias("j_sum"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    ).where(F.col("j_n") >= min_joint)


def pair_lift(totals: DataFrame, min_others: int = 2) -> DataFrame:
    """Joint mean minus the equal-weight mean of each member's average apart (>= min_others each).

    The lift is one fraction of whole numbers (ratings in tenths), so equal means give exactly 0.
    """
    a_on, b_on = F.col("a_n") - F.col("j_n"), F.col("b_n") - F.col("j_n")
    a_avg = F.try_divide(F.col("a_sum") - F.col("j_sum"), a_on).cast("double")
    b_avg = F.try_divide(F.col("b_sum") - F.col("j_sum"), b_on).cast("double")
    duo = F.try_divide(F.col("j_sum"), F.col("j_n")).cast("double")
    kept = totals.where((a_on >= min_others) & (b_on >= min_others))
    return kept.select(
        "*", duo.alias("duo_avg"), a_avg.alias("a_other_avg"), b_avg.alias("b_other_avg"),
    ).withColumn("baseline", (F.col("a_other_avg") + F.col("b_other_avg")) / 2).withColumn(
        "lift", _lift(a_on, b_on))


def _lift(a_on: Column, b_on: Column) -> Column:
    tenths = lambda c: (c * 10).cast("decimal(18,0)")
    n = F.col("j_n").cast("decimal(9,0)")
    a, b = a_on.cast("decimal(9,0)"), b_on.cast("decimal(9,0)")
    apart = tenths(F.col("a_sum") - F.col("j_sum")) * b + tenths(F.col("b_sum") - F.col("j_sum")) * a
    above = 2 * tenths(F.col("j_sum")) * a * b - n * apart
    return above.cast("double") / (20 * n * a * b).cast("double")


def pooled_effect(totals: DataFrame, min_separate: int = 2) -> DataFrame:
    """Joint mean minus the pooled mean of both members' other films (>= min_separate in total)."""
    sep_n = F.col("a_n") + F.col("b_n") - 2 * F.col("j_n")
    sep_sum = F.col("a_sum") + F.col("b_sum") - 2 * F.col("j_sum")
    effect = (F.try_divide(F.col("j_sum"), F.col("j_n"))
              - F.try_divide(sep_sum, sep_n)).cast("double")
    return totals.where(sep_n >= min_separate).select("*", sep_n.alias("sep_cnt"), effect.alias("effect"))
