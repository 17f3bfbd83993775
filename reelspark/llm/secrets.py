"""Credentials in texts: fixed patterns, and stretches of high entropy.

Everything runs as SQL expressions within a row. Fixed patterns find assignments, access keys and
long hexadecimal strings. For other secrets a window slides over each long run of key characters;
the counts of the characters inside change by one in and one out per step and give the Shannon
entropy, judged by the run's character class. Known harmless strings are suppressed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
#: Kind, pattern, a pattern that a text with a match must hold, and the test of a match.
BASE = (
    ("assign", ASSIGN, ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    ("access", ACCESS, ACCESS, lambda m: F.length(m) >= 16),
    ("hex", HEX, r"[0-9a-f]{32}", lambda m: F.length(m) >= 32),
)

WINDOW = 20
#: Runs long enough for a window; longer ones are read in overlapping pieces.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
PIECE = 512
#: Least entropy in bits of a window, for runs of hexadecimal digits and of other key characters.
LEAST_HEX, LEAST_OTHER = 3.0, 3.7
#: Runs without both a letter and a digit are words or numbers.
MIXED = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"
#: Harmless strings: UUIDs, alphabets and counting, placeholders, and documented sample keys.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",
    r"(?i)abcdefghij|0123456789|1234567890",
    r"(?i)example|placeholder|changeme|dummy|redacted|xxxx|your[_-]",
)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches as structs (start, end, match), in code points.

    The pieces between the matches give the places; sums run per block of 256 matches and then over
    blocks, so a text with very many matches stays cheap.
    """
    def place(both: Column) -> Column:
        sizes = F.zip_with(both["found"], F.slice(both["gaps"], 1, F.size(both["found"])), lambda m, g: F.length(m) + F.length(g))
        total = lambda x: F.aggregate(x, F.lit(0), lambda a, b: a + b)

        def ends(size: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(size), F.lit(1)), F.lit(256)), lambda b: total(F.slice(size, b, 256)))
            return with_value(blocks, lambda sums: F.transform(both["found"], lambda m, i: F.struct(
                (total(F.slice(sums, 1, F.floor(i / 256).cast("int"))) + total(F.slice(size, i - i % 256 + 1, i % 256 + 1))).alias("end"),
                m.alias("match"))))

        return F.transform(with_value(sizes, ends), lambda x: F.struct(
            (x["end"] - F.length(x["match"])).alias("start"), x["end"].alias("end"), x["match"].alias("match")))

    return with_value(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps")), place)


def hot_span(run: Column, least: Column) -> Column:
    """(first, last): ends of the first and the last window of ``run`` whose entropy reaches
    ``least`` bits; zeros if none does."""
    weight = F.lit([0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)])

    def slide(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("first"), F.lit(0).alias("last"))

        def step(s: Column, i: Column) -> Column:
            come, go = F.element_at(codes, i), F.when(i > WINDOW, F.element_at(codes, F.greatest(i - WINDOW, F.lit(1)))).otherwise(F.lit(-1))
            at = lambda code, more: F.element_at(weight, F.element_at(s["counts"], code + 1) + more + 1)
            changed = F.when(come == go, 0.0).otherwise(
                at(come, 1) - at(come, 0) + F.when(go < 0, 0.0).otherwise(at(F.greatest(go, F.lit(0)), -1) - at(F.greatest(go, F.lit(0)), 0)))
            counts = F.transform(s["counts"], lambda c, k: c + F.when(k == come, 1).otherwise(0) - F.when(k == go, 1).otherwise(0))
            return with_value(s["sum"] + changed, lambda total: with_value(
                (i >= WINDOW) & (F.lit(math.log2(WINDOW)) - total / WINDOW >= least), lambda hot: F.struct(
                    counts.alias("counts"), total.alias("sum"), F.when(hot & (s["first"] == 0), i).otherwise(s["first"]).alias("first"),
                    F.when(hot, i).otherwise(s["last"]).alias("last"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    return with_value(F.transform(F.sequence(F.lit(1), F.length(run)), lambda i: F.ascii(F.substr(run, i, F.lit(1)))), slide)


def _kinds(spans: Column, kind: str, order: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def entropy_spans(text: Column) -> Column:
    """Structs (start, end) of high-entropy stretches: of each run's piece, from the start of the
    first window that is hot to the end of the last."""
    runs = F.filter(located(text, RUN), lambda r: r["match"].rlike(MIXED) & ~r["match"].rlike("|".join(ALLOWED)))

    def pieces(r: Column) -> Column:
        least = F.when(r["match"].rlike("^[0-9A-Fa-f]+$"), LEAST_HEX).otherwise(LEAST_OTHER)
        return F.transform(F.sequence(F.lit(0), F.length(r["match"]) - WINDOW, F.lit(PIECE)), lambda p: with_value(
            hot_span(F.substr(r["match"], p + 1, F.lit(PIECE + WINDOW - 1)), least), lambda h: F.struct(
                (r["start"] + p + h["first"] - WINDOW).alias("start"), (r["start"] + p + h["last"]).alias("end"), h["last"].alias("last"))))

    return F.filter(F.flatten(F.transform(runs, pieces)), lambda s: s["last"] > 0)


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, counts ``n_assign``, ``n_access`` and ``n_hex``, the SHA-256 of those spans
    as ``kind:start:end`` text, and ``spans``, which adds those of high entropy.

    Spans are ordered by start, then kind, and joined by commas. Null and empty texts have none.
    Repeated rows are searched each by itself; other columns are ignored.
    """
    text = F.col("_text")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def fixed(order: int, kind: str, pattern: str, hint: str, keep) -> Column:
        return F.when(text.rlike(hint), _kinds(F.filter(located(text, pattern), lambda s: keep(s["match"])), kind, order)).otherwise(none)

    found = {one[0]: fixed(i, *one) for i, one in enumerate(BASE)}
    found["entropy"] = F.when(text.rlike(RUN), _kinds(entropy_spans(text), "entropy", len(BASE))).otherwise(none)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.select(id_col, F.struct(*(c.alias(k) for k, c in found.items())).alias("found"))
    written = lambda *kinds: F.array_join(F.transform(F.array_sort(F.concat(*(F.col(f"found.{k}") for k in kinds))), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = [kind for kind, *_ in BASE]
    return rows.select(id_col, *(F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in base),
                       F.sha2(written(*base), 256).alias("base_sha256"), written(*base, "entropy").alias("spans"))


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return secrets(spark.read.parquet(f"{folder}/documents.parquet"))
