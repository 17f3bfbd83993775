"""Repeated and almost repeated lines, of which the earliest stays.

Equal lines meet on a hash. Lines that differ by one word meet in a deletion-neighbourhood join:
each line gives one hashed key per word left out, and lines with a common key are at most one edit
apart when the same place was left out, or when one line left out a word and the other none. Leaving
words out of every line would cost one key per word of the corpus, so only lines with a possible
partner do: one edit leaves either the first or the second half of a line as it was, hence a line
whose halves are unique has no near line. Only hashes travel; texts are joined for the final check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelspark.llm.frames import join_stored, stored

#: Lines with fewer words must be equal to count as repeated: one word in ten may differ.
LEAST_WORDS = 10
#: Dropped lines that may be sent to every task; beyond that the texts are shuffled instead.
SENT_LINES = 1_000_000
_SPACES = r"[\x20\x09-\x0D]+"


def _half_keys(words: Column) -> Column:
    """Hashes of a line's halves, as a line of its length and as one with a word too many."""
    n = F.size(words)
    keys = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), length, F.slice(words, 1, half)),
                 F.xxhash64(F.lit("last"), length, F.slice(words, n - length + half + 1, length - half))]
    return F.array(*keys)


def _near_lines(lines: DataFrame) -> DataFrame:
    """(line, earlier): lines that differ by one word from a line that first appeared earlier.

    ``lines`` has distinct lines: their hash ``line``, ``first`` appearance, and ``words``. A word's
    place enters its hash, so XOR gives the hash of a line without any one word at once.
    """
    place = Window.partitionBy("line").orderBy("at")
    whole = Window.partitionBy("line")
    words = lines.select("line", "first", F.size("words").alias("n"), F.posexplode("words").alias("at", "word")).select(
        "line", "first", "n", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    sums = words.select("line", "first", "n", "at", "here", "moved", F.bit_xor("here").over(whole).alias("all_here"),
                        F.bit_xor("moved").over(whole).alias("all_moved"), F.bit_xor("here").over(place).alias("to_here"),
                        F.bit_xor("moved").over(place).alias("to_moved"))
    xor = lambda *cols: F.expr(" ^ ".join(cols))
    key = lambda kind, n, at, h: F.xxhash64(F.lit(kind), n, at, h)
    n, nowhere = F.col("n"), F.lit(-1)
    variants = sums.select("line", "first", F.explode(F.array(
        F.struct(F.lit("changed").alias("kind"), key("changed", n, F.col("at"), xor("all_here", "here")).alias("key")),
        F.struct(F.lit("longer").alias("kind"), key("shorter", n - 1, nowhere, xor("to_here", "here", "all_moved", "to_moved")).alias("key")),
        F.struct(F.when(F.col("at") == 0, "shorter").alias("kind"), key("shorter", n, nowhere, F.col("all_here")).alias("key")),
    )).alias("v")).select("line", "first", "v.kind", "v.key").filter("kind is not null")
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("first", "line"))).alias(kind)
    meeting = variants.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"), *map(earliest, ("changed", "longer", "shorter"))
                                          ).filter("a != b")
    partner = F.when(F.col("kind") == "changed", F.col("changed")).when(F.col("kind") == "longer", F.col("shorter")).otherwise(F.col("longer"))
    pairs = variants.join(meeting, "key").select("line", "first", partner.alias("partner")).filter("partner.first < first")
    pairs = pairs.select("line", F.col("partner.line").alias("earlier")).distinct()
    of = lambda name: lines.select(F.col("line").alias(name), F.col("words").alias(f"{name}_words"))
    return pairs.join(of("line"), "line").join(of("earlier"), "earlier").filter(
        one_edit(F.col("line_words"), F.col("earlier_words"))).select("line", "earlier")


def one_edit(a: Column, b: Column) -> Column:
    """Whether two word lists are equal but for one word changed, added or left out."""
    same = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")  # first difference, 0 if none
    rest = lambda x, skip: F.slice(x, F.greatest(same, F.lit(1)) + skip, F.size(x))
    return (same == 0) | F.when(F.size(a) == F.size(b), rest(a, 1) == rest(b, 1)).when(
        F.size(a) == F.size(b) + 1, rest(a, 1) == rest(b, 0)).when(F.size(a) + 1 == F.size(b), rest(a, 0) == rest(b, 1)).otherwise(False)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, text, n_dropped): each document row whole, its text without repeated lines, and how
    many went.

    Lines are compared by their words. A line goes if an equal line, or from ``LEAST_WORDS`` words
    on a line with one word changed, added or left out, appeared earlier: in a document with a
    smaller id, or higher up. Blank lines stay. Null texts stay null. Documents without an id keep
    all lines; rows that repeat an id count as one document and lose the same line numbers.
    """
    split = F.split(F.col(text_col).cast("string"), "\n")
    words = F.filter(F.split("text", _SPACES), lambda w: w != "")
    lines = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.posexplode(split).alias("at", "text"))
    hashed = stored(lines.select("doc", "at", words.alias("words")).filter("size(words) > 0").select(
        "doc", "at", F.xxhash64("words").alias("line"), F.when(F.size("words") >= LEAST_WORDS, _half_keys(F.col("words"))).alias("halves")), "line-hashes")
    first = stored(hashed.groupBy("line").agg(F.min(F.struct("doc", "at")).alias("first"), F.max(F.struct("doc", "at")).alias("last"),
                                              F.first("halves").alias("halves")), "lines")

    halves = first.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a != b").select("half")
    paired = stored(halves.join(shared, "half", "left_semi").select("line").distinct(), "paired-lines")
    # Only these lines are read word by word again, where they first stand; rows that repeat an id may hold another line there.
    places = stored(first.join(paired, "line", "left_semi").select("line", "first.doc", "first.at"), "line-places")
    texts = join_stored(lines, places, ["doc", "at"], "inner").select("line", F.struct("doc", "at").alias("first"), words.alias("words"))
    texts = texts.filter(F.xxhash64("words") == F.col("line")).dropDuplicates(["line"])
    near = _near_lines(stored(texts, "line-texts")).select("line").distinct()

    repeated = first.join(near.withColumn("near", F.lit(True)), "line", "left").filter("near or first != last").select(
        "line", F.when(~F.coalesce("near", F.lit(False)), F.col("first")).alias("stays"))
    gone = hashed.select("doc", "at", "line").join(repeated, "line").filter("stays is null or stays != struct(doc, at)")
    dropped = stored(gone.groupBy("doc").agg(F.collect_set("at").alias("gone")), "dropped-lines")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"))
    small = dropped.agg(F.sum(F.size("gone")).alias("n")).first()["n"] or 0
    rows = rows.join(F.broadcast(dropped) if small <= SENT_LINES else dropped, "doc", "left")
    text = F.col(f"row.{text_col}").cast("string")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    return rows.select("row", F.when(F.col("gone").isNull(), text).otherwise(left).alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))


def dedup_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The texts of ``documents`` without repeated lines."""
    return dedup_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("row.doc_id", "text", "n_dropped")
