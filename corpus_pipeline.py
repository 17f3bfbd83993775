"""From raw documents to a training mix: toxic documents go, repeated lines go, one document of each
near-equal group stays, documents with benchmark items go, and the rest is mixed by source.

Every stage takes (spark, docs, folder), reads further tables from the folder, and returns a
DataFrame. ``run`` writes each result to the shared scratch folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.decontamination import benchmark_matches, with_answers
from reelspark.llm.frames import join_stored, stored
from reelspark.llm.line_dedup import dedup_lines
from reelspark.llm.mixing import mix_documents
from reelspark.llm.near_duplicates import near_duplicates
from reelspark.llm.toxicity import toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under one half."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity(docs, labels).filter("found < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that appeared earlier; those that lose all their words go."""
    found = dedup_lines(docs).filter(r"n_dropped = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-equal group: the one with the smallest id.

    Runs of two words still tell texts apart, and a word changed here and there costs few of them.
    """
    copies = stored(near_duplicates(docs, shingle=2).filter("not kept").select("doc_id").distinct(), "copies")
    return join_stored(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    items = with_answers(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return benchmark_matches(docs, items).filter("size(found) = 0").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The chosen documents, with their number of words and the words to take from each.

    These two columns replace any of the same name.
    """
    own = ["n_tokens", "taken"]
    return mix_documents(docs).select(*(F.col(f"row.`{c}`") for c in docs.columns if c not in own), *own)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
