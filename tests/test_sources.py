"""Sources and sinks: layered loading, JSON lines under a schema, CSV results, stored tables."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.errors import AnalysisException

from reelspark.sources.catalog import LOG_SCHEMAS, load_layered, read_jsonl
from reelspark.sources.sinks import store, write_result_csv
from tests.helpers import frame, movie


def test_layered_loading_takes_the_first_existing_layer(spark, tmp_out):
    clean, staged = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "staged")
    frame(spark, "title_basics", [movie("tt1")]).write.parquet(os.path.join(staged, "title_basics"))
    frame(spark, "title_basics", [movie("tt2"), movie("tt3")]).write.parquet(
        os.path.join(clean, "title_basics.parquet"))
    assert load_layered(spark, "title_basics", [clean, staged]).count() == 2
    assert load_layered(spark, "title_basics", [os.path.join(tmp_out, "none"), staged]).count() == 1
    assert load_layered(spark, "article_links", [clean, staged], optional=True) is None


def test_layered_loading_falls_back_to_a_dump_and_reports_broken_tables(spark, tmp_out):
    with gzip.open(os.path.join(tmp_out, "title.ratings.tsv.gz"), "wt") as f:
        f.write("tconst\taverageRating\tnumVotes\ntt1\t7.5\t10\ntt2\t\\N\t3\n")
    rows = load_layered(spark, "title_ratings", [os.path.join(tmp_out, "none"), tmp_out]).orderBy("tconst").collect()
    assert [tuple(r) for r in rows] == [("tt1", 7.5, 10), ("tt2", None, 3)]
    os.makedirs(os.path.join(tmp_out, "title_crew"))  # a folder without any table in it
    with pytest.raises(AnalysisException):
        load_layered(spark, "title_crew", [tmp_out])


def test_jsonl_reads_absent_fields_as_null(spark, tmp_out):
    p = os.path.join(tmp_out, "links.jsonl")
    with open(p, "w") as f:
        f.write(json.dumps({"id": "tt1", "article": "A", "extra": 1}) + "\n")
        f.write(json.dumps({"id": "tt2"}) + "\n")
    rows = {r.id: r for r in read_jsonl(spark, p, LOG_SCHEMAS["article_links"]).collect()}
    assert rows["tt2"].article is None and rows["tt1"].retrieved_at is None


def test_result_csv_round_trip(spark, tmp_out):
    df = frame(spark, "title_ratings", [{"tconst": "tt1", "averageRating": 7.5, "numVotes": 10},
                                        {"tconst": "tt2", "averageRating": 6.0, "numVotes": 3}])
    out = os.path.join(tmp_out, "csv")
    write_result_csv(df, out, single_file=True)
    back = spark.read.option("header", "true").schema(df.schema).csv(out)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    write_result_csv(df.orderBy("tconst"), out, limit=1)
    assert spark.read.option("header", "true").csv(out).count() == 1


def test_store_replaces_earlier_copies(spark, tmp_out):
    path = os.path.join(tmp_out, "t")
    store(frame(spark, "title_basics", [movie("tt1"), movie("tt2")]), path)
    assert store(frame(spark, "title_basics", [movie("tt3")]), path).count() == 1
