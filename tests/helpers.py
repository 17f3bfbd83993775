"""Build small catalogues from hand-made rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelspark.plans.catalog import Catalog
from reelspark.sources.catalog import ALL_SCHEMAS, CATALOG_TABLES


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = ALL_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def catalog(spark: SparkSession, **tables: list[dict]) -> Catalog:
    names = set(CATALOG_TABLES) | set(tables)
    return Catalog(spark, tables={n: frame(spark, n, tables.get(n, [])) for n in names})


def movie(tconst: str, year: int = 2000, runtime: int = 100, genres: str = "Drama",
          title: str | None = None, **extra) -> dict:
    return {"tconst": tconst, "titleType": "movie", "primaryTitle": title or f"Film {tconst}",
            "originalTitle": title or f"Film {tconst}", "isAdult": False, "startYear": year,
            "runtimeMinutes": runtime, "genres": genres, **extra}


def rating(tconst: str, r: float, votes: int = 5000) -> dict:
    return {"tconst": tconst, "averageRating": r, "numVotes": votes}


def person(nconst: str, name: str | None = None) -> dict:
    return {"nconst": nconst, "primaryName": name or f"Person {nconst}"}


def credit(tconst: str, ordering: int, nconst: str, category: str) -> dict:
    return {"tconst": tconst, "ordering": ordering, "nconst": nconst, "category": category}
