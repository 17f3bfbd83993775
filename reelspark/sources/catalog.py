"""Fixed schemas of the catalogue and log tables, and readers that enforce them.

Every reader applies the declared schema: a value that does not fit its type becomes null, a
missing column is null, and extra columns are ignored. Nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, B, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CATALOG_SCHEMAS: dict[str, T.StructType] = {
    "title_basics": _schema(
        ("tconst", S), ("titleType", S), ("primaryTitle", S), ("originalTitle", S),
        ("isAdult", B), ("startYear", I), ("endYear", I), ("runtimeMinutes", I), ("genres", S),
    ),
    "name_basics": _schema(
        ("nconst", S), ("primaryName", S), ("birthYear", I), ("deathYear", I),
        ("primaryProfession", S), ("knownForTitles", S),
    ),
    "title_ratings": _schema(("tconst", S), ("averageRating", D), ("numVotes", I)),
    "title_crew": _schema(("tconst", S), ("directors", S), ("writers", S)),
    "title_episode": _schema(
        ("tconst", S), ("parentTconst", S), ("seasonNumber", I), ("episodeNumber", I),
    ),
    "title_principals": _schema(
        ("tconst", S), ("ordering", I), ("nconst", S), ("category", S), ("job", S),
        ("characters", S),
    ),
    "title_akas": _schema(
        ("titleId", S), ("ordering", I), ("title", S), ("region", S), ("language", S),
        ("types", S), ("attributes", S), ("isOriginalTitle", B),
    ),
}

_HOPS = T.ArrayType(_schema(("from", S), ("to", S)))

LOG_SCHEMAS: dict[str, T.StructType] = {
    "language_lookups": _schema(
        ("imdb_id", S), ("item_uri", S), ("language_uri", S), ("iso1", S), ("iso3", S),
        ("wikimedia_code", S), ("language_label", S), ("retrieved_at", S),
    ),
    "article_links": _schema(("id", S), ("article", S), ("retrieved_at", S)),
    "page_texts": _schema(("id", S), ("text", S), ("source_url", S), ("retrieved_at", S)),
    "page_summaries": _schema(
        ("page_name", S), ("type", S), ("title", S), ("description", S), ("extract", S),
        ("revision", S), ("timestamp", S), ("page_url", S), ("fetched_at", S),
    ),
    "page_responses": _schema(
        ("response_id", L), ("titles", T.ArrayType(S)), ("normalized", _HOPS), ("redirects", _HOPS),
        ("pages", T.ArrayType(_schema(("title", S), ("extract", S)))), ("retrieved_at", S),
    ),
    "change_messages": _schema(
        ("key", S), ("value", S), ("topic", S), ("partition", I), ("offset", L),
        ("timestamp", T.TimestampType()),
    ),
    "feed_lines": _schema(("capture_id", S), ("line_no", L), ("line", S)),
}

ALL_SCHEMAS = {**CATALOG_SCHEMAS, **LOG_SCHEMAS}

CATALOG_TABLES: tuple[str, ...] = tuple(CATALOG_SCHEMAS)

# Primary keys of the catalogue tables (declared nowhere in the data, only checked).
CATALOG_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "name_basics": ("nconst",),
    "title_ratings": ("tconst",),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "title_principals": ("tconst", "ordering"),
    "title_akas": ("titleId", "ordering"),
}


def _fit(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        # Dumps store flags as 0/1 text; casting those straight to boolean would give null.
        return F.when(c == "1", True).when(c == "0", False).otherwise(c.try_cast("boolean"))
    return c.try_cast(target)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: cast what fits, null what does not, add missing columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in have:
            cols.append(_fit(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    """Path of a table's Parquet file in a catalogue folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its fixed schema (pushdown and pruning still apply)."""
    schema = schema or ALL_SCHEMAS[name]
    return conform(spark.read.parquet(table_path(root, name)), schema)


def dump_name(name: str) -> str:
    """File name of a table's tab-separated dump: ``title.basics.tsv.gz`` for ``title_basics``."""
    return f"{name.replace('_', '.')}.tsv.gz"


def read_typed_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly gzip) tab-separated dump with a header under a fixed schema.

    Fields are split at tabs and nothing else: quotes and backslashes are literal characters, and an
    empty field is an empty text. ``\\N`` is null, a field that does not parse becomes null and 0/1 flags
    become booleans. Gzip files are not splittable, so callers reading one large file should
    repartition before heavy work.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t").alias("fields"))
    lines = lines.where(F.get("fields", 0) != schema.names[0])  # the header
    texts = [F.nullif(F.get("fields", i), F.lit("\\N")).alias(name) for i, name in enumerate(schema.names)]
    return conform(lines.select(*texts), schema)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines under a fixed schema; absent fields are null."""
    return spark.read.schema(schema).json(path)


def _if_present(read: Callable[..., DataFrame], *args) -> DataFrame | None:
    """The table that ``read`` opens, or None when its path does not exist (on any filesystem)."""
    try:
        return read(*args)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def load_layered(spark: SparkSession, name: str, layers: Sequence[str],
                 schema: T.StructType | None = None, optional: bool = False) -> DataFrame | None:
    """The first existing layer of table ``name`` among ``layers`` (e.g. cleaned, staged, raw).

    A layer holds a table as Parquet or as a tab-separated dump, ``title.basics.tsv.gz`` for
    ``title_basics``; Parquet goes first. An absent optional table gives None; an absent required
    table raises, and so does a present one that cannot be read.
    """
    schema = schema or ALL_SCHEMAS.get(name)
    for root in layers:
        df = _if_present(spark.read.parquet, table_path(root, name))
        if df is None:
            df = _if_present(spark.read.parquet, f"{root.rstrip('/')}/{name}")
        if df is not None:
            return conform(df, schema) if schema is not None else df
        for dump in (dump_name(name), dump_name(name).removesuffix(".gz")) if schema is not None else ():
            df = _if_present(read_typed_tsv, spark, f"{root.rstrip('/')}/{dump}", schema)
            if df is not None:
                return df
    if optional:
        return None
    raise FileNotFoundError(f"table {name} not found in any of {list(layers)}")
