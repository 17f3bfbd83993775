"""Readers and writers: fixed-schema catalogue tables, lookup logs, result sinks."""

from reelspark.sources.catalog import (
    CATALOG_SCHEMAS,
    CATALOG_TABLES,
    conform,
    load_layered,
    read_table,
    read_typed_tsv,
)
from reelspark.sources.sinks import scratch_dir, write_result_csv, write_table

__all__ = [
    "CATALOG_SCHEMAS",
    "CATALOG_TABLES",
    "conform",
    "load_layered",
    "read_table",
    "read_typed_tsv",
    "scratch_dir",
    "write_result_csv",
    "write_table",
]
