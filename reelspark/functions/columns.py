"""Column expressions: pure functions from Columns (or names) to Columns.

Everything here compiles to built-in Catalyst expressions, so it stays inside whole-stage
codegen and can be pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Null for a string that is empty or only U+0020 spaces; other values unchanged (untrimmed)."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def strip_whitespace(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def list_items(c: ColumnOrName) -> Column:
    """Array of the non-empty pieces of a comma-separated list string (pieces are not trimmed)."""
    return F.filter(F.split(_col(c), ","), lambda x: x != F.lit(""))


# A trailing parenthesised qualifier of a page title: spaces, '(', anything but ')', ')', spaces.
_QUALIFIER = r" *\(([^)]*)\) *$"


def match_key(c: ColumnOrName) -> Column:
    """Normalised page or entity name: drop one trailing qualifier, lower-case, strip spaces."""
    return F.trim(F.lower(F.regexp_replace(_col(c), _QUALIFIER, "")))


def qualifier(c: ColumnOrName) -> Column:
    """Lower-cased text inside a trailing '(...)' of a title, '' when there is none."""
    return F.lower(F.regexp_extract(_col(c), _QUALIFIER, 1))


def clean_text(c: ColumnOrName) -> Column:
    """Collapse whitespace runs, drop citation marks like ``[12]``, strip spaces, null if empty.

    The order matters: marks are removed after whitespace is collapsed, so ``a [1] b`` keeps
    two spaces between ``a`` and ``b``.
    """
    t = F.regexp_replace(_col(c), r"[ \t\n\r\f\x0B]+", " ")
    t = F.regexp_replace(t, r"\[[0-9]+\]", "")
    t = F.trim(t)
    return F.when(t != F.lit(""), t)


def wiki_language_code(c: ColumnOrName) -> Column:
    """Language code from a wiki code: the first piece when the last has 2 characters, else the last.

    ``en-us`` gives ``en``, ``zh-yue`` gives ``yue``, ``fr`` gives ``fr``; empty or null gives null.
    """
    c = _col(c)
    pieces = F.split(c, "-")
    last = F.element_at(pieces, -1)
    code = F.when(F.length(last) == 2, F.element_at(pieces, 1)).otherwise(last)
    return F.when(F.length(c) > 0, code)


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Mean as a double from an exact (decimal) sum and a count; null for a zero count."""
    return F.try_divide(_col(total), _col(count)).cast("double")


def json_object(c: ColumnOrName, fields: list[str]) -> Column:
    """The named fields of a text that is exactly one JSON object, as variants; null for other texts.

    The text is read inside brackets, which exposes anything that follows the object.
    """
    schema = "array<struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">>"
    wrapped = F.concat(F.lit("["), _col(c), F.lit("]"))
    items = F.from_json(wrapped, schema)
    return F.when(F.ltrim(strip_whitespace(c)).startswith("{") & (F.size(items) == 1), F.get(items, 0))


# JSON types as variants name them, and the SQL type each is read as.
_JSON_TYPES = {"string": "STRING", "int": "BIGINT", "bigint": "BIGINT", "boolean": "BOOLEAN"}


def json_value(variant: ColumnOrName, sql_type: str, path: str = "$") -> Column:
    """A value of a variant if it has that JSON type (text, whole number or boolean), else null."""
    found = F.try_variant_get(_col(variant), path, "variant")
    return F.when(F.schema_of_variant(found) == _JSON_TYPES[sql_type], F.try_variant_get(found, "$", sql_type))
