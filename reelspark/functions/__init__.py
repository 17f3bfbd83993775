"""Column expressions shared by the operators and recipes."""

from reelspark.functions.columns import (
    blank_to_null,
    clean_text,
    exact_mean,
    list_items,
    match_key,
    qualifier,
    strip_whitespace,
    wiki_language_code,
)
from reelspark.functions.sections import intro_section, plot_section, section_by_names

__all__ = [
    "blank_to_null",
    "clean_text",
    "exact_mean",
    "list_items",
    "match_key",
    "qualifier",
    "strip_whitespace",
    "wiki_language_code",
    "intro_section",
    "plot_section",
    "section_by_names",
]
