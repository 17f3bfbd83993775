"""Section extraction from wiki-markup page texts.

A heading is a whole line made of two or more ``=``, a name, and two or more ``=``. Splitting the
text on heading lines gives the intro followed by one body per heading, aligned with the list of
heading names, so a section is found with array functions and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelspark.functions.columns import ColumnOrName, _col, clean_text

HEADING_LINE = r"(?m)^==+(.+?)==+$"

# Section names that hold a film's plot, compared trimmed and lower-cased.
PLOT_HEADINGS = ("plot", "synopsis", "plot summary", "premise", "story")


def section_by_names(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Raw body of the first heading whose trimmed, lower-cased name is in ``names``, else null."""
    text = _col(text)
    bodies = F.split(text, HEADING_LINE, -1)
    headings = F.regexp_extract_all(text, F.lit(HEADING_LINE), 1)
    wanted = F.array(*[F.lit(n) for n in names])
    hits = F.transform(
        headings, lambda h: F.array_contains(wanted, F.lower(F.regexp_replace(h, r"^\s+|\s+$", "")))
    )
    pos = F.array_position(hits, F.lit(True))
    # bodies[0] is the intro, so the body of heading i (1-based) is at 0-based index i.
    return F.when(pos > 0, F.get(bodies, pos.cast("int")))


def plot_section(text: ColumnOrName) -> Column:
    """Cleaned plot section of a page text; null without such a heading or with an empty body."""
    return clean_text(section_by_names(text, PLOT_HEADINGS))


def intro_section(text: ColumnOrName) -> Column:
    """Cleaned text before the first heading line (the whole text when there is no heading)."""
    return clean_text(F.get(F.split(_col(text), HEADING_LINE, -1), 0))
