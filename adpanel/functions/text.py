"""Text normalisation used to compare and display facility names and places.

All functions return ``Column`` expressions that run inside the JVM, so they
stay inside whole-stage code generation (or, for title case, inside Spark's
higher-order function evaluator) and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpanel.functions._cols import as_col

# Characters removed from both ends of a text value before comparison:
# space, tab, carriage return, line feed, form feed, vertical tab.
BLANKS = " \t\r\n\f\u000b"

# A letter that follows one of these characters (or starts the text) is
# upper-cased by ``title_case``; every other letter is lower-cased.
WORD_STARTERS = (" ", "-", "/", "(")


def trim_blanks(c) -> Column:
    """Strip spaces, tabs and line breaks from both ends (``trim`` keeps tabs)."""
    return F.btrim(as_col(c), F.lit(BLANKS))


def key_upper(c) -> Column:
    """Join key form of a text value: blanks trimmed, upper case."""
    return F.upper(trim_blanks(c))


# Marker placed after each word-starting character so that ``initcap``,
# which only starts words after a space, starts one there too.
_WORD_MARK = "\u0001 "


def title_case(c) -> Column:
    """Title case: a letter at the start or after a space, hyphen, slash or '('
    is upper case, every other letter lower case; other characters unchanged.

    ``NORTH-SIDE (ABC) ANNEX`` becomes ``North-Side (Abc) Annex``.  Spark's
    ``initcap`` starts words only after a space, so a marker ending in a
    space is put after every other word-starting character first and taken
    out afterwards.  All steps are built-in string functions."""
    starters = "".join("\\" + ch for ch in WORD_STARTERS if ch != " ")
    marked = F.regexp_replace(F.lower(as_col(c)), f"([{starters}])", "$1" + _WORD_MARK)
    return F.regexp_replace(F.initcap(marked), _WORD_MARK, "")


def clean_title(c) -> Column:
    """Blanks trimmed, then title case: the display form of names and places."""
    return title_case(trim_blanks(c))


def slug_filename(c) -> Column:
    """Report file name from a facility name: upper case, '/' to '-', ' ' to
    '_', with '.html' appended (``East/West Annex`` -> ``EAST-WEST_ANNEX.html``)."""
    return F.concat(F.translate(F.upper(as_col(c)), "/ ", "-_"), F.lit(".html"))


def blank_to_null(c) -> Column:
    """Empty text becomes null; any other text is kept exactly."""
    c = as_col(c)
    return F.when(c != "", c)
