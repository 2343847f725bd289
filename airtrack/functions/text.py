"""Text clean-up for delivered airing files.

Deliveries are CSV text typed by hand, so a missing value arrives as NULL, as
an empty string or as ``N/A``; all three mean the same thing downstream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a delivery uses for a missing value (besides NULL).
MISSING_TOKENS = ("", "N/A")

# The Unicode replacement character, left where a delivery held undecodable bytes.
REPLACEMENT_CHAR = "\ufffd"

# The marker the load writes in place of an undecodable character.
INVALID_CHAR_MARK = "^"

# Characters removed from creative titles: the apostrophe (it breaks bulk loads),
# the invalid-character marker and the replacement character.
TITLE_STRIP_CHARS = "'" + INVALID_CHAR_MARK + REPLACEMENT_CHAR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compiled_apart(c: str | Column, change: Callable[[Column], Column]) -> Column:
    """``change`` of a column, as a higher-order function.

    Spark compiles a wide projection or filter into one method, which runs interpreted once it is too long for the JVM's
    compiler.  One with a higher-order function in it is compiled in short pieces instead, and runs several times faster.
    """
    return F.transform(F.array(_col(c)), change)[0]


def as_missing(c: str | Column) -> Column:
    """The text, or NULL where it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string; a lone space is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def mark_invalid_chars(c: str | Column) -> Column:
    """Replace every replacement character with the invalid-character marker."""
    return F.replace(_col(c), F.lit(REPLACEMENT_CHAR), F.lit(INVALID_CHAR_MARK))


def without_commas(c: str | Column) -> Column:
    """The text with every comma (thousands separator) removed."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def remove_chars(c: str | Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def strip_title_chars(c: str | Column) -> Column:
    """A creative title as the master holds it.

    Apostrophes, carets and replacement characters are deleted; if a missing
    token is left, the title is NULL.  A second pass changes nothing.
    """
    return as_missing(remove_chars(c, TITLE_STRIP_CHARS))
