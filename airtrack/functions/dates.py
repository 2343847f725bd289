"""Month-first date text, as typed in airing deliveries.

Accepted forms are ``M/D/YY``, ``M/D/YYYY`` and ISO ``YYYY-MM-DD``.  Two-digit
years use a fixed pivot so that old airings do not land in the future.  Text
is not trimmed: a value with a leading space is not a date.  Impossible dates
such as ``2/30/2018`` give NULL rather than rolling over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrack.functions.text import _col, as_missing

# Shapes of the accepted forms, each matching the whole value.
MONTH_FIRST_DATE = r"^\d{1,2}/\d{1,2}/(\d{2}|\d{4})\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# Two-digit years at or above this value are read as 19xx, the rest as 20xx.
TWO_DIGIT_YEAR_PIVOT = 69


def parse_date_text(c: str | Column) -> Column:
    """Parse delivered date text to a ``DateType`` column, NULL when it is not a date.

    Month-first text is put in ISO order and cast, which rejects impossible days and is much faster than parsing by
    a pattern.
    """
    s = _col(c)
    month, year = F.substring_index(s, "/", 1), F.substring_index(s, "/", -1)
    day = F.substring_index(F.substring_index(s, "/", 2), "/", -1)
    century = F.when(F.length(year) == 4, "").when(year >= str(TWO_DIGIT_YEAR_PIVOT), "19").otherwise("20")
    return F.when(s.rlike(MONTH_FIRST_DATE), F.concat(century, year, F.lit("-"), month, F.lit("-"), day)).when(
        s.rlike(ISO_DATE), s
    ).try_cast("date")


def date_text_present(c: str | Column) -> Column:
    """True when the text is not a missing-value token, i.e. it claims to be a date."""
    return as_missing(_col(c)).isNotNull()
