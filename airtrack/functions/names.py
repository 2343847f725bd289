"""Delivery file names carry the delivery date, e.g. ``Weekly Spot Log 2019-06-10.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrack.functions.text import _col

# The first ISO date inside a file name.
FILE_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"


def file_date_text(c) -> Column:
    """The first ``YYYY-MM-DD`` in a name, NULL when there is none."""
    t = F.regexp_extract(_col(c), FILE_DATE_PATTERN, 1)
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def file_date(c) -> Column:
    """The delivery date held in a file name, as a date."""
    return F.try_to_date(file_date_text(c), "yyyy-MM-dd")


def file_tag(c) -> Column:
    """The delivery date text with ``-`` replaced by ``_``, used to name report folders."""
    return F.translate(file_date_text(c), "-", "_")
