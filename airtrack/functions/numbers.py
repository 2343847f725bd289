"""Numeric text with thousands separators, as typed in deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from airtrack.functions.text import without_commas

# Optional minus, digits, optional fraction; checked after commas are removed.
NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"


def parse_number_text(c, precision: int = 15, scale: int = 5) -> Column:
    """Parse ``"12,500.00"``-style text to a decimal, rounding half up.

    Anything else (``N/A``, ``''``, signs in the wrong place, overflow) gives NULL.
    """
    t = without_commas(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(DecimalType(precision, scale))).otherwise(
        F.lit(None).cast(DecimalType(precision, scale))
    )
