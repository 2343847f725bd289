"""Column expressions shared by the jobs: text clean-up, date and number parsing,
and the business predicates (buy segments, TV-driven sub-channels)."""

from airtrack.functions.text import (
    INVALID_CHAR_MARK,
    MISSING_TOKENS,
    REPLACEMENT_CHAR,
    as_missing,
    is_blank,
    mark_invalid_chars,
    strip_title_chars,
)
from airtrack.functions.dates import parse_date_text, date_text_present
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.names import file_date, file_date_text, file_tag

__all__ = [
    "INVALID_CHAR_MARK",
    "MISSING_TOKENS",
    "REPLACEMENT_CHAR",
    "as_missing",
    "is_blank",
    "mark_invalid_chars",
    "strip_title_chars",
    "parse_date_text",
    "date_text_present",
    "parse_number_text",
    "file_date",
    "file_date_text",
    "file_tag",
]
