"""DuckDB SQL fragments for the reference queries that the tests compare with.

Each helper returns SQL text for one column expression, written directly
from the rule it states (not generated from the Spark expressions), so a
difference between the two shows up as a failing comparison.
"""

from __future__ import annotations

# What a value of each column must start with, for the current and the earlier check of a delivery.
CURRENT_PATTERNS = {
    "program_starttime": r"\d{1,2}:\d\d:\d\d\s(AM|PM)$",
    "program_endtime": r"\d{1,2}:\d\d:\d\d\s(AM|PM)",
    "spot_starttime": r"\d{1,2}:\d\d:\d\d",
    "spotlength": r"(:30|:15|:20|:60)",
    "spot_date": r"\d{1,2}/\d{1,2}/\d\d",
    "calendar_spotdate": r"\d{1,2}/\d{1,2}/\d\d",
    "week_of": r"\d{1,2}/\d{1,2}/\d\d",
    "buy_type": r"(U|S|PE)",
    "dp": r"[CSXBDFLMNOPAW]",
    "c_b_s": r"(National Cable|National Broadcast|Syndication)",
    "airing_type": r"(Cable|Broadcast|Syndication)",
    "product": r"(DUAL|DNA|ACOM)",
    "message": r"(DUAL|DNA|ACOM)",
    "network_tier": r"(small|medium|large|Syndication)",
    "grps": r"\d",
    "grps_actual_c3": r"\d",
    "grps_live_sd": r"\d",
    "grps_best_available": r"\d",
    "adj_impressions": r"\d",
    "imps_000": r"\d",
    "imps_000_live_sd": r"\d",
    "imps_000_actual_c3": r"\d",
    "imps_000_best_available": r"\d",
    "spot_rate": r"\d",
}
EARLIER_PATTERNS = {
    "program_starttime": r"\d{1,2}:\d\d:\d\d\s(AM|PM)$",
    "program_endtime": r"\d{1,2}:\d\d:\d\d\s(AM|PM)",
    "spot_starttime": r"\d{1,2}:\d\d:\d\d",
    "spotlength": r"(:30|:15|:20)",
    "spot_date": r"\d{1,2}/\d{1,2}/\d\d\d\d",
    "week_of": r"\d{1,2}/\d{1,2}/\d\d\d\d",
    "buy_type": r"(U|S|PE)",
    "dp": r"[CSXBDFLMNOPAW]",
    "c_b_s": r"(National Cable|National Broadcast|Syndication)",
    "product": r"(DUAL|DNA|ACOM)",
    "message": r"(DUAL|DNA|ACOM)",
}

_SHORT = r"(\d{1,2})/(\d{1,2})/(\d{2})"
_LONG = r"(\d{1,2})/(\d{1,2})/(\d{4})"
_ISO = r"\d{4}-\d{2}-\d{2}"


def q(name: str) -> str:
    return '"' + name + '"'


def missing(c: str) -> str:
    """NULL for the missing-value tokens."""
    return f"(CASE WHEN {c} IN ('', 'N/A') THEN NULL ELSE {c} END)"


def parse_date(c: str) -> str:
    """Month-first or ISO date text to DATE; two-digit years 69-99 are 19xx."""
    def part(pattern: str, i: int) -> str:
        return f"CAST(regexp_extract({c}, '^{pattern}$', {i}) AS INTEGER)"

    short_year = f"(CASE WHEN {part(_SHORT, 3)} >= 69 THEN 1900 ELSE 2000 END + {part(_SHORT, 3)})"
    short = f"try_cast(printf('%04d-%02d-%02d', {short_year}, {part(_SHORT, 1)}, {part(_SHORT, 2)}) AS DATE)"
    long = f"try_cast(printf('%04d-%02d-%02d', {part(_LONG, 3)}, {part(_LONG, 1)}, {part(_LONG, 2)}) AS DATE)"
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_SHORT}') THEN {short} "
        f"WHEN regexp_full_match({c}, '{_LONG}') THEN {long} "
        f"WHEN regexp_full_match({c}, '{_ISO}') THEN try_cast({c} AS DATE) END)"
    )


def parse_number(c: str) -> str:
    """Number text without thousands separators to DECIMAL(15,5), half up; else NULL."""
    t = f"replace({c}, ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '-?\\d+(\\.\\d+)?') THEN try_cast({t} AS DECIMAL(15,5)) END)"


def file_date(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), '') AS DATE)"


def file_date_text(c: str) -> str:
    return f"nullif(regexp_extract({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}'), '')"


NEWEST_DELIVERY_CTE = f"""newest AS (
  SELECT * FROM airing_log
  WHERE {file_date('source_file')} = (SELECT max({file_date('source_file')}) FROM airing_log)
)"""


def blank(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def rule_error(column: str, pattern: str) -> str:
    """A present value that doesn't match; numbers are checked without their commas."""
    text = f"replace({q(column)}, ',', '')" if pattern == r"\d" else q(column)
    return f"(NOT {blank(q(column))} AND NOT regexp_matches({text}, '^(?:{pattern})'))"


def rule_counts_sql(patterns: dict[str, str], source: str, group_cols=()) -> str:
    """One SELECT per rule, unioned: (group..., column_name, rows, blanks, errors, valid)."""
    groups = "".join(f"{c}, " for c in group_cols)
    parts = []
    for column, pattern in patterns.items():
        parts.append(
            f"SELECT {groups}'{column}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {blank(q(column))})::BIGINT AS blanks, "
            f"count(*) FILTER (WHERE {rule_error(column, pattern)})::BIGINT AS errors, "
            f"count(*) FILTER (WHERE NOT {blank(q(column))} AND NOT {rule_error(column, pattern)})::BIGINT AS valid "
            f"FROM {source}" + (f" GROUP BY {', '.join(group_cols)}" if group_cols else "")
        )
    return "\nUNION ALL\n".join(parts)


def current_rule_counts(source: str, group_cols=()) -> str:
    return rule_counts_sql(CURRENT_PATTERNS, source, group_cols)


def earlier_rule_counts(source: str, group_cols=()) -> str:
    return rule_counts_sql(EARLIER_PATTERNS, source, group_cols)
