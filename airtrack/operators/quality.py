"""Data-quality checks on delivered text: repeated keys and format rules.

A format rule is a regular expression that a value must match at its start
(a prefix suffices unless the pattern ends in ``$``).  Blank values (NULL or
``''``) are counted apart and are never errors.  All rules of a suite are
evaluated in one scan and one aggregate, then turned into one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtrack.functions.text import is_blank, without_commas


@dataclass(frozen=True)
class FormatRule:
    """A column, the pattern its values must start with, and whether commas are ignored.

    With ``whole_value`` the pattern must match the entire value instead of a prefix.
    """

    column: str
    pattern: str
    ignore_commas: bool = False
    whole_value: bool = False

    @property
    def anchored(self) -> str:
        return "^(?:" + self.pattern + (")\\z" if self.whole_value else ")")

    def checked_text(self) -> Column:
        c = F.col(self.column)
        return without_commas(c) if self.ignore_commas else c

    def blank(self) -> Column:
        return is_blank(self.column)

    def error(self) -> Column:
        """True for a non-blank value that does not match; never NULL."""
        return ~self.blank() & ~F.coalesce(self.checked_text().rlike(self.anchored), F.lit(False))


# Time-of-day and date shapes used by the delivery rules.
_PROGRAM_TIME = r"\d{1,2}:\d\d:\d\d\s(AM|PM)"
_CLOCK_TIME = r"\d{1,2}:\d\d:\d\d"
_DATE_TWO_DIGIT_YEAR = r"\d{1,2}/\d{1,2}/\d\d"
_DATE_FOUR_DIGIT_YEAR = r"\d{1,2}/\d{1,2}/\d\d\d\d"
_CODES_BUY_TYPE = r"(U|S|PE)"
_CODES_DAYPART = r"[CSXBDFLMNOPAW]"
_CODES_NETWORK_CLASS = r"(National Cable|National Broadcast|Syndication)"
_CODES_AIRING_TYPE = r"(Cable|Broadcast|Syndication)"
_CODES_MESSAGE = r"(DUAL|DNA|ACOM)"
_CODES_NETWORK_TIER = r"(small|medium|large|Syndication)"

# Measures that must start with a digit once thousands separators are removed.
NUMERIC_RULE_COLUMNS = (
    "grps", "grps_actual_c3", "grps_live_sd", "grps_best_available", "adj_impressions",
    "imps_000", "imps_000_live_sd", "imps_000_actual_c3", "imps_000_best_available", "spot_rate",
)

# The 24 rules of the current delivery check.
CURRENT_RULES = (
    FormatRule("program_starttime", _PROGRAM_TIME + "$"),
    FormatRule("program_endtime", _PROGRAM_TIME),
    FormatRule("spot_starttime", _CLOCK_TIME),
    FormatRule("spotlength", r"(:30|:15|:20|:60)"),
    FormatRule("spot_date", _DATE_TWO_DIGIT_YEAR),
    FormatRule("calendar_spotdate", _DATE_TWO_DIGIT_YEAR),
    FormatRule("week_of", _DATE_TWO_DIGIT_YEAR),
    FormatRule("buy_type", _CODES_BUY_TYPE),
    FormatRule("dp", _CODES_DAYPART),
    FormatRule("c_b_s", _CODES_NETWORK_CLASS),
    FormatRule("airing_type", _CODES_AIRING_TYPE),
    FormatRule("product", _CODES_MESSAGE),
    FormatRule("message", _CODES_MESSAGE),
    FormatRule("network_tier", _CODES_NETWORK_TIER),
) + tuple(FormatRule(c, r"\d", ignore_commas=True) for c in NUMERIC_RULE_COLUMNS)

# The earlier check: four-digit years, no :60 spots, fewer columns (its
# clearance rule is left out because that column is no longer delivered).
EARLIER_RULES = (
    FormatRule("program_starttime", _PROGRAM_TIME + "$"),
    FormatRule("program_endtime", _PROGRAM_TIME),
    FormatRule("spot_starttime", _CLOCK_TIME),
    FormatRule("spotlength", r"(:30|:15|:20)"),
    FormatRule("spot_date", _DATE_FOUR_DIGIT_YEAR),
    FormatRule("week_of", _DATE_FOUR_DIGIT_YEAR),
    FormatRule("buy_type", _CODES_BUY_TYPE),
    FormatRule("dp", _CODES_DAYPART),
    FormatRule("c_b_s", _CODES_NETWORK_CLASS),
    FormatRule("product", _CODES_MESSAGE),
    FormatRule("message", _CODES_MESSAGE),
)


def rule_counts(df: DataFrame, rules, group_cols=(), extra_aggs: dict | None = None) -> DataFrame:
    """Rows, blanks, errors and valid values per rule (and per group).

    One partial/final aggregate computes every rule's counters; ``inline``
    then emits one row per rule.  The aggregate's output has one row per
    group, so the unpivot is cheap.  ``extra_aggs`` (name -> aggregate
    column) ride along in the same scan and are repeated on each rule row.
    """
    group_cols = list(group_cols)
    extra_aggs = extra_aggs or {}
    extra_names = list(extra_aggs)
    aggs = [F.count(F.lit(1)).alias("_rows"), *[agg.alias(name) for name, agg in extra_aggs.items()]]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(rule.blank()).alias(f"_b{i}"))
        aggs.append(F.count_if(rule.error()).alias(f"_e{i}"))
    summary = df.groupBy(*group_cols).agg(*aggs)
    per_rule = F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("_rule_index"),
            F.lit(rule.column).alias("column_name"),
            F.col(f"_b{i}").alias("blanks"),
            F.col(f"_e{i}").alias("errors"),
        )
        for i, rule in enumerate(rules)
    ]))
    exploded = summary.select(*group_cols, *extra_names, F.col("_rows").alias("rows"), per_rule)
    return exploded.select(
        *group_cols, "_rule_index", "column_name", "rows", "blanks", "errors",
        (F.col("rows") - F.col("blanks") - F.col("errors")).alias("valid"), *extra_names,
    )


def format_check(df: DataFrame, column: str, pattern: str, ignore_commas: bool = False) -> DataFrame:
    """One ad-hoc rule: blanks and errors of one column against one pattern."""
    return rule_counts(df, [FormatRule(column, pattern, ignore_commas)]).drop("_rule_index")


def rule_violations(df: DataFrame, rules, keep_cols=()) -> DataFrame:
    """One row per (row, rule) whose value is an error, with the value as delivered."""
    keep_cols = list(keep_cols)
    hits = F.array(*[
        F.when(rule.error(), F.struct(
            F.lit(i).alias("_rule_index"),
            F.lit(rule.column).alias("column_name"),
            F.col(rule.column).cast("string").alias("value"),
        ))
        for i, rule in enumerate(rules)
    ])
    return df.select(*keep_cols, F.inline(F.filter(hits, lambda h: h.isNotNull())))


def repeated_keys(df: DataFrame, key: str, group_cols=()) -> DataFrame:
    """Keys that occur on more than one row (per group), with the surplus rows.

    NULL keys group together.  The count is a map-side-combined aggregate, so
    a hot key costs one counter per task, not a shuffle of its rows.
    """
    return (
        df.groupBy(*group_cols, key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .withColumn("surplus", F.col("occurrences") - 1)
    )


def row_prints(values: list[Column]) -> list[Column]:
    """Two 64-bit hashes that together stand for a row's values, so that rows compare without carrying them along.

    Spark's hashes leave out NULLs, so which values are NULL is hashed as well.
    """
    missing = F.array(*[value.isNull() for value in values])
    return [F.xxhash64(F.lit(lane), missing, *values) for lane in (1, 2)]


def repeated_lines(df: DataFrame, file_col: str, line_col: str, key: str, content_cols) -> DataFrame:
    """Lines whose key already appeared at a smaller line number of the same file.

    Each line is reduced to its key, its number and a print of its content in the scan.  One aggregate, combined before
    its shuffle, gives every key's first line, and the lines are joined to that index by file and null-safe key.  The
    join has one row per key on one side, so Spark can split a hot key's lines over tasks on the other.
    """
    slim = df.select(
        F.col(file_col), F.col(line_col), F.col(key), F.struct(*row_prints([F.col(c) for c in content_cols])).alias("_print")
    )
    firsts = (
        slim.groupBy(file_col, key)
        .agg(F.min(F.struct(F.col(line_col).alias("line"), F.col("_print").alias("print"))).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(F.col(file_col).alias("_f_file"), F.col(key).alias("_f_key"), "_first")
    )
    joined = slim.join(firsts, (F.col(file_col) == F.col("_f_file")) & F.col(key).eqNullSafe(F.col("_f_key")))
    return joined.where(F.col(line_col) > F.col("_first.line")).select(
        file_col, line_col, key, F.col("_first.line").alias("first_line_no"),
        (F.col("_print") == F.col("_first.print")).alias("identical"),
    )
