"""Staging: the newest delivery, typed and attributed, as the master reads it.

A delivery is a full snapshot, so staging is replaced on every run, never
appended to.  Text is kept as delivered except that missing-value tokens
become NULL, undecodable characters are marked with ``^`` and apostrophes are
removed from the creative titles.  Dates and measures are parsed once here.
A row with a date that is present but unreadable is held back (it is listed
by ``date_rejects``) instead of loading a wrong or missing date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.dates import date_text_present, parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import as_missing, compiled_apart, mark_invalid_chars, remove_chars
from airtrack.operators.heavy_keys import left_join
from airtrack.sources.deliveries import (
    DELIVERED_COLUMNS,
    LIFT_COLUMNS,
    attribution_scan,
    newest_delivery,
)
from airtrack.sources.tables import read_table

# Delivered date columns (month-first text).
DATE_COLUMNS = ("spot_date", "week_of", "month", "calendar_spotdate", "calendar_month")

# Delivered measure columns (numeric text with thousands separators).
NUMBER_COLUMNS = (
    "adj_impressions", "imps_000", "position", "pod_position", "grps", "spot_rate",
    "grps_live_sd", "imps_000_live_sd", "grps_actual_c3", "imps_000_actual_c3",
    "grps_best_available", "imps_000_best_available",
)

# Creative title columns.
TITLE_COLUMNS = ("creative_title", "creative_title_uniform")

# Columns the attribution file adds to staging.
ATTRIBUTION_COLUMNS = LIFT_COLUMNS + ("outlier", "outlier_category")


def typed_column(c: str) -> Column:
    """One delivered column as staging stores it."""
    if c in DATE_COLUMNS:
        return parse_date_text(c).alias(c)
    if c in NUMBER_COLUMNS:
        return parse_number_text(c).alias(c)
    if c in TITLE_COLUMNS:
        return compiled_apart(c, lambda title: mark_invalid_chars(as_missing(remove_chars(title, "'")))).alias(c)
    return mark_invalid_chars(as_missing(c)).alias(c)


def unreadable_date(c: str | Column) -> Column:
    """True when a date column holds text that claims to be a date but is not one."""
    return date_text_present(c) & parse_date_text(c).isNull()


def without_date_rejects(rows: DataFrame) -> DataFrame:
    """Delivered rows whose five date columns are all missing or readable."""
    return rows.where(~F.exists(F.array(*DATE_COLUMNS), unreadable_date))


def attach_lift(rows: DataFrame, lifts: DataFrame) -> DataFrame:
    """Left-join typed attribution to delivered rows on the normalised key.

    NULL keys match each other and repeated keys on either side multiply
    rows, as the lift file is defined.
    """
    return lifted(rows.withColumn("_key", as_missing("omd_id")), lifts).drop("_key")


def lifted(rows: DataFrame, lifts: DataFrame) -> DataFrame:
    """``rows`` with the lifts of their ``_key``."""
    return left_join(rows, keyed_lifts(lifts), "_key")


def keyed_lifts(lifts: DataFrame) -> DataFrame:
    return lifts.select(F.col("omd_id").alias("_key"), *ATTRIBUTION_COLUMNS)


def typed_rows(airing_log: DataFrame) -> DataFrame:
    """The newest delivery typed and date-checked, with the ``_key`` that its lifts go by."""
    return without_date_rejects(newest_delivery(airing_log)).select(
        as_missing("omd_id").alias("_key"), *[typed_column(c) for c in DELIVERED_COLUMNS], "source_file", "line_no"
    )


def build_staging(airing_log: DataFrame, attribution: DataFrame) -> DataFrame:
    """The staged rows for the newest delivery: typed, attributed, date-checked.

    Values are parsed before lifts multiply the rows.
    """
    return lifted(typed_rows(airing_log), attribution_scan(attribution)).select(
        *DELIVERED_COLUMNS, *ATTRIBUTION_COLUMNS, "source_file", "line_no"
    )


def staging_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivery as it is staged: 56 typed columns, 5 attribution columns, lineage.

    Rows whose date is present but unreadable are held back.
    """
    return build_staging(read_table(spark, tables_dir, "airing_log"), read_table(spark, tables_dir, "attribution"))
