"""Checks of delivered airing and attribution files, before anything is staged.

Each job reads the stored delivery tables and returns findings as a
DataFrame; nothing here removes rows from the deliveries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.dates import date_text_present, parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import (
    REPLACEMENT_CHAR,
    as_missing,
    mark_invalid_chars,
    strip_title_chars,
)
from airtrack.functions.names import file_date
from airtrack.operators.numbering import number_by_ordinal
from airtrack.operators.quality import (
    CURRENT_RULES,
    EARLIER_RULES,
    format_check as format_check_rows,
    repeated_keys,
    repeated_lines,
    rule_counts,
    rule_violations,
)
from airtrack.plans.staging import (
    ATTRIBUTION_COLUMNS,
    DATE_COLUMNS,
    NUMBER_COLUMNS,
    TITLE_COLUMNS,
    attach_lift,
    staging_refresh,
)
from airtrack.sources.deliveries import (
    DELIVERED_COLUMNS,
    attribution_scan as scan_attribution,
    delivery_catalog as catalog_of,
    newest_delivery,
)
from airtrack.sources.tables import read_table

# Defaults of the publish gate: no repeated keys, at most 1% malformed values
# in any rule, and a latest airing no older than a week before the file date.
GATE_MAX_REPEATED_KEYS = 0
GATE_MAX_ERROR_SHARE = 0.01
GATE_MAX_AGE_DAYS = 7

# The review of daily totals looks back eight weeks and accepts half to double the usual.
REVIEW_WEEKS = 8
REVIEW_FACTOR = 2.0

# Default ad-hoc format check.
DEFAULT_CHECK_COLUMN = "spotlength"
DEFAULT_CHECK_PATTERN = "(:30|:15|:20|:60)"


def _airings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airing_log")


def _newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return newest_delivery(_airings(spark, tables_dir))


def _keyed(df: DataFrame) -> DataFrame:
    """Replace ``omd_id`` by its normalised key (missing tokens are NULL)."""
    return df.withColumn("omd_id", as_missing("omd_id"))


# -- repeated keys -----------------------------------------------------------

def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airing ids repeated within one delivered file, with their surplus rows."""
    rows = _keyed(_airings(spark, tables_dir).select("source_file", "omd_id"))
    return repeated_keys(rows, "omd_id", ["source_file"]).select("source_file", "omd_id", "occurrences", "surplus")


def attribution_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airing ids repeated in the attribution file; each repeat multiplies an airing."""
    rows = _keyed(read_table(spark, tables_dir, "attribution").select("omd_id"))
    return repeated_keys(rows, "omd_id").select("omd_id", "occurrences", "surplus")


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line whose id already appeared earlier in its file, and whether it is an exact repeat."""
    rows = _airings(spark, tables_dir).withColumn("_key", as_missing("omd_id"))
    found = repeated_lines(rows, "source_file", "line_no", "_key", DELIVERED_COLUMNS)
    return found.select("source_file", "line_no", F.col("_key").alias("omd_id"), "first_line_no", "identical")


# -- format rules ------------------------------------------------------------

def rule_suite_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blanks and malformed values in the newest delivery for the 24 current rules."""
    return rule_counts(_newest(spark, tables_dir), CURRENT_RULES).drop("_rule_index")


def rule_suite_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts under the earlier, stricter date and length rules."""
    return rule_counts(_newest(spark, tables_dir), EARLIER_RULES).drop("_rule_index")


def format_check(spark: SparkSession, tables_dir: str, column: str = DEFAULT_CHECK_COLUMN,
                 pattern: str = DEFAULT_CHECK_PATTERN) -> DataFrame:
    """Blanks and malformed values of one column against one pattern."""
    return format_check_rows(_newest(spark, tables_dir), column, pattern)


def format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed value of the newest delivery with its 0-based position by line."""
    newest = number_by_ordinal(_newest(spark, tables_dir), "line_no", "_rank", tie_cols=["source_file"], start=0)
    hits = rule_violations(newest, CURRENT_RULES, keep_cols=["line_no", "_rank"])
    return hits.select("line_no", "column_name", F.col("_rank").alias("position"), "value")


# -- freshness and totals ------------------------------------------------------

def latest_spot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest readable airing date of each delivered file."""
    return _airings(spark, tables_dir).groupBy("source_file").agg(
        F.max(parse_date_text("spot_date")).alias("latest_spot_date")
    )


def daily_totals_of(rows: DataFrame) -> DataFrame:
    """Spots, impressions and spend per calendar airing day; unreadable days are dropped."""
    day = parse_date_text("calendar_spotdate")
    return (
        rows.select(
            day.alias("calendar_spotdate"),
            as_missing("omd_id").alias("_id"),
            parse_number_text("imps_000").alias("_imps"),
            parse_number_text("spot_rate").alias("_rate"),
        )
        .where(F.col("calendar_spotdate").isNotNull())
        .groupBy("calendar_spotdate")
        .agg(
            F.count("_id").alias("number_spots"),
            F.coalesce(F.sum("_imps"), F.lit(0).cast("decimal(25,5)")).alias("total_imps_000"),
            F.coalesce(F.sum("_rate"), F.lit(0).cast("decimal(25,5)")).alias("total_spot_rate"),
        )
    )


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airing day of the newest delivery: spots, total impressions, total spend."""
    return daily_totals_of(_newest(spark, tables_dir))


def recent_days(spark: SparkSession, tables_dir: str, days: int = 10) -> DataFrame:
    """The daily totals of the latest ``days`` airing days, ascending (a top-k report)."""
    top = daily_totals(spark, tables_dir).orderBy(F.col("calendar_spotdate").desc()).limit(days)
    return top.orderBy("calendar_spotdate")


def review_of(totals: DataFrame, days: int = 10, weeks: int = REVIEW_WEEKS, factor: float = REVIEW_FACTOR) -> DataFrame:
    """The latest ``days`` of daily totals beside the usual for their weekday, and whether they are acceptable.

    The usual value is the median over the same weekday of the ``weeks`` weeks before; days without airings are left
    out.  A day is accepted if each total lies within ``factor`` of its usual value; without one it isn't.
    """
    measures = {"number_spots": "usual_spots", "total_imps_000": "usual_imps_000", "total_spot_rate": "usual_spot_rate"}
    latest = totals.orderBy(F.col("calendar_spotdate").desc()).limit(days)
    earlier = totals.select(F.col("calendar_spotdate").alias("_day"), *[F.col(c).cast("double").alias(u) for c, u in measures.items()])
    back = F.explode(F.sequence(F.lit(7), F.lit(7 * weeks), F.lit(7)))
    usual = (
        latest.select("calendar_spotdate", back.alias("_back"))
        .join(earlier, F.date_sub("calendar_spotdate", F.col("_back")) == F.col("_day"))
        .groupBy(F.col("calendar_spotdate").alias("_of")).agg(*[F.median(u).alias(u) for u in measures.values()])
    )
    within = F.lit(True)
    for c, u in measures.items():
        value = F.col(c).cast("double")
        within = within & (value * factor >= F.col(u)) & (value <= F.col(u) * factor)
    return latest.join(usual, F.col("calendar_spotdate") == F.col("_of"), "left").select(
        *totals.columns, *measures.values(), F.coalesce(within, F.lit(False)).alias("accepted")
    )


def daily_totals_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivery's latest daily totals, judged against the usual for their weekday."""
    return review_of(daily_totals(spark, tables_dir))


# -- attribution ---------------------------------------------------------------

def attribution_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, lifts and outlier flags of the attribution file, typed."""
    return scan_attribution(read_table(spark, tables_dir, "attribution"))


def attach_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift and outlier flags attached to each newest-delivery airing (left join)."""
    newest = _newest(spark, tables_dir).select("line_no", "omd_id")
    joined = attach_lift(newest, scan_attribution(read_table(spark, tables_dir, "attribution")))
    return joined.select("line_no", as_missing("omd_id").alias("omd_id"), *ATTRIBUTION_COLUMNS)


def attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the lift file covers the newest delivery, from per-key counts.

    Both sides are first reduced to one row per key (map-side combined), then
    joined full-outer on the null-safe key; the fan-out of the left join is
    the sum of left count times right count, so no joined row is built.
    """
    left = _keyed(_newest(spark, tables_dir).select("omd_id")).groupBy("omd_id").agg(F.count(F.lit(1)).alias("_l"))
    right = (
        _keyed(read_table(spark, tables_dir, "attribution").select("omd_id"))
        .groupBy("omd_id").agg(F.count(F.lit(1)).alias("_r"))
        .withColumnRenamed("omd_id", "_r_key")
    )
    both = left.join(right, F.col("omd_id").eqNullSafe(F.col("_r_key")), "full")
    return both.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).alias("airing_rows"),
        F.coalesce(F.sum(F.when(F.col("_r").isNotNull(), F.col("_l"))), F.lit(0)).alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("_l").isNull(), F.col("_r"))), F.lit(0)).alias("unmatched_attribution_rows"),
        F.coalesce(F.sum(F.col("_l") * F.coalesce(F.col("_r"), F.lit(1))), F.lit(0)).alias("joined_rows"),
    ).select(*[F.col(c).cast("long") for c in
               ("airing_rows", "matched_rows", "unmatched_attribution_rows", "joined_rows")])


def outlier_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged airings that the attribution model flagged as outliers."""
    return staging_refresh(spark, tables_dir).where(F.col("outlier") == "Y").select(
        "omd_id", "network", "calendar_spotdate", "spot_rate", "lift_total", "lift_acom", "lift_dna",
        "outlier_category",
    )


# -- catalog and parsing -----------------------------------------------------------

def delivery_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered airing and attribution files with name date, rows, arrival and latest flag."""
    return catalog_of(_airings(spark, tables_dir), read_table(spark, tables_dir, "attribution"))


def parse_delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five month-first date columns of every delivered row, as dates."""
    return _airings(spark, tables_dir).select(
        "source_file", "line_no", *[parse_date_text(c).alias(c) for c in DATE_COLUMNS]
    )


def date_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered date value that is present but cannot be read as a date."""
    rows = _airings(spark, tables_dir)
    hits = F.array(*[
        F.when(date_text_present(c) & parse_date_text(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in DATE_COLUMNS
    ])
    return rows.select(
        "source_file", "line_no", F.col("omd_id"), F.inline(F.filter(hits, lambda h: h.isNotNull()))
    ).select("source_file", "line_no", "column_name", "omd_id", "value")


def parse_delivery_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve numeric text columns of every delivered row, as decimal(15,5)."""
    return _airings(spark, tables_dir).select(
        "source_file", "line_no", *[parse_number_text(c).alias(c) for c in NUMBER_COLUMNS]
    )


def repair_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered values holding replacement characters, with each marked as ``^``."""
    rows = _airings(spark, tables_dir)
    hits = F.array(*[
        F.when(F.col(c).contains(REPLACEMENT_CHAR),
               F.struct(F.lit(c).alias("column_name"), mark_invalid_chars(c).alias("value")))
        for c in DELIVERED_COLUMNS
    ])
    return rows.select("source_file", "line_no", F.inline(F.filter(hits, lambda h: h.isNotNull())))


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered airing's creative titles as the master holds them."""
    return _airings(spark, tables_dir).select(
        "source_file", "line_no", *[strip_title_chars(c).alias(c) for c in TITLE_COLUMNS]
    )


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest delivery's text ids replaced by 1..N in file order."""
    numbered = number_by_ordinal(_newest(spark, tables_dir), "line_no", "omd_id_seq", tie_cols=["source_file"])
    return numbered.select(
        F.col("omd_id_seq").alias("omd_id"), "line_no", as_missing("omd_id").alias("original_id")
    )


# -- gate -------------------------------------------------------------------------

def gate_of(airing_log: DataFrame, rules=CURRENT_RULES, max_repeated_keys: int = GATE_MAX_REPEATED_KEYS,
            max_error_share: float = GATE_MAX_ERROR_SHARE, max_age_days: int = GATE_MAX_AGE_DAYS) -> DataFrame:
    """Per delivered file: repeated keys, worst rule error share, latest airing and the verdict.

    Rule counts and the latest date come from one aggregate per file; the
    repeated-key surplus from a per-(file, key) count.  Both summaries have
    one row per file before they are joined, so the log is scanned twice.
    """
    counts = rule_counts(airing_log, rules, ["source_file"],
                         extra_aggs={"latest_spot_date": F.max(parse_date_text("spot_date"))})
    worst = counts.groupBy("source_file").agg(
        F.max(F.coalesce(F.try_divide(F.col("errors").cast("double"), F.col("rows").cast("double")),
                         F.lit(0.0))).alias("worst_error_share"),
        F.first("latest_spot_date").alias("latest_spot_date"),
    )
    surplus = (
        _keyed(airing_log.select("source_file", "omd_id"))
        .groupBy("source_file", "omd_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("source_file").agg(F.sum(F.col("_n") - 1).alias("repeated_keys"))
    )
    per_file = worst.join(surplus, "source_file")
    fd = file_date("source_file")
    fresh = (F.col("latest_spot_date") >= F.date_sub(fd, max_age_days)) & (F.col("latest_spot_date") <= fd)
    passed = (
        (F.col("repeated_keys") <= max_repeated_keys)
        & (F.col("worst_error_share") <= max_error_share)
        & F.coalesce(fresh, F.lit(False))
    )
    return per_file.select(
        "source_file", fd.alias("file_date"), "latest_spot_date",
        F.col("repeated_keys").cast("long"), F.col("worst_error_share").cast("double"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def publish_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, whether it may be published."""
    return gate_of(_airings(spark, tables_dir))


def load_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether staging holds the newest delivery: its latest airing date against the file's."""
    return reconcile_of(_newest(spark, tables_dir), staging_refresh(spark, tables_dir))


def reconcile_of(delivered: DataFrame, staged: DataFrame) -> DataFrame:
    """Latest airing date of the delivered rows and of the staged rows, and whether they agree.

    Both sides are reduced in one aggregate over their tagged union, so no
    join of the two one-row results is needed.
    """
    tagged = delivered.select(parse_date_text("spot_date").alias("_d"), F.lit(True).alias("_file")).unionByName(
        staged.select(F.col("spot_date").alias("_d"), F.lit(False).alias("_file"))
    )
    both = tagged.agg(
        F.max(F.when(F.col("_file"), F.col("_d"))).alias("file_latest"),
        F.max(F.when(~F.col("_file"), F.col("_d"))).alias("table_latest"),
    )
    return both.withColumn("matches", F.col("file_latest").eqNullSafe(F.col("table_latest")))
