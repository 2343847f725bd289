"""Loading landed deliveries, and checking that what was loaded is what was delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.dates import parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import as_missing, without_commas
from airtrack.operators.quality import CURRENT_RULES, rule_counts
from airtrack.plans.runs import new_run_dir
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS, build_staging
from airtrack.sources.csv_blocks import load_deliveries
from airtrack.sources.deliveries import DELIVERED_COLUMNS, newest_delivery
from airtrack.sources.tables import read_table


def load_and_check(spark: SparkSession, landing: str) -> DataFrame:
    """Load a folder of delivered CSV files; the newest one's rule counts are written beside the table as ``checks``."""
    run = new_run_dir(spark, "loaded")
    loaded = load_deliveries(spark, landing, f"{run}/airing_log")
    rule_counts(newest_delivery(loaded), CURRENT_RULES).drop("_rule_index").write.parquet(f"{run}/checks")
    return loaded


# What became of a delivered value in staging, the worse the higher.
UNCHANGED, ALTERED, LOST, HELD_BACK = range(4)

# A number with a digit that staging's five decimals round away.
ROUNDED = r"\.\d{5}\d*[1-9]"


def _altered(c: str) -> Column:
    """Whether staging holds another value than was delivered; dates and numbers count by value."""
    staged = F.col(f"_staged.{c}")
    if c in DATE_COLUMNS:
        return ~parse_date_text(c).eqNullSafe(staged)
    if c in NUMBER_COLUMNS:
        return ~parse_number_text(c).eqNullSafe(staged) | without_commas(c).rlike(ROUNDED)
    return F.col(c) != staged


def content_check_of(delivered: DataFrame, staged: DataFrame) -> DataFrame:
    """Per delivered column, how many delivered values staging holds unchanged, altered, not at all, or beyond them.

    Lines meet by ``source_file`` and ``line_no``.  A line that staging holds several times, as repeated attribution
    makes it, counts once, by the worst of its rows.  The join's shuffle serves the count per line as well.
    """
    key = ["source_file", "line_no"]
    theirs = staged.select(*key, F.struct(*DELIVERED_COLUMNS).alias("_staged")).distinct()
    both = delivered.select(*key, *DELIVERED_COLUMNS, F.lit(True).alias("_line")).join(theirs, key, "full")
    fate, foreign = [], []
    for c in DELIVERED_COLUMNS:
        there = as_missing(F.col(f"_staged.{c}").cast("string")).isNotNull()
        present = F.col("_line").isNotNull() & as_missing(c).isNotNull()
        state = F.when(F.col("_staged").isNull(), HELD_BACK).when(~there, LOST).when(_altered(c), ALTERED).otherwise(UNCHANGED)
        fate.append(F.max(F.when(present, state)).alias(f"_fate_{c}"))
        foreign.append(F.max(there & ~present).alias(f"_foreign_{c}"))
    lines = both.groupBy(*key).agg(*fate, *foreign)
    counts = lines.agg(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(f"_fate_{c}").alias("delivered"),
            *[F.count_if(F.col(f"_fate_{c}") == state).alias(name) for name, state in
              (("held_back", HELD_BACK), ("lost", LOST), ("altered", ALTERED), ("unchanged", UNCHANGED))],
            F.count_if(f"_foreign_{c}").alias("foreign"),
        ).alias(c) for c in DELIVERED_COLUMNS
    ])
    return counts.select(F.inline(F.array(*[F.col(f"`{c}`") for c in DELIVERED_COLUMNS])))


def load_content_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the newest delivery, and compare the stored table with what was delivered, value by value."""
    airing = read_table(spark, tables_dir, "airing_log")
    path = f"{new_run_dir(spark, 'staged')}/staging"
    build_staging(airing, read_table(spark, tables_dir, "attribution")).write.parquet(path)
    return content_check_of(newest_delivery(airing), spark.read.parquet(path))
