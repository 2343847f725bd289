"""What each delivery changed against the one before it.

A delivery restates the whole log, so two of them are compared key by key.  The lines of a key are reduced to their
number, their spend and a fingerprint that doesn't depend on their order, all in one aggregate that Spark combines
before its shuffle; no line meets another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrack.functions.dates import parse_date_text
from airtrack.functions.names import file_date
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.text import as_missing
from airtrack.operators.quality import row_prints
from airtrack.plans.staging import DATE_COLUMNS, NUMBER_COLUMNS
from airtrack.sources.deliveries import DELIVERED_COLUMNS
from airtrack.sources.tables import read_table


def delivered_value(c: str) -> Column:
    """A delivered value as far as it matters: dates and numbers by value, other text exactly, missing ones as NULL."""
    if c in DATE_COLUMNS:
        return parse_date_text(c)
    return parse_number_text(c) if c in NUMBER_COLUMNS else as_missing(c)


def restatements_of(airing_log: DataFrame) -> DataFrame:
    """Per dated file and airing id: added, dropped or changed since the file before it, with lines and spend.

    Files follow each other by the date in their name and then by name; the first has no rows here.
    """
    dated = airing_log.where(file_date("source_file").isNotNull())
    values = [delivered_value(c) for c in DELIVERED_COLUMNS]
    # Sums of hashes tell collections of lines apart, repeats included, in any order.
    first, second = [F.sum(lane.cast("decimal(20,0)")) for lane in row_prints(values)]
    keys = dated.groupBy("source_file", as_missing("omd_id").alias("omd_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(parse_number_text("spot_rate")).alias("spend"),
        F.struct(first.alias("first"), second.alias("second")).alias("print"),
    )
    # One row per file, so the window over them is small.
    turn = Window.orderBy(file_date("source_file"), "source_file")
    files = dated.select("source_file").distinct().select(
        F.col("source_file").alias("_file"), F.lag("source_file").over(turn).alias("_earlier"),
        F.lead("source_file").over(turn).alias("_later"),
    )
    # Each key takes part twice: in its own file's comparison and as what the next file is compared with.
    sides = F.array(
        F.struct(F.when(F.col("_earlier").isNotNull(), F.col("_file")).alias("file"), F.lit(True).alias("now")),
        F.struct(F.col("_later").alias("file"), F.lit(False).alias("now")),
    )
    placed = keys.join(files, F.col("source_file") == F.col("_file")).select(
        "omd_id", "lines", "spend", "print", F.inline(sides)
    ).where("file IS NOT NULL")
    side = lambda c, now: F.max(F.when(F.col("now") == now, F.col(c)))
    both = placed.groupBy("file", "omd_id").agg(
        side("lines", False).alias("before"), side("lines", True).alias("after"),
        side("spend", False).alias("spend_before"), side("spend", True).alias("spend_after"),
        side("print", False).alias("_old"), side("print", True).alias("_new"),
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "dropped").when(
        (F.col("before") != F.col("after")) | (F.col("_old") != F.col("_new")), "changed"
    )
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        F.col("file").alias("source_file"), "omd_id", "change",
        F.coalesce("before", F.lit(0)).alias("lines_before"), F.coalesce("after", F.lit(0)).alias("lines_after"),
        "spend_before", "spend_after",
    )


def delivery_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivered file restated against the delivery before it."""
    return restatements_of(read_table(spark, tables_dir, "airing_log"))
