"""The master as a series of published versions, one for each delivery that took over.

A version is written to a folder of its own and counts from the moment that one row in a small pointer table names it.
Readers look the folder up there, so they see the old master or the new one and never a mixture, in any session.
Earlier versions stay readable under their delivery date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.names import file_date
from airtrack.plans.master import MASTER_NAMES, numbered_master
from airtrack.plans.reports import weekly_grid_of
from airtrack.plans.runs import new_run_dir
from airtrack.sources.tables import read_table
from airtrack.streaming.versions import pointer_rows, record_version, write_version

STREAM = "master"


def publish_version(spark: SparkSession, root: str, master: DataFrame, delivery_date) -> bool:
    """Publish ``master`` as the version of a delivery date, unless a later delivery is published already.

    Publishing the same date again replaces its version for readers.
    """
    known = pointer_rows(spark, root)
    latest = None if known is None else known.agg(F.max("label_date")).first()[0]
    if latest is not None and delivery_date < latest:
        return False
    turn = 0 if known is None else known.count()
    record_version(spark, root, STREAM, turn, write_version(root, turn, master), delivery_date)
    return True


def published_master(spark: SparkSession, root: str, delivery_date=None) -> DataFrame | None:
    """The current master, or the version of an earlier delivery date; None if there is none."""
    known = pointer_rows(spark, root)
    if known is None:
        return None
    if delivery_date is not None:
        known = known.where(F.col("label_date") == F.lit(delivery_date))
    last = known.orderBy(F.col("batch_id").desc()).first()
    return None if last is None else spark.read.parquet(last["path"])


def arrivals_of(airing_log: DataFrame) -> list:
    """Delivery dates in order of arrival; one row per delivery comes to the driver, which runs the job for each."""
    landed = airing_log.groupBy(file_date("source_file").alias("date")).agg(F.min("landed_at").alias("landed_at"))
    return [r["date"] for r in landed.where("date IS NOT NULL").orderBy("landed_at", "date").collect()]


def revisions_of(grids: DataFrame) -> DataFrame:
    """Per version and week its totals beside those of the version before.

    ``grids`` has ``place`` (of the version), ``delivery_date``, ``calendar_week``, ``total_tv_spend``, ``total_imps``.
    """
    versions = grids.select("place", "delivery_date").distinct()
    later = grids.select((F.col("place") + 1).alias("place"), "calendar_week", F.col("total_tv_spend").alias("previous_tv_spend"),
                         F.col("total_imps").alias("previous_imps"))
    both = grids.drop("delivery_date").join(later, ["place", "calendar_week"], "full")
    return both.join(versions, "place").select(
        "delivery_date", "calendar_week", "total_tv_spend", "total_imps", "previous_tv_spend", "previous_imps"
    )


def replay_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the master for every delivery in order of arrival, and show how each revised the weeks.

    A delivery that arrives after one with a later date makes no version.  Attribution belongs to the delivery with the
    latest date; the others are staged without lift.
    """
    airing = read_table(spark, tables_dir, "airing_log")
    attribution, legacy = read_table(spark, tables_dir, "attribution"), read_table(spark, tables_dir, "legacy_log")
    root, grids = new_run_dir(spark, "history"), None
    dates = arrivals_of(airing)
    if not dates:
        raise ValueError("no delivered file name holds a YYYY-MM-DD date")
    for delivered in dates:
        known = pointer_rows(spark, root)
        if known is not None and known.agg(F.max("label_date")).first()[0] > delivered:
            continue
        rows = airing.where(file_date("source_file") == F.lit(delivered))
        lifts = attribution if delivered == max(dates) else attribution.limit(0)
        publish_version(spark, root, numbered_master(rows, lifts, legacy), delivered)
    for place, version in enumerate(pointer_rows(spark, root).orderBy("batch_id").collect()):
        grid = weekly_grid_of(published_master(spark, root, version["label_date"]).select(*MASTER_NAMES)).select(
            F.lit(place).alias("place"), F.lit(version["label_date"]).alias("delivery_date"), "calendar_week",
            "total_tv_spend", "total_imps",
        )
        grids = grid if grids is None else grids.unionByName(grid)
    grids.write.parquet(f"{root}/weeks")
    return revisions_of(spark.read.parquet(f"{root}/weeks"))
