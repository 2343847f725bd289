"""Stream delivered airing files as they land and keep the newest delivery staged.

Deliveries are full snapshots, so the kept rows are *replaced* by a delivery
whose name carries a later date.  A delivery may land as several files, which
belong together.  A file that lands late with an earlier date is read (and checkpointed as seen) but
changes nothing.  Staging is rebuilt once a run has read every landed file, so
a delivery in many parts is staged once.  The stream's checkpoint records which files were read,
so a restarted stream reads only files that arrived since, each once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrack.functions.names import file_date
from airtrack.plans.staging import build_staging
from airtrack.sources.deliveries import FILE_SCHEMA, delivery_lines
from airtrack.streaming.versions import pointer_rows, record_version, write_version


# The landed file that a streamed row was read from.
LANDED_FILE = "_landed_file"


def delivery_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Delivered files under ``landing`` (a folder or glob) as a stream, oldest arrival first.

    They are CSV files as delivered if ``schema`` is None, else Parquet files of ``airing_log`` rows.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("latestFirst", False)
    if schema is None:
        return delivery_lines(reader.format("binaryFile").schema(FILE_SCHEMA).load(landing)).withColumnRenamed("path", LANDED_FILE)
    return reader.schema(schema).parquet(landing).withColumn(LANDED_FILE, F.col("_metadata.file_path"))


def new_rows(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """The rows of landed files that no recorded version holds yet."""
    rows = pointer_rows(spark, root)
    if rows is None:
        return batch
    return batch.join(rows.select(F.explode("inputs").alias(LANDED_FILE)).distinct(), LANDED_FILE, "left_anti")


def landed_files(batch: DataFrame) -> list[str]:
    """Landed files of one micro-batch; their number is bounded by ``files_per_batch``."""
    return [r[0] for r in batch.select(LANDED_FILE).distinct().collect()]


def keep_newest_batch(spark: SparkSession, kept_root: str, stream: str):
    """A ``foreachBatch`` handler that keeps the delivery with the latest name date.

    A delivery may land as several files.  Files with a later name date
    replace what is kept, files with the same one are added to it, older ones
    change nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_rows(spark, kept_root, batch).persist()
        try:
            best_date = batch.agg(F.max(file_date("source_file"))).first()[0]
            parts = kept_parts(spark, kept_root)
            if best_date is None or (parts and best_date < parts[0]["label_date"]):
                return
            rows = batch.where(file_date("source_file") == F.lit(best_date))
            path = write_version(kept_root, batch_id, rows.drop(LANDED_FILE))
            record_version(spark, kept_root, stream, batch_id, path, best_date, landed_files(rows))
        finally:
            batch.unpersist()

    return handle


def kept_parts(spark: SparkSession, kept_root: str) -> list:
    """Recorded parts of the newest delivery: as many as the files it landed in."""
    rows = pointer_rows(spark, kept_root)
    if rows is None:
        return []
    newest = rows.agg(F.max("label_date").alias("label_date"))
    return rows.join(newest, "label_date").select("path", "label_date").collect()


def refresh_staging(attribution: DataFrame) -> Callable[[DataFrame, str], None]:
    """A staging action for ``stage_kept``: the typed, attributed rows are written to the given folder."""

    def stage(kept: DataFrame, path: str) -> None:
        build_staging(kept, attribution).write.mode("errorifexists").parquet(path)

    return stage


def stage_kept(spark: SparkSession, kept_root: str, stage: Callable[[DataFrame, str], None]) -> str | None:
    """Stage the kept delivery unless all of its parts are staged already; returns the new staging folder.

    ``stage`` gets the whole delivery and a folder of its own.  It counts only once it has succeeded, so what failed
    is tried again with the next run.
    """
    parts = kept_parts(spark, kept_root)
    names = sorted(p["path"] for p in parts)
    staged_root = f"{kept_root}/staged"
    done = pointer_rows(spark, staged_root)
    if not parts or (done is not None and not done.where(F.array_sort("inputs") == F.lit(names)).isEmpty()):
        return None
    path = f"{staged_root}/{uuid.uuid4().hex}"
    stage(kept_delivery(spark, kept_root), path)
    record_version(spark, staged_root, kept_root, len(names), path, parts[0]["label_date"], names)
    return path


def start_delivery_ingest(spark: SparkSession, landing: str, schema, checkpoint: str, kept_root: str,
                          available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is read.

    ``schema`` is None for CSV files as delivered.
    """
    writer = (
        delivery_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(keep_newest_batch(spark, kept_root, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_landed(spark: SparkSession, landing: str, schema, checkpoint: str, kept_root: str,
                  stage: Callable[[DataFrame, str], None], files_per_batch: int = 1) -> str | None:
    """Read every file that has landed since the last run, then stage the newest delivery once if it changed."""
    start_delivery_ingest(spark, landing, schema, checkpoint, kept_root, files_per_batch=files_per_batch).awaitTermination()
    return stage_kept(spark, kept_root, stage)


def kept_delivery(spark: SparkSession, kept_root: str) -> DataFrame | None:
    """The delivery rows currently kept, or None before any file has been read.

    A file that landed again, corrected, replaces its earlier version: of each ``source_file`` only the rows with the
    latest ``landed_at`` count.
    """
    parts = kept_parts(spark, kept_root)
    if not parts:
        return None
    rows = spark.read.parquet(*[p["path"] for p in parts])
    latest = rows.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))
    return rows.join(latest, ["source_file", "landed_at"], "left_semi").select(*rows.columns)
