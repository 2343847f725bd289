"""Versioned result folders written by streaming sinks.

A micro-batch never changes what an earlier batch wrote: it writes a new,
uniquely named folder and, once all that follows from it has succeeded,
appends one row naming it to a small pointer table.  The row also names the
stream (by its checkpoint folder), the batch and the files that were read, so
a replayed batch does nothing, and another stream's batches are not mistaken
for it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_versions"

POINTER_SCHEMA = (
    "stream string, batch_id long, recorded_at timestamp, path string, label_date date, inputs array<string>"
)

# Error conditions meaning that no version has been recorded yet.
_NOTHING_RECORDED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def pointer_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """The pointer table's rows, or None before the first version is recorded."""
    try:
        return spark.read.parquet(f"{root}/{POINTER}")
    except AnalysisException as exc:
        if exc.getCondition() in _NOTHING_RECORDED:
            return None
        raise


def batch_done(spark: SparkSession, root: str, stream: str, batch_id: int) -> bool:
    """Whether this batch of this stream has been recorded."""
    rows = pointer_rows(spark, root)
    same = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
    return rows is not None and not rows.where(same).isEmpty()


def write_version(root: str, batch_id: int, df: DataFrame) -> str:
    """Write ``df`` as a new folder, which nobody reads before it is recorded."""
    path = f"{root}/v{batch_id:08d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def record_version(spark: SparkSession, root: str, stream: str, batch_id: int, path: str, label_date=None,
                   inputs=()) -> None:
    """Make a written folder count."""
    row = (stream, batch_id, dt.datetime.now(), path, label_date, list(inputs))
    spark.createDataFrame([row], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{POINTER}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The version recorded last."""
    rows = pointer_rows(spark, root)
    if rows is None:
        return None
    last = rows.orderBy(F.col("recorded_at").desc(), F.col("batch_id").desc()).first()
    return spark.read.parquet(last["path"])
