"""Picking single rows of a document table without moving texts more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(id_col: str, text_col: str) -> Column:
    """A 128-bit digest of a row's id and text; rows that repeat both share it.  Null counts as absent."""
    return F.md5(F.concat_ws("\x1f", F.col(id_col).cast("string"), F.col(text_col)).cast("binary"))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose ``document_key`` is in ``keys`` (column ``row_key``); one row for each key.

    All columns of ``docs`` are kept, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("_document"), F.col(id_col).alias("_id"), text.alias("_text"))
    tagged = rows.select("_document", document_key("_id", "_text").alias("row_key"))
    kept = tagged.join(keys.select("row_key"), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select("_document.*")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table to a new folder beside the session's checkpoints and read it back.

    Like a checkpoint it cuts the lineage and outlives executors; as Parquet it takes less space and is read by column.
    """
    folder = f"{df.sparkSession.sparkContext.getCheckpointDir().rstrip('/')}/{kind}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
