"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def id_remainder(id_col: str, modulus: int):
    """crc32 of an id written as text, modulo ``modulus``: splits rows for training and holding out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of up to ``per_class`` documents of each label value, chosen by a hash of the id.

    Bounded by ``per_class`` rows a label and ``max_bytes`` a text, so a model can be fitted on the driver.
    Rows whose label or id is null are left out.  The choice is made on ids alone: hashes low enough for about twice
    the wanted number are ranked, so no task ranks a whole label.  The chosen ids are few, so they are broadcast
    and the texts are read without a shuffle.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label).alias("_label"))
    turn = Window.partitionBy("_label").orderBy("_hash", "_id")
    sizes = known.groupBy("_label").agg(F.count("*").alias("_rows"))  # a row a class; the sample holds more of each
    low = known.withColumn("_hash", F.xxhash64("_id")).join(F.broadcast(sizes), "_label")
    low = low.where(F.col("_hash") < (2.0 * per_class + 100) / F.col("_rows") * 2.0**64 - 2.0**63)
    chosen = low.withColumn("_turn", F.row_number().over(turn)).where(F.col("_turn") <= per_class)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where(
        F.octet_length("_text").between(1, max_bytes)
    )
    return texts.join(F.broadcast(chosen), "_id").select(
        F.col("_text").alias("text"), F.col("_label").alias("label")
    )
