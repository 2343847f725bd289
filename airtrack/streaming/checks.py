"""Check every delivery as it lands: the 24 format rules per delivered file.

Each micro-batch counts blanks and malformed values per (file, rule) in one
aggregate and writes them as a new folder, recorded once the write has
committed.  A delivery that lands in parts has a folder for each; reading the
results adds them up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrack.operators.quality import CURRENT_RULES, rule_counts
from airtrack.streaming.ingest import delivery_stream, landed_files, new_rows
from airtrack.streaming.versions import pointer_rows, record_version, write_version


def start_delivery_checks(spark: SparkSession, landing: str, schema, checkpoint: str, results: str,
                          rules=CURRENT_RULES, files_per_batch: int = 1) -> StreamingQuery:
    """Start the checks stream; it stops after every landed file has been checked.

    ``schema`` is None for CSV files as delivered.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_rows(spark, results, batch).persist()
        try:
            files = landed_files(batch)
            if files:
                counts = rule_counts(batch, rules, ["source_file"]).drop("_rule_index")
                record_version(spark, results, checkpoint, batch_id, write_version(results, batch_id, counts), inputs=files)
        finally:
            batch.unpersist()

    return (
        delivery_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def delivery_check_results(spark: SparkSession, results: str) -> DataFrame | None:
    """Rule counts of every delivered file, one row per file and rule, over all its parts."""
    pointers = pointer_rows(spark, results)
    if pointers is None:
        return None
    folder = lambda path: F.regexp_extract(path, r"/(v\d+-[0-9a-f]{32})", 1)
    counts = spark.read.parquet(f"{results}/v*").withColumn("_folder", folder(F.col("_metadata.file_path")))
    recorded = counts.join(pointers.select(folder(F.col("path")).alias("_folder")).distinct(), "_folder", "left_semi")
    return recorded.groupBy("source_file", "column_name").agg(
        *[F.sum(c).alias(c) for c in ("rows", "blanks", "errors", "valid")]
    )
