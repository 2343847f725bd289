"""Monthly TV-driven visit counts maintained while visits stream in.

Visits may arrive in any time order and arbitrarily late, so the stream
keeps a running aggregate per month in its state store with no watermark:
no row is ever dropped for lateness, and the state holds one entry per
month, which stays small however many visits arrive.  Each micro-batch
emits the complete (small) table of months, written as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrack.functions.segments import MAIN_SITE_ID
from airtrack.plans.outcomes import monthly_visits_of, valid_visits_of
from airtrack.streaming.versions import batch_done, read_current, record_version, write_version


def reportable_visit_stream(visits: DataFrame, promotions: DataFrame) -> DataFrame:
    """Streaming form of the reportable visits: same filters, promotion joined from a static table."""
    v = valid_visits_of(visits).where(
        (F.col("siteid") == MAIN_SITE_ID)
        & F.col("useragentstring").isNotNull()
        & F.col("entrypagenameid").isNotNull()
        & F.col("entryusertypeid").isNotNull()
    )
    promos = promotions.select(F.col("promotionid").alias("_promotionid"), "subchannel")
    return v.join(promos, F.col("firstpromotionid") == F.col("_promotionid"), "inner").drop("_promotionid")


def start_monthly_visits(spark: SparkSession, landing: str, schema, promotions: DataFrame, checkpoint: str,
                         result_root: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; it stops after reading every visit file that has landed."""
    visits = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    counts = monthly_visits_of(reportable_visit_stream(visits, promotions))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch_done(spark, result_root, checkpoint, batch_id):
            record_version(spark, result_root, checkpoint, batch_id, write_version(result_root, batch_id, batch))

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_monthly_visits(spark: SparkSession, result_root: str) -> DataFrame | None:
    return read_current(spark, result_root)
