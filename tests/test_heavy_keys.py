"""Joins whose keys repeat on both sides: every pair is made, and not by one task."""

import pytest
from pyspark.sql import functions as F

from airtrack.plans.staging import attach_lift


@pytest.fixture
def shuffled_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_without_id_meet_their_lifts_in_many_tasks(spark, shuffled_joins):
    missing = F.element_at(F.array(F.lit(None), F.lit(""), F.lit("N/A")), (F.col("id") % 3 + 1).cast("int"))
    rows = spark.range(320).select(F.when(F.col("id") < 300, missing).otherwise(F.col("id").cast("string")).alias("omd_id"), "id")
    lifts = spark.range(310).select(
        F.when(F.col("id") >= 300, F.col("id").cast("string")).alias("omd_id"), F.col("id").alias("lift_total"),
        *[F.lit(None).cast("string").alias(c) for c in ("lift_acom", "lift_dna", "outlier", "outlier_category")],
    )
    joined = attach_lift(rows, lifts)
    pairs = joined.groupBy("id").agg(F.count("lift_total").alias("n"), F.countDistinct("lift_total").alias("d")).collect()
    assert {r["id"]: (r["n"], r["d"]) for r in pairs} == {
        k: (300, 300) if k < 300 else (1, 1) if k < 310 else (0, 0) for k in range(320)
    }
    shares = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 300 * 300 + 20 and max(shares) < sum(shares) / 2
