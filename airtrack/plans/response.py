"""Web visits set against single airings: the visits just before and after each one, and the lift they make up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.dates import parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.segments import CORE_BRAND, DNA_BRAND
from airtrack.functions.text import as_missing
from airtrack.operators.time_windows import moment, seconds_of, window_sums
from airtrack.plans.master import build_master
from airtrack.plans.outcomes import qualified_visits
from airtrack.plans.runs import new_run_dir
from airtrack.sources.deliveries import newest_delivery
from airtrack.sources.tables import read_table

# Seconds after an airing in which a visit counts as a response to it.
RESPONSE_WINDOW = 600


def visits_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TV-driven brand visits per second, in total and by brand."""
    brand = lambda name: F.count_if(F.col("visittraffictype") == name)
    return qualified_visits(spark, tables_dir).groupBy(seconds_of(F.col("servertimemst")).alias("second")).agg(
        F.count("*").alias("visits"), brand(CORE_BRAND).alias("core"), brand(DNA_BRAND).alias("dna")
    )


def airing_response(spark: SparkSession, tables_dir: str, window: int = RESPONSE_WINDOW) -> DataFrame:
    """TV-driven brand visits in the ``window`` seconds before and after every airing of the master.

    Repeated visits count each time, and a visit counts for every airing whose window holds it.  An airing without a
    readable date and time has no counts.
    """
    master = build_master(spark, tables_dir).select(
        "row_number", "agency_dsc", "omd_id", moment(F.col("calendar_spotdate"), F.col("spot_starttime")).alias("airing_at")
    ).withColumn("_second", seconds_of(F.col("airing_at")))
    found = window_sums(
        master.select(F.col("_second").alias("second")).distinct(), visits_by_second(spark, tables_dir), ["visits"],
        {"before": (-window, 0), "after": (0, window)},
    )
    return master.join(found, F.col("_second") == F.col("second"), "left").select(
        "row_number", "agency_dsc", "omd_id", "airing_at",
        F.col("before_visits").alias("visits_before"), F.col("after_visits").alias("visits_after"),
        (F.col("after_visits") - F.col("before_visits")).alias("extra_visits"),
    )


LIFTS = {"lift_total": "visits", "lift_acom": "core", "lift_dna": "dna"}


def attribute_visits(airings: DataFrame, visits: DataFrame, window: int = RESPONSE_WINDOW) -> DataFrame:
    """Lift per ``omd_id``: each visit is worth 1, shared among the airings up to ``window`` seconds before it.

    ``airings`` has ``omd_id``, ``second`` and ``weight``, ``visits`` what ``visits_by_second`` gives.  Shares go by
    weight, or are equal where all weights are zero.  An id has no lift if none of its airings has a time.

    An airing's shares are its weight times the sum of visits over the weight on air at each visit, so two rounds of
    window sums give them all: the weight on air for every second with visits, then those quotients for every airing.
    """
    on_air = airings.groupBy("second").agg(F.sum("weight").alias("weight"), F.count("*").alias("airings"))
    shared = visits.join(
        window_sums(visits.select("second"), on_air, ["weight", "airings"], {"air": (1 - window, 1)}), "second"
    ).where("air_airings > 0")
    weighted = F.col("air_weight") > 0
    parts = {}
    for value in LIFTS.values():
        parts[f"{value}_by_weight"] = F.when(weighted, F.col(value) / F.col("air_weight").cast("double")).otherwise(0.0)
        parts[f"{value}_equally"] = F.when(~weighted, F.col(value) / F.col("air_airings")).otherwise(0.0)
    rates = shared.select("second", *LIFTS.values(), *[part.alias(name) for name, part in parts.items()])
    sums = window_sums(on_air.select("second"), rates, [*LIFTS.values(), *parts], {"after": (0, window)})

    def lift(value: str):
        share = F.col("weight").cast("double") * F.col(f"after_{value}_by_weight") + F.col(f"after_{value}_equally")
        # Differences of running sums leave a trace of rounding where there was no visit.
        return F.when(F.col(f"after_{value}") > 0, F.greatest(share, F.lit(0.0))).when(F.col("second").isNotNull(), 0.0)

    # Airings that share id, second and weight have equal shares, so they are counted before the join.
    alike = airings.groupBy("omd_id", "second", "weight").agg(F.count("*").alias("_times"))
    return alike.join(sums.withColumnRenamed("second", "_at"), F.col("second") == F.col("_at"), "left").groupBy("omd_id").agg(
        *[F.sum(lift(value) * F.col("_times")).alias(name) for name, value in LIFTS.items()]
    )


def build_attribution(spark: SparkSession, tables_dir: str, window: int = RESPONSE_WINDOW) -> DataFrame:
    """Make the newest delivery's attribution file from web visits, for when none is delivered.

    The file is written as ``attribution.parquet`` in a new folder of the publish root, with the columns of a delivered
    one and empty outlier columns, so staging can read it; ``exact_`` columns beside them keep the unrounded lifts.
    """
    weight = F.greatest(F.coalesce(parse_number_text("imps_000"), F.lit(0)), F.lit(0)).cast("decimal(15,5)")
    airings = newest_delivery(read_table(spark, tables_dir, "airing_log")).select(
        as_missing("omd_id").alias("omd_id"),
        seconds_of(moment(parse_date_text("calendar_spotdate"), F.col("spot_starttime"))).alias("second"),
        weight.alias("weight"),
    )
    lifts = attribute_visits(airings, visits_by_second(spark, tables_dir), window)
    path = f"{new_run_dir(spark, 'attribution')}/attribution.parquet"
    lifts.select(
        "omd_id", *[F.col(c).cast("decimal(15,5)").cast("string").alias(c) for c in LIFTS],
        F.lit(None).cast("string").alias("Outlier"), F.lit(None).cast("string").alias("Outlier_Category"),
        F.lit("built from web visits").alias("source_file"), *[F.col(c).alias(f"exact_{c}") for c in LIFTS],
    ).write.parquet(path)
    return spark.read.parquet(path).select("omd_id", *[F.col(f"exact_{c}").alias(c) for c in LIFTS])
