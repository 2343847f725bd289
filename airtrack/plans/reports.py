"""Spend reports over the master: weekly segment grid, monthly spend, lift and network spend.

All of them aggregate the master's rows without its chronological number,
so each is one scan of staging and legacy history, one partial aggregate per
task and one small final aggregate; Catalyst prunes the master to the few
columns each report reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrack.functions.segments import (
    MESSAGES,
    WEEKLY_GRID_START,
    is_drtv,
    is_monthly_drtv,
    is_monthly_ntv,
    is_ntv,
)
from airtrack.operators.changes import with_percent_change
from airtrack.plans.master import master_rows

# Columns whose week-over-week change the weekly grid reports.
WEEKLY_CHANGE_COLUMNS = ("ntv_spend", "drtv_spend", "ntv_imps", "drtv_imps")


def _sum_if(condition: Column, value: str) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds; NULL when none qualifies."""
    return F.sum(F.when(condition, F.col(value)))


def week_of(c: str) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.col(c), "week")


def month_of(c: str) -> Column:
    """The first day of a date's (or timestamp's) month, as a date."""
    return F.trunc(F.col(c).cast("date"), "month")


def weekly_grid_of(master: DataFrame, start: str = WEEKLY_GRID_START) -> DataFrame:
    """Weekly TV spend and impressions, in total and per NTV / DRTV segment."""
    ntv = is_ntv("buy_type_category", "c_b_s")
    drtv = is_drtv("buy_type_category", "c_b_s")
    return (
        master.where(F.col("calendar_spotdate") >= F.lit(start).cast("date"))
        .groupBy(week_of("calendar_spotdate").alias("calendar_week"))
        .agg(
            F.sum("net_rate").alias("total_tv_spend"),
            F.sum("imps_000").alias("total_imps"),
            _sum_if(ntv, "net_rate").alias("ntv_spend"),
            _sum_if(drtv, "net_rate").alias("drtv_spend"),
            _sum_if(ntv, "imps_000").alias("ntv_imps"),
            _sum_if(drtv, "imps_000").alias("drtv_imps"),
        )
    )


def weekly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly segment grid from the master, from the grid's start date on."""
    return weekly_grid_of(master_rows(spark, tables_dir)).orderBy("calendar_week")


def weekly_grid_changes_of(grid: DataFrame) -> DataFrame:
    return with_percent_change(grid, "calendar_week", WEEKLY_CHANGE_COLUMNS).orderBy("calendar_week")


def weekly_grid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly grid with week-over-week fractional change of segment spend and impressions."""
    return weekly_grid_changes_of(weekly_grid_of(master_rows(spark, tables_dir)))


def monthly_spend_of(master: DataFrame) -> DataFrame:
    """Monthly spend and impressions: totals, per message, and per monthly buy rule."""
    aggs = [F.sum("net_rate").alias("tv_spend"), F.sum("imps_000").alias("total_imps")]
    for msg in MESSAGES:
        is_msg = F.col("message") == msg
        aggs += [_sum_if(is_msg, "net_rate").alias(f"{msg.lower()}_spend"),
                 _sum_if(is_msg, "imps_000").alias(f"{msg.lower()}_imps")]
    ntv, drtv = is_monthly_ntv("buy_type_category"), is_monthly_drtv("buy_type_category")
    aggs += [
        _sum_if(ntv, "net_rate").alias("ntv_spend"), _sum_if(drtv, "net_rate").alias("drtv_spend"),
        _sum_if(ntv, "imps_000").alias("ntv_imps"), _sum_if(drtv, "imps_000").alias("drtv_imps"),
    ]
    return master.groupBy(month_of("calendar_spotdate").alias("month_of")).agg(*aggs)


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly TV spend and impressions over all master rows."""
    return monthly_spend_of(master_rows(spark, tables_dir))


def weekly_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: TV spend against attributed lift, and spend per attributed visit."""
    m = master_rows(spark, tables_dir).where(F.col("calendar_spotdate").isNotNull())
    g = m.groupBy(week_of("calendar_spotdate").alias("calendar_week")).agg(
        F.sum("net_rate").alias("tv_spend"),
        F.sum("lift_total").alias("lift_total"),
        F.sum("lift_acom").alias("lift_acom"),
        F.sum("lift_dna").alias("lift_dna"),
    )
    return g.withColumn(
        "spend_per_lift", F.try_divide(F.col("tv_spend").cast("double"), F.col("lift_total").cast("double"))
    )


def network_weekly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network and week: airings, spend and impressions in the master."""
    m = master_rows(spark, tables_dir).where(F.col("calendar_spotdate").isNotNull())
    return m.groupBy("uniform_network", week_of("calendar_spotdate").alias("calendar_week")).agg(
        F.count(F.lit(1)).alias("spots"),
        F.sum("net_rate").alias("spend"),
        F.sum("imps_000").alias("imps"),
    )


def creative_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creative title and month: airings, spend, impressions and attributed lift.

    Titles are the master's cleaned ``creative_title`` (legacy rows have no
    uniform title); NULL titles and NULL months form their own groups.
    ``spend_per_lift`` divides spend by total lift as a double, NULL on a
    NULL or zero lift.
    """
    g = master_rows(spark, tables_dir).groupBy(
        "creative_title", month_of("calendar_spotdate").alias("month_of")
    ).agg(
        F.count(F.lit(1)).alias("spots"),
        F.sum("net_rate").alias("tv_spend"),
        F.sum("imps_000").alias("total_imps"),
        F.sum("lift_total").alias("lift_total"),
    )
    return g.withColumn(
        "spend_per_lift", F.try_divide(F.col("tv_spend").cast("double"), F.col("lift_total").cast("double"))
    )


def daypart_code(c: str) -> Column:
    """A daypart code as buyers compare it: trimmed and upper-cased, blank as NULL."""
    code = F.upper(F.trim(F.col(c)))
    return F.when(code != "", code)


def daypart_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daypart code and week: airings, spend, impressions, lift and the code's share of the week's spend.

    Codes are normalised with ``daypart_code`` so ``dr``/``P `` fall in with
    their upper-case forms; malformed codes keep their own group rather than
    being dropped, so the week's rows always add up to its total spend.
    Rows without a calendar date are left out, as in the other weekly reports.
    The share is computed over the aggregated rows (a few per week), so its
    window shuffles only the small result, never the airings.
    """
    m = master_rows(spark, tables_dir).where(F.col("calendar_spotdate").isNotNull())
    g = m.groupBy(daypart_code("dp").alias("daypart_code"), week_of("calendar_spotdate").alias("calendar_week")).agg(
        F.count(F.lit(1)).alias("spots"),
        F.sum("net_rate").alias("spend"),
        F.sum("imps_000").alias("imps"),
        F.sum("lift_total").alias("lift_total"),
    )
    week_spend = F.sum(F.col("spend").cast("double")).over(Window.partitionBy("calendar_week"))
    return g.select(
        "daypart_code",
        "calendar_week",
        "spots",
        "spend",
        "imps",
        "lift_total",
        F.try_divide(F.col("spend").cast("double"), F.col("lift_total").cast("double")).alias("spend_per_lift"),
        F.try_divide(F.col("spend").cast("double"), week_spend).alias("spend_share"),
    )
