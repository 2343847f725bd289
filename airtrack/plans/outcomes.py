"""Web outcomes set against TV spend: visits, registrations, sign-ups and kit sales.

Each fact is filtered at the scan (site, dates, robot flags), joined to its
small dimensions and reduced to one row per month *before* anything is
joined to anything else: joining raw facts would multiply them.  Dimension
tables are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrack.functions.segments import (
    CORE_BRAND,
    DNA_BRAND,
    MAIN_SITE_ID,
    TV_USER_TYPES,
    VISITS_START,
    is_tv_signup_subchannel,
    is_tv_subchannel,
)
from airtrack.operators.changes import with_percent_change
from airtrack.plans.reports import month_of, monthly_spend_of
from airtrack.plans.master import master_rows
from airtrack.sources.tables import read_table

# Columns whose month-over-month change the monthly grid reports.
MONTHLY_CHANGE_COLUMNS = ("tv_spend", "total_imps", "tv_kits_sold", "tv_signups", "cpk", "cps", "nmuv_tv_visits")

# Output columns of the monthly grid, in report order.
MONTHLY_GRID_COLUMNS = (
    "month_of", "tv_spend", "total_imps", "tv_kits_sold", "tv_signups", "total_orders", "cpo",
    "cpk", "cps", "nmuv_tv_visits", "nmuv_tv_acom_visits", "nmuv_tv_dna_visits", "acom_spend",
    "acom_imps", "dna_spend", "dna_imps", "dual_spend", "dual_imps", "tv_registrations",
    "tv_subscriptions",
)


def _promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "promotions").select("promotionid", "subchannel")


# -- visits ------------------------------------------------------------------------

def valid_visits_of(visits: DataFrame, start: str = VISITS_START) -> DataFrame:
    """Real, non-robot visits since ``start``; a NULL in a tested column drops the row."""
    return visits.where(
        (F.col("visitnumber") != 0)
        & (F.col("spidervisit") == 0)
        & (F.col("servertimemst") >= F.lit(start).cast("timestamp_ntz"))
    )


def valid_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real, non-robot web visits since 2016, all columns unchanged."""
    return valid_visits_of(read_table(spark, tables_dir, "visit_log"))


def reportable_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid main-site visits with a known promotion and complete entry fields.

    The promotion is attached with an inner join on a unique key, so no visit
    is multiplied; the visit fact is never shuffled for it.
    """
    visits = valid_visits_of(read_table(spark, tables_dir, "visit_log")).where(
        (F.col("siteid") == MAIN_SITE_ID)
        & F.col("useragentstring").isNotNull()
        & F.col("entrypagenameid").isNotNull()
        & F.col("entryusertypeid").isNotNull()
    )
    promos = _promotions(spark, tables_dir).withColumnRenamed("promotionid", "_promotionid")
    return visits.join(promos, F.col("firstpromotionid") == F.col("_promotionid"), "inner").drop("_promotionid")


def _tv_visit(traffic_types) -> F.Column:
    return (
        F.col("visitorid").isNotNull()
        & (F.col("bouncedvisit") == 0)
        & F.col("entryusertypeid").isin(*TV_USER_TYPES)
        & F.col("visittraffictype").isin(*traffic_types)
    )


def monthly_visits_of(visits: DataFrame) -> DataFrame:
    """Per month: TV-relevant brand visits in total, core brand and DNA brand (not distinct)."""
    return visits.groupBy(month_of("servertimemst").alias("month_of")).agg(
        F.count_if(F.coalesce(_tv_visit((CORE_BRAND, DNA_BRAND)), F.lit(False))).alias("nmuv_tv_visits"),
        F.count_if(F.coalesce(_tv_visit((CORE_BRAND,)), F.lit(False))).alias("nmuv_tv_acom_visits"),
        F.count_if(F.coalesce(_tv_visit((DNA_BRAND,)), F.lit(False))).alias("nmuv_tv_dna_visits"),
    )


def monthly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly qualifying brand visits from TV-relevant user types."""
    return monthly_visits_of(reportable_visits(spark, tables_dir))


def qualified_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits counted as TV-driven brand visits, with month and sub-channel."""
    v = reportable_visits(spark, tables_dir).where(_tv_visit((CORE_BRAND, DNA_BRAND)))
    return v.select(
        month_of("servertimemst").alias("month_of"), "servertimemst", "visitorid", "entryusertypeid",
        "visittraffictype", "subchannel",
    )


def approx_monthly_unique_visitors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per month among the TV-driven brand visits.

    HyperLogLog++ sketches are merged map-side, so a visitor that holds a
    large share of all visits costs no more than any other; ``rsd`` of 1%
    keeps every month well inside a 5% error.
    """
    return qualified_visits(spark, tables_dir).groupBy("month_of").agg(
        F.approx_count_distinct("visitorid", rsd).cast("double").alias("unique_visitors")
    )


# -- registrations, sign-ups, kits ---------------------------------------------------

def tv_subchannels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each promotion marked TV-driven for registrations and kits, and for sign-ups."""
    p = read_table(spark, tables_dir, "promotions")
    return p.select(
        "promotionid", "subchannel",
        is_tv_subchannel("subchannel").alias("tv_outcome"),
        is_tv_signup_subchannel("subchannel").alias("tv_signup"),
    )


def monthly_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly main-site registrations that came through TV-driven sub-channels."""
    r = read_table(spark, tables_dir, "registrations").where(F.col("registrationsiteid") == MAIN_SITE_ID)
    joined = r.join(_promotions(spark, tables_dir),
                    F.col("externalregistrantpromotionid") == F.col("promotionid"), "inner")
    return joined.groupBy(month_of("registrationdate").alias("month_of")).agg(
        F.count(F.when(is_tv_subchannel("subchannel"), F.col("prospectid"))).alias("tv_registrations")
    )


def new_us_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sign-ups of new-programme, US, typed subscriptions with their promotion's sub-channel."""
    s = read_table(spark, tables_dir, "subscriptions").where(F.col("subscriptiontypeid").isNotNull())
    programs = (
        read_table(spark, tables_dir, "program_groups")
        .where(F.col("programinparentdescription") == "New").select(F.col("programinid").alias("_programinid"))
    )
    countries = (
        read_table(spark, tables_dir, "countries")
        .where(F.col("countrysubregiondescription") == "US").select(F.col("countryid").alias("_countryid"))
    )
    promos = _promotions(spark, tables_dir).withColumnRenamed("promotionid", "_promotionid")
    return (
        s.join(programs, F.col("programinid") == F.col("_programinid"), "inner")
        .join(promos, F.col("promotionid") == F.col("_promotionid"), "inner")
        .join(countries, F.col("countryid") == F.col("_countryid"), "inner")
        .drop("_programinid", "_promotionid", "_countryid")
    )


def qualified_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New US sign-ups with sub-channel, TV flag and billed-through flag."""
    s = new_us_signups(spark, tables_dir)
    return s.select(
        month_of("signupcreatedate").alias("month_of"), "signupcreatedate", "signupquantity",
        "netbillthroughquantity", "promotionid", "subchannel",
        is_tv_signup_subchannel("subchannel").alias("tv_signup"),
        F.coalesce(F.col("netbillthroughquantity") > 0, F.lit(False)).alias("billed"),
    )


def monthly_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly TV-driven new US sign-ups and the part billed through."""
    s = new_us_signups(spark, tables_dir)
    tv = is_tv_signup_subchannel("subchannel")
    return s.groupBy(month_of("signupcreatedate").alias("month_of")).agg(
        F.sum(F.when(tv, F.col("signupquantity"))).alias("tv_signups"),
        F.sum(F.when(tv & (F.col("netbillthroughquantity") > 0), F.col("signupquantity"))).alias("tv_subscriptions"),
    )


def kit_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-site sales joined to promotion, product and reportable-kit SKU.

    A SKU listed twice as reportable yields two rows, as the kit list is
    defined; the SKU list is deduplicated nowhere.
    """
    sales = read_table(spark, tables_dir, "net_sales").where(F.col("siteid") == MAIN_SITE_ID)
    products = (read_table(spark, tables_dir, "products").select(
        F.col("productid").alias("_productid"), "sku"))
    skus = read_table(spark, tables_dir, "reportable_skus").select(F.col("sku").alias("_sku"))
    promos = _promotions(spark, tables_dir).withColumnRenamed("promotionid", "_promotionid")
    return (
        sales.join(promos, F.col("promotionid") == F.col("_promotionid"), "inner")
        .join(products, F.col("productid") == F.col("_productid"), "inner")
        .join(skus, F.col("sku") == F.col("_sku"), "inner")
        .drop("_promotionid", "_productid", "_sku")
    )


def kit_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main-site sales of reportable DNA kits with SKU and sub-channel."""
    k = kit_sales_rows(spark, tables_dir)
    return k.select(
        month_of("ordercreatedate").alias("month_of"), "ordercreatedate", "productid", "sku",
        "promotionid", "subchannel", "netsalesquantity", is_tv_subchannel("subchannel").alias("tv_kit"),
    )


def monthly_kits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net DNA-kit units sold on the main site through TV-driven sub-channels."""
    k = kit_sales_rows(spark, tables_dir)
    return k.groupBy(month_of("ordercreatedate").alias("month_of")).agg(
        F.sum(F.when(is_tv_subchannel("subchannel"), F.col("netsalesquantity"))).alias("tv_kits_sold")
    )


# -- the monthly grid -------------------------------------------------------------------

def monthly_grid_of(visits: DataFrame, spend: DataFrame, kits: DataFrame, signups: DataFrame,
                    registrations: DataFrame) -> DataFrame:
    """Attach the monthly aggregates to the visit months and derive the cost ratios.

    Every input has one row per month, so these joins are between tables of
    a few hundred rows whatever the size of the facts.
    """
    grid = (
        visits.where(F.col("month_of").isNotNull())
        .join(spend, "month_of", "left")
        .join(kits, "month_of", "left")
        .join(signups, "month_of", "left")
        .join(registrations, "month_of", "left")
    )
    spend_d = F.col("tv_spend").cast("double")
    orders = F.col("tv_signups") + F.col("tv_kits_sold")
    grid = grid.withColumn("total_orders", orders).withColumns({
        "cpo": F.try_divide(spend_d, F.col("total_orders").cast("double")),
        "cpk": F.try_divide(spend_d, F.col("tv_kits_sold").cast("double")),
        "cps": F.try_divide(spend_d, F.col("tv_signups").cast("double")),
    })
    return grid.select(*MONTHLY_GRID_COLUMNS)


def monthly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly performance grid: spend and impressions against visits, sign-ups and kits."""
    return monthly_grid_from(spark, tables_dir, master_rows(spark, tables_dir)).orderBy("month_of")


def monthly_grid_from(spark: SparkSession, tables_dir: str, master: DataFrame) -> DataFrame:
    """The monthly grid over a given master (stored or lazily built) and the stored outcome facts."""
    return monthly_grid_of(
        monthly_visits(spark, tables_dir),
        monthly_spend_of(master),
        monthly_kits(spark, tables_dir),
        monthly_signups(spark, tables_dir),
        monthly_registrations(spark, tables_dir),
    )


def monthly_grid_changes_of(grid: DataFrame) -> DataFrame:
    return with_percent_change(grid, "month_of", MONTHLY_CHANGE_COLUMNS).orderBy("month_of")


def monthly_grid_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly grid with month-over-month fractional changes (no change of cost per order)."""
    return monthly_grid_changes_of(monthly_grid_from(spark, tables_dir, master_rows(spark, tables_dir)))


# -- weekly outcomes --------------------------------------------------------------------

def week_start(c: str) -> F.Column:
    """The Monday on or before a date or timestamp."""
    return F.trunc(F.col(c).cast("date"), "week")


def weekly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday-start week with a qualifying visit: TV spend against visits, registrations, sign-ups and kits.

    The weekly counterpart of the monthly grid: each fact is reduced to one
    row per week with the monthly rules (same filters, joins and TV
    sub-channels) before the weekly tables are joined, and cost per visit,
    kit and sign-up divide spend as doubles (NULL on a NULL or zero divisor).
    """
    visits = reportable_visits(spark, tables_dir).groupBy(week_start("servertimemst").alias("calendar_week")).agg(
        F.count_if(F.coalesce(_tv_visit((CORE_BRAND, DNA_BRAND)), F.lit(False))).alias("nmuv_tv_visits"))
    spend = master_rows(spark, tables_dir).groupBy(week_start("calendar_spotdate").alias("calendar_week")).agg(
        F.sum("net_rate").alias("tv_spend"), F.sum("imps_000").alias("total_imps"))
    r = read_table(spark, tables_dir, "registrations").where(F.col("registrationsiteid") == MAIN_SITE_ID)
    regs = (
        r.join(_promotions(spark, tables_dir), F.col("externalregistrantpromotionid") == F.col("promotionid"), "inner")
        .groupBy(week_start("registrationdate").alias("calendar_week"))
        .agg(F.count(F.when(is_tv_subchannel("subchannel"), F.col("prospectid"))).alias("tv_registrations"))
    )
    signups = new_us_signups(spark, tables_dir).groupBy(week_start("signupcreatedate").alias("calendar_week")).agg(
        F.sum(F.when(is_tv_signup_subchannel("subchannel"), F.col("signupquantity"))).alias("tv_signups"))
    kits = kit_sales_rows(spark, tables_dir).groupBy(week_start("ordercreatedate").alias("calendar_week")).agg(
        F.sum(F.when(is_tv_subchannel("subchannel"), F.col("netsalesquantity"))).alias("tv_kits_sold"))
    grid = (
        visits.where(F.col("calendar_week").isNotNull())
        .join(spend, "calendar_week", "left")
        .join(regs, "calendar_week", "left")
        .join(signups, "calendar_week", "left")
        .join(kits, "calendar_week", "left")
    )
    spend_d = F.col("tv_spend").cast("double")
    return grid.select(
        "calendar_week", "tv_spend", "total_imps", "nmuv_tv_visits", "tv_registrations", "tv_signups",
        "tv_kits_sold",
        F.try_divide(spend_d, F.col("nmuv_tv_visits").cast("double")).alias("cost_per_visit"),
        F.try_divide(spend_d, F.col("tv_kits_sold").cast("double")).alias("cpk"),
        F.try_divide(spend_d, F.col("tv_signups").cast("double")).alias("cps"),
    ).orderBy("calendar_week")
