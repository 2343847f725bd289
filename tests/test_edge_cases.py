"""Small hand-built inputs with the awkward cases: NULLs, blanks, repeats, bad text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtrack.functions.dates import parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.segments import is_drtv, is_ntv, is_tv_signup_subchannel, is_tv_subchannel
from airtrack.functions.text import strip_title_chars
from airtrack.operators.changes import with_percent_change
from airtrack.operators.quality import CURRENT_RULES, EARLIER_RULES, FormatRule, repeated_keys, rule_counts, rule_violations
from airtrack.plans.master import finish_master
from airtrack.plans.outcomes import monthly_grid_of
from airtrack.plans.reports import daypart_code, daypart_spend, weekly_grid_of, weekly_lift
from airtrack.plans.staging import attach_lift


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_repeated_keys_counts_surplus_and_groups_nulls(spark):
    df = _one_col(spark, ["a", "a", None, None, "b", "a"], "k")
    got = {r["k"]: (r["occurrences"], r["surplus"]) for r in repeated_keys(df, "k").collect()}
    assert got == {"a": (3, 2), None: (2, 1)}


def test_format_rule_blanks_errors_and_positions(spark):
    df = spark.createDataFrame(
        [(i, v) for i, v in enumerate(["U", "USA", "xU", "", None, " "])], "pos long, buy_type string")
    rule = FormatRule("buy_type", "(U|S|PE)")
    r = rule_counts(df, [rule]).first()
    assert (r["rows"], r["blanks"], r["errors"], r["valid"]) == (6, 2, 2, 2)
    bad = sorted(x["pos"] for x in rule_violations(df, [rule], keep_cols=["pos"]).collect())
    assert bad == [2, 5]


def test_spot_length_rules_differ_between_suites(spark):
    df = _one_col(spark, [":60", ":300", ":45"], "spotlength")
    current = [r for r in CURRENT_RULES if r.column == "spotlength"]
    earlier = [r for r in EARLIER_RULES if r.column == "spotlength"]
    errors = lambda rules: [x["v"] for x in rule_violations(df.withColumn("v", F.col("spotlength")), rules,
                                                             keep_cols=["v"]).collect()]
    assert errors(current) == [":45"]
    assert sorted(errors(earlier)) == [":45", ":60"]


def test_numeric_rule_checks_text_without_commas(spark):
    df = _one_col(spark, ["5", "5.0", "12", "-3.0", "1..2", "1,234.5", "N/A"], "spot_rate")
    rule = [r for r in CURRENT_RULES if r.column == "spot_rate"]
    bad = [x["spot_rate"] for x in rule_violations(df, rule, keep_cols=["spot_rate"]).collect()]
    assert sorted(bad) == ["-3.0", "N/A"]


def test_number_text_parsing(spark):
    df = _one_col(spark, ["1,234.5", "N/A", "", None, "12,500.00", "5", "1.0000049", "1.000005", "+5", "1e3"])
    got = [r[0] for r in df.select(parse_number_text("v")).collect()]
    assert got == [Decimal("1234.50000"), None, None, None, Decimal("12500.00000"), Decimal("5.00000"),
                   Decimal("1.00000"), Decimal("1.00001"), None, None]


def test_date_text_parsing(spark):
    df = _one_col(spark, ["9/4/17", "9/4/2017", "9/4/99", "2/30/2017", "2019-06-10", " 9/4/17", "TBD",
                          "N/A", "", "2/29/72", "12/31/68", "13/1/17", "2019-6-10"])
    got = [r[0] for r in df.select(parse_date_text("v")).collect()]
    assert got == [dt.date(2017, 9, 4), dt.date(2017, 9, 4), dt.date(1999, 9, 4), None, dt.date(2019, 6, 10),
                   None, None, None, None, dt.date(1972, 2, 29), dt.date(2068, 12, 31), None, None]


def test_title_cleaning_removes_only_three_characters_and_is_idempotent(spark):
    # Made-up titles with an apostrophe, a replacement character, a caret and other punctuation.
    titles = ["Dad's", "A�B", "a^b", "“Quoted” – dash é", "'^", "N/A", None, "N'/A", "'"]
    df = _one_col(spark, titles, "t")
    once = df.select(strip_title_chars("t").alias("t"))
    twice = once.select(strip_title_chars("t").alias("t"))
    got = [r[0] for r in once.collect()]
    assert got == ["Dads", "AB", "ab", "“Quoted” – dash é", None, None, None, None, None]
    assert got == [r[0] for r in twice.collect()]


def test_attach_lift_matches_null_keys_and_fans_out(spark):
    left = spark.createDataFrame([("b",), (None,), ("a",)], "omd_id string")
    right = spark.createDataFrame(
        [(None, Decimal(1)), ("a", Decimal(2)), ("a", Decimal(3))],
        "omd_id string, lift_total decimal(15,5)",
    ).select("omd_id", "lift_total", *[F.lit(None).cast(t).alias(c) for c, t in
                                        [("lift_acom", "decimal(15,5)"), ("lift_dna", "decimal(15,5)"),
                                         ("outlier", "string"), ("outlier_category", "string")]])
    got = sorted((r["omd_id"] or "", r["lift_total"]) for r in attach_lift(left, right).collect())
    assert got == [("", Decimal("1.00000")), ("a", Decimal("2.00000")), ("a", Decimal("3.00000")), ("b", None)]


def test_backfill_applies_to_legacy_rows_only(spark):
    df = spark.createDataFrame(
        [("Ocean", Decimal(7), None, "x", None), ("OMD", Decimal(7), None, "y", None)],
        "agency_dsc string, imps_000 decimal(15,5), imps_000_best_available decimal(15,5), "
        "creative_title string, creative_title_uniform string",
    )
    got = {r["agency_dsc"]: r["imps_000_best_available"] for r in finish_master(df).collect()}
    assert got == {"Ocean": Decimal("7.00000"), "OMD": None}


def test_buy_segments(spark):
    df = spark.createDataFrame(
        [("Fixed", "National Cable"), ("DR", "National Cable"), ("dr", "National Cable"), ("dr", "Syndication"),
         ("DR ", "National Cable"), (None, "National Cable"), ("fixed", "National Cable ")],
        "buy_type_category string, c_b_s string")
    got = [(r[0], r[1]) for r in df.select(
        F.coalesce(is_ntv("buy_type_category", "c_b_s"), F.lit(False)),
        F.coalesce(is_drtv("buy_type_category", "c_b_s"), F.lit(False))).collect()]
    assert got == [(True, False), (False, True), (False, False), (True, False), (False, False),
                   (False, False), (False, False)]


def test_weekly_grid_weeks_start_on_monday_after_cutoff(spark):
    days = [dt.date(2017, 8, 31), dt.date(2017, 9, 1), dt.date(2017, 9, 3), dt.date(2017, 9, 4)]
    df = spark.createDataFrame(
        [(d, Decimal(1), Decimal(1), "fixed", "National Cable") for d in days],
        "calendar_spotdate date, net_rate decimal(15,5), imps_000 decimal(15,5), buy_type_category string, "
        "c_b_s string")
    got = {r["calendar_week"]: r["total_tv_spend"] for r in weekly_grid_of(df).collect()}
    assert got == {dt.date(2017, 8, 28): Decimal("2.00000"), dt.date(2017, 9, 4): Decimal("1.00000")}


def test_percent_change_carries_values_forward(spark):
    values = [None, 100, None, 150, 0, 0, 50, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "p int, v long")
    got = [r["v_pct_change"] for r in with_percent_change(df, "p", ["v"]).orderBy("p").collect()]
    assert got == [None, None, 0.0, 0.5, -1.0, None, None, 0.0]


def test_monthly_grid_costs_and_months(spark):
    m1, m2 = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    visits = spark.createDataFrame([(m1, 5, 3, 2)], "month_of date, nmuv_tv_visits long, "
                                   "nmuv_tv_acom_visits long, nmuv_tv_dna_visits long")
    spend_cols = ["total_imps", "acom_spend", "acom_imps", "dna_spend", "dna_imps", "dual_spend", "dual_imps"]
    spend = spark.createDataFrame([(m1, Decimal(100)), (m2, Decimal(50))], "month_of date, tv_spend decimal(25,5)")
    spend = spend.select("*", *[F.lit(None).cast("decimal(25,5)").alias(c) for c in spend_cols])
    kits = spark.createDataFrame([], "month_of date, tv_kits_sold long")
    signups = spark.createDataFrame([(m1, 4, 1)], "month_of date, tv_signups long, tv_subscriptions long")
    regs = spark.createDataFrame([(m1, 9)], "month_of date, tv_registrations long")
    rows = monthly_grid_of(visits, spend, kits, signups, regs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["cps"] == 25.0 and r["total_orders"] is None and r["cpo"] is None and r["cpk"] is None


@pytest.mark.parametrize("sub, outcome, signup", [
    ("Paid Search – Brand", True, True), ("Paid Search - Brand", False, False), ("Direct", True, True),
    ("direct", False, False), ("Direct ", False, False), ("Web Property", False, True), (None, False, False),
])
def test_tv_subchannels(spark, sub, outcome, signup):
    df = spark.createDataFrame([(sub,)], "s string")
    r = df.select(is_tv_subchannel("s"), is_tv_signup_subchannel("s")).first()
    assert (r[0], r[1]) == (outcome, signup)


def test_whole_value_rules_reject_trailing_text(spark):
    df = _one_col(spark, [":30", ":300", ":30 ", "x:30"], "spotlength")
    prefix = FormatRule("spotlength", "(:30|:15)")
    whole = FormatRule("spotlength", "(:30|:15)", whole_value=True)
    assert rule_counts(df, [prefix]).first()["errors"] == 1
    assert rule_counts(df, [whole]).first()["errors"] == 3


def test_daypart_codes_fold_case_and_spaces(spark):
    rows = [("P",), ("p ",), (" P",), ("",), ("  ",), (None,), ("prime",), ("X",)]
    df = spark.createDataFrame(rows, "dp string").select(daypart_code("dp").alias("code"))
    assert [r.code for r in df.collect()] == ["P", "P", "P", None, None, None, "PRIME", "X"]


def test_daypart_spend_adds_up_to_each_weeks_spend(spark, data_root):
    tables = f"{data_root}/odd"
    parts = daypart_spend(spark, tables)
    by_week = parts.groupBy("calendar_week").agg(
        F.sum("spend").alias("spend"), F.sum("spots").alias("spots"), F.sum("spend_share").alias("share")
    )
    weeks = {r.calendar_week: r for r in by_week.collect()}
    lift = {r.calendar_week: r.tv_spend for r in weekly_lift(spark, tables).collect()}
    assert set(weeks) == set(lift)
    for week, r in weeks.items():
        assert r.spend == lift[week]
        if r.spend:
            assert abs(r.share - 1.0) < 1e-9
