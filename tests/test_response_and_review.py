"""Visits credited to airings, comparisons of deliveries and the review of daily totals, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airtrack.operators.time_windows import window_sums
from airtrack.plans.checks import review_of
from airtrack.plans.loading import content_check_of
from airtrack.plans.response import attribute_visits, build_attribution
from airtrack.plans.restatements import restatements_of
from airtrack.plans.staging import build_staging
from airtrack.sources.deliveries import DELIVERED_COLUMNS


def test_window_sums_equal_plain_sums_over_day_borders(spark):
    draw = random.Random(4)
    near = lambda: draw.choice([0, 86_400, -86_400, 5 * 86_400]) + draw.randrange(-700, 700)
    points, events = sorted({near() for _ in range(200)}), [(near(), draw.randrange(5)) for _ in range(500)]
    windows = {"before": (-600, 0), "after": (0, 600), "wide": (-100_000, 90_000)}
    got = window_sums(
        spark.createDataFrame([(p,) for p in points] + [(None,)], "second long"),
        spark.createDataFrame(events + [(None, 1)], "second long, n long"), ["n"], windows,
    ).collect()
    assert sorted(r.second for r in got) == points
    for r in got:
        for name, (since, upto) in windows.items():
            assert r[f"{name}_n"] == sum(n for s, n in events if r.second + since <= s < r.second + upto)


def test_each_visit_is_shared_among_the_airings_before_it(spark):
    draw = random.Random(6)
    airings = [(draw.choice(["a", "b", None, "c"]), draw.choice([None, *range(0, 3000, 97)]), draw.choice([0, 0, 1, 2.5])) for _ in range(60)]
    airings += [("never", None, 1), ("late", 10**6, 1), airings[0]]
    visits = [(s, n, n // 2, n - n // 2) for s, n in {draw.randrange(4000): draw.randrange(1, 4) for _ in range(300)}.items()]
    expected = {k: [0.0] * 3 if any(s is not None for j, s, _ in airings if j == k) else [None] * 3 for k, _, _ in airings}
    for second, *counts in visits:
        on_air = [(k, w) for k, s, w in airings if s is not None and s <= second < s + 600]
        total = sum(w for _, w in on_air)
        for k, w in on_air:
            for place, n in enumerate(counts):
                expected[k][place] += n * (w / total if total else 1 / len(on_air))
    got = attribute_visits(
        spark.createDataFrame(airings and [(k, s, float(w)) for k, s, w in airings], "omd_id string, second long, weight double")
        .withColumn("weight", F.col("weight").cast("decimal(15,5)")),
        spark.createDataFrame(visits, "second long, visits long, core long, dna long"),
    ).collect()
    assert {r.omd_id: [v if v is None else pytest.approx(v) for v in r[1:]] for r in got} == expected


def test_a_built_attribution_file_can_be_staged(spark, data_root):
    tables = f"{data_root}/sf0.001"
    lifts = build_attribution(spark, tables)
    path = lifts.inputFiles()[0].rsplit("/", 1)[0]
    staged = build_staging(spark.read.parquet(f"{tables}/airing_log.parquet"), spark.read.parquet(path))
    assert staged.where("lift_total IS NOT NULL").count() > 0 and staged.where("outlier IS NOT NULL").count() == 0


def _log(spark, lines):
    rows = [(*(line.get(c) for c in DELIVERED_COLUMNS), f"Log {day}.csv", i) for i, (day, line) in enumerate(lines)]
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS) + ", source_file string, line_no long")


def test_restatements_see_values_and_repeats_but_not_formats(spark):
    old, new = "2019-06-03", "2019-06-10"
    lines = [
        (old, {"omd_id": "format", "spot_date": "6/1/19", "spot_rate": "1,000"}),
        (new, {"omd_id": "format", "spot_date": "2019-06-01", "spot_rate": "1000.00", "isci": ""}),
        (old, {"omd_id": "moved", "isci": "x"}), (new, {"omd_id": "moved", "spot": "x"}),
        (old, {"omd_id": "twice", "spot_rate": "5"}), (new, {"omd_id": "twice", "spot_rate": "5"}), (new, {"omd_id": "twice", "spot_rate": "5"}),
        (old, {"omd_id": "N/A", "spot_rate": "7"}), (new, {"omd_id": "new"}), (new, {"omd_id": "format "}),
        (new, {"omd_id": "pair", "isci": "1"}), (new, {"omd_id": "pair", "isci": "2"}),
        (old, {"omd_id": "pair", "isci": "2"}), (old, {"omd_id": "pair", "isci": "1"}),
    ]
    got = {(r.omd_id, r.change, r.lines_before, r.lines_after, r.spend_before and int(r.spend_before), r.spend_after and int(r.spend_after))
           for r in restatements_of(_log(spark, lines)).collect()}
    assert got == {
        ("moved", "changed", 1, 1, None, None), ("twice", "changed", 1, 2, 5, 10), (None, "dropped", 1, 0, 7, None),
        ("new", "added", 0, 1, None, None), ("format ", "added", 0, 1, None, None),
    }


def test_the_usual_is_the_median_of_the_same_weekdays_there_are(spark):
    last = dt.date(2019, 6, 10)
    earlier = {7: 10, 14: 30, 28: 20, 56: 100, 70: 10_000, 8: 10_000}
    rows = [(last, 50, 50, 12), *[(last - dt.timedelta(days=d), n, n, n) for d, n in earlier.items()]]
    totals = spark.createDataFrame(rows, "calendar_spotdate date, number_spots long, total_imps_000 long, total_spot_rate long")
    got = {r.calendar_spotdate: r for r in review_of(totals, days=3).collect()}
    assert (got[last].usual_spots, got[last].accepted) == (25.0, False)  # four days; the last total is too low
    assert got[last - dt.timedelta(days=7)].usual_spots == 30.0  # three days
    assert got[last - dt.timedelta(days=8)].usual_spots is None and not got[last - dt.timedelta(days=8)].accepted


def test_one_changed_value_shows_in_staging(spark):
    lines = [("2019-06-10", {"omd_id": str(i), "spot_date": "6/1/19", "spot_rate": "1,000.5", "isci": "x"}) for i in range(4)]
    delivered = _log(spark, lines)
    staged = build_staging(delivered, spark.createDataFrame(
        [("1", "5", "5", "5", "N", None)] * 2, "omd_id string, lift_total string, lift_acom string, lift_dna string, Outlier string, Outlier_Category string"))
    changed = staged.where("line_no <> 3").withColumns({
        "spot_rate": F.when(F.col("line_no") == 1, F.lit(9)).otherwise(F.col("spot_rate")).cast("decimal(15,5)"),
        "isci": F.when(F.col("line_no") != 2, F.col("isci")), "spot": F.when(F.col("line_no") == 0, "old"),
    })
    got = {r.column_name: tuple(r)[1:] for r in content_check_of(delivered, changed).collect()}
    # delivered, held back, lost, altered, unchanged, foreign
    assert got["omd_id"] == got["spot_date"] == (4, 1, 0, 0, 3, 0)
    assert got["spot_rate"] == (4, 1, 0, 1, 2, 0) and got["isci"] == (4, 1, 1, 0, 2, 0) and got["spot"] == (0, 0, 0, 0, 0, 1)
