"""Properties checked against brute-force Python versions on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtrack.functions.dates import parse_date_text
from airtrack.functions.numbers import parse_number_text
from airtrack.functions.segments import is_drtv, is_ntv
from airtrack.plans import checks, master


def python_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})", s)
    try:
        if m:
            y = int(m.group(3))
            if len(m.group(3)) == 2:
                y += 1900 if y >= 69 else 2000
            return dt.date(y, int(m.group(1)), int(m.group(2)))
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None
    return None


def python_number(s):
    if s is None:
        return None
    t = s.replace(",", "")
    if not re.fullmatch(r"-?\d+(\.\d+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if d.adjusted() < 10 else None


date_text = st.one_of(
    st.none(),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["17", "99", "68", "69", "00", "2017", "1999", "0999", "7"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["", "N/A", "TBD", " 9/4/17", "9/4/17 ", "2019-6-1", "09/04/17"]),
)

number_text = st.one_of(
    st.none(),
    st.builds(lambda sign, a, b: f"{sign}{a:,}{b}", st.sampled_from(["", "-", "+"]), st.integers(0, 10**12),
              st.sampled_from(["", ".5", ".123456", ".0000049", ".000005", ".", "e3"])),
    st.sampled_from(["", "N/A", "1..2", ",", "12,5", " 5", "5 "]),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=60))
def test_date_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date_text("v")).collect()]
    assert got == [python_date(v) for v in values]


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=60))
def test_number_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number_text("v")).collect()]
    assert got == [python_number(v) for v in values]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["fixed", "Fixed", "DR", "dr", "DR ", "Bonus", None, "FIXED"]),
                          st.sampled_from(["National Cable", "National Broadcast", "Syndication", "national cable",
                                           None, "National Cable "])), min_size=1, max_size=40))
def test_segments_never_overlap(spark, pairs):
    df = spark.createDataFrame(pairs, "c string, n string")
    both = df.where(F.coalesce(is_ntv("c", "n"), F.lit(False)) & F.coalesce(is_drtv("c", "n"), F.lit(False)))
    assert both.count() == 0


def test_master_rows_add_up_and_rerun_is_stable(spark, data_root):
    tables = f"{data_root}/odd"
    first = master.build_master(spark, tables)
    staged = checks.staging_refresh(spark, tables).count()
    legacy = spark.read.parquet(f"{tables}/legacy_log.parquet").count()
    rows = first.collect()
    assert len(rows) == staged + legacy
    again = master.build_master(spark, tables).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)


def test_rule_counts_partition_the_rows(spark, data_root):
    for r in checks.rule_suite_v2(spark, f"{data_root}/odd").collect():
        assert r["valid"] + r["blanks"] + r["errors"] == r["rows"] and r["valid"] >= 0


rule_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", ":30", ":300", ":45", "30", "U", "USA", "xU", "PE", "P", "National Cable ",
                     "national cable", "8:00:00 PM", "8:00:00 PMx", "12:5:00 AM", "20:14:05", "9/4/17", "9/4/2017",
                     "2017-09-04", "1,234.5", ",5", "-3", "N/A", "DNA", "Dna", "Syndication", "small", "C", "Z"]),
    st.text(alphabet="0123456789:/APM ,.-USNCDa", max_size=12),
)


@SETTINGS
@given(st.lists(rule_text, min_size=1, max_size=50))
def test_rule_counts_match_python_prefix_matching(spark, values):
    from airtrack.operators.quality import CURRENT_RULES, rule_counts

    columns = sorted({r.column for r in CURRENT_RULES})
    df = spark.createDataFrame([tuple(v for _ in columns) for v in values],
                               ", ".join(f"{c} string" for c in columns))
    got = {r["column_name"]: (r["blanks"], r["errors"]) for r in rule_counts(df, CURRENT_RULES).collect()}
    for rule in CURRENT_RULES:
        blanks = sum(1 for v in values if v is None or v == "")
        errors = sum(
            1 for v in values
            if v not in (None, "")
            and not re.match(rule.pattern, v.replace(",", "") if rule.ignore_commas else v, re.ASCII)
        )
        assert got[rule.column] == (blanks, errors), rule.column
