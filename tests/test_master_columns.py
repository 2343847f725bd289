"""Where each master column comes from, how long its text may be, and how hand-off files write values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from airtrack.plans.master import conform_current_rows, conform_legacy_rows
from airtrack.plans.runs import csv_ready
from airtrack.plans.staging import staging_refresh
from airtrack.sources.deliveries import write_csv
from airtrack.sources.tables import read_table

# Master columns that the previous agency named differently, and those that it didn't deliver.
LEGACY_NAMES = {
    "omd_id": "id", "program_starttime": "property_starttime", "program_endtime": "property_endtime",
    "quarter": "broadcast_quarter", "broadcast_dow": "dow", "repeat": "broadcast_rerun", "net_rate": "net_spend",
    "rate": "spend",
}
NOT_IN_LEGACY = """program_aired paid_unit pod_position grps_live_sd imps_000_live_sd grps_actual_c3 imps_000_actual_c3
feed live_telecast genre_program genre_network creative_title_uniform grps_best_available imps_000_best_available
lift_total lift_acom lift_dna outlier outlier_category""".split()
CURRENT_NAMES = {"broadcast_week": "week_of", "broadcast_month": "month", "net_rate": "spot_rate"}
NOT_IN_CURRENT = ["rate", "full_rate"]

# Longest text by master column, for rows of the previous agency; creative_campaign is kept whole.
LONGEST = {
    5: "spot",
    10: "adu broadcast_year",
    15: "dp spotlength quarter",
    50: """program_starttime program_endtime buy_type spot_starttime c_b_s isci daypart airing_type isci_adjusted
        broadcast_dow product message media_schedule repeat funded_by""",
    100: "wdytya_premiere calendar_dow",
    150: "buy_type_category network_tier",
    200: "creative_title celebrity",
    250: "omd_id network property uniform_network",
    400: "creative_campaign",
}


def _marked(spark, schema):
    """One made-up row whose every value tells its column."""
    def mark(i, kind):
        return {"string": f"t{i}", "date": dt.date(2018, 1, 1) + dt.timedelta(i)}.get(kind, Decimal(i))

    fields = [(f.name, f.dataType.simpleString()) for f in schema if f.dataType.simpleString() in ("string", "date") or "decimal" in f.dataType.simpleString()]
    row = {name: mark(i, kind) for i, (name, kind) in enumerate(fields)}
    return row, spark.createDataFrame([tuple(row.values())], ", ".join(f"`{n}` {k}" for n, k in fields))


def _check(conformed, row, agency, names, absent):
    got = conformed.first().asDict()
    assert len(got) == 64 and got.pop("agency_dsc") == agency
    assert got == {c: None if c in absent else row[names.get(c, c)] for c in got}


def test_each_master_column_has_its_source(spark, data_root):
    tables = f"{data_root}/sf0.001"
    row, legacy = _marked(spark, read_table(spark, tables, "legacy_log").schema)
    _check(conform_legacy_rows(legacy), row, "Ocean", LEGACY_NAMES, NOT_IN_LEGACY)
    row, staging = _marked(spark, staging_refresh(spark, tables).schema)
    _check(conform_current_rows(staging), row, "OMD", CURRENT_NAMES, NOT_IN_CURRENT)


def test_legacy_text_is_cut_to_the_declared_length(spark, data_root):
    legacy = read_table(spark, f"{data_root}/sf0.001", "legacy_log").limit(1)
    texts = {f.name: F.lit("x" * 400) for f in legacy.schema if f.dataType.simpleString() == "string"}
    got = conform_legacy_rows(legacy.withColumns(texts)).first().asDict()
    lengths = {c: len(v) for c, v in got.items() if isinstance(v, str) and c != "agency_dsc"}
    assert lengths == {c: n for n, columns in LONGEST.items() for c in columns.split()}


def test_hand_off_files_have_six_decimals_and_month_first_dates(spark, scratch):
    rows = [("a", Decimal("12.5"), dt.date(2018, 3, 9)), ("b", Decimal("-0.00001"), None), ("c", None, dt.date(2018, 12, 31))]
    table = spark.createDataFrame(rows, "omd_id string, spot_rate decimal(15,5), spot_date date").coalesce(1)
    write_csv(csv_ready(table), f"{scratch}/hand-off")
    assert [r.value for r in spark.read.text(f"{scratch}/hand-off").collect()] == [
        "omd_id,spot_rate,spot_date", "a,12.500000,03/09/2018", "b,-0.000010,", "c,,12/31/2018",
    ]
