"""The master is sorted before lifts multiply its airings, and numbered as if it were sorted afterwards."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtrack.operators import heavy_keys
from airtrack.plans import master
from airtrack.plans.staging import build_staging
from airtrack.sources.deliveries import DELIVERED_COLUMNS


def _tables(spark):
    # Ids, dates, titles and undecodable characters are made up for this test.
    ids = [None, "", "N/A", "A1", "A1", "B^", "B�", "C7"]
    lines = [
        dict.fromkeys(DELIVERED_COLUMNS) | {
            "omd_id": ids[i % 8], "spot_date": [None, "2/3/18", "2/4/18"][i % 3], "network": "NEWS" if i % 5 else None,
            "spot_rate": str(i % 2), "source_file": "log 2019-06-10.csv", "line_no": i + 2, "landed_at": dt.datetime(2019, 6, 10),
        } for i in range(96)
    ]
    text = ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS)
    airing = spark.createDataFrame(lines, f"{text}, source_file string, line_no long, landed_at timestamp_ntz")
    lifts = [(k, str(7 * i % 5), None, "1", "yes" if i % 2 else None, None) for i in range(9) for k in ("A1", None, "B^", "B�")]
    attribution = spark.createDataFrame(
        lifts, "omd_id string, lift_total string, lift_acom string, lift_dna string, Outlier string, Outlier_Category string")
    names = [master.LEGACY_SOURCES.get(n, n) for n in master.MASTER_NAMES if n != "agency_dsc"]
    old = {n: None for n in names if n}
    legacy = spark.createDataFrame([old, old | {"spot_date": "2018-02-03"}], ", ".join(f"`{n}` string" for n in old))
    return airing, attribution, legacy


@pytest.mark.parametrize("heavy_from", [1, 300])
def test_rows_and_numbers_are_those_of_a_sort_after_the_join(spark, monkeypatch, heavy_from):
    monkeypatch.setattr(heavy_keys, "HEAVY_PAIRS", heavy_from)
    monkeypatch.setattr(master, "RUN_ROWS", 5)
    sorted_frames = []
    sort = master.number_in_order
    monkeypatch.setattr(master, "number_in_order", lambda df, *a, **k: sorted_frames.append(df) or sort(df, *a, **k))
    airing, attribution, legacy = _tables(spark)
    got = master.numbered_master(airing, attribution, legacy).collect()
    rows = master.master_from(build_staging(airing, attribution), legacy)
    expected = rows.withColumn("row_number", F.row_number().over(Window.orderBy(*master.chronological_order()))).orderBy("row_number")
    assert got == expected.collect()
    assert [r.row_number for r in got] == list(range(1, len(got) + 1))
    # The 36 lines and 9 lifts without an id make 324 of the rows.
    assert sorted_frames[0].count() < len(got) - 300
