"""Delivered CSV files are read by several tasks each.  All lines are made up for the tests."""

import csv
import random

import pytest

from airtrack.sources.csv_blocks import load_deliveries
from airtrack.sources.deliveries import DELIVERED_COLUMNS


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_over_block_borders_are_read_whole(spark, scratch, tmp_path, small_blocks, line_end):
    draw = random.Random(len(line_end))
    values = [None, "", "a", 'say "x", y', "two\nlines", "\n\n", '"', "é,\r\n", " N/A ", "1,234.50", "\n" + "long, " * 900 + '"\n']
    expected = set()
    for name in ("Spot+Log 100% 2019-06-03.csv", "Spot Log 2019-06-10.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(DELIVERED_COLUMNS)
            for line_no in range(2, 300):
                weights = [30] * 2 + [6] * 8 + [0.05]
                row = draw.choices(values, weights, k=len(DELIVERED_COLUMNS)) if line_no % 50 else [None] * len(DELIVERED_COLUMNS)
                writer.writerow(row)
                if line_no % 40 == 0:
                    out.write(line_end)  # an empty line is no record
                expected.add((*(v or None for v in row), name, line_no))
    loaded = load_deliveries(spark, str(tmp_path), f"{scratch}/loaded-{len(line_end)}")
    assert spark.read.parquet(f"{scratch}/loaded-{len(line_end)}/blocks").count() > 20
    rows = [tuple(r)[:-1] for r in loaded.collect()]
    assert len(rows) == 2 * 298 and set(rows) == expected
