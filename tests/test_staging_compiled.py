"""Staging parses some 60 columns of every line, so this must run as compiled code."""

from __future__ import annotations

import datetime as dt
import re

from airtrack.plans.staging import typed_rows
from airtrack.sources.deliveries import DELIVERED_COLUMNS

# The JVM never compiles a method with more bytes than this.
LONGEST_COMPILED = 8000


def test_no_parsing_method_is_too_long_to_be_compiled(spark, capsys):
    # The undecodable character and the impossible date are made up for this test.
    line = {c: None for c in DELIVERED_COLUMNS} | {
        "omd_id": "A1", "spot_date": "2/3/71", "creative_title": "It's \ufffdn", "spot_rate": "1,250.5",
        "source_file": "log 2019-06-10.csv", "line_no": 2, "landed_at": dt.datetime(2019, 6, 10),
    }
    schema = ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS) + ", source_file string, line_no long, landed_at timestamp_ntz"
    rows = typed_rows(spark.createDataFrame([line, line | {"line_no": 3, "month": "2/30/2018"}], schema))
    staged = rows.collect()
    assert [(r.line_no, r.spot_date, r.creative_title, str(r.spot_rate)) for r in staged] == [
        (2, dt.date(1971, 2, 3), "Its ^n", "1250.50000")
    ]
    capsys.readouterr()
    rows.explain("codegen")
    text = capsys.readouterr().out
    assert "WholeStageCodegen subtrees" in text
    assert all(int(size) <= LONGEST_COMPILED for size in re.findall(r"maxMethodCodeSize:(\d+)", text))
