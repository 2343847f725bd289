"""Published versions of the master, and how each delivery revised the reported weeks."""

import datetime as dt

import pytest
from compare import duck_connection, normalised_rows

from airtrack.plans.history import publish_version, published_master, replay_deliveries
from airtrack.plans.reports_sql import WEEKLY_GRID_SQL


def test_readers_see_one_whole_version_and_can_go_back(spark, scratch):
    root, day = f"{scratch}/history", lambda d: dt.date(2019, 6, d)
    assert published_master(spark, root) is None
    assert publish_version(spark, root, spark.range(3), day(3))
    before = published_master(spark, root)
    assert publish_version(spark, root, spark.range(5), day(10))
    assert not publish_version(spark, root, spark.range(7), day(5))  # arrives late
    assert before.count() == 3 and published_master(spark, root).count() == 5
    assert published_master(spark, root, day(3)).count() == 3 and published_master(spark, root, day(5)) is None
    assert publish_version(spark, root, spark.range(6), day(10)) and published_master(spark, root).count() == 6


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_version_has_the_weeks_of_its_delivery(spark, data_root, tables):
    path = f"{data_root}/{tables}"
    weeks = {}
    for date in ("2019-05-27", "2019-06-10"):  # the delivery of 2019-06-03 landed after the last one
        con = duck_connection(path)
        con.execute(f"CREATE OR REPLACE VIEW airing_log AS SELECT * FROM read_parquet('{path}/airing_log.parquet') WHERE source_file LIKE '%{date}%'")
        if date != "2019-06-10":
            con.execute(f"CREATE OR REPLACE VIEW attribution AS SELECT * FROM read_parquet('{path}/attribution.parquet') LIMIT 0")
        weeks[date] = {r[0]: r[1:] for r in con.sql(f"SELECT calendar_week, total_tv_spend, total_imps FROM ({WEEKLY_GRID_SQL})").fetchall()}
    expected, previous = [], {}
    for date, own in weeks.items():
        expected += [(dt.date.fromisoformat(date), w, *own.get(w, (None, None)), *previous.get(w, (None, None))) for w in own.keys() | previous.keys()]
        previous = own
    assert normalised_rows(map(tuple, replay_deliveries(spark, path).collect())) == normalised_rows(expected)
