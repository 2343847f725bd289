"""Streams over small landing folders that the tests write themselves."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from airtrack.operators.quality import CURRENT_RULES, rule_counts
from airtrack.plans.outcomes import monthly_visits_of, reportable_visits
from airtrack.sources.csv_blocks import load_deliveries
from airtrack.sources.deliveries import DELIVERED_COLUMNS
from airtrack.streaming.checks import delivery_check_results, start_delivery_checks
from airtrack.streaming.ingest import ingest_landed, kept_delivery, start_delivery_ingest
from airtrack.streaming.visits import current_monthly_visits, start_monthly_visits

SCHEMA = ", ".join(f"`{c}` string" for c in DELIVERED_COLUMNS) + ", source_file string, line_no long, landed_at timestamp_ntz"


def _delivery(spark, name, n, landed):
    # Made-up delivery lines: ids and lengths only, the other columns empty.
    rows = [tuple(f"{name[:3]}{i}" if c == "omd_id" else (":30" if c == "spotlength" else None)
                  for c in DELIVERED_COLUMNS) + (name, i + 2, landed) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_ingest_keeps_newest_named_delivery_across_restarts(spark, scratch):
    root = f"{scratch}/ingest"
    t = dt.datetime(2019, 6, 1)
    files = [
        _delivery(spark, "Log 2019-05-27.csv", 3, t),
        _delivery(spark, "Log 2019-06-10.csv", 5, t + dt.timedelta(days=10)),
        _delivery(spark, "Log 2019-06-03.csv", 4, t + dt.timedelta(days=11)),  # lands late, older date
    ]
    replaced = []
    for i, df in enumerate(files):
        df.repartition(3).write.parquet(f"{root}/landing/{i:05d}")
        # Stop and restart from the checkpoint after every arrival.
        ingest_landed(spark, f"{root}/landing/*", df.schema, f"{root}/checkpoint", f"{root}/kept",
                      lambda kept, path: replaced.append(kept.count()))
    kept = kept_delivery(spark, f"{root}/kept")
    assert sorted(r["source_file"] for r in kept.select("source_file").distinct().collect()) == ["Log 2019-06-10.csv"]
    assert kept.count() == 5
    assert kept.select("line_no").distinct().count() == 5
    assert replaced == [3, 5]  # each kept delivery once, though it landed in three parts


def test_parts_of_one_delivery_belong_together(spark, scratch):
    root = f"{scratch}/parts"
    new = _delivery(spark, "Log 2019-06-10.csv", 9, dt.datetime(2019, 6, 11))
    old = _delivery(spark, "Log 2019-06-03.csv", 4, dt.datetime(2019, 6, 12))
    arrivals = [new.where("line_no < 5"), old, new.where("line_no between 5 and 7"), new.where("line_no > 7")]
    for i, df in enumerate(arrivals):
        df.coalesce(1).write.parquet(f"{root}/landing/{i:05d}")
        start_delivery_ingest(spark, f"{root}/landing/*", df.schema, f"{root}/cp", f"{root}/kept").awaitTermination()
        start_delivery_checks(spark, f"{root}/landing/*", df.schema, f"{root}/cp2", f"{root}/out").awaitTermination()
    assert sorted(r.line_no for r in kept_delivery(spark, f"{root}/kept").collect()) == list(range(2, 11))
    counts = delivery_check_results(spark, f"{root}/out")
    assert counts.count() == 2 * len(CURRENT_RULES)
    assert {r["rows"] for r in counts.where(F.col("source_file") == "Log 2019-06-10.csv").collect()} == {9}


def test_failed_staging_is_tried_again_and_a_new_stream_is_heard(spark, scratch):
    root = f"{scratch}/retry"
    a = _delivery(spark, "Log 2019-06-03.csv", 3, dt.datetime(2019, 6, 4))
    a.coalesce(1).write.parquet(f"{root}/landing/0")
    staged, failures = [], [RuntimeError("staging fails once")]

    def stage(kept, path):
        if failures:
            raise failures.pop()
        staged.append(kept.count())

    def run(checkpoint):
        return ingest_landed(spark, f"{root}/landing/*", a.schema, f"{root}/{checkpoint}", f"{root}/kept", stage)

    with pytest.raises(RuntimeError):
        run("cp")
    assert run("cp") is not None and run("cp") is None
    assert staged == [3]
    _delivery(spark, "Log 2019-06-10.csv", 5, dt.datetime(2019, 6, 11)).coalesce(1).write.parquet(f"{root}/landing/1")
    run("another")  # reads both files again from the start
    assert staged == [3, 5]
    assert kept_delivery(spark, f"{root}/kept").count() == 5


def test_a_corrected_file_replaces_its_older_version(spark, scratch):
    root = f"{scratch}/corrected"
    name = "Log 2019-06-10.csv"
    for i, df in enumerate([
        _delivery(spark, name, 9, dt.datetime(2019, 6, 11)), _delivery(spark, "Log b 2019-06-10.csv", 2, dt.datetime(2019, 6, 11)),
        _delivery(spark, name, 4, dt.datetime(2019, 6, 12)).withColumn("isci", F.lit("corrected")),
    ]):
        df.repartition(2).write.parquet(f"{root}/landing/{i}")
    start_delivery_ingest(spark, f"{root}/landing/*", df.schema, f"{root}/cp", f"{root}/kept").awaitTermination()
    kept = kept_delivery(spark, f"{root}/kept").collect()
    assert sorted((r.source_file, r.isci) for r in kept) == [(name, "corrected")] * 4 + [("Log b 2019-06-10.csv", None)] * 2


def test_delivered_csv_files_reach_checks_and_the_kept_delivery(spark, scratch, tmp_path):
    # Made-up lines with quotes, line breaks, a blank line, and columns in another order in the second file.
    odd = {"omd_id": "a1", "network": ' A "B", c\r\nd ', "spotlength": "1,030", "isci": "N/A", "program_aired": "Café"}
    files = {
        "Log 2019-06-03.csv": (DELIVERED_COLUMNS, [odd, {}, odd, {"omd_id": "a2"}]),
        "Log 2019-06-10.csv": (("extra", *DELIVERED_COLUMNS[:0:-1]), [{**odd, "extra": "x"}] * 5000),
    }
    expected = set()
    for name, (header, lines) in files.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as out:
            writer = csv.DictWriter(out, header, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(lines)
        expected |= {(*(line.get(c) if c in header else None for c in DELIVERED_COLUMNS), name, i) for i, line in enumerate(lines, 2)}
    loaded = load_deliveries(spark, str(tmp_path))
    rows = loaded.collect()
    assert loaded.schema == spark.createDataFrame([], SCHEMA).schema
    assert len(rows) == 5004 and {tuple(r)[:-1] for r in rows} == expected
    assert all(abs(r.landed_at - dt.datetime.now(dt.UTC).replace(tzinfo=None)) < dt.timedelta(hours=1) for r in rows)

    root = f"{scratch}/csv"
    start_delivery_ingest(spark, str(tmp_path), None, f"{root}/cp", f"{root}/kept").awaitTermination()
    start_delivery_checks(spark, str(tmp_path), None, f"{root}/cp2", f"{root}/out").awaitTermination()
    kept = kept_delivery(spark, f"{root}/kept")
    assert {tuple(r)[:-1] for r in kept.collect()} == {r for r in expected if r[-2] == "Log 2019-06-10.csv"}
    got = delivery_check_results(spark, f"{root}/out")
    assert got.exceptAll(rule_counts(loaded, CURRENT_RULES, ["source_file"]).select(*got.columns)).count() == 0
    assert got.count() == 2 * len(CURRENT_RULES)


def test_delivery_checks_count_each_file_once(spark, scratch):
    root = f"{scratch}/checks"
    a = _delivery(spark, "Log 2019-05-27.csv", 3, dt.datetime(2019, 5, 28))
    b = _delivery(spark, "Log 2019-06-03.csv", 2, dt.datetime(2019, 6, 4))
    for i, df in enumerate([a, b]):
        df.coalesce(1).write.parquet(f"{root}/landing/{i:05d}")
        start_delivery_checks(spark, f"{root}/landing/*", df.schema, f"{root}/cp", f"{root}/out").awaitTermination()
    got = delivery_check_results(spark, f"{root}/out")
    expected = rule_counts(a.unionByName(b), CURRENT_RULES, ["source_file"]).drop("_rule_index")
    assert got.count() == 2 * len(CURRENT_RULES)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_monthly_visits_stream_accepts_late_rows(spark, scratch, data_root):
    root = f"{scratch}/visits"
    tables = f"{data_root}/sf0.001"
    visits = spark.read.parquet(f"{tables}/visit_log.parquet")
    newest_first = visits.where(F.col("servertimemst") >= "2018-01-01")
    oldest_last = visits.where((F.col("servertimemst") < "2018-01-01") | F.col("servertimemst").isNull())
    for i, part in enumerate([newest_first, oldest_last]):
        part.coalesce(1).write.parquet(f"{root}/landing/{i:05d}")
    start_monthly_visits(spark, f"{root}/landing/*", visits.schema,
                         spark.read.parquet(f"{tables}/promotions.parquet"),
                         f"{root}/cp", f"{root}/result").awaitTermination()
    got = current_monthly_visits(spark, f"{root}/result")
    expected = monthly_visits_of(reportable_visits(spark, tables))
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
