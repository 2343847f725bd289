"""CSV round trip, approximate distinct counts and the publishing runs."""

from pyspark.sql import functions as F

from airtrack.plans import checks, outcomes, runs
from airtrack.sources.deliveries import read_delivery_csv, write_csv


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up field values with quotes, commas, line breaks, spaces and accents.
    values = ['say "hi", ok', "12,500.00", "line\nbreak", "  padded  ", "Café ^ – x", "", None, "N/A"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "omd_id string, network string")
    df = df.withColumn("omd_id", F.col("omd_id").cast("string"))
    path = f"{scratch}/csv"
    write_csv(df.orderBy(F.col("omd_id").cast("int")).coalesce(1), path)
    back = read_delivery_csv(spark, path, columns=("omd_id", "network")).collect()
    expected = [None if v == "" else v for v in values]
    assert [r["network"] for r in back] == expected
    # Columns are found by header name: asking in another order, or for a missing column, still works.
    swapped = read_delivery_csv(spark, path, columns=("network", "feed", "omd_id")).collect()
    assert [r["network"] for r in swapped] == expected and all(r["feed"] is None for r in swapped)
    positional = read_delivery_csv(spark, path, columns=("first", "second"), by_position=True).collect()
    assert [r["second"] for r in positional] == expected


def test_approx_unique_visitors_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = {r["month_of"]: r["unique_visitors"] for r in outcomes.approx_monthly_unique_visitors(spark, tables).collect()}
    exact = {r["month_of"]: r["n"] for r in outcomes.qualified_visits(spark, tables)
             .groupBy("month_of").agg(F.countDistinct("visitorid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_attributed_run_publishes_when_gate_passes(spark, data_root):
    tables = f"{data_root}/sf0.001"
    strict = runs.attributed_delivery_run(spark, tables).first()
    gate = checks.publish_gate(spark, tables).where(F.col("source_file") == strict["source_file"]).first()
    assert strict["passed"] == gate["passed"]
    if not strict["passed"]:
        assert strict["staged_rows"] is None and strict["master_rows"] is None
    loose = runs.attributed_delivery_run(spark, tables, max_repeated_keys=10**9, max_error_share=1.0,
                                         max_age_days=10**5).first()
    assert loose["passed"]
    assert loose["staged_rows"] == checks.staging_refresh(spark, tables).count()
    assert loose["master_rows"] == loose["staged_rows"] + spark.read.parquet(f"{tables}/legacy_log.parquet").count()
    assert loose["weekly_rows"] > 0 and loose["monthly_rows"] > 0
    folder = runs.latest_publication(spark, "attributed")
    assert folder is not None
    views = runs.open_publication(spark, folder)
    assert spark.sql("SELECT count(*) FROM published_master").first()[0] == loose["master_rows"]
    assert views["monthly"].count() == loose["monthly_rows"]


def test_rekeyed_run_and_bundle(spark, data_root):
    tables = f"{data_root}/sf0.001"
    loose = runs.rekeyed_delivery_run(spark, tables, max_repeated_keys=10**9, max_error_share=1.0,
                                      max_age_days=10**5).first()
    assert loose["passed"]
    assert loose["rekeyed_rows"] == checks.surrogate_key(spark, tables).count()
    bundle = {r["name"]: r for r in runs.report_bundle(spark, tables).collect()}
    assert set(bundle) == {"master", "weekly", "monthly"}
    assert bundle["master"]["rows"] == loose["exported_rows"]
    assert len({r["folder"] for r in bundle.values()}) == 1


def test_rejected_run_publishes_nothing(spark, data_root):
    import os

    tables = f"{data_root}/sf0.001"
    root = runs.publish_root(spark).removeprefix("file:")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    out = runs.attributed_delivery_run(spark, tables, max_repeated_keys=-1).first()
    assert out["passed"] is False
    assert out["staged_rows"] is None and out["monthly_rows"] is None
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert after == before


def test_landed_files_and_registered_tables(spark, scratch, data_root):
    import os

    from airtrack.sources.deliveries import landed_files
    from airtrack.sources.tables import register_tables

    root = f"{scratch}/landed".removeprefix("file:")
    os.makedirs(root)
    # Made-up landing folder: two dated deliveries and a file without a date.
    for name in ["Weekly Log 2019-05-27.csv", "Weekly Log 2019-06-10.csv", "notes.txt"]:
        with open(os.path.join(root, name), "w") as f:
            f.write("omd_id\nA1\n")
    listing = {os.path.basename(r["path"]).replace("%20", " "): r for r in landed_files(spark, root).collect()}
    assert set(listing) == {"Weekly Log 2019-05-27.csv", "Weekly Log 2019-06-10.csv", "notes.txt"}
    assert [n for n, r in listing.items() if r["is_latest"]] == ["Weekly Log 2019-06-10.csv"]
    assert listing["notes.txt"]["file_date"] is None and listing["notes.txt"]["length"] == 10

    tables = f"{data_root}/sf0.001"
    register_tables(spark, tables)
    n = spark.sql("SELECT count(*) FROM airing_log").first()[0]
    assert n == spark.read.parquet(f"{tables}/airing_log.parquet").count()
