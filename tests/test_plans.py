"""Physical-plan properties: built-in expressions only, filters at the scan, no global window."""

from airtrack.operators.quality import repeated_lines
from airtrack.plans import checks, master, outcomes, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_functions_in_the_reports(spark, data_root):
    tables = f"{data_root}/sf0.001"
    for df in (reports.weekly_grid(spark, tables), outcomes.monthly_grid(spark, tables),
               checks.rule_suite_v2(spark, tables), checks.duplicate_lines(spark, tables),
               reports.daypart_spend(spark, tables)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_visit_filters_reach_the_parquet_scan(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(outcomes.monthly_visits(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "visit_log" in line][0]
    for pushed in ("EqualTo(siteid,3713)", "EqualTo(spidervisit,0)", "Not(EqualTo(visitnumber,0))"):
        assert pushed in scan
    assert "ReadSchema" in scan


def test_master_numbering_has_no_single_partition_window(spark, data_root):
    df = master.build_master(spark, f"{data_root}/sf0.001")
    lines = _plan(df).splitlines()
    # Only the offsets, one row per partition, may pass through a single task.
    for place, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "_part" in line or any("_part" in above for above in lines[max(0, place - 3) : place])
        assert not ("Window" in line and "row_number()" in line)


def test_a_hot_key_of_repeated_lines_is_split_over_tasks(spark):
    hot = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    rows = spark.range(60_000, numPartitions=8).selectExpr(
        "'f' AS file", "id AS line", "if(id % 3 = 0, 'hot', cast(id div 2 AS string)) AS key", "id % 5 AS content")
    for name, value in hot.items():
        spark.conf.set(name, value)
    try:
        found = repeated_lines(rows, "file", "line", "key", ["content"])
        got = found.selectExpr("count(*)", "count_if(key = 'hot')", "count_if(identical AND key = 'hot')")
        counts = tuple(got.first())
        found.write.format("noop").mode("overwrite").save()
        found.collect()
        assert "skew=true" in _plan(found)
    finally:
        for name in hot:
            spark.conf.unset(name)
    lines = [(i, "hot" if i % 3 == 0 else i // 2) for i in range(60_000)]
    assert counts == (len(lines) - len({key for _, key in lines}), 19_999, 3_999)
