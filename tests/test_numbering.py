"""Gap-free numbering equals a brute-force global row_number under any partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtrack.operators.numbering import number_by_ordinal, number_in_order


def _rows(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        d = None if rnd.random() < 0.05 else rnd.randint(0, 30)
        key = rnd.choice(["a", "b", None, "c"])
        out.append((d, key, rnd.randint(0, 3)))
    # Whole repeated rows and one hot key holding a third of the rows.
    out += [(5, "hot", 1)] * (n // 3)
    return out


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_number_in_order_matches_global_window(spark, partitions):
    df = spark.createDataFrame(_rows(600, partitions), "d int, k string, x int").repartition(partitions)
    order = [F.col("d").asc_nulls_last(), F.col("k").asc_nulls_last(), F.col("x").asc_nulls_last()]
    got = number_in_order(df, order, "n").select("n", "d", "k", "x").collect()
    ns = sorted(r["n"] for r in got)
    assert ns == list(range(1, len(ns) + 1))
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(*order))).select("n", "d", "k", "x")
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected.collect())


@pytest.mark.parametrize("width", [1, 7, 1 << 20])
def test_number_by_ordinal_is_dense_in_line_order(spark, width):
    lines = random.Random(width).sample(range(2, 5000), 400)
    df = spark.createDataFrame([(ln, "f") for ln in lines], "line_no long, f string").repartition(5)
    got = number_by_ordinal(df, "line_no", "seq", tie_cols=["f"], range_width=width).collect()
    pairs = sorted((r["line_no"], r["seq"]) for r in got)
    assert [s for _, s in pairs] == list(range(1, len(lines) + 1))
