"""Gap-free numbering 1..N without a single-partition window.

A global ``row_number()`` window moves every row into one task.  Two scalable
forms are offered instead:

* ``number_by_ordinal``: for an integer ordering column (a line number).  Rows
  are cut into fixed-width ranges of the ordinal; a small per-range count and
  a running sum over it give each range its offset, and a window per range
  numbers the rows inside it.  Deterministic and needs no materialisation.

* ``number_in_order``: for any sort order.  A global sort range-partitions the
  rows (a random final key splits runs of identical rows, which are
  interchangeable) and is written once to the shared checkpoint folder.  A
  row's number is its position in its file plus the rows in the files before
  it, so reading the files is all that numbering takes.  A row can stand for
  several rows that follow each other; it then takes as many numbers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of an ordinal range in number_by_ordinal; a range is numbered in one task.
DEFAULT_RANGE_WIDTH = 1 << 20


def _running_offsets(counts: DataFrame, key: str, *kept: str) -> DataFrame:
    """Rows before each key value, from a (key, _n) table with one row per key."""
    before = Window.orderBy(F.col(key).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(key, *kept, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))


def number_by_ordinal(
    df: DataFrame,
    ordinal: str,
    out: str,
    tie_cols=(),
    start: int = 1,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... in ascending ``ordinal`` (then ``tie_cols``).

    The offsets table has one row per ordinal range, far smaller than the
    data; AQE broadcasts it when its measured size is under the broadcast
    threshold and sort-merges it otherwise.
    """
    ranged = df.withColumn("_range", F.floor(F.col(ordinal) / F.lit(range_width)))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _running_offsets(counts, "_range").withColumnRenamed("_range", "_o_range")
    inside = Window.partitionBy("_range").orderBy(
        F.col(ordinal).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_cols]
    )
    numbered = ranged.withColumn("_local", F.row_number().over(inside))
    joined = numbered.join(offsets, F.col("_range").eqNullSafe(F.col("_o_range")))
    return joined.withColumn(out, (F.col("_before") + F.col("_local") + F.lit(start - 1)).cast("long")).drop(
        "_range", "_o_range", "_local", "_before"
    )


# Rows of a written file whose positions are counted together.
BLOCK_ROWS = 1 << 12


def number_in_order(df: DataFrame, order: list[Column], out: str, start: int = 1, seed: int = 17,
                    weight: str | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order`` across the whole frame.

    With ``weight``, a column of positive whole numbers, a row takes that many numbers and ``out`` is the first of them.

    Requires a checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``): the sorted rows are written there, the
    only copy made of them, so that the numbers stay fixed even when an
    executor is lost and tasks rerun.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise RuntimeError(
            "number_in_order needs a shared checkpoint directory: set spark.checkpoint.dir"
        )
    folder = f"{shared.rstrip('/')}/numbered-{uuid.uuid4().hex}"
    # A range sort reads its input twice, first for a sample; dealt out beforehand, the rows are worked out only once.
    dealt = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    # The final key is written too: a projection of very many columns, once inlined into the sort, is too long to be compiled.
    dealt.withColumn("_tie", F.rand(seed)).orderBy(*order, F.col("_tie")).write.parquet(folder)
    # Spark numbers a sort's partitions in its files' names, and the files of one partition after that.
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).cast("long")
    index = F.col("_metadata.row_index")
    located = spark.read.schema(df.schema).parquet(folder).withColumns({
        "_part": F.struct(number(r"^part-(\d+)").alias("task"), number(r"-c(\d+)\.").alias("file"),
                          F.floor(index / BLOCK_ROWS).alias("block")),
        "_in_part": index % BLOCK_ROWS,
    })
    taken = F.lit(1) if weight is None else F.col(weight)
    further = F.when(taken > 1, F.struct(F.col("_in_part").alias("at"), (taken - 1).cast("long").alias("n")))
    counts = located.groupBy("_part").agg(F.sum(taken).alias("_n"), F.collect_list(further).alias("_further"))
    # One row per block and one entry per row that takes several numbers.
    offsets = F.broadcast(_running_offsets(counts, "_part", "_further").withColumnRenamed("_part", "_o_part"))
    joined = located.join(offsets, F.col("_part") == F.col("_o_part"))
    first = F.col("_before") + F.col("_in_part") + F.lit(start)
    if weight is not None:
        earlier = F.filter("_further", lambda row: row["at"] < F.col("_in_part"))
        first += F.aggregate(earlier, F.lit(0).cast("long"), lambda total, row: total + row["n"])
    return joined.withColumn(out, first.cast("long")).drop("_part", "_o_part", "_in_part", "_before", "_further")
