"""Joining rows on keys that repeat on both sides, such as a missing id.

Each row meets each match of its key, so a few keys can make most of the result, and an ordinary join makes all rows of a
key in one task.  For such heavy keys the matches go to every task and the rows are dealt out evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pairs of rows from which a key is heavy.
HEAVY_PAIRS = 1 << 16

# A heavy key has at most this many matches per row: they go to every task, so they must be few beside the result.
MATCHES_PER_ROW = 16

# Matches that a row meets at a time.
RUN_LENGTH = 1024


def heavy_keys(rows: DataFrame, matches: DataFrame, key: str) -> list:
    """Keys (None among them) that make many pairs; each stands for hundreds of rows, so they are few."""
    left = rows.select(key, F.lit(1).alias("_left"), F.lit(0).alias("_right"))
    right = matches.select(key, F.lit(0).alias("_left"), F.lit(1).alias("_right"))
    counts = left.unionByName(right).groupBy(key).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    heavy = counts.where(
        (F.col("_left") * F.col("_right") >= HEAVY_PAIRS) & (F.col("_right") <= MATCHES_PER_ROW * F.col("_left"))
    )
    return [r[0] for r in heavy.select(key).collect()]


def is_one_of(key: str, keys: list) -> Column:
    """Whether ``key`` is in ``keys``, where None stands for NULL."""
    known = F.coalesce(F.col(key).isin([k for k in keys if k is not None]), F.lit(False))
    return known | F.col(key).isNull() if None in keys else known


def left_join(rows: DataFrame, matches: DataFrame, key: str, heavy: list | None = None) -> DataFrame:
    """``rows`` with all matches of their ``key``, or NULLs where there is none; NULL keys match each other.

    ``heavy`` spares counting the keys again where the heavy ones are known.
    """
    right = matches.withColumnRenamed(key, "_match_key")
    same = F.col(key).eqNullSafe(F.col("_match_key"))
    heavy = heavy_keys(rows, matches, key) if heavy is None else heavy
    if not heavy:
        return rows.join(right, same, "left").drop("_match_key")
    others = rows.where(~is_one_of(key, heavy)).join(right.where(~is_one_of("_match_key", heavy)), same, "left")
    # Runs of matches are joined and then opened, which takes far less time than joining wide rows pair by pair.
    run = F.floor(F.monotonically_increasing_id() / RUN_LENGTH)
    runs = right.where(is_one_of("_match_key", heavy)).groupBy("_match_key", run).agg(
        F.collect_list(F.struct(*right.columns)).alias("_matches")
    ).select("_match_key", "_matches")
    dealt = rows.where(is_one_of(key, heavy)).repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    apart = dealt.join(F.broadcast(runs), same).select(*rows.columns, F.inline("_matches"))
    return others.unionByName(apart).drop("_match_key")
