"""Mixing a corpus so that each source makes up a wanted share of it.

Capped water-filling gives the targets: every source gets its share by weight, a source that would be repeated
more than a set number of times is held there, and what it can't take is shared among the others by weight
until all fit.  Documents then repeat as often as their source needs: the whole repetitions for all of them, one
more for those whose seeded hash lies below the source's cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrack.llm.rows import stored

WORD = r"[^\x20\x09-\x0D]+"
# The hash's upper bits cut a source into so many ranges; only the range that holds the cut is looked at row by row.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    The targets add up to all sizes together.  A source is full when its limit, ``max_epochs`` times its size, is
    at most the level times its weight; in ascending order of limit by weight the full sources come first, so
    running sums find the level without trial rounds.  The window holds one row per source.
    """
    ratio = F.col("source_size") * F.lit(float(max_epochs)) / F.col("weight")
    upto = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = Window.orderBy("_ratio", "source").rowsBetween(1, Window.unboundedFollowing)
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    return (
        sources.withColumn("_ratio", ratio)
        .withColumns({
            "_total": F.sum("source_size").over(every).cast("double"),
            "_full": F.sum(limit).over(upto),
            "_open": F.coalesce(F.sum("weight").over(rest), F.lit(0)).cast("double"),
        })
        # Before this source: the level that the total leaves to it and all after it.
        .withColumn("_level", (F.col("_total") - (F.col("_full") - limit)) / (F.col("_open") + F.col("weight")))
        .withColumn("_held", F.col("_ratio") <= F.col("_level"))
        .withColumn("_final", F.max(F.when(~F.col("_held"), F.col("_level"))).over(every))
        .withColumn("target", F.when(F.col("_held"), limit).otherwise(F.col("_final") * F.col("weight")))
        .drop("_ratio", "_total", "_full", "_open", "_level", "_held", "_final")
    )


def mixture(docs: DataFrame, weights=(1, 2, 3), max_epochs: float = 3.0, seed: int = 11, id_col: str = "doc_id",
            text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``repeats``, how often the mix takes each document.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Sizes count words; a null text has none.
    ``repeats`` is 0 for documents left out and at most ``max_epochs`` rounded up.  The choice depends on id,
    text and seed alone, so reruns agree; rows that repeat both id and text are taken alike.  Columns of
    ``docs`` with the names of the new ones are replaced.  Needs a shared checkpoint folder.
    """
    # An unsigned hash of 62 bits, so that a cut above all of them exists.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 2)
    sized = docs.withColumns({"size": word_count(F.col(text_col)), "_draw": draw, "_range": F.shiftright(draw, 50)})
    slim = sized.select(F.col(source_col).alias("source"), "size", "_draw", "_range").checkpoint()

    ranges = slim.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    totals = ranges.groupBy("source").agg(F.sum("_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", F.element_at(turns, (place % len(weights) + 1).cast("int")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    filled = water_fill(weighted, max_epochs).withColumns({
        "_whole": F.floor(share + F.lit(1e-9)).cast("int"),
        "_wanted": (share - F.floor(share + F.lit(1e-9))) * F.col("source_size"),  # words of the fractional repetition
    }).checkpoint()

    # The cut: first the range in which the running size passes what is wanted, then the row inside it.
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    passing = (
        ranges.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .withColumnRenamed("source", "_source")
        .join(filled.select("source", "_wanted"), F.col("_source").eqNullSafe(F.col("source")))
        .where((F.col("_before") < F.col("_wanted")) & (F.col("_wanted") <= F.col("_before") + F.col("_size")))
        .select("_source", F.col("_range").alias("_cut_range"), "_before", "_wanted")
    )
    inside = Window.partitionBy("source").orderBy("_draw")
    cuts = (
        slim.join(passing, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_cut_range")))
        .groupBy("source", "_draw", "_before", "_wanted").agg(F.sum("size").alias("_size"))
        .withColumn("_sum", F.col("_before") + F.sum("_size").over(inside))
        # A document is in if that brings the source nearer to its target.
        .where(F.col("_sum") - F.col("_size") / 2 <= F.col("_wanted"))
        .groupBy("source").agg(F.max("_draw").alias("_cut"))
        .withColumnRenamed("source", "_cut_source")
    )
    first = passing.select(F.col("_source").alias("_first_source"), (F.shiftleft(F.col("_cut_range"), 50) - 1).alias("_start"))
    # Written first, so that Spark knows its size: the plan of a few sources is broadcast, and no text is shuffled.
    plan = stored(
        filled.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
        .join(first, F.col("source").eqNullSafe(F.col("_first_source")), "left")
        .select(F.col("source").alias("_plan_source"), "source_size", "target", "_whole",
                F.coalesce("_cut", "_start", F.lit(-1)).alias("_cut")), "mixture",
    )
    kept = sized.drop("source_size", "target", "repeats")
    return (
        kept.join(plan, kept[source_col].eqNullSafe(F.col("_plan_source")))
        .withColumn("repeats", F.col("_whole") + (F.col("_draw") <= F.col("_cut")).cast("int"))
        .drop("_draw", "_range", "_plan_source", "_whole", "_cut")
    )
