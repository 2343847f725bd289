"""Sums of events in a window around each of many points in time, without pairing points and events.

Events and the edges of the windows are laid on one time line and summed up along it; a window's sum is the
difference between its two edges.  Times are whole seconds, so events of the same second can be added up before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
CLOCK_TIME = r"^ *(\d|[01]\d|2[0-3]):([0-5]\d):([0-5]\d) *\z"


def seconds_of(time: Column) -> Column:
    """Whole seconds since 1970 of a timestamp without time zone."""
    day = F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return day * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def moment(day: Column, clock: Column) -> Column:
    """A date at a 24-hour ``H:MM:SS`` or ``HH:MM:SS`` text; null if either is missing or the text is anything else."""
    part = lambda k: F.regexp_extract(clock, CLOCK_TIME, k).cast("int")
    made = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), part(1), part(2), part(3).cast("decimal(8,6)"))
    return F.when(clock.rlike(CLOCK_TIME), made)


def window_sums(points: DataFrame, events: DataFrame, values: list[str], windows: dict[str, tuple[int, int]]) -> DataFrame:
    """``second`` of each point with ``<window>_<value>`` for each window and value column of ``events``.

    Both tables have a column ``second``; points must be distinct, and null seconds are ignored.  A window (from, to)
    holds events from ``from`` seconds after the point (included) to ``to`` seconds after it (excluded).

    The time line is cut into stretches of a day or more, each summed up in one task: with one row per second and edge
    a stretch stays small, however many events there are.  Events near a border belong to both stretches.
    """
    edges = sorted({edge for window in windows.values() for edge in window})
    width = max(DAY, edges[-1] - edges[0])
    stretch = lambda second: F.floor(second / F.lit(width))
    marks = points.where("second IS NOT NULL").select(
        F.col("second").alias("_point"), stretch(F.col("second")).alias("_stretch"),
        F.explode(F.array(*[F.lit(edge).cast("long") for edge in edges])).alias("_edge"),
    ).withColumn("_at", F.col("_point") + F.col("_edge"))
    placed = events.where("second IS NOT NULL").select(
        F.explode(F.sequence(stretch(F.col("second") - edges[-1]), stretch(F.col("second") - edges[0]))).alias("_stretch"),
        F.col("second").alias("_at"), *values,
    )
    # At equal times an edge comes first: it has only what lies before it.
    along = Window.partitionBy("_stretch").orderBy("_at", F.col("_point").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line = marks.unionByName(placed, allowMissingColumns=True)
    summed = line.select("_point", "_edge", *[F.coalesce(F.sum(v).over(along), F.lit(0)).alias(v) for v in values])
    at = lambda edge, value: F.max(F.when(F.col("_edge") == edge, F.col(value)))
    return summed.where("_point IS NOT NULL").groupBy(F.col("_point").alias("second")).agg(*[
        (at(upto, value) - at(since, value)).alias(f"{name}_{value}")
        for name, (since, upto) in windows.items() for value in values
    ])
