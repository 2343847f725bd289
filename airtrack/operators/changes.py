"""Period-over-period fractional change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_percent_change(df: DataFrame, order_col: str, columns, partition_cols=(), suffix="_pct_change") -> DataFrame:
    """Add ``<c>_pct_change`` for each column: the change from the previous row as a fraction.

    Missing values are carried forward first (the last non-NULL value at or
    before each row), then each row's carried value is divided by the
    previous row's carried value, minus one.  The result is NULL on the first
    row, when either carried value is NULL, or when the previous one is 0.

    The input is one row per period (a report grid), so the window without
    ``partition_cols`` is small; pass partition keys for per-entity series.
    """
    ordered = Window.partitionBy(*partition_cols).orderBy(order_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = df.withColumns({f"_ff_{c}": F.last(F.col(c), ignorenulls=True).over(running) for c in columns})
    changes = {}
    for c in columns:
        cur = F.col(f"_ff_{c}").cast("double")
        prev = F.lag(F.col(f"_ff_{c}"), 1).over(ordered).cast("double")
        changes[c + suffix] = F.try_divide(cur, prev) - F.lit(1.0)
    return filled.withColumns(changes).drop(*[f"_ff_{c}" for c in columns])
