"""Column expressions over trailing row windows.

Windows count bars, not calendar days: weekends and holidays have no rows
and nothing fills them, so every frame is a ``rowsBetween`` frame.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys, order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def full_window(agg, col: str, w: WindowSpec, n: int) -> Column:
    """``agg(col)`` over the last ``n`` rows, or null unless all ``n`` hold a value.

    Spark would otherwise average whatever part of the frame exists.
    """
    frame = trailing(w, n)
    return F.when(F.count(F.col(col)).over(frame) == n, agg(F.col(col)).over(frame))
