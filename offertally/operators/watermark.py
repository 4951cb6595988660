"""Zero-tolerance watermark over a feed in replay order.

The watermark seen by a row is the largest event time among all rows with a
smaller ``seq`` -- kept or rejected, since the watermark is tracked before
any filter.  A row is late when its window has already closed, that is when
``window_start + size <= watermark``.  Rows of one ``seq`` are copies and see
the same watermark.

The prefix maximum runs block-wise (see ``operators.prefix``), so no task
holds more than one block of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offertally.functions.timefn import add_seconds, window_start
from offertally.operators.prefix import exclusive_running
from offertally.schema import WINDOW_SECONDS

# Order values per block: 2 ** BLOCK_BITS.
BLOCK_BITS = 16


def block_of(order_col: str) -> Column:
    return F.shiftright(order_col, BLOCK_BITS)


def with_watermark(df: DataFrame, order_col: str = "seq", time_col: str = "received_at",
                   out_col: str = "watermark", initial=None, few: bool = False,
                   in_blocks: bool = False) -> DataFrame:
    """Add ``out_col``: the largest ``time_col`` among rows of smaller order.

    ``initial`` (a timestamp column or literal) is a watermark carried in
    from earlier input, such as previous micro-batches.  ``few`` rows are a single
    block and skip the steps that put blocks together.  So do rows ``in_blocks``, for which
    ``initial`` already covers all that come before the row's own block (see ``block_of``).
    """
    if few or in_blocks:
        blocks = [block_of(order_col)] if in_blocks else []
        earlier = Window.partitionBy(*blocks).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
        out = df.withColumn(out_col, F.max(time_col).over(earlier))
    else:
        out = exclusive_running(df, order_col, F.col(time_col), "max", out_col)
    if initial is not None:
        out = out.withColumn(out_col, F.greatest(F.col(out_col), initial))
    return out


def is_late(window_col: str = "window_start", watermark_col: str = "watermark",
            seconds: int = WINDOW_SECONDS):
    """True when the row's window had closed; false without a watermark."""
    return F.coalesce(add_seconds(window_col, seconds) <= F.col(watermark_col), F.lit(False))


def flag_late_rows(df: DataFrame, order_col: str = "seq", time_col: str = "received_at",
                   seconds: int = WINDOW_SECONDS, initial=None, few: bool = False,
                   in_blocks: bool = False) -> DataFrame:
    """Add ``watermark``, ``window_start`` and ``late`` to every row."""
    out = with_watermark(df, order_col, time_col, initial=initial, few=few, in_blocks=in_blocks)
    out = out.withColumn("window_start", window_start(time_col, seconds))
    return out.withColumn("late", is_late(seconds=seconds))
