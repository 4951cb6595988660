"""Distributed running aggregates in a global order.

Several jobs need, for every row, an aggregate over all rows that come
before it in a total order: the watermark (largest ``received_at`` of every
smaller ``seq``), the replay position (number of rows before it), and the
quote parity and record numbers of CSV lines within a file.

A window function ordered over the whole table would put every row into one
task.  Instead rows are cut into blocks of ``2**block_bits`` consecutive
order values:

1. each block is reduced to one value (a map-side combined ``groupBy``);
2. the block values get an exclusive prefix in two levels -- within groups
   of ``2**fanout_bits`` blocks, and across those groups -- so no window
   holds more than ``rows / 2**(block_bits + fanout_bits)`` rows;
3. each row combines its block's prefix with a window inside its own block.

The largest window partition is one block, whatever the table size.  The
block-level tables are ``2**block_bits`` times smaller than the input, so the
final join usually runs as a broadcast that adaptive execution picks by size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGG = {"max": F.max, "sum": F.sum}


def _combine(how: str, a: Column, b: Column) -> Column:
    if how == "max":
        return F.greatest(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _window(partition: Sequence[str]) -> Window:
    return Window.partitionBy(*partition) if partition else Window.partitionBy()


def block_exclusive_prefix(blocks: DataFrame, partition: Sequence[str], block_col: str,
                           value_col: str, how: str, out_col: str,
                           fanout_bits: int = 10) -> DataFrame:
    """Exclusive prefix of ``value_col`` over blocks ordered by ``block_col``.

    ``blocks`` has one row per (partition, block).  Returns the partition
    columns, ``block_col`` and ``out_col`` (null or 0 when nothing precedes).
    """
    agg = _AGG[how]
    part = list(partition)
    with_group = blocks.withColumn("_grp", F.shiftright(F.col(block_col), fanout_bits))
    groups = with_group.groupBy(*part, "_grp").agg(agg(value_col).alias("_gv"))
    before_group = groups.select(
        *part, "_grp",
        agg("_gv").over(_window(part).orderBy("_grp")
                        .rowsBetween(Window.unboundedPreceding, -1)).alias("_gp"))
    inside = with_group.select(
        *part, "_grp", block_col,
        agg(value_col).over(Window.partitionBy(*part, "_grp").orderBy(block_col)
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_ip"))
    joined = inside.join(before_group, on=[*part, "_grp"], how="left")
    return joined.select(*part, block_col, _combine(how, F.col("_gp"), F.col("_ip")).alias(out_col))


def exclusive_running(df: DataFrame, order_col: str, value: Column, how: str, out_col: str,
                      partition: Sequence[str] = (), block_bits: int = 16,
                      fanout_bits: int = 10, strict: bool = True) -> DataFrame:
    """Add ``out_col``: ``how`` ('max' or 'sum') of ``value`` over earlier rows.

    Earlier means a smaller ``order_col`` (an integral column) within the same
    ``partition`` values; with ``strict=False`` rows of an equal order value
    count too.  Partition columns must not be null.  For 'max' the result is
    null when no row precedes; for 'sum' it is 0.
    """
    agg = _AGG[how]
    part = list(partition)
    rows = df.withColumn("_v", value).withColumn("_blk", F.shiftright(F.col(order_col), block_bits))
    blocks = rows.groupBy(*part, "_blk").agg(agg("_v").alias("_bv"))
    prefix = block_exclusive_prefix(blocks, part, "_blk", "_bv", how, "_bp", fanout_bits)
    upper = -1 if strict else 0
    in_block = Window.partitionBy(*part, "_blk").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, upper)
    rows = rows.withColumn("_in", agg("_v").over(in_block))
    out = rows.join(prefix, on=[*part, "_blk"], how="left")
    return out.withColumn(out_col, _combine(how, F.col("_bp"), F.col("_in"))).drop(
        "_v", "_blk", "_bp", "_in")


def dense_position(df: DataFrame, order_col: str, out_col: str = "position",
                   partition: Sequence[str] = (), block_bits: int = 16,
                   fanout_bits: int = 10,
                   deal_by: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """Add a 0-based dense position in ``order_col`` order.

    Rows of equal order value get consecutive positions in arbitrary order.
    ``deal_by`` makes columns from the position at which a row's block starts.  They are
    added, and the rows come dealt out by them, with no shuffle besides that one as long as
    the block-level table is small enough for Spark to broadcast it.
    """
    part = list(partition)
    rows = df.withColumn("_blk", F.shiftright(F.col(order_col), block_bits))
    blocks = rows.groupBy(*part, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    prefix = block_exclusive_prefix(blocks, part, "_blk", "_bn", "sum", "_bp", fanout_bits)
    if deal_by is not None:
        groups = deal_by(F.col("_bp"))
        # Spark knows the size of a table that is stored.
        prefix = prefix.withColumns(groups).persist()
        prefix.count()
        rows = rows.join(prefix, on=[*part, "_blk"], how="left").drop("_blk").repartition(*groups)
        in_block = Window.partitionBy(*groups, *part, "_bp").orderBy(order_col)
        return rows.withColumn(out_col, (F.col("_bp") + F.row_number().over(in_block) - 1).cast("bigint")).drop("_bp")
    in_block = Window.partitionBy(*part, "_blk").orderBy(order_col)
    rows = rows.withColumn("_in", F.row_number().over(in_block) - 1)
    out = rows.join(prefix, on=[*part, "_blk"], how="left")
    return out.withColumn(out_col, (F.col("_bp") + F.col("_in")).cast("bigint")).drop(
        "_blk", "_bp", "_in")
