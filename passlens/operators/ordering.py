"""Consecutive 1-based positions in a global sort order, computed in
parallel.

A window function without a partition would move every row into one task.
Instead the rows are range-partitioned by the sort key and sorted inside
each partition; every row then gets its partition index and its offset in
the partition, and the position is the row's offset plus the number of rows
in all earlier partitions. Only the per-partition counts, one row per
partition, are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passlens.sources.checkpoints import materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position", dtype: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ``df`` is sorted
    by ``order``. End the order with a unique key where equal rows must keep
    their places between runs.

    The range-partitioned, numbered rows are written to the session's
    checkpoint folder, and both the per-partition counts and the positions
    are taken from that one copy. Two separate range shuffles could draw
    different boundaries, and offsets from one would not fit the other.
    ``dtype`` is the column's type; use ``bigint`` for more than two billion
    rows.
    """
    ranged = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_row_id"), _PART_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: small by construction.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_row_id") - F.shiftleft(F.col("_part"), _PART_BITS)
    return (
        ranged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast(dtype))
        .drop("_row_id", "_part", "_offset")
    )
