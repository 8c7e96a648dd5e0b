"""Numbering rows in a sort order without bringing them together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passlens.llm.tables import stored

PART_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def numbered(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``rows`` with ``name``, their position from 0 in ``order``.

    The rows are dealt to tasks by ranges of the order and written once;
    a row's position is its place in its own range plus the rows of all
    earlier ranges. Rows that the order leaves equal are told apart by where
    they were read, so that a range can end between them."""
    marked = rows.withColumn("_read", F.monotonically_increasing_id())
    keys = [*order, F.col("_read")]
    ranged = stored(
        marked.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_read").withColumn("_at", F.monotonically_increasing_id()),
        "positions",
    )
    part = F.shiftright("_at", PART_BITS)
    ranges = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.select("_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.shiftleft(F.col("_part"), PART_BITS)).alias("_start"))
    return ranged.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, F.col("_at") + F.col("_start")).drop("_at", "_part", "_start")
