"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passlens.sources.checkpoints import materialize


HOT = 1000  # a key is hot if it holds over one in so many rows


def _hot_keys(rows: DataFrame, key: str) -> list:
    """The hot values of ``key``, fewer than ``HOT``."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return [r[0] for r in counts.where(F.col("rows") > rows.count() / HOT).collect()]


def _looked_up(rows: DataFrame, table: DataFrame, key: str, hot: list, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key``.
    The few rows of ``table`` with hot keys are sent to all tasks, so that
    the many rows that ask for them need not meet in one."""
    held = F.col(key).isin(hot)
    return rows.where(~held).join(table, key, how).union(rows.where(held).join(F.broadcast(table.where(held)), key, how))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with)
    for every node of ``edges`` (``a``, ``b``).

    In each round every node points at the first of its neighbours and
    itself, then at what that one points at, and the edges are drawn anew
    between the nodes pointed at. The first round goes by the nodes' own
    order, which settles stars around their smallest node at once; later
    ones by an order drawn by a hash, which leaves few nodes after each
    round whatever the graph looks like. The steps are
    then followed from the last round back to the first."""
    steps = []
    left = materialize(edges.where("a <> b").select("a", "b").distinct())
    nothing = left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while not left.isEmpty():
        both = left.select(F.col("a").alias("node"), F.col("b").alias("near")).union(left.select("b", "a"))
        place = lambda c: F.struct((F.xxhash64(c, F.lit(len(steps))) if steps else F.lit(0)).alias("at"), F.col(c).alias("node"))
        first = materialize(both.groupBy("node").agg(F.least(F.min(place("near")), F.min(place("node"))).alias("to")).select("node", "to.node").toDF("node", "to"))
        onward = first.select(F.col("node").alias("to"), F.col("to").alias("onward"))
        step = materialize(_looked_up(first, onward, "to", _hot_keys(first, "to")).select("node", F.col("onward").alias("to")))
        steps.append(step)
        a = step.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        b = step.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        ends = _looked_up(_looked_up(left, a, "a", _hot_keys(left, "a")), b, "b", _hot_keys(left, "b"))
        moved = ends.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        left = materialize(moved.where("a <> b").distinct())
    if not steps:
        return nothing
    reached = steps.pop().select("node", F.col("to").alias("component"))
    while steps:
        later = reached.select(F.col("node").alias("to"), "component")
        step = steps.pop()
        reached = _looked_up(step, later, "to", _hot_keys(step, "to"), "left").select("node", F.coalesce("component", "to").alias("component"))
    reached = materialize(reached)
    names = reached.groupBy("component").agg(F.min("node").alias("name"))
    return materialize(_looked_up(reached, names, "component", _hot_keys(reached, "component")).select("node", F.col("name").alias("component")))
