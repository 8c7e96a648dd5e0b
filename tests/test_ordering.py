"""Global positions computed in parallel equal a sequential numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from passlens.operators.ordering import with_position


def test_positions_match_sorted_order(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 20), rng.choice("abcde"), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "score int, name string, id int").repartition(7)
    order = [F.col("score").desc(), F.col("name").asc(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in with_position(df, order).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [got[r[2]] for r in expected] == list(range(1, len(rows) + 1))


def test_positions_of_nothing(spark):
    df = spark.createDataFrame([], "score int")
    assert with_position(df, [F.col("score")]).count() == 0


def test_positions_of_a_million_rows(spark):
    df = spark.range(1_000_000).selectExpr("id", "hash(id) % 1000 as score", "repeat('x', int(id % 50)) as other", "id * 2 as more")
    placed = with_position(df, [F.col("score").desc(), F.col("id").asc()])
    following = placed.alias("a").join(placed.alias("b"), F.expr("b.position = a.position + 1"))
    wrong = following.where("b.score > a.score or (b.score = a.score and b.id <= a.id)")
    assert placed.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, 1_000_000, 1_000_000)
    assert following.count() == 999_999 and wrong.isEmpty()
