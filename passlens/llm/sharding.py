"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points of a ring, and a document belongs to the next
point clockwise from the hash of its id. A shard takes no more documents
than its bound; what it cannot hold continues clockwise to the next shard
with room. The bounds add up to the number of documents, so shards differ by
one document at most, and since most documents stay where their hash puts
them, few move when a shard is added.

What continues where depends only on how many documents lie between two
points, so that one small count decides it for any number of documents.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.positions import numbered
from passlens.llm.tables import read_table

SHARDS = 40
POINTS = 256  # of each shard on the ring
RING_BITS = 52  # positions are whole numbers that a double holds exactly
OVERHEAD = 16  # bytes a document takes in a shard beside its text


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """``(position, shard)`` of all points, in ring order. The points of a
    shard don't depend on how many shards there are."""
    if shards < 1 or points < 1:
        raise ValueError("there must be at least one shard and one point")
    place = lambda s, p: int.from_bytes(hashlib.sha256(f"{s}/{p}".encode()).digest()[:8]) >> (64 - RING_BITS)
    return sorted({place(s, p): s for s in range(shards) for p in range(points)}.items())


def deal(arcs: Mapping[int, int], owners: Sequence[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces of the ring: ``(arc, first, end, shard, slot)``.

    ``arcs`` counts the documents of each arc, the ``owners`` name the shard
    at the end of each. Documents are numbered along the ring; those from
    ``first`` up to ``end`` take the shard's slots from ``slot`` on."""
    total = sum(arcs.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    pieces, over, first = [], {}, 0

    def take(arc: int, start: int, n: int, shard: int) -> None:
        if n:
            pieces.append((arc, start, start + n, shard, used[shard]))
            used[shard] += n

    for arc, owner in enumerate(owners):
        n = arcs.get(arc, 0)
        stay = min(n, room[owner] - used[owner])
        take(arc, first, stay, owner)
        if stay < n:
            over[arc] = (first + stay, n - stay)
        first += n
    waiting: deque[tuple[int, int, int]] = deque()
    for step in range(2 * len(owners)):  # the second turn places what passed the end of the ring
        arc = step % len(owners)
        if step < len(owners) and arc in over:
            waiting.append((arc, *over[arc]))
        while waiting and used[owners[arc]] < room[owners[arc]]:
            origin, start, n = waiting.popleft()
            moved = min(n, room[owners[arc]] - used[owners[arc]])
            take(origin, start, moved, owners[arc])
            if moved < n:
                waiting.appendleft((origin, start + moved, n - moved))
    return pieces


def assign_shards(documents: DataFrame, shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """``row`` (a struct of the input's columns), ``shard`` from 0 and
    ``slot``, the document's place in the shard from 0 without gaps.

    Ids decide, whatever the partitions of the input. Missing ids share one
    position of the ring and repeated rows one each; both are dealt like all
    others, so a hot id fills its shard and continues clockwise. Texts are
    not read. An empty table gives no rows; with fewer documents than shards
    some shards stay empty."""
    ring = ring_points(shards, points)
    splits = [float("-inf"), *(float(at) for at, _ in ring), float("inf")]
    owners = [shard for _, shard in ring] + [ring[0][1]]
    content = F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), content.alias("content"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - RING_BITS).cast("double").alias("at"),
    )
    on_arcs = Bucketizer(splits=splits, inputCol="at", outputCol="arc").transform(keyed).withColumn("arc", F.col("arc").cast("int"))
    placed = numbered(on_arcs, [F.col("at"), F.col("row.doc_id"), F.col("content")], "place")
    # At most one row per point of the ring.
    arcs = {r["arc"]: r["count"] for r in placed.groupBy("arc").count().collect()}
    pieces = placed.sparkSession.createDataFrame(deal(arcs, owners, shards), "arc int, first long, end long, shard int, slot long")
    found = placed.join(F.broadcast(pieces), "arc").where("place >= first and place < end")
    return found.select("row", "shard", (F.col("slot") + F.col("place") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, points: int = POINTS) -> None:
    """Write ``documents`` as Parquet with one folder per shard, in order of
    their slots; a large shard is written by several tasks."""
    placed = assign_shards(documents, shards, points).select("row.*", "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def stored_size(text: Column) -> Column:
    """Bytes that a document takes in a shard; a missing text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def shard_list(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where each document goes, with its size and a checksum of its text."""
    narrow = documents.select(
        "doc_id", stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(narrow, shards).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_list(read_table(spark, tables_dir, "documents"))
