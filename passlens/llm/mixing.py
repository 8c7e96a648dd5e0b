"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected to appear ``target / source size``
times. The expected copies are summed up along the source's documents in
order of size, one random offset is added per source, and a document is
taken once for each whole number its stretch of the sum crosses. The
documents taken are so spread evenly over the sizes, which keeps the words
taken close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens.llm.positions import numbered
from passlens.llm.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; a missing text has none."""
    blanks = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    # A word starts where a non-blank follows a blank or the beginning.
    return F.coalesce(F.size(F.array_remove(F.split(blanks, " "), "")), F.lit(0)).cast("long")


def source_targets(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source of ``documents`` (``source``, ``size``): its size,
    the number of documents in earlier sources and its target.

    Sources in code-point order, the missing one last, take the weights in
    turn and share ``share`` times the size of everything. No target exceeds
    ``most`` times its source's size; what is above goes to the others by
    weight. The level at which all of it is placed is the largest of those
    found by filling the sources from the smallest room per weight upwards.
    The windows here run over one row per source, not over documents.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = documents.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = per_source.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        F.coalesce(F.sum("docs").over(by_name.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("docs_before"),
    )
    everything = Window.partitionBy()
    filling = Window.orderBy((F.col("source_size") / F.col("weight")), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("source_size").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - full) / left
    return weighted.withColumn("level", level).select(
        "source", "source_size", "docs_before",
        F.least(F.col("source_size") * most, F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``row`` (a struct of the input's columns,
    or of those in ``keep``), ``size``, ``source_size``, ``target`` and ``copies``. The
    result depends on the rows and ``seed`` alone, not on their partitions.
    A missing or empty text has size 0 and takes no words; a missing source
    is a source of its own; repeated rows count each. An empty table gives
    an empty mix. A hot source is ranked in many tasks, since positions come
    from a range partitioning by source, size and document.
    """
    sized = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("row"),
        F.col("source"), word_count(F.col("text")).alias("size"),
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"),
    )
    targets = source_targets(sized.select("source", "size"), weights, share, most)
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("id"), F.col("content")]
    placed = numbered(sized, order, "place").withColumnRenamed("source", "of")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("of")), F.lit(1 << 30)) / float(1 << 30)
    nth = F.col("place") - F.col("docs_before")
    copies = F.floor((nth + 1) * each + offset) - F.floor(nth * each + offset)
    return placed.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", F.col("target").cast("double"), copies.cast("long").alias("copies")
    )


def mix_sizes(documents: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and the words
    ``taken`` from each document (its size times its copies)."""
    return mix(documents, keep=["doc_id"], **options).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``documents``, each as often as taken."""
    taken = mix(documents, **options).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
