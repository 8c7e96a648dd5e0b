"""Drawing documents that resemble a target, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. How much
more frequent a bucket is in the target texts than in the documents is its
gain, and a document's weight is the mean gain of its features. Random noise
of the Gumbel distribution added to the weights turns the highest scores
into a random draw without replacement in proportion to the weights.

The scores are written once. The lowest score drawn is found by repeated
exact counts over them, as is the last document drawn at that score, so
that only the documents drawn are sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.positions import numbered
from passlens.llm.tables import read_table, stored

BUCKETS = 10_000
PROBES = 15  # thresholds counted at once; each job halves the range four times
LAST_ID = (1 << 63) - 1
# A-Z become a-z; other ASCII characters but digits and letters become blanks.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def feature_buckets(text: bytes | None, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text and the buckets of its words and word
    pairs, repeats included."""
    words = (text or b"").translate(PLAIN).split()
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + w for w in words[1:]], single)
    return len(words), np.fromiter(chain(single, pairs), np.int64, max(0, 2 * len(words) - 1)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(counted, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of a bucket's smoothed share of the
    target to that of the documents."""
    size = len(documents)
    s, t = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, drawn from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def scored_documents(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score``."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words, found = feature_buckets(text, len(gains))
            rows.append((words, len(found), int(gains[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    found = documents.select(F.col("doc_id").cast("long"), weighed(F.col("text").cast("binary")).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.weight") + noise(F.col("doc_id"), seed)).alias("score"))


def lowest_reaching(rows: DataFrame, value: str, wanted: int) -> int:
    """The smallest number that at least ``wanted`` rows don't exceed in
    ``value``. Every step is an exact count over all rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        probes = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)})
        counts = rows.agg(*[F.count_if(F.col(value) <= p).alias(f"n{i}") for i, p in enumerate(probes)]).first()
        for probe, n in zip(probes, counts):
            if n >= wanted:
                high = probe
                break
            low = probe + 1
    return low


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, from 1 for those drawn and missing for all others.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down, by the highest scores; ties go to the
    smaller id, a missing one last. Missing and empty texts have no features
    and weight 0. Of rows that repeat an id and a score, as many are drawn as
    there is room for. An empty target weighs all features by how rare they
    are; an empty table gives no rows."""
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scores = stored(scored_documents(documents, gains, seed), "resampling_scores").select(
        "*", (-F.col("score")).alias("down"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("tie")
    )
    able = F.col("n_words") >= least_words
    wanted = scores.where(able).count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    nothing = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scores.select(*columns, nothing)
    last = lowest_reaching(scores.where(able), "down", wanted)
    above = scores.where(able & (F.col("down") < last)).count()
    last_tie = lowest_reaching(scores.where(able & (F.col("down") == last)), "tie", wanted - above)
    drawn = able & ((F.col("down") < last) | ((F.col("down") == last) & (F.col("tie") <= last_tie)))
    ranked = numbered(scores.where(drawn), [F.col("down"), F.col("tie")], "place")
    rank = F.when(F.col("place") < wanted, F.col("place") + 1).alias("rank")
    return ranked.select(*columns, rank).union(scores.where(~drawn).select(*columns, nothing))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
