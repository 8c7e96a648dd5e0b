"""Exact top-k search by inner product with a bit-sliced index.

Vectors are cut into blocks of rows. In a block every attribute is quantised
to a few bits and stored as slices: one bitmap over the rows per bit. The
weighted sum of a query is computed for all rows of a block at once, by
adding slices with bitwise operations. The sum's own slices, read from the
most significant one down, give the k-th largest value; rows within the
quantisation error of it are the boundary rows, whose scores are computed
exactly from the full integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens.llm.tables import read_table, stored

SCALE = 1024
BITS = 6  # bits kept of each attribute in the slices
DROPPED = 3  # low bits of a query's weights left to the exact step
BLOCK_ROWS = 1 << 15
SPREAD = 1024  # most tasks that the blocks of one dimension are searched in
QUERY_ROWS = 1 << 8
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOCK = "dim int, n int, ids binary, codes binary, low binary, shift binary, slices binary"
_HITS = "query_id long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``code``: each component x as floor(scale * x). Rows
    whose id or vector is missing, or whose vector is empty or holds a
    missing or non-finite component, are left out."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.where(x.isNotNull() & F.col("vec_id").isNotNull() & (F.size(x) > 0) & ~odd).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("code")
    )


def _pack(rows: np.ndarray) -> np.ndarray:
    """Bitmaps (last axis: rows of the block) as 64-bit words."""
    packed = np.packbits(rows, axis=-1, bitorder="little")
    whole = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)])
    return np.ascontiguousarray(whole).view(np.uint64)


def slice_block(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest value and shift of each attribute, and its bit slices
    (attribute, bit, word)."""
    low = codes.min(axis=0)
    shift = np.array([max(0, int(s).bit_length() - BITS) for s in codes.max(axis=0) - low], np.int64)
    small = ((codes - low) >> shift).T
    return low, shift, np.stack([_pack((small >> b) & 1 == 1) for b in range(BITS)], axis=1)


def _add(total: list[np.ndarray], term: np.ndarray, at: int) -> None:
    """Add a number given as bitmaps to ``total``, shifted up by ``at``."""
    carry = None
    for i in range(at, at + len(term) + 64):
        bits = term[i - at] if i - at < len(term) else None
        if bits is None and carry is None:
            return
        if i >= len(total):
            total.extend(np.zeros_like(term[0]) for _ in range(i + 1 - len(total)))
        a = total[i]
        if bits is None or carry is None:
            b = carry if bits is None else bits
            total[i], carry = a ^ b, a & b
            if bits is None and not carry.any():
                return
        else:
            half = a ^ bits
            total[i], carry = half ^ carry, (a & bits) | (half & carry)


def _count(words: np.ndarray) -> int:
    return int(np.bitwise_count(words).sum())


def _kth_largest(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum, from the most significant slice down."""
    value, ahead = 0, 0
    for bit in range(len(total) - 1, -1, -1):
        on = rows & total[bit]
        n = _count(on)
        if ahead + n >= k:
            value, rows = value | 1 << bit, on
        else:
            ahead, rows = ahead + n, rows & ~total[bit]
    return value


def _at_least(total: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the rows whose sum is at least ``value``."""
    if value <= 0:
        return rows
    if value >> len(total):
        return np.zeros_like(rows)
    above, equal = np.zeros_like(rows), rows
    for bit in range(len(total) - 1, -1, -1):
        if value >> bit & 1:
            equal = equal & total[bit]
        else:
            above, equal = above | (equal & total[bit]), equal & ~total[bit]
    return above | equal


def search_block(query: np.ndarray, k: int, codes: np.ndarray, shift: np.ndarray, slices: np.ndarray) -> np.ndarray:
    """Row numbers of a block that can be among the k best for ``query``."""
    n = len(codes)
    rows = _pack(np.ones(n, bool))
    if k >= n:
        return np.arange(n)
    weight = np.abs(query) << shift
    total: list[np.ndarray] = []
    for d in np.nonzero(weight >> DROPPED)[0]:
        # A negative weight counts the complement, so that all terms add up.
        term = slices[d] if query[d] > 0 else slices[d] ^ _ONES
        w = int(weight[d]) >> DROPPED
        for at in range(w.bit_length()):
            if w >> at & 1:
                _add(total, term, at)
    if not total:
        return np.arange(n)
    lost = (weight & ((1 << DROPPED) - 1)).sum() * ((1 << BITS) - 1) + (np.abs(query) * ((1 << shift) - 1)).sum()
    margin = -(-int(lost) >> DROPPED)
    near = _at_least(total, rows, _kth_largest(total, rows, k) - margin)
    return np.nonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[:n])[0]


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Blocks of up to ``block_rows`` vectors of one dimension, with slices."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def close(dim: int) -> pa.RecordBatch:
            ids, codes = (np.concatenate(x) for x in zip(*waiting.pop(dim), strict=True))
            low, shift, slices = slice_block(codes)
            parts = [x.tobytes() for x in (ids, codes, low, shift, slices)]
            return pa.RecordBatch.from_pylist(
                [dict(zip(("dim", "n", "ids", "codes", "low", "shift", "slices"), (dim, len(ids), *parts), strict=True))],
                pa.schema([("dim", pa.int32()), ("n", pa.int32())] + [(c, pa.binary()) for c in ("ids", "codes", "low", "shift", "slices")]),
            )

        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            code = batch.column("code")
            dims, flat = code.value_lengths().to_numpy(zero_copy_only=False), code.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(dims) - dims
            for dim in np.unique(dims):
                own = np.nonzero(dims == dim)[0]
                for part in np.array_split(own, -(-len(own) // block_rows)):
                    codes = flat[starts[part][:, None] + np.arange(dim)]
                    if sum(len(x[0]) for x in waiting.get(dim, ())) + len(part) > block_rows:
                        yield close(dim)
                    waiting.setdefault(dim, []).append((ids[part], codes))
        for dim in list(waiting):
            yield close(dim)

    return vectors.mapInArrow(blocks, _BLOCK)


def top_k(embeddings: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k rows of
    ``embeddings`` with the largest inner product with each query, all if
    there are fewer; ties go to the smaller id.

    Rows with the query's own id are no candidates for it. A repeated row is
    a candidate each time; a repeated query id is asked once. Vectors are
    compared with those of the same length. Queries meet all rows in blocks,
    and only the k best rows of each pair of blocks are shuffled.
    """
    index = stored(build_index(integer_vectors(embeddings, scale)), "vector-index")
    asked = integer_vectors(queries, scale).groupBy("vec_id").agg(F.min("code").alias("code"))
    asked = asked.select("vec_id", "code", F.size("code").alias("query_dim"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dim, n = row["dim"], row["n"]
                ids, codes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["codes"], np.int64).reshape(n, dim)
                shift = np.frombuffer(row["shift"], np.int64)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(dim, BITS, -1)
                found = []
                for query in row["queries"]:
                    q = np.array(query["code"], np.int64)
                    own = int((ids == query["vec_id"]).sum())
                    near = search_block(q, k + own, codes, shift, slices)
                    near = near[ids[near] != query["vec_id"]]
                    score = codes[near] @ q
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), query["vec_id"]), ids[near][best], score[best]))
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    # Stated queries against all rows, block by block: each pair of blocks is one row here.
    grouped = (
        asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.greatest(F.lit(1), F.lit(asked.count() // QUERY_ROWS))))
        .groupBy("query_dim", "part").agg(F.collect_list(F.struct("vec_id", "code")).alias("queries"))
    )
    # All vectors may have one dimension, so blocks are dealt to tasks by a salt, and the queries go to each.
    salts = max(1, min(SPREAD, index.count()))
    salted = index.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(salts))).repartition(salts, "dim", "salt")
    grouped = grouped.withColumn("query_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).withColumn("query_salt", F.col("query_salt").cast("long"))
    pairs = salted.join(grouped, (F.col("dim") == F.col("query_dim")) & (F.col("salt") == F.col("query_salt"))).select("dim", "n", "ids", "codes", "shift", "slices", "queries")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    ranked = pairs.mapInArrow(ask, _HITS).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return top_k(embeddings, embeddings.where("vec_id % 100 = 0"))
