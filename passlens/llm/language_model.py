"""Scoring documents by the cross-entropy difference of two language models.

A target model is counted on chosen documents and a background model on all
of them. Both are bigram models of the same form over one vocabulary, every
word of the corpus, so the difference of their losses per word says how much
more a document resembles the target than the corpus at large.

The counts grow with the corpus and stay distributed. Documents are cut into
blocks, which are kept as word numbers. Each block lists its distinct words
and bigrams once, packed by hash bucket; every bucket adds up the counts of
all blocks and sends each block its own words' and bigrams' counts back. The
number of buckets grows with the text, so that a bucket fits in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table, stored

PRIOR = 20.0  # weight, in words, of the word frequencies behind each bigram estimate
BLOCK_CHARS = 1 << 23  # a block is closed once its texts have so many characters; there are as many buckets as full blocks
_START = 0  # stands before the first word of every text
_ODD = np.uint64(0x9E3779B97F4A7C15)
# A bigram's hash has 48 bits, which tell the few million of a bucket apart.
_PAIR_BITS = np.uint64((1 << 48) - 1)
_BLOCK = "block long, ids array<long>, sizes binary, words long, at binary, hashes binary, homes binary"
_PACKET = "bucket long, block long, n_grams long, grams binary, chosen binary, n binary"
_ANSWER = "bucket long, block long, n_grams long, chosen binary, n binary, vocabulary long, in_target long, in_all long"
_SCORES = "doc_id long, n_words long, target_loss double, background_loss double"


class _WordHashes(dict):
    """Even 63-bit hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) >> 2 << 1
        return found


def pack(values: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte of their places, so that unused
    high bytes take no room."""
    places = values.view(np.uint8).reshape(len(values), values.itemsize)
    return pa.compress(np.ascontiguousarray(places.T), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    """The ``n`` numbers of a type that ``pack`` compressed."""
    size = np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def number_words(texts: list[str | None], buckets: int) -> dict[str, np.ndarray]:
    """The words of some texts as numbers (``at``, each text that has words
    preceded by the start sign), the ``hashes`` of the distinct ones in the
    order of their buckets (``homes``), and the texts' ``sizes`` in words."""
    hashes = _WordHashes()
    words = [(text or "").lower().split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    every = np.full(int(sizes.sum() + np.count_nonzero(sizes)), _START, np.int64)
    every[~_starts(sizes)] = np.fromiter(map(hashes.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum()))
    single, at = np.unique(every, return_inverse=True)
    homes = (single >> 1) % buckets
    order = np.argsort(homes, kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order), dtype=np.int32)
    return {"sizes": sizes, "at": number[at], "hashes": single[order], "homes": homes[order].astype(np.int32)}


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where the start signs are among the words of texts of such sizes."""
    used = sizes[sizes > 0] + 1
    starts = np.zeros(int(used.sum()), bool)
    starts[np.cumsum(used) - used] = True
    return starts


def list_pairs(sizes: np.ndarray, at: np.ndarray, homes: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """The distinct bigrams of a block: their ``heads`` and ``tails``, the
    bigram at each word (``places``), the words' and then the bigrams'
    buckets, and the order that sorts them by bucket."""
    after = np.nonzero(~_starts(sizes))[0]
    pair, places = np.unique(at[after - 1].astype(np.int64) * len(homes) + at[after], return_inverse=True)
    heads, tails = np.divmod(pair, max(1, len(homes)))
    # Both words count, so that a frequent one's bigrams spread over the buckets.
    bucket = np.concatenate((homes, (homes[heads].astype(np.int64) * 31 + homes[tails]) % buckets))
    return heads, tails, places, bucket, np.argsort(bucket, kind="stable")


def _row_of(batch: pa.RecordBatch | pa.Table, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.frombuffer(batch.column("sizes")[i].as_py(), np.int64)
    at = unpack(batch.column("at")[i].as_py(), int(sizes.sum() + np.count_nonzero(sizes)), np.int32)
    return sizes, at, unpack(batch.column("homes")[i].as_py(), batch.column("words")[i].as_py(), np.int32)


def text_blocks(texts: DataFrame, buckets: int) -> DataFrame:
    """``texts`` (``doc_id``, ``text``) in blocks, as numbered words."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            text = batch.column("text").to_pylist()
            part = np.cumsum([len(t or "") for t in text]) // BLOCK_CHARS
            for low, high in ((np.searchsorted(part, p), np.searchsorted(part, p, "right")) for p in np.unique(part)):
                found = number_words(text[low:high], buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in (
                        (block, pa.int64()), (batch.column("doc_id")[low:high].to_pylist(), pa.list_(pa.int64())),
                        (found["sizes"].tobytes(), pa.binary()), (len(found["homes"]), pa.int64()),
                        *((pack(found[c]), pa.binary()) for c in ("at", "hashes", "homes")),
                    )],
                    ["block", "ids", "sizes", "words", "at", "hashes", "homes"],
                )
                block += 1

    return texts.mapInArrow(blocks, _BLOCK)


def gram_packets(blocks: DataFrame, chosen: DataFrame, buckets: int) -> DataFrame:
    """The distinct words and bigrams of every block with their counts in the
    texts of the ``chosen`` ids and in all, one row for each of the block's
    buckets. Only ids are shuffled to find the chosen texts."""

    def packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sizes, at, homes = _row_of(batch, i)
                heads, tails, places, bucket, order = list_pairs(sizes, at, homes, buckets)
                single = unpack(batch.column("hashes")[i].as_py(), len(homes), np.uint64)
                mixed = (single[heads] * _ODD + single[tails]) * _ODD
                grams = np.concatenate((single, ((mixed ^ (mixed >> np.uint64(32))) & _PAIR_BITS) | np.uint64(1)))[order]
                picked = pa.array(batch.column("picked")[i].as_py() or [], pa.int64())
                chosen = pc.is_in(batch.column("ids")[i].values, value_set=picked).to_numpy(zero_copy_only=False)
                used = sizes > 0
                marked = np.repeat(chosen[used], sizes[used] + 1)
                of_pairs = marked[~_starts(sizes)]
                n = np.concatenate((np.bincount(at, minlength=len(homes)), np.bincount(places, minlength=len(heads))))[order].astype(np.uint32)
                target = np.concatenate((np.bincount(at[marked], minlength=len(homes)), np.bincount(places[of_pairs], minlength=len(heads))))[order].astype(np.uint32)
                held, first = np.unique(bucket[order], return_index=True)
                ends = np.append(first[1:], len(order))
                cut = lambda values: pa.array([pack(values[a:b]) for a, b in zip(first, ends)], pa.binary())
                block = np.full(len(held), batch.column("block")[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.astype(np.int64)), pa.array(block), pa.array((ends - first).astype(np.int64)), cut(grams), cut(target), cut(n)],
                    ["bucket", "block", "n_grams", "grams", "chosen", "n"],
                )

    ids = chosen.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    picked = blocks.select("block", F.explode("ids").alias("doc_id")).join(ids, "doc_id").groupBy("block").agg(F.collect_set("doc_id").alias("picked"))
    return blocks.join(picked, "block", "left").mapInArrow(packets, _PACKET)


def add_up(packets: pa.Table) -> pa.Table:
    """The counts of a bucket's words and bigrams over all blocks, for each
    block in the order it listed them. The first row tells how many distinct
    words (even hashes) the bucket has, and how often they occur."""
    sizes = packets.column("n_grams").to_pylist()
    read = lambda name, kind: np.concatenate([unpack(d.as_py(), n, kind) for d, n in zip(packets.column(name), sizes)])
    grams, which = np.unique(read("grams", np.uint64), return_inverse=True)
    ends = np.cumsum(sizes)[:-1]
    total = {name: np.bincount(which, read(name, np.uint32), len(grams)).astype(np.int64) for name in ("chosen", "n")}
    back = {name: pa.array([pack(part) for part in np.split(n[which], ends)], pa.binary()) for name, n in total.items()}
    word = grams % np.uint64(2) == 0
    sums = {"vocabulary": word.sum(), "in_target": total["chosen"][word].sum(), "in_all": total["n"][word].sum()}
    first = {name: np.append(np.int64(n), np.zeros(len(sizes) - 1, np.int64)) for name, n in sums.items()}
    return pa.table({c: packets.column(c) for c in ("bucket", "block", "n_grams")} | back | first)


def losses(pairs: np.ndarray, heads: np.ndarray, tails: np.ndarray, words: int, vocabulary: int) -> np.ndarray:
    """Loss in nats of each bigram's second word after its first, from the
    counts of the bigrams and of both words in a model of ``words`` words."""
    single = (tails + 1) / (words + vocabulary)
    return -np.log((pairs + PRIOR * single) / (heads + PRIOR))


def score_documents(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and
    their difference ``score`` for every row of ``documents``; the lower the
    score, the closer the text is to those of the ids in ``chosen``.

    Texts without words, missing ones included, have no losses and no score.
    If nothing is chosen, the target model knows only that all words are
    alike."""
    chars = documents.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = chars // BLOCK_CHARS + 1
    blocks = stored(text_blocks(documents.select(F.col("doc_id").cast("long"), "text"), buckets), "word-blocks")
    answers = stored(gram_packets(blocks, chosen, buckets).groupBy("bucket").applyInArrow(add_up, _ANSWER), "word-counts")
    totals = answers.agg(F.sum("vocabulary"), F.sum("in_target"), F.sum("in_all")).first()
    vocabulary, in_target, in_all = (int(t or 0) for t in totals)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        sizes, at, homes = _row_of(block, 0)
        heads, tails, places, _, order = list_pairs(sizes, at, homes, buckets)
        counts = counts.sort_by("bucket")
        doc, means = np.repeat(np.arange(len(sizes)), sizes), []
        for name, words in (("chosen", in_target), ("n", in_all)):
            n = np.zeros(len(order), np.int64)
            if len(order):
                n[order] = np.concatenate([unpack(d.as_py(), k.as_py(), np.int64) for d, k in zip(counts.column(name), counts.column("n_grams"))])
            loss = losses(n[len(homes) :], n[heads], n[tails], words, vocabulary)
            means.append(np.bincount(doc, loss[places], len(sizes)) / np.maximum(sizes, 1))
        columns = [block.column("ids")[0].values, pa.array(sizes), *(pa.array(m, mask=sizes == 0) for m in means)]
        return pa.table(dict(zip(("doc_id", "n_words", "target_loss", "background_loss"), columns, strict=True)))

    texts_of = blocks.select(F.col("block").alias("own"), "ids", "sizes", "words", "at", "homes")
    scored = texts_of.groupBy("own").cogroup(answers.select("bucket", "block", "n_grams", "chosen", "n").groupBy("block")).applyInArrow(score, _SCORES)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored against those labelled as good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return score_documents(read_table(spark, tables_dir, "documents"), good)
