"""Mining phrases: word sequences that occur more often than their parts
explain.

Counting every word sequence of a corpus would need far more room than the
corpus itself, and nearly all of them are rare. So only those that can be
frequent are counted exactly. First come words, then pairs of frequent
words, then longer sequences of such pairs. Candidates are found with
Misra-Gries summaries: each hash partition of the sequences keeps a number
of counters that exceeds its occurrences divided by the threshold, which
guarantees that no frequent sequence is lost. The last pass counts the
candidates by their text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens.llm.tables import read_table, stored

LONGEST = 5  # words of a phrase
CHUNK = 4 << 20  # bytes of text worked on at once; a longer text is worked on alone
HELD = 300_000  # words or phrases that a task holds before it passes their counts on
BLOCK = 256  # keys passed on in one row
PART_MASS = 1 << 28  # occurrences that one hash partition should have at most
TASK_MASS = 1 << 25  # words that a task counts candidates in at most, unless one file split has more
FILTER_BITS = 1 << 28  # of the largest filter sent to the tasks, 32 MB
NO_LANGUAGE = "und"
COUNTED = "lang string, phrase string, key long, n long"
BREAK = b"\n"
ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z become a-z, ends of pieces a line feed, and tabs a blank.
PLAIN = bytes(10 if c in ENDS else 32 if c == 9 else c for c in range(256)).lower()
ODD = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """64-bit codes of words, made once per word; a piece's end has 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD:
            self.clear()
        code = self[word] = 0 if word == BREAK else xxhash.xxh64_intdigest(word) or 1
        return code


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, words and their codes of texts read together."""
    codes = _Codes()

    def read() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, texts in waiting.items():
            data = BREAK.join(texts).translate(PLAIN).replace(BREAK, b" \n ")
            words = list(filter(None, data.split(b" ")))
            yield lang, words, np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))

    waiting: defaultdict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            waiting[lang].append(text)
            size += len(text)
            if size > CHUNK:
                yield from read()
                waiting.clear()
                size = 0
    yield from read()


def sequence_keys(lang: str, codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit key of the ``n`` words from each place on."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    key = np.full(len(codes) - n + 1, xxhash.xxh64_intdigest(lang), np.uint64)
    for k in range(n):
        key = (key ^ codes[k : len(codes) - n + 1 + k]) * ODD
        key ^= key >> np.uint64(29)
    return key


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be one of those that ``bits`` were made of."""
    mask = np.uint64(len(bits) * 8 - 1)
    found = np.ones(len(keys), bool)
    for probe in (keys & mask, (keys >> np.uint64(32)) & mask):
        found &= (bits[probe >> np.uint64(3)] >> (probe & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def key_filter(keys: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``key``. Its size is bounded: beyond that
    more keys pass by chance, which later counts correct."""
    size = 1 << 15
    while size < min(FILTER_BITS, 32 * keys.count()):
        size *= 2
    half = F.shiftrightunsigned("key", 32)
    probes = keys.select(F.explode(F.array((F.col("key").bitwiseAND(size - 1)) + 1, half.bitwiseAND(size - 1) + 1)).alias("bit"))
    pages = probes.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for r in pages.collect():  # pages of 4 kB, 32 MB in all at most
        bits[(r["page"] - 1) * 4096 :][:4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: defaultdict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        codes = _Codes()
        for lang, n in found.items():
            n.pop(BREAK, None)
            keys = sequence_keys(lang, np.fromiter(map(codes.__getitem__, n), np.uint64, len(n)), 1)
            yield _phrase_rows(lang, [*n, None], [*n.values(), n.total()], [*keys.view(np.int64).tolist(), 0])
        found.clear()

    for lang, words, _ in _chunks(batches):
        found[lang].update(words)
        if sum(map(len, found.values())) > HELD:
            yield from rows()
    yield from rows()


def _phrase_rows(lang: str, phrases: list, n: list[int], keys: list[int]) -> pa.RecordBatch:
    texts = pa.array(phrases, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), texts, pa.array(keys, pa.int64()), pa.array(n, pa.int64())], ["lang", "phrase", "key", "n"])


def _eligible(lang: str, codes: np.ndarray, known: int, bits: np.ndarray) -> dict[int, np.ndarray]:
    """For each length above ``known``, the places from which all sequences
    of ``known`` words pass the filter."""
    inside = codes != 0
    at = in_filter(bits, sequence_keys(lang, codes, known))
    for k in range(known):
        at &= inside[k : len(at) + k]
    lengths = (2,) if known == 1 else range(known + 1, LONGEST + 1)
    found = {}
    for n in lengths:
        places = len(codes) - n + 1
        if places > 0:
            found[n] = np.logical_and.reduce([at[k : places + k] for k in range(n - known + 1)])
    return found


def _sequence_blocks(known: int, bits: np.ndarray, parts: int) -> Callable:
    """Counts of the eligible sequences of each chunk, by hash partition."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, codes in _chunks(batches):
            keys = [sequence_keys(lang, codes, n)[at] for n, at in _eligible(lang, codes, known, bits).items()]
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True)
            part = (found >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            part, found, n = part[order].astype(np.int64), found[order].view(np.int64), n[order]
            # A row ends with its partition, and after BLOCK keys at the latest.
            starts = np.union1d(np.unique(part, return_index=True)[1], np.arange(0, len(found), BLOCK))
            ends = pa.array([*starts.tolist(), len(found)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (found, n.astype(np.int32))]
            mass = np.add.reduceat(n, starts) if len(found) else n
            yield pa.RecordBatch.from_arrays([pa.array(part[starts]), *lists, pa.array(mass)], ["part", "keys", "counts", "mass"])

    return blocks


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by
    ``cut`` at most. Batches of counts, those of another summary included,
    can be merged into it in any order."""

    def __init__(self, capacity: int):
        self.capacity, self.cut = capacity, 0
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, 1 << 16):
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys, kind="stable")
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.counts = np.add.reduceat(counts[order], starts) if len(starts) else counts
        if len(self.keys) > self.capacity:
            # Take the largest count without a counter off all of them.
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.cut += cut
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        self.settle()
        return self.keys[self.counts + self.cut >= least]


def _survivors(capacity: dict[int, int], least: int) -> Callable:
    def summarized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if part not in summaries:
                    summaries[part] = Summary(capacity[part])
                summaries[part].add(keys.values.to_numpy(), counts.values.to_numpy())
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.frequent(least))], ["key"])

    return summarized


def candidate_keys(texts: DataFrame, known: int, frequent: DataFrame, least: int, parts: int) -> DataFrame:
    """Keys of the sequences above ``known`` words that may occur ``least``
    times; all that do are among them."""
    blocks = stored(
        texts.mapInArrow(_sequence_blocks(known, key_filter(frequent), parts), "part long, keys array<long>, counts array<int>, mass long"),
        "phrase_blocks",
    )
    # One row per hash partition. One counter more than mass / least keeps every frequent key.
    capacity = {r["part"]: r["mass"] // least + 1 for r in blocks.groupBy("part").agg(F.sum("mass").alias("mass")).collect()}
    rows = blocks.select("part", "keys", "counts").repartition(max(1, len(capacity)), "part")
    return stored(rows.mapInArrow(_survivors(capacity, least), "key long"), "phrase_candidates")


def _phrase_counts(bits: np.ndarray) -> Callable:
    """Counts of the candidates by their text, added up within each task."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[tuple[str, int], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, n), phrases in found.items():
                yield _phrase_rows(lang, [*phrases], [*phrases.values()], [n] * len(phrases))
            found.clear()

        for lang, words, codes in _chunks(batches):
            inside = codes != 0
            for n in range(2, LONGEST + 1):
                at = in_filter(bits, sequence_keys(lang, codes, n))
                for k in range(n):
                    at &= inside[k : len(at) + k]
                found[lang, n].update(b" ".join(words[i : i + n]) for i in np.flatnonzero(at).tolist())
            if sum(map(len, found.values())) > HELD:
                yield from rows()
        yield from rows()

    return counted


def candidate_counts(texts: DataFrame, candidates: DataFrame, mass: int) -> DataFrame:
    """How often the sequences of ``candidates`` occur in ``texts``, which have
    ``mass`` words: ``lang``, ``phrase``, its length as ``key`` and ``n``, one
    row per phrase and task.

    Frequent phrases occur nearly everywhere, so each task passes on a row for
    most of them. Few tasks that read several splits of the text pass on far
    fewer rows than one task per split."""
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, mass // TASK_MASS)
    return texts.coalesce(tasks).mapInArrow(_phrase_counts(key_filter(candidates)), COUNTED)


def frequent_sequences(documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``length`` and ``n`` of every sequence of up to
    five words that occurs ``least`` times, and the words of each language."""
    spark = documents.sparkSession
    texts = documents.where("text <> ''").select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text")
    )
    counted = texts.mapInArrow(_word_counts, COUNTED).groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
    words = stored(counted.where((F.col("n") >= least) | F.col("phrase").isNull()), "phrase_words")
    totals = words.where("phrase is null").select("lang", F.col("n").alias("total"))
    single = words.where("phrase is not null")
    mass = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), mass // PART_MASS)
    pairs = candidate_keys(texts, 1, single, least, parts)
    longer = candidate_keys(texts, 2, pairs, least, parts)
    found = candidate_counts(texts, pairs.union(longer), mass)
    phrases = found.groupBy("lang", "phrase", F.col("key").cast("int").alias("length")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    every = single.select("lang", "phrase", F.lit(1).alias("length"), "n").union(phrases)
    return stored(every, "frequent_sequences"), totals


def _best(rows: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each language with their ``rank``. Each
    language is cut in many tasks before its best rows meet in one."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for keys in (["lang", "salt"], ["lang"]):
        dealt = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return dealt.drop("salt")


def mine_phrases(documents: DataFrame, least: int = 100, most: int = 2000, covered: int = 100) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of its parts at the weakest
    cut, the language's words ``n`` and the ``score``, how many thousandths of
    the occurrences expected by chance there are.

    Phrases have two to five words and occur ``least`` times or more, within
    pieces that punctuation and line breaks end. One that lies in a longer
    one with ``covered`` percent of its count or more is left out. Texts of a
    missing language form a language of their own; missing and empty texts
    have no words. Repeated rows count each, and a table without frequent
    phrases gives no rows."""
    every, totals = frequent_sequences(documents, least)
    phrases = every.where("length > 1")
    parts = F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "length", parts.alias("k"))
    words = F.split("phrase", " ")
    joined = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    cuts = cuts.withColumns({"left": joined(F.lit(1), F.col("k")), "right": joined(F.col("k") + 1, F.col("length") - F.col("k"))})
    counts = lambda side, name: every.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(totals.withColumnRenamed("total", "n"), "lang")
    whole = lambda c: f"cast({c} as decimal(19, 0))"
    score = F.expr(f"({whole('a')} * 1000 * {whole('n')}) div ({whole('l')} * {whole('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("length > 2").select(
        "lang", "n", words.alias("words"), "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")
    ).select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("start"))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("n").alias("longer"))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    best = _best(kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), most)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
