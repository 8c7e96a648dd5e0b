"""Resampling, phrase mining and sharding against plain computations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from passlens.llm import phrases, positions, resampling, sharding

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "stone river cloud amber lantern copper meadow signal".split()


def odd_rows(rng: random.Random) -> list[tuple]:
    """Documents with nulls, blanks, repeats, ties and a long text."""
    prose = lambda n: " ".join(rng.choice(SYLLABLES) for _ in range(n))
    rows = [(i, prose(rng.randrange(60)) + rng.choice(["", ". New LINE!\nand more", " ½ Über-All"]), rng.choice(["en", "de"]), "a", 1) for i in range(300)]
    rows += [(300, None, "en", None, None), (301, "", None, "a", 0), (302, " \t.\n ", "en", "a", 4), (303, prose(50_000), None, "a", 1)]
    return rows + [(None, prose(30), "en", "a", 1)] + [(304, "river cloud " * 20, "en", "a", 1)] * 5


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(odd_rows(random.Random(8)), DOCUMENT).repartition(5)
    return rows.withColumns({c: F.lit(1) for c in ("place", "row", "rank", "key", "n", "found", "score")})


def test_positions_follow_the_order_through_ties(spark):
    rows = spark.range(20_000, numPartitions=7).select((F.col("id") % 3).alias("x"))
    found = [(r.x, r.place) for r in positions.numbered(rows, [F.col("x").desc()], "place").collect()]
    assert sorted(p for _, p in found) == list(range(20_000))
    assert [x for x, _ in sorted(found, key=lambda r: r[1])] == sorted((x for x, _ in found), reverse=True)


def plain_resampling(rows: list[tuple], target: list[str], percent: int, least: int) -> list[tuple]:
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [crc32(w.encode()) % 10_000 for w in [*words, *map(" ".join, zip(words, words[1:]))]]

    s, t = (Counter(f for text in texts for f in features(text)[1]) for texts in ([r[1] for r in rows], target))
    big = s.total() + 10_000, t.total() + 10_000
    gain = lambda f: math.floor(1000 * math.log((t[f] + 1) * big[0] / ((s[f] + 1) * big[1])))
    scored = []
    for doc_id, text, *_ in rows:
        words, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, len(found), weight, score, len(words) >= least))
    order = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    drawn = [(*r[:4], n) for n, r in enumerate(order[: len(order) * percent // 100], 1)]
    rest = order[len(drawn) :] + [r for r in scored if not r[4]]
    return drawn + [(*r[:4], None) for r in rest]


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_resampling_equals_plain_ranking(spark, documents, percent):
    target = ["river cloud amber", None, "", "Über stone river cloud"]
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert Counter(map(tuple, found.collect())) == Counter(plain_resampling(odd_rows(random.Random(8)), target, percent, 20))


def test_lowest_reaching_settles_ties_by_counts(spark):
    values = [-5, -5, -5, 0, 7, 7, 10**17]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.lowest_reaching(rows, "v", k) for k in range(1, 8)] == values


def test_empty_tables(spark, documents):
    nothing = documents.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(documents, nothing).count() == documents.count()
    assert phrases.mine_phrases(nothing).count() == 0
    assert sharding.shard_list(nothing).count() == 0


def plain_phrases(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: defaultdict[str, Counter] = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        within = {p[i : i + k]: 0 for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, c in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    within[p[i : i + k]] = max(within[p[i : i + k]], c)
        rows = []
        for p, a in frequent.items():
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if within.get(p, 0) < a:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return found


@pytest.mark.parametrize("least, most", [(100, 2000), (5, 40)])
def test_phrases_equal_plain_counting(documents, monkeypatch, least, most):
    monkeypatch.setattr(phrases, "CHUNK", 20_000)
    found = phrases.mine_phrases(documents, least, most).collect()
    expected = plain_phrases(odd_rows(random.Random(8)), least, most)
    assert len(expected) > 20 and sorted(map(tuple, found)) == sorted(expected)


def test_tasks_pass_on_a_phrase_once_for_many_splits(spark):
    codes = phrases._Codes()
    key = phrases.sequence_keys("en", np.array([codes[b"river"], codes[b"cloud"]], np.uint64), 2).view(np.int64)
    texts = spark.range(0, 100, 1, 100).select(F.lit("en").alias("lang"), F.lit("river cloud").cast("binary").alias("text"))
    rows = phrases.candidate_counts(texts, spark.createDataFrame([(int(key[0]),)], "key long"), 200).collect()
    assert {(r.phrase, r.key) for r in rows} == {("river cloud", 2)} and sum(r.n for r in rows) == 100
    assert len(rows) <= spark.sparkContext.defaultParallelism


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    counts = [("en", "a", 1, 3 * 10**12 + 1), ("en", "b", 1, 10**12 + 7), ("en", "a b", 2, 10**11 + 3)]
    tables = spark.createDataFrame(counts, "lang string, phrase string, length int, n long"), spark.createDataFrame([("en", 10**13 + 9)], "lang string, total long")
    monkeypatch.setattr(phrases, "frequent_sequences", lambda *_: tables)
    (row,) = phrases.mine_phrases(None).collect()
    assert row.score == 1000 * (10**11 + 3) * (10**13 + 9) // ((3 * 10**12 + 1) * (10**12 + 7))


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 10**6, 200_000), np.repeat(rng.integers(0, 10**6, 50), 100)])
    rng.shuffle(keys)
    summary = phrases.Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
        summary.settle()
    seen, n = np.unique(keys, return_counts=True)
    assert summary.cut > 0 and set(seen[n >= 100]) <= set(summary.frequent(100)) and len(summary.keys) <= summary.capacity


def test_shards_are_balanced_and_whole(documents):
    found = sharding.shard_list(documents, 7).collect()
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r.slot)
    sizes = sorted(map(len, shards.values()))
    assert len(sizes) == 7 and sizes[-1] - sizes[0] <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    texts = Counter((r[0], len((r[1] or "").encode()) + 16, crc32((r[1] or "").encode())) for r in odd_rows(random.Random(8)))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == texts
    assert Counter(found) == Counter(sharding.shard_list(documents.repartition(3), 7).collect())


def test_a_new_shard_moves_few_documents(spark):
    ids = spark.range(40_000).withColumnRenamed("id", "doc_id")
    shard_of = lambda n: {r.doc_id: r.shard for r in sharding.assign_shards(ids, n).select("row.doc_id", "shard").collect()}
    before, after = shard_of(40), shard_of(41)
    moved = [i for i in before if before[i] != after[i]]
    assert sum(after[i] == 40 for i in moved) == 40_000 // 41
    assert len(moved) < 0.15 * len(before)


def test_written_shards_read_back(documents, scratch):
    sharding.write_shards(documents, f"{scratch}/shards", 5)
    back = documents.sparkSession.read.parquet(f"{scratch}/shards")
    assert back.select(documents.columns).exceptAll(documents).isEmpty() and back.count() == documents.count()
    assert back.select("shard").distinct().count() == 5
