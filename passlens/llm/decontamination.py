"""Finding benchmark passages in documents, edited ones included.

The CGK embedding walks over a sequence of words and writes one word per
step; whether it then moves on is decided by a random bit for that step and
word. Two sequences a few edits apart soon walk in step again, so their
embeddings differ in few places: edit distance becomes Hamming distance. A
hash of a few sampled steps is then likely to agree. It is taken for every
window of a document that could be an item, with new bits and steps in each
repetition, until edited copies of the items themselves are found at the
target rate. Every agreement is verified by its exact edit distance. Items
of a few words allow no edit and are looked up as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table

EDITS = 0.1  # word edits allowed, as a share of an item's words
RECALL = 0.99  # share of copies with that many edits that the sampling must find
SAMPLES = 3  # steps of the embedding in one hash
LEAST_WORDS = 8  # shorter items are found by exact match only
ITEMS_PER_PASS = 20_000  # items whose index is sent to the tasks at a time
TOGETHER = 256  # texts searched in one go
_MOST_REPETITIONS = 400
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no blanks between words; there each character counts as one.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|(?!\W)[{_UNSPACED}]")
_LEAKS = "array<struct<item_id:long,edits:int,first_word:int,last_word:int>>"


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without punctuation; single characters in
    scripts that put no blanks between words."""
    return _WORD.findall((text or "").lower())


def edit_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``words``,
    and where the first such stretch ends."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.concatenate(([i], np.minimum(row[:-1] + (words != word), row[1:] + 1)))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class _Repetition:
    """One draw of random bits and sampled steps, with the items' hashes.

    ``bits`` has a row per step with a coin flip for each word. A hash is
    built up from one sampled step to the next, and walks whose beginning no
    item shares are given up there."""

    def __init__(self, steps: np.ndarray, bits: np.ndarray, words: np.ndarray, starts: np.ndarray):
        self.steps, self.bits, self.base = steps, bits, bits.shape[1]
        self.shared: list[np.ndarray] = []
        self.keys, _ = self.walk(words, starts)
        partial = self.keys
        for _ in steps:
            self.shared.insert(0, np.unique(partial))
            partial = partial // self.base
        self.order = np.argsort(self.keys, kind="stable")
        self.sorted = self.keys[self.order]

    def walk(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the walks from ``starts``, and which of them are left."""
        left, at, key, step = np.arange(len(starts)), starts, np.zeros(len(starts), np.int64), 0
        for n, sampled in enumerate(self.steps):
            while step < sampled:
                at = at + self.bits[step][words[at]]
                step += 1
            key = key * self.base + words[at]
            if self.shared:
                if n:
                    near = np.minimum(np.searchsorted(self.shared[n], key), len(self.shared[n]) - 1)
                    keep = np.nonzero(self.shared[n][near] == key)[0]
                else:
                    first = np.zeros(self.base, bool)
                    first[self.shared[0]] = True
                    keep = np.nonzero(first[key])[0]
                left, at, key = left[keep], at[keep], key[keep]
        return key, left


class _SizeClass:
    """Items of similar length, with their sampled hashes."""

    def __init__(self, items: list[int], sizes: np.ndarray):
        self.items = np.array(items)
        self.edits = int(EDITS * sizes.max())
        self.least = int(sizes.min())
        self.steps = max(SAMPLES, int(1.5 * self.least))  # a walk of so many steps ends inside the item
        self.window = max(1, self.least - self.edits)
        self.repetitions: list[_Repetition] = []


class _Phrases:
    """Short items, looked up word by word: each beginning that items share
    has a number, and the next word leads on to the number of a longer one."""

    def __init__(self, items: dict[int, np.ndarray], base: int):
        self.base = base
        self.levels: list[np.ndarray] = []  # sorted (beginning, next word) pairs; the place of a pair is its number
        self.whole: list[dict[int, list[int]]] = []  # items that end with a pair
        left = dict.fromkeys(items, 0)
        while left:
            place = len(self.levels)
            pairs = {n: begun * base + int(items[n][place]) for n, begun in left.items()}
            self.levels.append(np.unique(np.fromiter(pairs.values(), np.int64, len(pairs))))
            left = {n: int(np.searchsorted(self.levels[-1], pair)) for n, pair in pairs.items()}
            self.whole.append(defaultdict(list))
            for n in [n for n in left if len(items[n]) == place + 1]:
                self.whole[-1][left.pop(n)].append(n)

    def find(self, ids: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, word after the last) of each item's
        first place in each text."""
        at = np.nonzero(ids)[0]
        begun = np.zeros(len(at), np.int64)
        for place, (pairs, whole) in enumerate(zip(self.levels, self.whole, strict=True)):
            pair = begun * self.base + ids[at + place]
            begun = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            keep = pairs[begun] == pair
            at, begun = at[keep], begun[keep]
            ends = np.nonzero(np.isin(begun, list(whole)))[0]
            text = np.searchsorted(begin, at[ends], "right") - 1
            _, firsts = np.unique(text * len(pairs) + begun[ends], return_index=True)
            for i in firsts:
                first = int(at[ends[i]])
                yield from ((int(text[i]), n, first, first + place + 1) for n in whole[int(begun[ends[i]])])


class PassageIndex:
    """Searches texts for a bounded set of items (id, words)."""

    def __init__(self, items: list[tuple[int, list[str]]], seed: int = 7):
        self.ids = [i for i, w in items if w]
        texts = [w for _, w in items if w]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for t in texts for w in t}), 1)}
        self.items = [np.array([self.vocabulary[w] for w in t], np.int64) for t in texts]
        rng = np.random.default_rng(seed)
        by_size = defaultdict(list)
        short = {n: item for n, item in enumerate(self.items) if len(item) < LEAST_WORDS}
        self.phrases = _Phrases(short, len(self.vocabulary) + 1)
        for n, item in enumerate(self.items):
            if n not in short:
                by_size[int(np.log(len(item)) / np.log(1.25))].append(n)
        self.classes = [_SizeClass(own, np.array([len(self.items[n]) for n in own])) for _, own in sorted(by_size.items())]
        for c in self.classes:
            self._sample(c, rng)

    def _sample(self, c: _SizeClass, rng: np.random.Generator) -> None:
        """Add repetitions until edited copies are found at the target rate."""
        lay = lambda texts: (np.concatenate([np.append(t, np.zeros(c.steps + 1, np.int64)) for t in texts]), np.cumsum([0] + [len(t) + c.steps + 1 for t in texts])[:-1])
        own, starts = lay([self.items[n] for n in c.items])
        c.known = np.zeros(len(self.vocabulary) + 1, bool)
        c.known[own] = True
        c.known[0] = False
        copied = [(i, self._edited(self.items[n], rng)) for i, n in enumerate(c.items) for _ in range(max(2, 200 // len(c.items)))]
        of, (copies, copy_starts) = np.array([i for i, _ in copied]), lay([t for _, t in copied])
        found = np.zeros(len(of), bool)
        while len(c.repetitions) < _MOST_REPETITIONS and (found.mean() < RECALL or len(c.repetitions) < 4):
            steps = np.sort(rng.choice(c.steps, SAMPLES, replace=False))
            drawn = _Repetition(steps, rng.integers(0, 2, (c.steps, len(c.known)), np.int8), own, starts)
            keys, left = drawn.walk(copies, copy_starts)
            found[left] |= keys == drawn.keys[of[left]]
            c.repetitions.append(drawn)
        if found.mean() < RECALL:
            raise RuntimeError(f"sampling finds only {found.mean():.1%} of edited copies after {_MOST_REPETITIONS} repetitions")

    def _edited(self, item: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """A copy with as many random edits as are allowed."""
        words = list(item)
        for _ in range(int(EDITS * len(item))):
            at, kind = int(rng.integers(len(words))), rng.integers(3)
            if kind == 0:
                del words[at]
            else:
                words[at : at + (kind == 1)] = [0]
        return np.array(words, np.int64)

    def find(self, texts: Sequence[str | None]) -> list[list[tuple[int, int, int, int]]]:
        """For each text, (item id, edits, first word, word after the last)
        of each item found in it, at its best place."""
        # The texts are searched as one, with gaps that no passage spans.
        gap = np.zeros(max((c.steps for c in self.classes), default=0) + 1, np.int64)
        parts, starts, end = [], [], 0
        for text in texts:
            words = words_of(text)
            starts.append(end)
            parts += (np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)), gap)
            end += len(words) + len(gap)
        ids, begin = np.concatenate([*parts, gap]), np.array(starts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for c in self.classes:
            # A passage with few edits has few words that no such item has.
            foreign = np.concatenate(([0], np.cumsum(~c.known[ids[:end]])))
            near = np.nonzero(foreign[c.window :] - foreign[: -c.window] <= c.edits)[0]
            tried = set()
            for drawn in c.repetitions if len(near) else ():
                keys, left = drawn.walk(ids, near)
                low, high = np.searchsorted(drawn.sorted, keys), np.searchsorted(drawn.sorted, keys, "right")
                for i in range(len(keys)):
                    tried.update((int(item), int(near[left[i]])) for item in c.items[drawn.order[low[i] : high[i]]])
            self._verify(ids, begin, sorted(tried), best)
        for text, n, first, last in self.phrases.find(ids, begin):
            best[text, n] = (0, first, last)
        found: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        for (text, n), (edits, first, last) in sorted(best.items()):
            found[text].append((self.ids[n], edits, first - starts[text], last - starts[text]))
        return found

    def _verify(self, ids: np.ndarray, begin: np.ndarray, tried: list[tuple[int, int]], best: dict[tuple[int, int], tuple[int, int, int]]) -> None:
        done: dict[int, int] = {}  # item: word up to which its exact search has come
        for n, start in tried:
            item = self.items[n]
            allowed = int(EDITS * len(item))
            if start + len(item) + allowed <= done.get(n, -1):
                continue
            # One search also covers the agreeing windows that start a little later.
            text = int(np.searchsorted(begin, start, "right")) - 1
            low, high = max(int(begin[text]), start - allowed), start + 2 * len(item) + allowed
            if text + 1 < len(begin):
                high = min(high, int(begin[text + 1]))
            done[n] = high
            edits, end = edit_distance(item, ids[low:high])
            if edits <= allowed and ((text, n) not in best or edits < best[text, n][0]):
                back, length = edit_distance(item[::-1], ids[low : low + end][::-1])
                best[text, n] = (edits, low + end - length, low + end)


def leaks(benchmark: DataFrame, text: Column) -> Column:
    """The items of ``benchmark`` (``item_id``, ``text``) found in a text, as
    an array. The items are indexed in blocks of bounded size, each of which
    is sent to the tasks; items without a word are in no text."""
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = usable.count() // ITEMS_PER_PASS + 1
    found = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found.append(_finder(PassageIndex([(r["item_id"], words_of(r["text"])) for r in rows]))(text))
    return F.concat(*found)


def _finder(index: PassageIndex):
    names = ("item_id", "edits", "first_word", "last_word")

    @F.pandas_udf(_LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        found = chain.from_iterable(index.find(texts[at : at + TOGETHER]) for at in range(0, len(texts), TOGETHER))
        return pd.Series([[dict(zip(names, leak, strict=True)) for leak in own] for own in found], dtype=object)

    return find


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and item found in it: ``doc_id``,
    ``item_id``, the word ``edits`` between them and the words of the text
    it spans. Missing and empty texts hold none; repeated rows are each
    searched."""
    found = documents.select("doc_id", F.explode(leaks(benchmark, F.col("text"))).alias("leak"))
    return found.select("doc_id", "leak.*")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item."""
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), leaks(benchmark, F.col("text")).alias("leaks"))
    return rows.where(F.size("leaks") == 0).select("row.*")


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
