"""Groups of near-duplicate documents by a Jaccard join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. The join works on signature trees: a node holds
the OR of its documents' token bitmaps and the range of their sizes, and two
trees are walked together, dropping every pair of nodes whose largest
possible overlap is too small. A tree prunes only if it holds alike
documents, so documents are first dealt to small trees by keys that linked
documents share. What the trees leave is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens.llm.components import connected_components
from passlens.llm.tables import read_table, stored
from passlens.sources.checkpoints import materialize

SHINGLE = 5
SIMILAR = 80  # percent of the union that two sets must share
# Each key hashes the smallest shingles of 4 random orders. Two sets at the
# threshold share one of 50 keys with probability 1 - (1 - 0.8^4)^50, which
# is short of 1 by less than 1e-11.
KEYS, ORDERS = 50, 4
BITMAP_BITS = 2048
LEAF = 16  # documents in a leaf of a tree, and children of an inner node
TREE_ROWS, TREE_SHINGLES = 1000, 4_000_000  # most documents and shingles in one tree; larger groups are split
_RNG = np.random.default_rng(11)
_BYTES = _RNG.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACES = _RNG.integers(1, 1 << 63, SHINGLE, np.uint64) | np.uint64(1)
_SCALE = (_RNG.integers(1, 1 << 31, (KEYS * ORDERS, 1), np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _RNG.integers(0, 1 << 32, (KEYS * ORDERS, 1), np.uint32)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _stir(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles. A-Z count as
    lower case; a text with fewer than five words is one shingle."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate(([False], ~_BLANK[raw], [False]))
    edge = np.nonzero(inside[1:] != inside[:-1])[0]
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    # A word's hash sums its bytes, each mixed with its place in the word.
    size = end - start
    word = np.repeat(np.arange(len(start)), size)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size) - size, size)
    mixed = _stir(_BYTES[raw[~_BLANK[raw]]] + place.astype(np.uint64) * _ODD)
    words = _stir(np.add.reduceat(mixed, np.searchsorted(word, np.arange(len(start)))) + size.astype(np.uint64))
    n = min(SHINGLE, len(words))
    whole = sum((words[i : len(words) - n + 1 + i] * _PLACES[i] for i in range(n)), np.uint64(n))
    return np.unique(_stir(whole))


def _keys(found: np.ndarray) -> np.ndarray:
    small = found.astype(np.uint32)
    least = np.full((KEYS * ORDERS, 1), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(small, len(small) // 1024 + 1):
        np.minimum(least, (part * _SCALE + _SHIFT).min(axis=1, keepdims=True), out=least)
    rows = least.reshape(KEYS, ORDERS).astype(np.uint64)
    key = np.arange(KEYS, dtype=np.uint64)
    for i in range(ORDERS):
        key = _stir(key * _ODD + rows[:, i])
    return key.view(np.int64)


def _bitmap(found: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_BITS, bool)
    bits[(found >> np.uint64(40)) % np.uint64(BITMAP_BITS)] = True
    return np.packbits(bits).view(np.uint64)


def signatures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, and of sets that are not empty a digest
    (``same``) and the ``keys``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                sizes.append(len(found))
                same.append(np.array([found.sum(), _stir(found + _ODD).sum()]).tobytes() if len(found) else None)
                keys.append(_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "keys"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same binary, keys array<long>"
    )


class SignatureTree:
    """Documents of one group, in order of size, under nodes of up to
    ``LEAF`` children. Every level is three arrays: the OR of the bitmaps,
    the range of sizes, and the most tokens that share a bit with another."""

    def __init__(self, sizes: np.ndarray, bitmaps: np.ndarray):
        own = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, sizes - own)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, hidden = self.levels[-1]
            at = np.arange(0, len(bits), LEAF)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(hidden, at)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a linked pair of documents. They
        share at most the common bits and the tokens hidden behind them."""
        bits, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high[b]))
        return overlap * (100 + SIMILAR) >= SIMILAR * (low[a] + low[b])


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets link."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= SIMILAR * (len(a) + len(b) - both)


def _root(up: dict[int, int], part: int) -> int:
    while up[part] != part:
        up[part] = part = up[up[part]]
    return part


def stars(links: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The smallest node of each group that ``links`` connect, with each of
    the others."""
    up: dict[int, int] = {}
    for a, b in links:
        up.setdefault(a, a), up.setdefault(b, b)
        one, two = _root(up, a), _root(up, b)
        up[max(one, two)] = min(one, two)
    return [(_root(up, node), node) for node in up if up[node] != node]


def join_tree(sets: list[np.ndarray], parts: np.ndarray, sides: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between documents of different ``parts`` that are on different
    ``sides`` or both on side 0.
    Documents that earlier links connect are not compared any more, so alike
    documents don't give all pairs, yet the links connect all they should."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    tree = SignatureTree(sizes[order], np.stack([_bitmap(sets[i]) for i in order]))
    up = {int(p): int(p) for p in parts}

    def walk(level: int, a: int, b: int) -> Iterator[tuple[int, int]]:
        below = len(tree.levels[level - 1][0])
        left = np.arange(a * LEAF, min(below, (a + 1) * LEAF))
        right = np.arange(b * LEAF, min(below, (b + 1) * LEAF))
        x, y = (m.ravel() for m in np.meshgrid(left, right, indexing="ij"))
        keep = x <= y if level > 1 else x < y
        x, y = x[keep], y[keep]
        may = tree.possible(level - 1, x, y)
        x, y = x[may], y[may]
        if level > 1:
            # A node's own documents come first: they then often count as one part.
            for i in np.argsort(y - x, kind="stable"):
                yield from walk(level - 1, int(x[i]), int(y[i]))
            return
        p, q = order[x], order[y]
        for i in np.nonzero((parts[p] != parts[q]) & ((sides[p] != sides[q]) | (sides[p] == 0)))[0]:
            one, two = _root(up, int(parts[p[i]])), _root(up, int(parts[q[i]]))
            if one != two and similar(sets[p[i]], sets[q[i]]):
                up[two] = one
                yield int(p[i]), int(q[i])

    if len(sets) > 1:
        yield from walk(len(tree.levels) - 1, 0, 0)


def tree_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """What one tree per ``key`` and ``split`` connects: the smallest node
    ``a`` of each group found, with each other node ``b``."""

    def join(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        nodes, sets = column("node"), [shingles(t.as_py()) for t in table.column("text")]
        links = join_tree(sets, column("part"), column("side"))
        found = np.array(stars((int(nodes[a]), int(nodes[b])) for a, b in links), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    full = members.join(texts.withColumnRenamed("doc_id", "node"), "node")
    return full.select("key", "split", "node", "part", "side", "text").groupBy("key", "split").applyInArrow(join, "a long, b long")


def _splits(rows: str, shingles_in_all: str, blocks: int = 1) -> Column:
    """Trees for a group, so that each has a bounded size, or the blocks of
    which a tree holds so many."""
    return F.ceil(blocks * F.greatest(F.col(rows) / TREE_ROWS, F.col(shingles_in_all) / TREE_SHINGLES)).cast("int")


def _first_members(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Every node in its largest group. Groups too large for one tree are
    split, and the group's first node stands in every part."""
    best = Window.partitionBy("node").orderBy(F.col("rows").desc(), "key")
    own = members.join(groups, "key").withColumn("nth", F.row_number().over(best)).where("nth = 1")
    own = own.select("key", "node", "first", _splits("rows", "size").alias("splits"))
    dealt = own.select("key", "node", F.pmod(F.xxhash64("node"), F.col("splits")).cast("int").alias("split"))
    heads = own.where("splits > 1").select("key", "first", "splits").distinct()
    heads = heads.select("key", F.col("first").alias("node"), F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("split"))
    both = dealt.withColumn("head", F.lit(False)).union(heads.withColumn("head", F.lit(True)))
    return both.groupBy("key", "node", "split").agg(F.min("head").alias("head"))


def _open_members(members: DataFrame, first: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of the groups that may still hide a link: those with several
    parts whose nodes were not all in one tree. Nodes outside a group's
    largest part must meet all others. In a group too large for one tree,
    both kinds are dealt to blocks of half a tree, and each pair of blocks
    that must meet has a tree of its own."""
    tree = first.where("not head").select("node", F.xxhash64("key", "split").alias("tree"))
    now = members.join(tree, "node", "left").join(parts, "node", "left")
    now = stored(now.withColumn("part", F.coalesce("part", "node")), "shingle-open")
    per_part = now.groupBy("key", "part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").alias("size"), F.min("tree").alias("low"), F.max("tree").alias("high")
    )
    groups = per_part.groupBy("key").agg(
        F.max(F.struct("rows", "part", "size")).alias("main"), F.sum("rows").alias("rows"), F.sum("size").alias("size"),
        F.count(F.lit(1)).alias("parts"), F.min("low").alias("low"), F.max("high").alias("high"),
    )
    groups = groups.where("parts > 1 and low <> high").select(
        "key", F.col("main.part").alias("main"), (_splits("rows", "size") == 1).alias("small"),
        F.col("main.rows").alias("main_rows"), F.col("main.size").alias("main_size"),
        (F.col("rows") - F.col("main.rows")).alias("other_rows"), (F.col("size") - F.col("main.size")).alias("other_size"),
    )
    blocks = lambda kind: F.when(F.col("small"), 1).otherwise(_splits(f"{kind}_rows", f"{kind}_size", 2)).cast("long")
    # Blocks of the largest part come first, from 0 on.
    groups = groups.select("key", "main", blocks("main").alias("mains"), blocks("other").alias("others"))
    dealt = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    last = F.col("mains") + F.col("others") - 1
    placed = now.join(groups, "key").withColumn("asks", F.col("part") != F.col("main"))
    placed = placed.withColumn("block", F.when(F.col("asks"), F.col("mains") + dealt("others")).otherwise(dealt("mains")))
    met = placed.select("*", F.explode(F.sequence(F.when(F.col("asks"), F.lit(0).cast("long")).otherwise(F.col("mains")), last)).alias("met"))
    # A block's own nodes meet in its tree with block 0.
    side = F.when(F.col("asks") & (F.col("met") == 0), 0).when(F.col("block") < F.col("met"), 1).otherwise(2)
    split = F.least("block", "met") * (last + 1) + F.greatest("block", "met")
    return met.where("block <> met").select("key", "node", "part", side.alias("side"), split.alias("split"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row: the
    smallest id among the documents it is linked with, directly or through
    others, its own included.

    Texts that are missing or have no words have no shingles and link with
    nothing. Rows that share an id count as one document. A row without an
    id gets the group of its exact copies, if one of them has an id.
    """
    signed = stored(signatures(documents), "shingle-signatures")
    # Exact copies have one node, named by their smallest id.
    nodes = stored(
        signed.where("same is not null").groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"), F.count(F.lit(1)).alias("copies")),
        "shingle-sets",
    )
    named = nodes.where("node is not null")
    keyed = named.select("node", "n", F.explode("keys").alias("key"))
    groups = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("size"), F.min("node").alias("first"), F.sum(F.xxhash64("node") % (1 << 40)).alias("sum"))
    # Many keys have the same members; one of them is enough.
    groups = stored(groups.where("rows > 1").groupBy("rows", "size", "first", "sum").agg(F.min("key").alias("key")).drop("sum"), "shingle-groups")
    members = stored(keyed.join(groups.select("key"), "key"), "shingle-members")
    # Written out first, so that Spark knows how few ids these are before it moves any text.
    candidates = stored(members.select(F.col("node").alias("doc_id")).distinct(), "shingle-candidates")
    texts = stored(documents.select(F.col("doc_id").cast("long"), "text").join(candidates, "doc_id", "left_semi").distinct(), "shingle-texts")

    first = stored(_first_members(groups, members), "shingle-trees")
    links = materialize(tree_links(first.withColumns({"part": F.col("node"), "side": F.lit(0)}), texts))
    so_far = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("part"))
    more = tree_links(_open_members(members, first, so_far), texts)
    parts = connected_components(links.union(more))

    named = nodes.select("same", "node", "copies").join(parts, "node", "left").select("same", "copies", F.coalesce("component", "node").alias("component"))
    return _spread(signed.select("doc_id", "n_shingles", "same"), named)


def _spread(rows: DataFrame, named: DataFrame) -> DataFrame:
    """Give every row its set's component. Sets with over a thousandth of
    all rows, a thousand at most, are broadcast, so that their copies need
    not meet in one task."""
    many = rows.count() // 1000
    often = F.broadcast(named.where(F.col("copies") > many).select("same", F.col("component").alias("often")))
    seldom = named.where(F.col("copies") <= many).select("same", F.col("component").alias("seldom"))
    marked = rows.join(often, "same", "left")
    found = marked.where("often is not null or same is null").select("doc_id", "n_shingles", F.coalesce("often", "doc_id").alias("component_id"))
    others = marked.where("often is null and same is not null").join(seldom, "same", "left")
    return found.union(others.select("doc_id", "n_shingles", F.coalesce("seldom", "doc_id")))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that of
    the smallest id. Rows without an id all stay."""
    kept = near_duplicate_groups(documents.select("doc_id", "text")).where("doc_id = component_id").select("doc_id").distinct()
    with_id = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return with_id.union(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
