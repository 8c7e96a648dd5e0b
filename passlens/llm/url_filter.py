"""Judging URLs by a list of canonical addresses, behind a Bloom filter.

A listed address is a host with a path prefix; it covers the host and all
its subdomains. Every URL is expanded into the addresses that could cover
it. A Bloom filter made of one 64-bit block per key drops nearly all of
them, and an exact hash join of the rest with the list removes the false
positives. The longest listed address decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MAX_BLOCKS = 1 << 20  # bound of the broadcast filter: 2^20 blocks of 64 bits
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL. Both are empty when the URL
    is missing or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _block_and_bits(host: Column, path: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a key in the filter, and its four bits in that block."""
    h = F.xxhash64(host, path)
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * n).bitwiseAND(63).cast("int"))
    bits = bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))
    return F.shiftrightunsigned(h, 30).bitwiseAND(blocks - 1), bits


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter as a table: ``block`` and its ``bits``."""
    block, bits = _block_and_bits(F.col("host"), F.col("path"), blocks)
    return listed.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row
    of ``pages``, given ``listed`` (``host``, ``path``, ``verdict``).

    URLs that no listed address covers get ``default`` and no rule; so do
    missing, empty and malformed URLs. Repeated pages are each returned. Of
    two entries for one address, ``block`` wins. The filter never has more
    than ``MAX_BLOCKS`` blocks: for a longer list it lets more through, and
    the join still returns the exact answer.
    """
    clean = listed.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    size, lengths = clean.agg(F.count(F.lit(1)), F.collect_set(F.length("path"))).first()
    blocks = min(MAX_BLOCKS, 1 << max(6, (size // 4).bit_length()))
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    # The distinct addresses are judged once, however many pages share one.
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)])
    covers = (
        parts.select("host", "path").where("host <> ''").distinct()
        .select("host", "path", F.explode(suffixes).alias("on"), F.array_compact(starts).alias("starts"))
        .select("host", "path", "on", F.explode("starts").alias("start"))
    )
    block, bits = _block_and_bits(F.col("on"), F.col("start"), blocks)
    keys = covers.withColumn("at", block).withColumn("mask", bits)
    table = F.broadcast(bloom_filter(clean, blocks))
    possible = keys.join(table, (F.col("at") == F.col("block")) & (F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask")))
    exact = clean.select(F.col("host").alias("on"), F.col("path").alias("start"), "verdict")
    hits = possible.select("host", "path", "on", "start").join(exact, ["on", "start"])
    decided = hits.groupBy("host", "path").agg(
        F.max(F.struct((F.length("on") + F.length("start")).alias("length"), F.concat("on", "start").alias("rule"), "verdict")).alias("best")
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def address_list(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string").select("host", "path", "verdict")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL by the standard rules."""
    return judge_urls(read_table(spark, tables_dir, "pages"), address_list(spark, RULES))
