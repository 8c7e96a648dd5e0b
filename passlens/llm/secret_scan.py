"""Finding secrets with an inverted index of trigrams.

Most documents hold no secret, and most rules need some fixed text. Each
rule's regular expression is turned into a Boolean query over trigrams, the
postings of just those trigrams are read from the documents, and only
documents in which all trigrams of one alternative occur are searched with
the expression. Rules without fixed text are searched in every document.
Everything that touches documents is a Spark expression.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret. Matches are leftmost and do not overlap; those
    whose ``group`` is shorter than ``least`` characters are dropped.
    ``test`` is an expression that is found wherever such a match is; it
    spares most texts the full search."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    test: str | None = None


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
MAX_TEXTS = 16  # alternatives followed before a part of an expression counts as free text


def _texts(tree) -> set[str] | None:
    """The texts a piece of an expression can match, or None if they are too
    many to list."""
    found = {""}
    for op, arg in tree:
        name = str(op)
        if name == "LITERAL":
            piece = {chr(arg).lower()}
        elif name == "SUBPATTERN":
            piece = _texts(arg[-1])
        elif name == "BRANCH":
            options = [_texts(branch) for branch in arg[1]]
            piece = None if None in options else set().union(*options)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            once = _texts(arg[2])
            piece = once and (once | {""} if arg[0] == 0 else once)
        else:
            piece = None
        if piece is None or len(found) * len(piece) > MAX_TEXTS:
            return None
        found = {a + b for a in found for b in piece}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams that a match must
    contain. Empty when no trigram is mandatory."""
    best: set[str] = set()
    run: list = []
    for item in [*regex_parser.parse(pattern), None]:
        longer = _texts([*run, item]) if item else None
        if longer is not None:
            run.append(item)
            continue
        texts = _texts(run) or {""}
        if min(map(len, texts)) > min(map(len, best), default=2):
            best = texts
        run = [item] if item and _texts([item]) is not None else []
    return sorted({frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in best}, key=sorted)


def postings(keyed: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """``trigram``, ``key``: the documents in whose lower-cased text each of
    the given trigrams occurs."""
    lowered = keyed.select("key", F.lower("text").alias("lowered"))
    present = [F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted(trigrams)]
    return lowered.select("key", F.explode(F.array_compact(F.array(*present))).alias("trigram"))


def candidates(keyed: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``key`` and the ``kinds`` of the rules it may match, from the
    intersected postings of each alternative."""
    rows = [(kind, n, len(q), t) for kind, qs in queries.items() for n, q in enumerate(qs) for t in sorted(q)]
    wanted = keyed.sparkSession.createDataFrame(rows, "kind string, alternative int, size int, trigram string")
    found = postings(keyed, {r[3] for r in rows}).join(F.broadcast(wanted), "trigram")
    whole = found.groupBy("key", "kind", "alternative", "size").agg(F.count_distinct("trigram").alias("n")).where("n = size")
    return whole.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches as an array of (start, place, end, kind),
    in code points. The text between matches and the matches alternate, so
    their lengths add up to the positions."""
    pattern = F.lit(rule.pattern)
    lengths = lambda a: F.transform(a, F.length)
    gaps = lengths(F.split(text, rule.pattern, -1))
    whole = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    kept = lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))) if rule.group else whole
    row = lambda at, end: F.struct(at.alias("start"), F.lit(order).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), kept.alias("kept"))
    nothing = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), nothing.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + F.coalesce(s["whole"], F.lit(0))).alias("at"),
            F.when(
                s["kept"] >= rule.least,
                F.concat(acc["spans"], F.array(row(acc["at"] + s["gap"], acc["at"] + s["gap"] + s["whole"]))),
            ).otherwise(acc["spans"]).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row per input row: ``row`` (all its columns) and ``spans``, an
    array of (start, place, end, kind) by start and then by the rules'
    order; positions count code points and ends are exclusive.

    A missing or empty text has no spans. Repeated rows are each returned.
    Documents are matched with their postings by a hash of id and text, so
    missing and repeated ids do no harm: rows that share the hash share the
    text, and every candidate is verified on its own text.
    """
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: q for kind, q in queries.items() if q}
    if indexed:
        keyed = keyed.join(candidates(keyed.select("key", "text"), indexed), "key", "left")
    else:
        keyed = keyed.withColumn("kinds", F.array().cast("array<string>"))
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = []
    for n, rule in enumerate(rules):
        may = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.col("text").rlike(rule.test or rule.pattern)
        found.append(F.when(may, _spans(F.col("text"), rule, n)).otherwise(empty))
    return keyed.select("row", F.array_sort(F.concat(*found)).alias("spans"))


def _listed(spans: Column) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def secret_report(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Counts of the three base kinds, a digest of the base spans, and all
    spans as text, one row per document."""
    narrow = find_secrets(documents.select("doc_id", "text"), rules).select("row.doc_id", "spans")
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return narrow.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def redact_secrets(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask`` and
    ``n_chars`` brought up to date. Overlapping spans become one mask; texts
    without secrets, missing ones included, stay as they are."""
    found = find_secrets(documents, rules)
    text = F.col("row.text")
    cut = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.when(
            s["start"] >= acc["at"],
            F.struct(
                F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)).alias("out"),
                s["end"].alias("at"),
            ),
        ).otherwise(F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    clean = F.when(F.size("spans") > 0, cut).otherwise(text)
    new = {"text": clean, "n_chars": F.when(F.size("spans") > 0, F.length(clean).cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the secrets found in its whole text."""
    return secret_report(read_table(spark, tables_dir, "documents"))
