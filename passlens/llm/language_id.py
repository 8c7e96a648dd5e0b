"""Language identification by rank-order profiles.

A language's profile lists its most frequent n-grams of one to three
characters in order. A document's own most frequent n-grams are compared
with every profile: each adds the distance between its two ranks, or the
largest distance if the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passlens.llm.tables import read_table

PROFILE = 400  # n-grams in a language's profile
COMPARED = 300  # n-grams of a document that are compared
SAMPLE = 2000  # expected number of labelled documents a language's profile is learned from
UNKNOWN = "und"
_NO_LETTERS = re.compile(r"[\W\d_]+")
_FOLDS, _HELD_OUT = 4, 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept out of the learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % _FOLDS == _HELD_OUT, F.lit(False))


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed into integers, and their counts.
    Letters are lower-cased; everything else separates words."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words.replace(" ", "a").isalpha():
        # Signs such as ½ and ² count as parts of words above, but are no letters.
        words = " ".join("".join(c if c.isalpha() else " " for c in words).split())
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    c = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = c[:-1] << 21 | c[1:]
    return np.unique(np.concatenate((c[1:-1], two, two[:-1] << 21 | c[2:])), return_counts=True)


def learn_profiles(labelled: DataFrame, sample: int = SAMPLE) -> pd.DataFrame:
    """``lang``, ``gram`` and ``rank`` of each language's ``PROFILE`` most
    frequent n-grams, learned from the rows of ``labelled`` (``text``,
    ``lang``) or, of a language with more, from about ``sample`` of them drawn
    by a hash of the text. Copies of a text count once."""
    usable = labelled.where("text is not null and lang is not null")
    # One row per language.
    parts = usable.groupBy("lang").agg((F.least(F.lit(1.0), sample / F.count(F.lit(1))) * (1 << 30)).cast("long").alias("part"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    drawn = usable.select("lang", "text").join(F.broadcast(parts), "lang").where(place < F.col("part")).select("lang", "text").distinct()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                grams, n = zip(*map(ngram_counts, texts), strict=True)
                each = pd.Series(np.concatenate(n)).groupby(np.concatenate(grams)).sum()
                yield pd.DataFrame({"lang": lang, "gram": each.index.astype("int64"), "n": each.to_numpy("int64")})

    totals = drawn.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_use = Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram")
    ranked = totals.withColumn("rank", F.row_number().over(by_use) - 1).where(F.col("rank") < PROFILE)
    return ranked.select("lang", "gram", "rank").orderBy("lang", "rank").toPandas()


def identifier(profiles: pd.DataFrame):
    """A column function from a text to its language and a score between 0
    and 1: one less the mean distance as a share of the largest. A text that
    is missing or has no letters, or any text when nothing was learned, is
    ``und`` with score 0; equal distances go to the first language by name."""
    langs = sorted(profiles.lang.unique())
    grams = np.unique(profiles.gram.to_numpy(np.int64))
    ranks = np.full((len(langs), len(grams) + 1), -PROFILE, np.int64)  # the last column: not in the profile
    for i, lang in enumerate(langs):
        own = profiles[profiles.lang == lang]
        ranks[i, np.searchsorted(grams, own.gram)] = own["rank"]

    def nearest(text: str | None) -> tuple[str, float]:
        found, n = ngram_counts(text)
        if not len(found) or not langs:
            return UNKNOWN, 0.0
        top = found[np.argsort(-n, kind="stable")[:COMPARED]]
        at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
        theirs = ranks[:, np.where(grams[at] == top, at, len(grams))]
        distance = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return langs[best], 1 - float(distance[best]) / (PROFILE * len(top))

    @F.pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return identified


def learned_identifier(documents: DataFrame):
    """An identifier learned from the documents that are not held out."""
    return identifier(learn_profiles(documents.where(~held_out(F.col("doc_id"))).select("text", "lang")))


def identify_languages(documents: DataFrame) -> DataFrame:
    """``doc_id``, whether it was ``held_out`` of the learning, ``lang_pred``
    and ``score`` for every row, judged by its whole text alone."""
    language = learned_identifier(documents)
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def with_language(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are written in a language: those whose
    text is missing or has no letters are rejected. All columns stay."""
    language = learned_identifier(documents)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), language("text").alias("found"))
    return rows.where(F.col("found.lang_pred") != UNKNOWN).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
