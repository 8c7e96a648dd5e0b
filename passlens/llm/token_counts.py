"""Counting the tokens of a unigram tokenizer over a shared trie.

A unigram tokenizer splits a word into the pieces whose log-probabilities
have the largest sum. The best sum up to a character depends only on the
characters before it, so words with a common beginning share it. The
distinct words of a batch are walked in sorted order, which is the order of
a depth-first walk of their trie: the scores of the shared beginning are
kept, and only the new characters are computed. Each word's token count is
stored once and looked up for every occurrence.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlens.llm.tables import read_table

MARK = "▁"  # stands for the blank before a word
MODEL = "piece_bpe_32k.model"


@lru_cache(maxsize=2)
def load_pieces(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file. The file orders
    its pieces by how common they are; their probabilities follow Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(plain, 1)}


def count_tokens(words: set[str], pieces: Mapping[str, float]) -> dict[str, int]:
    """Tokens of each word's best split. A character outside the vocabulary
    costs one token per UTF-8 byte. Of equal sums, the one with the longer
    last piece counts."""
    rare = min(pieces.values(), default=0.0) - 10
    # Beginnings of pieces stand in the table too, without a score.
    table: dict[str, float | None] = dict.fromkeys(p[:n] for p in pieces for n in range(1, len(p)))
    table.update(pieces)
    look = table.get
    counts, before = {}, ""
    # After each character: best score, its tokens, and where pieces that may still grow begin.
    score, tokens, growing = [0.0], [0], [[]]
    for word in sorted(words):
        text = MARK + word
        shared = len(os.path.commonprefix((before, text)))
        del score[shared + 1 :], tokens[shared + 1 :], growing[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            best, n, alive = None, 0, []
            for start in (*growing[-1], end - 1):
                p = look(text[start:end], 0)
                if p == 0:
                    continue
                alive.append(start)
                if p is not None and (best is None or score[start] + p > best):
                    best, n = score[start] + p, tokens[start] + 1
            if best is None:
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, n = score[-1] + rare * size, tokens[-1] + size
            score.append(best)
            tokens.append(n)
            growing.append(alive)
        counts[word], before = tokens[-1], text
    return counts


def token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole text.
    White space separates words. A missing or empty text has none."""

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = load_pieces(model_file)
        for texts in batches:
            texts = texts.fillna("")
            distinct: set[str] = set()
            for text in texts:
                distinct.update(text.split())
            of = count_tokens(distinct, pieces).__getitem__
            rows = []
            for text in texts:
                words = text.split()
                rows.append((len(words), sum(map(of, words))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return documents.select("doc_id", counted("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with the vocabulary in
    ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, MODEL))
