"""Quality rules on texts that take apart how public tokenizers see them.

A tokenizer's vocabulary was made from ordinary text, so ordinary text of a
language has a steady number of characters per token, few tokens that stand
for a single byte, and many different tokens.  Each language's bands for these
come from all its documents, and texts outside them are rejected.
"""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docharvest.llm.batches import in_small_batches, kept_in_worker
from docharvest.llm.text_words import Words, split_words, sums
from docharvest.llm.word_hashes import gram_hashes, mix
from docharvest.session import run_folder

#: Byte-level vocabulary of many languages, and one whose unknown characters fall back to bytes.
BYTE_LEVEL = "byte_bpe_multi_50k.tiktoken"
WITH_FALLBACK = "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A text that repeats more of its words than this, in windows of WINDOW words, is rejected, and so is one with fewer words than LEAST_WORDS.
WINDOW = 8
MOST_REPEATED_PERCENT = 30
LEAST_WORDS = 20
SYMBOLS = "[#*$%&|<>]"

#: Characters per token may differ from the language's median by so many times the usual spread ...
WIDTH = 4
#: ... which is at least this share of the median, plus what chance adds to a text of few tokens.
LEAST_SPREAD = 0.02
CHANCE = 0.5
#: Byte tokens and token entropy may lie beyond the language's quartiles by so many times their distance.
FENCE = 3
#: A share of byte tokens that any text may have, and a share of its greatest possible entropy that is always enough.
FREE_BYTE_SHARE = 0.05
ENOUGH_ENTROPY = 0.7


class Vocabularies:
    """Tokens of single words by the vocabulary files in a folder."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        ranks = dict(line.split() for line in Path(folder, BYTE_LEVEL).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in ranks.items()}
        self.byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=str(Path(folder, WITH_FALLBACK)))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words, each behind a blank, and the place where each word's begin."""
        return _joined([self.byte_level.encode_ordinary(f" {word}") for word in words])

    def fallbacks(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens per word, and how many of them stand for a byte."""
        ids, starts = _joined(self.pieces.encode(words, num_threads=1))
        return np.diff(starts), sums(self.is_byte[ids], starts)


def _joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter((i for x in lists for i in x), np.int64, int(starts[-1])), starts


def _token_entropy(words: Words, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text, and the entropy of its tokens in bits."""
    size = np.diff(starts)[words.codes]
    ends = np.cumsum(size)
    within = np.repeat(starts[words.codes] - ends + size, size) + np.arange(size.sum())
    n = sums(size, words.starts)
    text = np.repeat(np.arange(len(n)), n)
    each, count = np.unique(text << 32 | tokens[within], return_counts=True)
    plain = np.bincount(each >> 32, count * np.log2(count), len(n))
    filled = np.maximum(n, 1)
    return n, np.log2(filled) - plain / filled


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text in windows of ``WINDOW`` words that it has more than once."""
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    at = np.flatnonzero(text[: 1 - WINDOW] == text[WINDOW - 1 :]) if len(text) >= WINDOW else np.zeros(0, np.int64)
    window = gram_hashes(mix(words.codes.astype(np.uint64) + np.uint64(1)), WINDOW)[at] ^ mix(text[at].astype(np.uint64))
    order = np.argsort(window, kind="stable")
    equal = window[order[1:]] == window[order[:-1]]
    twice = at[np.union1d(order[1:][equal], order[:-1][equal])]
    change = np.zeros(len(text) + WINDOW, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    return sums(np.cumsum(change[: len(text)]) > 0, words.starts)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line."""
    lists = pc.split_pattern(texts.fill_null(""), "\n")
    starts = lists.offsets.to_numpy().astype(np.int64)
    lines = lists.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy(zero_copy_only=False) > 0
    code = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text, code = text[has_word[code]], code[has_word[code]]
    first = np.unique(text << 32 | code) >> 32
    return np.bincount(text, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


_MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_tokens": "bigint",
    "chars_per_token": "double",
    "byte_share": "double",
    "token_entropy": "double",
}


def _measure(texts: pa.Array, vocabularies: Vocabularies) -> pa.StructArray:
    words = split_words(texts)
    distinct = words.distinct.to_pylist()
    chars = words.total(pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False))
    symbols = words.total(pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy(zero_copy_only=False))
    n_tokens, entropy = _token_entropy(words, *vocabularies.tokens(distinct))
    pieces, byte_pieces = map(words.total, vocabularies.fallbacks(distinct))
    columns = [
        np.diff(words.starts), chars, symbols, _repeated_lines(texts), _repeated_words(words),
        n_tokens, chars / np.maximum(n_tokens, 1), byte_pieces / np.maximum(pieces, 1), entropy,
    ]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(_MEASURES))


def measure_texts(text: Column, tokenizers: str) -> Column:
    """Measures of a text as a struct; ``tokenizers`` is the folder of the vocabulary files.

    A null or empty text has no words, and 0 for every measure.
    """
    kind = f"struct<{','.join(f'{name}:{t}' for name, t in _MEASURES.items())}>"

    def measure(texts: pa.Array) -> pa.Array:
        return _measure(texts, kept_in_worker(f"vocabularies in {tokenizers}", lambda: Vocabularies(tokenizers)))

    return F.arrow_udf(measure, kind)(text)


def fertility_bands(measured: DataFrame, by: str = "lang") -> DataFrame:
    """Per value of ``by``: the range of characters per token, and limits of byte share and entropy.

    All rows that keep the rules on length and repeats count.  Measures are
    rounded, so that quantiles are exact and need little memory.
    """
    names = ("chars_per_token", "byte_share", "token_entropy")
    quartiles = [F.percentile(F.round(name, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(name) for name in names]
    found = measured.where("not base_failed").groupBy(by).agg(*quartiles)
    c, b, e = map(F.col, names)
    return found.select(
        F.col(by).alias("band"),
        c[1].alias("usual_chars"),
        F.greatest((c[2] - c[0]) / 1.35, LEAST_SPREAD * c[1]).alias("spread"),
        (b[2] + FENCE * (b[2] - b[0]) + FREE_BYTE_SHARE).alias("most_bytes"),
        (e[0] - FENCE * (e[2] - e[0])).alias("least_entropy"),
    )


def judge_texts(docs: DataFrame, tokenizers: str, text_col: str = "text", by: str = "lang") -> DataFrame:
    """Measures and verdict of every row of ``docs``, whose other columns are in the struct ``row``.

    ``base_failed`` marks texts that are too short or repeat themselves; ``kept``
    is false for these, and for texts outside the bands of their value of
    ``by``.  Rows with a null there have bands of their own.  Repeated rows count
    as often as they come, and null and empty texts fail.
    """
    others = F.struct(*[c for c in docs.columns if c != text_col])
    measured = in_small_batches(docs).select(others.alias("row"), F.col(by).alias("band"), measure_texts(F.col(text_col), tokenizers).alias("m"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    folder = run_folder(docs.sparkSession, "fertility")
    measured.select("row", "band", "m.*").withColumn("base_failed", failed).write.parquet(folder)
    measured = docs.sparkSession.read.parquet(folder)

    bands = fertility_bands(measured, "band").withColumnRenamed("band", "of")
    n = F.greatest("n_tokens", F.lit(1))
    strange = (
        (F.abs(F.col("chars_per_token") - F.col("usual_chars")) > WIDTH * (F.col("spread") + CHANCE / F.sqrt(n)))
        | (F.col("byte_share") > F.col("most_bytes"))
        | ((F.col("token_entropy") < F.col("least_entropy")) & (F.col("token_entropy") < ENOUGH_ENTROPY * F.log2(n)))
    )
    judged = measured.join(bands, F.col("band").eqNullSafe(F.col("of")), "left")
    return judged.select("row", *_MEASURES, "base_failed", (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"))
