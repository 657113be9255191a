"""Quality rules on how much of a text repeats itself.

Rolling hashes of several word n-gram lengths tell which n-grams occur more
than once in a text.  A text is rejected when too many of its characters lie in
such n-grams, or in lines that it has had before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dialmart.llm.text import Words, append_columns, run_sums

#: Largest share of a text's word characters inside repeated n-grams, by the
#: n-gram's number of words.  One passage quoted twice stays within them.
MOST_REPEATED = {5: 0.30, 7: 0.28, 10: 0.25}
#: Largest share of a text's characters in lines equal to an earlier line.
MOST_IN_LINES = 0.30
#: The basic rule: fewest words, and largest percentage of repeated words.
FEWEST_WORDS, MOST_REPEAT_PERCENT, SHORT_WINDOW = 50, 50, 3

BASE = np.uint64(0x9E3779B97F4A7C15)

MEASURES = [T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
COVERAGE = [T.StructField(name, T.DoubleType()) for name in (
    *(f"repeated_{n}_words" for n in MOST_REPEATED), "repeated_lines")]
VERDICTS = [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]


def repeated(values: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once."""
    order = np.argsort(values)
    ranked = values[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def in_repeated_windows(hashes: np.ndarray, counts: np.ndarray, sizes: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each window size, marks the words inside windows of that many words
    that occur more than once in their text, every occurrence included."""
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))  # words from here to the text's end
    salt = (row + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    rolled, length, out = hashes.copy(), 1, {}
    for size in sorted(sizes):
        for length in range(length + 1, size + 1):
            rolled = rolled[:-1] * BASE + hashes[length - 1:] if len(rolled) else rolled
        whole = np.flatnonzero(left[:len(rolled)] >= size)
        starts = np.zeros(len(hashes) + size, np.int64)
        keys = (rolled[whole] ^ (rolled[whole] >> np.uint64(31))) * BASE ^ salt[whole]
        starts[whole[repeated(keys)] + size] = 1
        total = np.cumsum(starts)
        out[size] = (total[size:] - total[:-size])[:len(hashes)] > 0
    return out


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number and characters of each text's lines that hold a word and equal an
    earlier line of it."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten().dictionary_encode()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = pc.utf8_length(lines.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines.dictionary), "").to_numpy(zero_copy_only=False)
    codes = lines.indices.to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    keys = row * max(len(chars), 1) + codes
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    again &= filled[codes]
    return run_sums(again.astype(np.int64), counts), run_sums(chars[codes] * again, counts)


def measure(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts)
    hashes = words.hashes(xxhash.xxh3_64_intdigest)
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
    word_chars = run_sums(chars, words.counts)
    inside = in_repeated_windows(hashes, words.counts, (SHORT_WINDOW, *MOST_REPEATED))
    repeats = run_sums(inside[SHORT_WINDOW].astype(np.int64), words.counts)
    symbols = pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64)
    lines, line_chars = repeated_lines(texts)
    shares = [run_sums(chars * inside[n], words.counts) / np.maximum(word_chars, 1) for n in MOST_REPEATED]
    all_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    shares.append(line_chars / np.maximum(all_chars, 1))
    failed = (words.counts < FEWEST_WORDS) | (100 * repeats > MOST_REPEAT_PERCENT * words.counts)
    kept = ~failed
    for share, most in zip(shares, (*MOST_REPEATED.values(), MOST_IN_LINES)):
        kept &= share <= most
    return [pa.array(x) for x in (words.counts, word_chars, symbols, lines, repeats, *shares, failed, kept)]


def judge_repetition(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each text's measures, shares of repeated characters and verdicts.

    ``base_failed`` is the basic rule on words; ``kept`` needs that rule passed
    and every share within its limit.  A null or empty text has no words and
    fails.  Each row is judged alone, so repeated rows get equal verdicts.
    """
    return append_columns(docs, text_column, [*MEASURES, *COVERAGE, *VERDICTS], lambda: measure)
