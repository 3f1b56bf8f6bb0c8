"""Quality rules: how much of a text lies inside repeated n-grams and lines.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Each text is judged whole and on its own, so
the job is one scan without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from kirana.llm.texts import map_texts

#: Most of a text's word characters that may lie in n-grams found twice or more, by n.
MOST_COVERED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Most of a text's word characters that may lie in lines equal to an earlier line.
MOST_IN_LINES = 0.2
MIN_WORDS = 10
BASE_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

RESULTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, line_coverage double, ngram_coverage map<int,double>")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word, the same for equal words of this text."""
    numbers = defaultdict(count(1).__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words)) * _BASE
    codes ^= codes >> _SHIFT
    return codes * _MIX


def covered_words(hashes: np.ndarray, n: int) -> np.ndarray | None:
    """Which words lie in an n-gram found twice or more; None if there is none."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    if not equal.any():
        return None
    repeated = np.zeros(len(hashes) + n, np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    repeated[starts] += 1
    repeated[starts + n] -= 1
    return np.cumsum(repeated)[:-1] > 0


def repetition(words: list[bytes], lengths: np.ndarray, windows: list[int]) -> tuple[int, dict[int, float]]:
    """Words inside repeated base windows, and the covered share of characters by n-gram length.

    The hash of an n-gram extends that of the (n-1)-gram at the same start. A
    text without a repeated n-gram has no longer one either.
    """
    codes, total = word_codes(words), max(1, int(lengths.sum()))
    hashes, n_repeat, shares = codes, 0, dict.fromkeys(windows, 0.0)
    for n in range(2, max(*windows, BASE_WINDOW) + 1):
        if len(words) <= n:
            break
        hashes = hashes[:-1] * _BASE + codes[n - 1:]
        if n == BASE_WINDOW or n in shares:
            covered = covered_words(hashes, n)
            if covered is None:
                if n >= BASE_WINDOW:
                    break
                continue
            if n == BASE_WINDOW:
                n_repeat = int(covered.sum())
            if n in shares:
                shares[n] = float(lengths[covered].sum()) / total
    return n_repeat, shares


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: how many, and their word characters."""
    seen, n_lines, chars = set(), 0, 0
    for line in text.split(b"\n"):
        if line in seen:
            n_lines += 1
            chars += len(b"".join(line.split()).decode())
        elif line.strip():
            seen.add(line)
    return n_lines, chars


def judge(text: bytes, most_covered: Mapping[int, float] = MOST_COVERED, most_in_lines: float = MOST_IN_LINES) -> tuple:
    """The counts and the verdict of one text, in the order of ``RESULTS``."""
    words = text.split()
    joined = b"".join(words)
    word_chars = len(joined.decode())
    n_symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    if len(joined) == word_chars:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
    else:
        lengths = np.fromiter((len(word.decode()) for word in words), np.int64, len(words))
    n_repeat, shares = repetition(words, lengths, list(most_covered))
    n_lines, line_chars = repeated_lines(text)
    in_lines = line_chars / max(1, word_chars)
    failed = len(words) < MIN_WORDS or 100 * n_repeat > 20 * len(words)
    kept = not failed and in_lines <= most_in_lines and all(shares[n] <= most for n, most in most_covered.items())
    return len(words), word_chars, n_symbols, n_lines, n_repeat, failed, kept, in_lines, list(shares.items())


def quality_rules(docs: DataFrame, most_covered: Mapping[int, float] = MOST_COVERED,
                  most_in_lines: float = MOST_IN_LINES) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with its counts and verdict.

    ``base_failed`` marks texts of under ten words and texts with over a fifth
    of their words in repeated five-word windows. ``kept`` also asks that
    repeated n-grams and lines cover no more than the given shares. A null or
    empty text has no words, so it fails. Repeated rows are judged each for
    itself; other columns are ignored; an empty table gives an empty result.
    """
    most_covered = dict(most_covered)
    return map_texts(docs, lambda: lambda text: judge(text, most_covered, most_in_lines), RESULTS)
