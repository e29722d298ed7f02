"""Repetition inside a document: quality rules from a suffix array of its words."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from restock.llm.vectorised import vectorised

#: Words a repeated window has in the base rule, and a maximal repeat at least in the verdict.
WINDOW = 5
LEAST_REPEAT = 20
#: Most of a text's words that maximal repeats may cover, and the longest repeat allowed.
MOST_COVERED = 0.1
MOST_REPEATED = 100
#: Words worked on at once, whatever the number of texts in a batch.
CHUNK_WORDS = 400_000

_SYMBOL = re.compile(rb"[#*$%&|<>]")
_MIX = np.array([0x9E3779B97F4A7C15], np.uint64)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered_words long, longest_repeat long")


def _mixed(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A 64-bit hash of pairs."""
    z = (x ^ (y + _MIX)) * np.uint64(0xBF58476D1CE4E5B9)
    return (z ^ (z >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) ^ x >> np.uint64(29)


def _covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of size places lie in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def shared_prefixes(symbols: np.ndarray) -> np.ndarray:
    """For every suffix, the most leading symbols it shares with any other suffix.

    The suffix array is built by prefix doubling; the ranks of each doubling step then give the
    longest common prefix of neighbours in it. These bound the intervals of the array whose
    suffixes share a maximal repeated substring, so the longer of a suffix's two values is the
    longest maximal repeat that starts there.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    steps, k = [(1, rank)], 1
    while rank.max(initial=-1) < n - 1:
        after = np.full(n, -1)
        after[:n - k] = rank[k:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        k *= 2
        steps.append((k, rank))
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(max(0, n - 1), np.int64)
    for k, rank in reversed(steps):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        common += k * (inside & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)]))
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _repeats(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: words in repeated windows, words under maximal repeats, and the longest repeat."""
    counts = np.array([len(w) for w in words])
    texts, n = len(words), int(counts.sum())
    if not n:
        return (np.zeros(texts, np.int64),) * 3
    doc = np.repeat(np.arange(texts), counts)
    symbols = np.fromiter((hash(x) for w in words for x in w), np.int64, n).view(np.uint64)
    symbols = _mixed(symbols, doc.astype(np.uint64))
    window = symbols[:max(0, n - WINDOW + 1)]
    for k in range(1, WINDOW):
        window = _mixed(window, symbols[k:k + len(window)])
    starts = np.flatnonzero(doc[:len(window)] == doc[WINDOW - 1:]) if len(window) else np.array([], int)
    order = starts[np.argsort(window[starts])]
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    repeated = _covered(order[twice], WINDOW, n)
    # A longer repeat consists of repeated windows: other words stand for mismatches, each its own.
    places = np.flatnonzero(repeated | np.roll(repeated, 1))
    covered, longest = np.zeros(texts, np.int64), np.zeros(texts, np.int64)
    if len(places):
        kept = np.where(repeated[places], symbols[places], _mixed(places.astype(np.uint64), _MIX))
        shared = shared_prefixes(kept)
        np.maximum.at(longest, doc[places], shared)
        long = np.flatnonzero(shared >= LEAST_REPEAT)
        covered = np.bincount(doc[places[_covered(long, shared[long], len(places))]], minlength=texts)
    return np.bincount(doc[repeated], minlength=texts), covered, longest


def _measure(texts: list[bytes]) -> pd.DataFrame:
    words = [t.split() for t in texts]
    repeated, covered, longest = _repeats(words)
    lines = []
    for t in texts:
        own = [x for x in t.split(b"\n") if x.strip()]
        lines.append(len(own) - len(set(own)))
    return pd.DataFrame({
        "n_words": [len(w) for w in words],
        "word_chars": [len(b"".join(w).decode("utf-8", "replace")) for w in words],
        "n_symbols": [len(_SYMBOL.findall(t)) for t in texts],
        "n_dup_lines": lines, "n_repeat_words": repeated, "covered_words": covered,
        "longest_repeat": longest})


@vectorised(MEASURES)
def _measures(texts: pd.Series) -> pd.DataFrame:
    parts, chunk, size = [], [], 0
    for text in texts:
        chunk.append(text or b"")
        size += len(chunk[-1])
        if size > 6 * CHUNK_WORDS:
            parts.append(_measure(chunk))
            chunk, size = [], 0
    parts.append(_measure(chunk))
    return pd.concat(parts, ignore_index=True)


def repetition(text: Column) -> Column:
    """Struct of a whole text's measures; null counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier one), n_repeat_words (words in windows of five that occur twice or more),
    covered_words (words under maximal repeats of 20 words or more), longest_repeat (words).
    """
    return _measures(text.cast("binary"))


def base_failed(measures: Column) -> Column:
    """Too short, or over a fifth of the words in repeated windows."""
    return (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])


def kept(measures: Column) -> Column:
    """Passes the base rules and the limits on maximal repeats."""
    return ~base_failed(measures) & (measures["covered_words"] <= MOST_COVERED * measures["n_words"]) \
        & (measures["longest_repeat"] <= MOST_REPEATED)
