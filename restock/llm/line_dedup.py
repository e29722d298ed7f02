"""Line deduplication: aligns documents that share lines and drops the later copy of a block."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.scratch import Scratch
from restock.llm.spans import document_ref, with_found
from restock.llm.vectorised import vectorised

#: Characters of a common block that is deleted, and of a line or run of lines that can show one.
LEAST_CHARS = 40
#: A line or run in at most so many documents is rare: it pairs them all with each other.
RARE = 4

_FACTOR = 0x9E3779B97F4A7C15


def aligned(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines in a and b by patience diff, rising in both.

    Equal lines at both ends of a range match. Between them, lines that occur once in either
    text are anchors; the longest rising run of anchors is kept, and the ranges between anchors
    are aligned in turn.
    """
    matches, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        once: dict[int, int] = {}
        for k in range(a0, a1):
            once[a[k]] = -1 if a[k] in once else k
        in_b: dict[int, int] = {}
        for k in range(b0, b1):
            in_b[b[k]] = -1 if b[k] in in_b else k
        anchors = [(once[x], k) for x, k in in_b.items() if k >= 0 and once.get(x, -1) >= 0]
        tails, piles, before = [], [], {}
        for i, j in anchors:  # in the order of b
            pile = bisect_left(tails, i)
            before[i, j] = piles[pile - 1] if pile else None
            tails[pile:pile + 1], piles[pile:pile + 1] = [i], [(i, j)]
        step, run = piles[-1] if piles else None, []
        while step:
            run.append(step)
            step = before[step]
        if run:
            edges = [(a0, b0), *run[::-1], (a1, b1)]
            ranges += [(x, i, y, j) for (x, y), (i, j) in zip(edges, edges[1:])]
    return sorted(matches)


def _runs(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, low, high) of the long lines and, from every shorter one, of the run that reaches enough characters.

    A common block of enough characters has a long line or, from its first line that is not
    blank, such a run. Runs that meet a long line are left out.
    """
    hashes, long = hashes.astype(np.int64).view(np.uint64), sizes >= LEAST_CHARS
    chars, longs = (np.append(0, np.cumsum(x, dtype=np.int64)) for x in (sizes, long))
    low = np.flatnonzero((sizes > 0) & ~long)
    high = np.searchsorted(chars, chars[low] + LEAST_CHARS)
    low, high = low[high < len(chars)], high[high < len(chars)]
    low, high = low[longs[high] == longs[low]], high[longs[high] == longs[low]]
    # A polynomial of the hashes in a run, from differences of one running sum.
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(len(sizes), f, np.uint64)), dtype=np.uint64)
                   for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    total = np.append(np.uint64(0), np.cumsum(hashes * power[:-1], dtype=np.uint64))
    alone = np.flatnonzero(long)
    return (np.concatenate([hashes[alone], (total[high] - total[low]) * back[low]]).view(np.int64),
            np.append(alone, low), np.append(alone + 1, high))


@vectorised("array<long>")
def _keys(texts: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([np.unique(_runs(lines, size)[0]) for lines, size in zip(texts, sizes)], dtype=object)


def _moved(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lines of b in long lines and runs that a has too, in whatever order and however often."""
    # Lines that b lacks end a common run, as long lines do.
    size_of = dict(zip(b.tolist(), sizes.tolist()))
    in_a = _runs(a, np.array([size_of.get(x, LEAST_CHARS) for x in a.tolist()], np.int64))[0]
    keys, low, high = _runs(b, sizes)
    common = np.isin(keys, in_a)
    edges = np.zeros(len(b) + 1, np.int64)
    np.add.at(edges, low[common], 1)
    np.add.at(edges, high[common], -1)
    return np.flatnonzero(np.cumsum(edges[:-1]))


@vectorised("array<int>")
def _common_blocks(earlier: pd.Series, later: pd.Series, sizes: pd.Series) -> pd.Series:
    """Lines of the later document in aligned blocks of enough characters.

    An alignment takes each line once and keeps the order. Aligning what is left again and again
    would find the blocks that moved or repeat; they are looked up at once instead.
    """
    out = []
    for a, b, size in zip(earlier, later, sizes):
        lines, block, last = set(_moved(a, b, size).tolist()), [], None
        for i, j in [*aligned(a.tolist(), b.tolist()), (None, None)]:
            if last is None or i is None or (i, j) != (last[0] + 1, last[1] + 1):
                if sum(size[k] for k in block) >= LEAST_CHARS:
                    lines.update(block)
                block = []
            block.append(j)
            last = (i, j)
        out.append(sorted(lines))
    return pd.Series(out, dtype=object)


def delete_common_blocks(docs: DataFrame) -> DataFrame:
    """Deletes from each document the blocks of lines that it has in common with an earlier one.

    Documents are ordered by doc_id. Two are compared if they share a rare line of 40 characters
    or more, or a rare run of shorter lines that has as many; of documents that share a common one,
    each is compared with the first that has it, so a group of copies of any size makes one pair
    per copy. The lines are aligned by patience diff, and aligned blocks of 40 characters or more
    go from the later document, as do those that moved or repeat there. The first document with a
    line always keeps it, repeats included.

    Returns the columns of docs with the text shortened, and removed_lines, the numbers (from 0)
    of the lines deleted, null if none. Surrounding white space does not tell lines apart. Null
    texts stay null; a later copy of a whole text becomes empty. Rows equal in doc_id and text
    are one document. Rows without a doc_id come last, in the order of a hash of their text.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    lines = F.split("text", "\n")
    texts = scratch.save(docs.where("text is not null").select(
        document_ref().alias("ref"), F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("lines"),
        F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes")).dropDuplicates(["ref"]))
    held = texts.select(F.explode(_keys("lines", "sizes")).alias("line"), "ref")
    shared = scratch.save(held.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("ref").alias("first"))
                          .where("n > 1"))
    holders = scratch.save(held.join(shared, "line"))

    common = holders.where((F.col("n") > RARE) & (F.col("ref") != F.col("first"))).select(
        F.col("first").alias("earlier"), F.col("ref").alias("later"))
    rare = (holders.where(F.col("n") <= RARE).groupBy("line").agg(F.array_sort(F.collect_list("ref")).alias("refs"))
            .select("refs", F.posexplode("refs").alias("k", "later"))
            .select(F.explode(F.expr("slice(refs, 1, k)")).alias("earlier"), "later"))
    pairs = common.union(rare).distinct()

    both = (pairs.join(texts.select(F.col("ref").alias("later"), F.col("lines").alias("b"), "sizes"), "later")
            .join(texts.select(F.col("ref").alias("earlier"), F.col("lines").alias("a")), "earlier"))
    blocks = both.select(F.col("later").alias("ref"), F.explode(_common_blocks("a", "b", "sizes")).alias("line"))
    removed = scratch.save(blocks.groupBy("ref").agg(F.array_sort(F.collect_set("line")).alias("removed_lines")))
    scratch.drop(holders, shared, texts)

    marked = with_found(docs, removed, "removed_lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    shorter = F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    return marked.withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(shorter))
