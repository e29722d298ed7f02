"""Substring deduplication: lines and passages that earlier documents hold already, by their hashes."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from restock.llm.scratch import Scratch
from restock.llm.spans import document_ref, with_found, without_spans
from restock.llm.vectorised import vectorised

#: Words of a passage, at least, that is removed as a repeat.
LEAST_WORDS = 30
#: Words of a whole line, at least, that is removed as a repeat. Shorter ones are notices and headings.
LEAST_LINE_WORDS = 15
#: Words hashed together as an anchor, a power of two; a window of LEAST_WORDS words holds ANCHORS of them.
ANCHOR_WORDS = 16
ANCHORS = LEAST_WORDS - ANCHOR_WORDS + 1

_WORD = re.compile(r"\S+")
_FACTOR = 0x9E3779B97F4A7C15
_BATCH_ROWS = 200_000


def _anchors(words: list[str]) -> np.ndarray:
    """A hash of every run of ANCHOR_WORDS words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = 1
    while width < ANCHOR_WORDS:
        hashes = hashes[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + hashes[width:]
        width *= 2
    return hashes


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ^ (a >> np.uint64(32))) * np.uint64(_FACTOR) + b


def _hashed_windows(anchors: np.ndarray) -> np.ndarray:
    return _pairs(anchors[:1 - ANCHORS], anchors[ANCHORS - 1:])


def _units(text: str) -> tuple[np.ndarray, ...]:
    """(anchor, digest, low, high, twice) of the lines and the blocks of windows, case and spacing normalised.

    A line is its own anchor; its last window begins before the line does if it is shorter than a window.
    """
    lines = [line.split() for line in text.lower().split("\n")]
    ends = np.cumsum([len(line) for line in lines])
    found = [(xxhash.xxh3_64_intdigest(" ".join(line)), end - len(line), end - LEAST_WORDS)
             for line, end in zip(lines, ends.tolist()) if len(line) >= LEAST_LINE_WORDS]
    digest = np.array([f[0] for f in found], np.uint64).view(np.int64)
    low, high = (np.array([f[k] for f in found], np.int64) for k in (1, 2))
    own = digest, digest, low, high, np.zeros(len(found), np.int64)
    return tuple(map(np.append, own, _blocks([word for line in lines for word in line])))


def _blocks(words: list[str]) -> tuple[np.ndarray, ...]:
    """(anchor, digest, low, high, twice) of the blocks, neighbouring windows with one least anchor.

    low and high are the first words of its first and last window; twice is 1 if it holds equal windows.
    """
    least = anchors = _anchors(words)
    width = 1
    while width < ANCHORS:
        step = min(width, ANCHORS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    windows, at = _hashed_windows(anchors), np.arange(len(least))
    changed = np.append(True, least[1:] != least[:-1])[:len(least)]
    # Blocks are so short that their first and last window hold all of their words.
    low = np.flatnonzero((at - np.maximum.accumulate(np.where(changed, at, 0))) % ANCHORS == 0)
    high = np.append(low[1:], len(least))[:len(low)] - 1
    digest = _pairs(_pairs(windows[low], windows[high]), (high - low).astype(np.uint64))
    twice = np.zeros(len(low), int)
    if len(np.unique(windows)) < len(windows):
        twice[:] = [len(np.unique(windows[a:b + 1])) <= b - a for a, b in zip(low, high)]
    return least[low].view(np.int64), digest.view(np.int64), low, high, twice


def _windows(text: str, blocks: list[dict]) -> tuple[np.ndarray, ...]:
    """(digest, low) of the windows in some blocks."""
    low = np.concatenate([np.arange(block["low"], block["high"] + 1) for block in blocks])
    return _hashed_windows(_anchors(text.lower().split()))[low].view(np.int64), low


def _exploded(docs: DataFrame, function, columns: dict) -> DataFrame:
    """One row per result: ref and the given columns. docs has ref and the arguments."""
    schema = StructType([docs.schema["ref"], *[StructField(c, t()) for c, t in columns.items()]])
    types = [pa.int64() if t is LongType else pa.int32() for t in columns.values()]

    def rows(batches):
        for batch in batches:
            refs, found, size = [], [], 0
            arguments = [batch.column(k) for k in range(1, batch.num_columns)]
            for k in range(batch.num_rows):
                found.append(function(*(a[k].as_py() for a in arguments)))
                refs.append(np.full(len(found[-1][0]), k))
                size += len(refs[-1])
                if size >= _BATCH_ROWS or size and k == batch.num_rows - 1:
                    ref = batch.column("ref").take(pa.array(np.concatenate(refs)))
                    yield pa.RecordBatch.from_arrays(
                        [ref, *(pa.array(np.concatenate(c), t) for c, t in zip(zip(*found), types))], names=schema.names)
                    refs, found, size = [], [], 0

    return docs.mapInArrow(rows, schema)


@vectorised("array<struct<start:int,end:int>>")
def _passages(texts: pd.Series, covered: pd.Series) -> pd.Series:
    """Places in the text of the stretches that some spans of words cover together.

    The space after a passage belongs to it.
    """
    out = []
    for text, own in zip(texts, covered):
        if own is None:
            out.append(None)
            continue
        start, end = np.array(sorted((w["start"], w["end"]) for w in own)).T
        end = np.maximum.accumulate(end)
        first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        last = np.append(first[1:], len(start)) - 1
        edges = [*(word.start() for word in _WORD.finditer(text)), len(text)]
        edges[0] = 0
        out.append([{"start": edges[a], "end": edges[b]} for a, b in zip(start[first], end[last])])
    return pd.Series(out, dtype=object)


def _later(rows: DataFrame, first: DataFrame, keys: list[str], high: str) -> DataFrame:
    """Words (ref, start, end) of rows that are not the first of their keys.

    A window that overlaps its own first place leaves that place whole; lines never overlap.
    """
    start = F.when((F.col("ref") == F.col("first.ref")) & (F.col(high) >= F.col("low")), F.greatest("low", F.col("first.low") + LEAST_WORDS))
    return rows.join(first, keys).where(F.struct("ref", "low") != F.struct("first.ref", "first.low")).select(
        "ref", start.otherwise(F.col("low")).alias("start"), (F.col(high) + LEAST_WORDS).alias("end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Removes lines of 15 words and passages of 30 words or more that occur earlier, anywhere.

    Every line is hashed, as is every window of 30 words, for passages that begin or end inside a
    line. A hash that occurs more than once stays where it is first, by doc_id and place, and goes
    elsewhere, also in the same document. Case and spacing do not tell words apart. Shorter repeats
    stay, being common phrases and notices.

    Equal windows have the same least anchor, a hash of 16 words (winnowing; Schleimer et al.,
    2003). Neighbouring windows with one least anchor form a block, and inside a repeated passage
    the blocks are repeated too. So blocks are compared first, and single windows only where
    different blocks have the same anchor, as at the ends of passages.

    Returns the columns of docs with the text shortened, and removed, the spans taken out as
    start and end in code points of the original text (null if none). Null texts stay null; a
    later copy of a whole text of 30 words or more becomes empty. Rows equal in doc_id and text
    are one document.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.where("text is not null").select(document_ref().alias("ref"), "text")
    found = _exploded(texts, _units, {"anchor": LongType, "digest": LongType, "low": IntegerType,
                                       "high": IntegerType, "twice": IntegerType})
    repeated = scratch.save(found.groupBy("anchor").agg(F.sum(F.col("twice") + 1).alias("n"))
                            .where("n > 1").select("anchor"))
    blocks = scratch.save(found.join(repeated, "anchor"))
    first = scratch.save(blocks.groupBy("anchor", "digest").agg(
        F.min(F.struct("ref", "low", "high")).alias("first"), F.max("twice").alias("twice")))
    unlike = scratch.save(first.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice"))
                          .where("n > 1 or twice = 1").select("anchor"))
    single = (first.join(unlike, "anchor").groupBy("first.ref")
              .agg(F.collect_list(F.struct("first.low", "first.high")).alias("blocks")))
    windows = scratch.save(_exploded(texts.join(single, "ref"), _windows, {"digest": LongType, "low": IntegerType}))
    first_window = scratch.save(windows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("ref", "low")).alias("first")).where("n > 1").drop("n"))
    later = _later(blocks, first.drop("twice"), ["anchor", "digest"], "high").union(
        _later(windows, first_window, ["digest"], "low"))
    removed = scratch.save(later.groupBy("ref").agg(F.collect_set(F.struct("start", "end")).alias("removed")))
    scratch.drop(repeated, blocks, first, unlike, windows, first_window)
    return with_found(docs, removed, "removed").withColumn("removed", _passages("text", "removed")).withColumn(
        "text", without_spans(F.col("text"), F.col("removed")))
