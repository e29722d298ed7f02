"""Word phrases that occur together far more often than their parts would by chance.

Phrases are counted with an FM-index over word numbers, one for each shard of text, and the counts
summed over the shards. Long phrases are only looked for where all their words, then all their
pairs and triples of words, are frequent in the whole corpus.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.llm.scratch import Scratch

SHARD_WORDS = 1_000_000
#: Size of the sets of frequent words, pairs and triples, as a power of two. Beyond about 100 million frequent
#: pairs most bits are set: results stay exact, but more phrases are counted.
FILTER_BITS = 27
_BREAK = b"."
#: A-Z in lower case, and one sign for all that ends a piece of text.
_PLAIN = bytes(_BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c for c in bytes(range(256)).lower())


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for; breaks between pieces are 0."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _shards(batches):
    """Texts of one language after another, as the numbers of their words."""
    filling = {}

    def shard(lang):
        numbers, ids = filling.pop(lang)
        words = pa.array([list(numbers)], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), words, pa.array([ids.tobytes()]),
             pa.array([len(ids) - ids.count(0)])], ["lang", "words", "ids", "size"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            numbers, ids = filling.setdefault(lang, (_Numbers(), array("i", [0])))
            words = text.as_py().translate(_PLAIN).replace(_BREAK, b" . ").split()
            ids.extend(map(numbers.__getitem__, words))
            ids.append(0)
            if len(ids) >= SHARD_WORDS:
                yield shard(lang)
    for lang in list(filling):
        yield shard(lang)


def intervals(ids: np.ndarray, least: int, most: int):
    """The phrases of ``least`` to ``most`` words in a text of word numbers that ends with a 0.

    Yields, by length, where each phrase stands for the first time in suffix order, and how often it
    occurs. None contains a 0. The text's suffixes are sorted by their first ``most`` words. In that
    order every phrase is an interval, and the words before the suffixes (the Burrows-Wheeler
    transform) extend all intervals to the left at once.
    """
    order = np.arange(len(ids))
    for _ in range(most):
        order = (order - 1) % len(ids)
        order = order[np.argsort(ids[order], kind="stable")]
    first = ids[order]
    # The place in suffix order of what follows the first word of each suffix.
    rest = np.argsort(ids[order - 1], kind="stable")
    changes = np.append(True, first[1:] != first[:-1])
    new, broken = changes, first == 0
    for length in range(1, most + 1):
        if length > 1:
            group = np.cumsum(new)[rest]
            new = changes | np.append(True, group[1:] != group[:-1])
            broken = (first == 0) | broken[rest]
        if length >= least:
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(ids)))
            whole = ~broken[starts]
            yield length, order[starts[whole]], counts[whole]


class _Frequent:
    """A set of frequent words, pairs or triples, one bit for each hash: it may hold a few more, but never fewer.

    It has the same 16 MB at any size of the corpus, so that every task can have it.
    """

    def __init__(self, keys: DataFrame):
        """keys: the column bit, up to 2 ** FILTER_BITS."""
        parts = (keys.groupBy(F.shiftright("bit", 15).alias("part"))
                 .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(0x7FFF)).alias("bits")).collect())
        bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for part, some in parts:
            bits[part << 12:part + 1 << 12] = np.frombuffer(some, np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(bits)

    def holds(self, bit: np.ndarray) -> np.ndarray:
        return self.bits.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1


def _keys(hashes: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """40-bit hashes of the phrases of so many words that start at each place."""
    keys = hashes[text]
    for k in range(1, length):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[np.roll(text, -k)]
    return (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(24)).astype(np.int64)


def _frequent_text(ids: np.ndarray, hashes: np.ndarray, words: _Frequent, pairs: _Frequent | None) -> np.ndarray:
    """The text without words that are rare or stand in no frequent pair; 0 where it breaks off."""
    text = np.where(words.holds((hashes >> np.uint64(32 - FILTER_BITS)).astype(np.int64))[ids], ids, 0)
    joined = (text > 0) & (np.roll(text, -1) > 0)
    if pairs:
        joined &= pairs.holds(_keys(hashes, text, 2) >> 40 - FILTER_BITS)
    places = np.flatnonzero(joined | np.roll(joined, 1))
    breaks = ~joined[places]
    kept = np.repeat(text[places], 1 + breaks)
    kept[(np.cumsum(1 + breaks) - 1)[breaks]] = 0
    return np.append(kept, 0)


def _counted(least: int, most: int, words: _Frequent | None = None, pairs: _Frequent | None = None,
             triples: _Frequent | None = None, hashed: bool = False):
    """Phrases of each shard with their counts, for ``mapInArrow``: (lang, phrase, n), or (key, n) if hashed.

    With sets of frequent words, pairs and triples, phrases that hold a rare one are left out.
    """
    def counted(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                lang, known = batch.column("lang")[row], batch.column("words")[row].values
                text = np.frombuffer(batch.column("ids")[row].as_py(), np.int32)
                if words:
                    start = zlib.crc32(lang.as_py().encode() + b"\n")
                    hashes = np.array([zlib.crc32(w, start) for w in known.cast(pa.binary()).to_pylist()], np.uint64)
                    text = _frequent_text(text, hashes, words, pairs)
                if triples:
                    frequent = triples.holds(_keys(hashes, text, 3) >> 40 - FILTER_BITS)
                for length, at, counts in intervals(text, least, most):
                    if hashed:
                        yield pa.RecordBatch.from_arrays([pa.array(_keys(hashes, text, length)[at]), pa.array(counts)], ["key", "n"])
                        continue
                    if triples:
                        for k in range(length - 2):
                            inside = frequent[at + k]
                            at, counts = at[inside], counts[inside]
                    for k in range(0, len(at), 100_000):
                        some = at[k:k + 100_000]
                        phrase = pc.binary_join_element_wise(*(known.take(pa.array(text[some + j])) for j in range(length)), " ")
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(some)), phrase, pa.array(counts[k:k + 100_000])], ["lang", "phrase", "n"])
    return counted


def frequent_phrases(docs: DataFrame, least: int, longest: int, scratch: Scratch) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language.

    Columns: lang, phrase, words, n, and total, the number of all words of that language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shards = scratch.save(texts.mapInArrow(_shards, "lang string, words array<string>, ids binary, size long"), compression="zstd")
    totals = shards.groupBy("lang").agg(F.sum("size").alias("total"))

    def frequent(found: DataFrame, *by: str) -> DataFrame:
        return found.groupBy(*by).agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    phrases = "lang string, phrase string, n long"
    words = scratch.save(frequent(shards.mapInArrow(_counted(1, 1), phrases), "lang", "phrase"))
    word_set = _Frequent(words.select(F.shiftright(F.crc32(F.concat("lang", F.lit("\n"), "phrase")), 32 - FILTER_BITS).alias("bit")))
    sets = [word_set]
    for length in range(2, min(longest, 3) + 1):
        keys = frequent(shards.mapInArrow(_counted(length, length, *sets, hashed=True), "key long, n long"), "key")
        sets.append(_Frequent(keys.select(F.shiftright("key", 40 - FILTER_BITS).alias("bit"))))
    longer = frequent(shards.mapInArrow(_counted(2, longest, *sets), phrases), "lang", "phrase")
    return words.union(longer).withColumn("words", F.size(F.split("phrase", " "))).join(totals, "lang")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to ``longest`` words of each language.

    docs: lang (null counts as ``und``) and text (null is empty); other columns are ignored, and
    repeated rows count each time. Texts are cut into pieces at ``.,;:!?`` and line breaks, and into
    words at spaces and tabs, with A-Z in lower case. A phrase that occurs ``least`` times is cut in
    two where it holds together worst: score is 1000 times its count, over the count that its parts
    would have together by chance. Phrases that only ever occur inside one longer phrase are left
    out. Columns: lang, rank, phrase, a (its count), l and r (those of its parts), n (words of the
    language) and score. Ties go to the more frequent, then to the first by code point.
    """
    scratch = Scratch(docs.sparkSession, "collocations")
    phrases = scratch.save(frequent_phrases(docs, least, longest, scratch))
    count = phrases.select("lang", "phrase", F.col("n"))

    def part(first: int, last) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, last), " ")

    longer = (phrases.where("words > 2")
              .select("lang", F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = (phrases.where("words > 1").join(longer, ["lang", "phrase"], "left")
           .where("longer is null or longer < n"))
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), "words", F.col("total").alias("n"),
                      F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    for side, text in (("l", part(1, F.col("k"))), ("r", part(F.col("k") + 1, F.col("words")))):
        cuts = cuts.withColumn("part", text).join(
            count.select("lang", F.col("phrase").alias("part"), F.col("n").alias(side)), ["lang", "part"]).drop("part")
    score = F.expr("(1000 * cast(a as decimal(18)) * cast(n as decimal(16))) div (cast(l as decimal(18)) * cast(r as decimal(18)))")
    weakest = (cuts.withColumn("score", score.cast("long")).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
