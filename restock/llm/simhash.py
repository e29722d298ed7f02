"""Near-duplicate documents by SimHash fingerprints and an index of their bytes by position."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.components import connected_components
from restock.llm.scratch import Scratch
from restock.llm.spans import document_ref
from restock.llm.vectorised import vectorised

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Longest list compared as a whole; longer ones are divided first.
LIST_LIMIT = 1000
_BATCH_SHINGLES = 200_000


def _fingerprint(text: bytes | None) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(SHINGLE_WORDS, len(words)) - 1
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _BATCH_SHINGLES):
        part = hashes[k:k + _BATCH_SHINGLES].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


@vectorised("long")
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([_fingerprint(t) for t in texts], dtype="int64")


def fingerprint(text: Column) -> Column:
    """SimHash of a whole text as a signed 64-bit number.

    A-Z are lower-cased; every run of three words, repeats included, is hashed by XXH64, and a bit
    is set if over half of the hashes have it. Fewer words count as one run; no words (null, empty
    or blank texts) give 0.
    """
    return _fingerprints(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _divided(mask: int) -> list[int]:
    """Ways to fix half of the bits that mask leaves open.

    The open bits form eight positions of equal width. Fingerprints that agree on mask and differ
    in three bits at most differ in three positions at most. The 14 sets of four positions whose
    numbers XOR to zero hold every set of three positions exactly once, and with each set its
    complement: so some set holds no differing position, and the two agree on all of it.
    """
    open_bits = [b for b in range(64) if not mask >> b & 1]
    width = len(open_bits) // 8
    positions = [sum(1 << b for b in open_bits[k * width:(k + 1) * width]) for k in range(8)]
    return [mask | sum(positions[k] for k in four) for four in combinations(range(8), 4)
            if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]


def _links(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of one list, the smallest that it is linked to through the list."""
    x = np.sort(np.asarray(prints, np.int64))
    differ = x[:, None] ^ x[None, :]
    # Count filter: three differing bits leave at least five of eight bytes in place.
    shared = np.zeros(differ.shape, np.int8)
    for k in range(8):
        shared += (differ >> (8 * k)) & 0xFF == 0
    near = (shared >= 8 - MOST_BITS) & (np.bitwise_count(differ.view(np.uint64)) <= MOST_BITS)
    root = np.arange(len(x))
    while True:
        lower = np.where(near, root[None, :], len(x)).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return x, x[root]
        root = lower


@vectorised("array<struct<a:long,b:long>>")
def _list_links(lists: pd.Series) -> pd.Series:
    out = []
    for prints in lists:
        x, root = _links(prints)
        out.append([{"a": int(a), "b": int(b)} for a, b in zip(x, root) if a != b])
    return pd.Series(out, dtype=object)


def fingerprint_links(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) that join all different fingerprints at most three bits apart.

    prints: one column ``fp`` of different fingerprints. A list of the inverted index holds the
    fingerprints that share the bytes at four positions: 14 lists for each, of which every pair
    with the five shared bytes it must have meets in one. Lists of single bytes would hold 1/256
    of all fingerprints each. A long list, as large groups of near copies make, is divided in the
    same way by the half bytes, then the bit pairs, left open; after that a list holds 256
    fingerprints at most. A list gives links to its smallest members, not all its pairs.
    """
    masks = {0: _divided(0)}
    members, links = prints.select(F.lit(0).cast("long").alias("mask"), "fp"), []
    for level in range(3):
        table = F.create_map(*[x for m, own in masks.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(y)) for y in own]))])
        lists = (members.select(F.explode(F.element_at(table, F.col("mask"))).alias("mask"), "fp")
                 .withColumn("part", F.col("fp").bitwiseAND(F.col("mask"))))
        sizes = lists.groupBy("mask", "part").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = scratch.save(lists.join(sizes, ["mask", "part"]))
        short = sized if level == 2 else sized.where(F.col("size") <= LIST_LIMIT)
        links.append(short.groupBy("mask", "part").agg(F.collect_list("fp").alias("fps"))
                     .select(F.explode(_list_links("fps")).alias("link")).select("link.a", "link.b"))
        members = sized.where(F.col("size") > LIST_LIMIT).select("mask", "fp")
        if level == 2 or members.isEmpty():
            break
        masks = {m: _divided(m) for own in masks.values() for m in own}
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found.distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints differ in three bits at most; component_id is the
    smallest doc_id reachable over links. Documents without words share the fingerprint zero and
    are linked like any other. Repeated rows stay. A null doc_id is never a component_id unless
    all of the component are null. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    printed = scratch.save(docs.select("doc_id", fingerprint(F.col("text")).alias("fp")))
    heads = scratch.save(printed.groupBy("fp").agg(F.min("doc_id").alias("head")))
    roots = connected_components(fingerprint_links(heads.select("fp"), scratch), scratch)
    grouped = heads.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "head", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("head").alias("component_id"))
    known = scratch.save(grouped.join(smallest, "root").select("fp", "component_id"))
    return printed.join(known, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Documents without the near copies: one row of each component.

    The smallest doc_id stays, null last, then the smallest hash of the text; of rows equal in both,
    any one. Documents without words are near copies of each other.
    """
    refs = docs.select(document_ref().alias("doc_id"), "text")
    kept = near_duplicates(refs).where("doc_id = component_id").select(F.col("doc_id").alias("__ref")).distinct()
    return (docs.withColumn("__ref", document_ref()).dropDuplicates(["__ref"])
            .join(kept, "__ref", "left_semi").select(docs.columns))
