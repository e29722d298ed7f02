"""Packing documents into training sequences of fixed length by bin completion."""

from __future__ import annotations

import json
import zlib
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from restock.llm.scratch import Scratch

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Fillings tried in all before the best packing found so far is taken.
SEARCH_STEPS = 5000
_FILLINGS = 4
_KEPT_WORDS = 400_000
_NUMBERING_BUCKETS = 1024
#: Where byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Words(dict):
    """Ids of words with the space before them, as bytes. The first _KEPT_WORDS are remembered."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OtherSpacing
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < _KEPT_WORDS:
            self[word] = ids
        return ids


class _OtherSpacing(Exception):
    """White space other than single spaces between words."""


class _Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    A byte-level BPE starts a new token at every single space between words, so a text's ids are
    those of its words, most of which recur. Texts with other spacing or with a string that is one
    special token, and all texts of other kinds of tokenizer, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition).get("added_tokens", [])]
        self.short = _word_encoder(json.loads(definition))
        self.words = _Words(self.short)

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if self.short and first and not first[-1].isspace() and not any(s in text for s in self.special):
            try:
                return b"".join([array("I", self.short(first)).tobytes(), *map(self.words.__getitem__, words)])
            except _OtherSpacing:
                pass
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _word_encoder(definition: dict):
    """Encodes short texts by byte-level BPE ranks; none for any other kind of tokenizer."""
    import tiktoken

    model, own = definition["model"], definition.get("pre_tokenizer") or {}
    if (own.get("type") != "ByteLevel" or own.get("add_prefix_space") or not own.get("use_regex", True)
            or definition.get("normalizer") or model.get("type") != "BPE"):
        return None
    # Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {t["content"] for t in definition.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items()
             if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Spans of each document's token ids, its end id included, of at most ``most`` tokens.

    tokenizer is the path of a ``tokenizers`` file. Columns: doc_id, piece, start, length and
    ids_crc32, the checksum of the span's ids as little-endian unsigned 32-bit numbers. Only
    documents longer than ``most`` are cut; their first piece takes what whole pieces leave over.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()),
                         *[StructField(c, LongType()) for c in ("start", "length", "ids_crc32")]])

    def pieces(batches):
        encode = _Encoder(definition.value)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % most + 1, n + 1, most)]
                rows += [(k, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
            if rows:
                k, *columns = (pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(k), *columns], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def least_sequences(counts: np.ndarray, room: int) -> int:
    """No packing has fewer sequences (Martello and Toth, 1990).

    counts[k] is the number of pieces of k tokens. For every k, pieces over room - k need a
    sequence each, as do others over half the room; smaller ones of k or more fill what these
    leave open.
    """
    size = np.arange(room + 1)
    tokens = counts * size
    best = -(-int(tokens.sum()) // room)
    half = room // 2
    for k in range(half + 1):
        alone, large = counts[room - k + 1:].sum(), slice(half + 1, room - k + 1)
        free = counts[large].sum() * room - tokens[large].sum()
        best = max(best, int(alone + counts[large].sum() + max(0, -(-(tokens[k:half + 1].sum() - free) // room))))
    return best


def _fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Fillings of the room beside the largest piece, least waste first.

    Of those with one piece more, only the largest that fits is undominated; of pairs and triples,
    those whose last piece is the largest that still fits. A filling without waste dominates all
    with more pieces. What triples leave open is filled by the largest pieces that fit.
    """
    sizes = np.flatnonzero(counts[:room + 1])
    sizes = sizes[sizes > 0][::-1]
    if not len(sizes):
        return [()]
    if sizes[0] == room:
        return [(room,)]
    fit = np.maximum.accumulate(np.where(counts[:room + 1] > 0, np.arange(room + 1), 0))

    def last(most, *used):
        """Largest piece of at most ``most``, not counting those already used."""
        found = fit[most]
        for _ in used:
            taken = sum((found == u).astype(int) for u in used)
            found = np.where((found > 0) & (taken >= counts[found]), fit[np.maximum(found - 1, 0)], found)
        return found

    second = last(np.minimum(sizes, room - sizes), sizes)
    found = [(int(room - a - b), (int(a), int(b))) for a, b in zip(sizes, second)]
    if min(found)[0] > 0:
        a, b = np.meshgrid(sizes, sizes, indexing="ij")
        inside = (b <= a) & (a + b < room) & ((a != b) | (counts[a] > 1))
        a, b = a[inside], b[inside]
        if len(a):
            c = last(np.minimum(b, room - a - b), a, b)
            waste = room - a - b - c
            for k in np.argsort(waste, kind="stable")[:_FILLINGS]:
                found.append((int(waste[k]), (int(a[k]), int(b[k]), int(c[k]))))
    found.sort(key=lambda x: (x[0], [-y for y in x[1]]))
    out = []
    for _, filling in found[:_FILLINGS]:
        filling, left = [x for x in filling if x], counts.copy()
        np.subtract.at(left, filling, 1)
        free = room - sum(filling)
        while free > 0 and (more := int(np.flatnonzero(left[:free + 1] > 0).max(initial=0))):
            left[more] -= 1
            free -= more
            filling.append(more)
        out.append(tuple(sorted(filling, reverse=True)))
    return list(dict.fromkeys(out))


def complete_bins(counts: np.ndarray, room: int, steps: int = SEARCH_STEPS) -> list[tuple[int, tuple[int, ...]]]:
    """Packs counts[k] pieces of k tokens: a list of (sequences, piece lengths in each).

    Branch and bound: the largest piece left gets a sequence, with one of its best undominated
    fillings; as many sequences as the counts allow are filled alike. The first way down takes the
    best fit each time and is the first packing to beat. A branch ends where its sequences and the
    least for the tokens left reach the best so far; the search ends at the lower bound, or after
    ``steps`` fillings with the best packing found.
    """
    counts = counts.astype(np.int64)
    least, best, best_size = least_sequences(counts, room), None, None

    def options(left):
        large = int(np.flatnonzero(left).max(initial=0))
        rest = left.copy()
        rest[large] -= 1
        return iter([(large, *f) for f in _fillings(rest, room - large)])

    if not counts.any():
        return []
    size = np.arange(room + 1)
    path, stack = [], [(counts, 0, options(counts))]
    while stack and steps > 0:
        left, used, choices = stack[-1]
        filling = next(choices, None)
        if filling is None or best and used - (-int((left * size).sum()) // room) >= best_size:
            stack.pop()
            path = path[:-1]
            continue
        steps -= best is not None
        lengths, per = np.unique(filling, return_counts=True)
        times = int((left[lengths] // per).min())
        after = left.copy()
        after[lengths] -= times * per
        if after.any():
            path.append((times, filling))
            stack.append((after, used + times, options(after)))
        elif best is None or used + times < best_size:
            best, best_size = [*path, (times, filling)], used + times
            if best_size == least:
                break
    return best


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first copy, copies a sequence, first sequence, offset), ordered.

    One row for each length in each kind of sequence: at most one kind ends with each length, so
    their number is bounded by the sequence length, not by the documents.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            per = filling.count(length)
            rows.append((length, taken.get(length, 0), per, sequence, offset))
            taken[length] = taken.get(length, 0) + times * per
            offset += per * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Packs all documents into as few sequences of at most ``most`` tokens as it can.

    Returns the pieces of ``token_pieces`` with sequence_id and offset, the piece's place in its
    sequence; pieces follow each other without gaps. The plan needs only the number of pieces of
    each length, ``most`` numbers whatever the size of the corpus; pieces of a length are numbered
    and take the places planned for it.

    Null and empty texts are their end id alone. Repeated rows are packed each. An empty table
    gives an empty result. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "pack")
    pieces = scratch.save(token_pieces(docs, tokenizer, most, end_id)
                          .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_NUMBERING_BUCKETS))))
    sizes = scratch.save(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(most + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = _places(complete_bins(counts, most))
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, copy: pd.Series) -> pd.DataFrame:
        row = places[np.searchsorted(keys, length.to_numpy() << 48 | copy.to_numpy(), side="right") - 1]
        nth = copy.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2],
                             "offset": row[:, 4] + nth % row[:, 2] * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (pieces.withColumn("nth", F.row_number().over(within) - 1)
            .join(first, ["length", "bucket"])
            .withColumn("place", placed("length", F.col("first") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
