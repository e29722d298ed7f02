"""Aligning the tokens of a byte-level BPE with those of a sentencepiece model, over a whole corpus.

Two tokens are linked where they cover some of the same bytes. How often the corpus links each pair
of ids tells which tokens stand for each other, for moving embeddings or scores between models.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import accumulate, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.llm.scratch import Scratch

SHARD_WORDS = 600_000
#: Words aligned at a time: the tokenizers' own results take about a kilobyte each.
_BATCH = 10_000
#: Words that the tokenizers get as one text.
_ROW = 100
#: A task forgets the words it has aligned once it knows so many.
_KEPT_WORDS = 250_000
#: Both tokenizers start a new token at a single space between other characters.
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


def _byte_level(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """The bytes of byte-level tokens: printable ones stand for themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if all(c in byte_of for c in token)}


def _piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece token, whose byte tokens are written <0x00> to <0xFF>."""
    single = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode()


def token_ends(spans: np.ndarray, sizes: np.ndarray, words: np.ndarray, starts: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, in a row of words.

    spans holds the ends in its word that the tokenizer reports, and sizes the token's own bytes; words
    names the word, and starts where each begins. Spans are right in plain words (ASCII). Elsewhere
    tokens may share a character, or stand for one byte of it: they are told apart by their own bytes.
    """
    sums = np.cumsum(sizes)
    first = np.append(True, words[1:] != words[:-1])[:len(words)]
    before = np.maximum.accumulate(np.where(first, sums - sizes, 0))
    return starts[words] + np.where(plain[words], spans, sums - before)


class _Aligner:
    """Aligns the tokens of words, each with the space before it."""

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=second)
        self.first_bytes = _byte_level(json.loads(first)["model"]["vocab"])
        self.second_bytes = {i: _piece_bytes(self.second.id_to_piece(i)) for i in range(self.second.vocab_size())}

    def __call__(self, words: list[str], row: int = _ROW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Links of each word: their numbers (none if a tokenizer changes the word), the linked ids as
        one number each, and whether either token is the first link's, as two bits.

        The tokenizers get rows of so many words, since each call of theirs costs more than a word. A word
        with white space at an edge would change the tokens beside it, and has a row of its own.
        """
        alone = np.array([word[:1].isspace() or word[-1:].isspace() or not word for word in words])
        first_words = np.flatnonzero((np.arange(len(words)) % row == 0) | alone | np.append(False, alone[:-1]))
        rows = [" ".join(words[i:j]) for i, j in zip(first_words, [*first_words[1:], len(words)])]
        spaced = [" " + text for text in rows]
        first = self.first.encode_batch(spaced, add_special_tokens=False)
        second = self.second.encode(rows, return_type="proto", num_threads=1)  # adds the space itself
        texts = [text.encode() for text in spaced]
        starts = np.cumsum([0, *map(len, texts)])
        plain = np.array([text.isascii() for text in texts])
        pieces = list(chain.from_iterable(p.pieces for p in second))
        offsets = chain.from_iterable(chain.from_iterable(e.offsets for e in first))
        good, sides = np.ones(len(rows), bool), []
        for own, counts, ids, spans in (
                (self.first_bytes, list(map(len, first)), chain.from_iterable(e.ids for e in first), np.fromiter(offsets, np.int64)[1::2]),
                (self.second_bytes, [len(p.pieces) for p in second], map(attrgetter("id"), pieces),
                 np.fromiter(map(attrgetter("end"), pieces), np.int64) + 1)):
            of, ids = np.repeat(np.arange(len(rows)), counts), list(ids)
            tokens = list(map(own.__getitem__, ids))
            if b"".join(tokens) != b"".join(texts):
                edges = [0, *accumulate(counts)]
                good &= [b"".join(tokens[i:j]) == text for i, j, text in zip(edges, edges[1:], texts)]
            ends = token_ends(spans, np.fromiter(map(len, tokens), np.int64), of, starts, plain)
            sides.append((of, np.array(ids, np.int64), ends))
        (a, a_ends), (b, b_ends) = ((ids[good[of]], ends[good[of]]) for of, ids, ends in sides)
        # Between two neighbouring ends lies one link: the bytes that its two tokens share.
        ends = np.union1d(a_ends, b_ends)
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        new = 2 * np.append(True, i[1:] != i[:-1])[:len(i)] + np.append(True, j[1:] != j[:-1])[:len(j)]
        word_starts = np.cumsum([0, *(1 + len(word.encode()) for word in words)])
        of, links = np.searchsorted(word_starts, ends) - 1, a[i] << 32 | b[j]
        # One changed word spoils its row: the others are aligned again, each alone.
        again = np.flatnonzero(np.repeat(~good, np.diff([*first_words, len(words)])))
        if row > 1 and len(again):
            sizes, more_links, more_new = self([words[k] for k in again], 1)
            of = np.append(of, np.repeat(again, sizes))
            order = np.argsort(of, kind="stable")
            of, links, new = of[order], np.append(links, more_links)[order], np.append(new, more_new)[order]
        return np.bincount(of, minlength=len(words)), links, new


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> _Aligner:
    """The aligner of a Python worker, which keeps it from one task to the next."""
    return _Aligner(first, second)


class _Words(dict):
    """Numbers words, and aligns each once however many shards it stands in."""

    def __init__(self, align: _Aligner):
        super().__init__()
        self.align, self.waiting = align, []
        self.sizes, self.links, self.new = (np.zeros(0, np.int64),) * 3

    def __missing__(self, word: str) -> int:
        self.waiting.append(word)
        self[word] = number = len(self)
        return number

    def aligned(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the aligner says about the words with these numbers."""
        more = [self.align(self.waiting[k:k + _BATCH]) for k in range(0, len(self.waiting), _BATCH)]
        self.waiting = []
        self.sizes, self.links, self.new = map(np.concatenate, zip((self.sizes, self.links, self.new), *more))
        sizes = self.sizes[used]
        first = np.cumsum(self.sizes)[used] - sizes
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return sizes, self.links[at], self.new[at]


class _Shard:
    """Some documents as the numbers of their words."""

    def __init__(self, words: _Words):
        self.words, self.doc_ids, self.docs, self.used = words, [], [], 0

    def add(self, doc_id, text: str | None) -> None:
        self.doc_ids.append(doc_id)
        self.docs.append(np.fromiter(map(self.words.__getitem__, _WORD_START.split(text)), np.int32) if text else np.empty(0, np.int32))
        self.used += len(self.docs[-1]) + 1

    def batch(self, name: str, schema: pa.Schema) -> pa.RecordBatch:
        used, own = np.unique(np.concatenate(self.docs), return_inverse=True)
        sizes, links, new = self.words.aligned(used)
        docs = np.split(own.astype(np.int32), np.cumsum(list(map(len, self.docs)))[:-1])
        docs = [ids if (sizes[ids] > 0).all() else ids[:0] for ids in docs]
        uses = np.bincount(np.concatenate(docs), minlength=len(used))
        pairs, slots = np.unique(links, return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, slots, np.repeat(uses, sizes))
        columns = [[name], [self.doc_ids], [[ids.tobytes() for ids in docs]], [sizes.astype(np.int32).tobytes()],
                   [(slots * 4 + new).astype(np.int32).tobytes()], [pairs], [counts]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _shards(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    context = docs.sparkSession.sparkContext
    with open(byte_bpe, encoding="utf-8") as first, open(pieces, "rb") as second:
        models = context.broadcast((first.read(), second.read()))
    schema = T.StructType([
        T.StructField("shard", T.StringType()), T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("docs", T.ArrayType(T.BinaryType())), T.StructField("sizes", T.BinaryType()),
        T.StructField("links", T.BinaryType()), *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("pairs", "counts"))])
    arrow = to_arrow_schema(schema)

    def shards(batches):
        align, made = _aligner(*models.value), 0
        shard = _Shard(_Words(align))
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                shard.add(doc_id.as_py(), text.as_py())
                if shard.used >= SHARD_WORDS:
                    yield shard.batch(f"{TaskContext.get().partitionId()}-{made}", arrow)
                    shard, made = _Shard(shard.words if len(shard.words) < _KEPT_WORDS else _Words(align)), made + 1
        if shard.docs:
            yield shard.batch(f"{TaskContext.get().partitionId()}-{made}", arrow)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(shards, schema)


def _saved_shards(docs: DataFrame, byte_bpe: str, pieces: str, job: str) -> DataFrame:
    """The shards as a table. A shard takes megabytes, and files are written and read many rows at a time, so each has few."""
    return Scratch(docs.sparkSession, job).save(_shards(docs, byte_bpe, pieces), compression="zstd", maxRecordsPerFile="4")


def _joined(strings: pa.Array, sizes: np.ndarray, by: str) -> pa.Array:
    """Joins so many of the strings at a time."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), strings), by)


def _documents(schema: T.StructType):
    """What the corpus-wide counts say about each document of a shard, for ``mapInArrow``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def documents(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                sizes, links = (np.frombuffer(row[c].as_py(), np.int32) for c in ("sizes", "links"))
                pairs = row["pairs"].values.to_numpy()
                totals = np.zeros((len(pairs), 2), np.int64)
                if row["found"].is_valid:
                    slot, n, best = (row["found"].values.field(c).to_numpy(zero_copy_only=False) for c in ("slot", "n", "best"))
                    totals[slot] = np.stack([best, n], axis=1)
                # A group starts where tokens of both start.
                slots, new_a, new_b = links >> 2, links >> 1 & 1, links & 1
                group = np.cumsum(new_a & new_b) - 1
                groups = pc.binary_join_element_wise(*(
                    _joined(pa.array(ids[new == 1]).cast(pa.string()), np.bincount(group[new == 1]), ",")
                    for ids, new in ((pairs[slots] >> 32, new_a), (pairs[slots] & 0xFFFFFFFF, new_b))), "|")
                # Sums over the links of each word, then over the words of each document.
                each = np.column_stack([new_a, new_b, new_a & new_b, np.ones_like(links), totals[slots]])
                ends = np.cumsum(sizes)
                sums = np.vstack([np.zeros((1, 6), np.int64), np.cumsum(each, axis=0)])
                words = sums[ends] - sums[ends - sizes]
                texts = _joined(groups, words[:, 2], ";")
                docs = [np.frombuffer(d, np.int32) for d in row["docs"].as_py()]
                n = np.array([words[ids].sum(axis=0) for ids in docs])
                texts = _joined(texts.take(pa.array(np.concatenate(docs))), np.array([len(ids) for ids in docs]), ";")
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, *(pa.array(c) for c in n.T), texts], schema=arrow)
    return documents


def _linked(shards: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids, and whether no other first id is linked more often."""
    counts = (shards.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
              .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n")))
    # An id of the second tokenizer has no more partners than the first has ids.
    second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return counts.withColumn("best", F.col("n") == F.max("n").over(second))


def linked_ids(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """The pairs of token ids that the corpus links: first_id, second_id, n and best.

    See ``align_tokens`` for the arguments and for which texts count. best is true for the most
    frequent partners of a second id, ties included.
    """
    shards = _saved_shards(docs, byte_bpe, pieces, "linked-ids")
    return _linked(shards).select(F.shiftright("pair", 32).alias("first_id"),
                                  F.col("pair").bitwiseAND(0xFFFFFFFF).alias("second_id"), "n", "best")


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Aligns both tokenizers' tokens of every text, and weighs the links by the whole corpus.

    docs: doc_id and text; other columns are ignored. byte_bpe is the path of a ``tokenizers`` file
    of a byte-level BPE, pieces that of a sentencepiece model that keeps white space and puts a
    space before each text; the first tokenizer gets that space too. Special tokens in texts are
    ordinary text. Columns, one row per input row:

    - doc_id, n_a and n_b, the tokens of either tokenizer
    - n_groups: places where tokens of both end, which cut the text into the smallest groups
    - n_links: pairs of tokens that cover some of the same bytes
    - n_best: links whose ids the corpus links at least as often as the second id and any other
    - count_sum: how often the corpus links the ids of each link, summed over the links
    - groups: the ids of each group, such as ``262,11|278;290|304,29892``

    Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no
    tokens: zeros, and no groups.
    """
    shards = _saved_shards(docs, byte_bpe, pieces, "token-alignment")
    # Python gets a partition's shards together: about two, however large the corpus.
    parts = shards.count() // 2 + 1
    own = shards.select("shard", F.posexplode("pairs").alias("slot", "pair"))
    found = (own.join(_linked(shards), "pair").repartition(parts, "shard").groupBy("shard")
             .agg(F.collect_list(F.struct("slot", "n", "best")).alias("found")))
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in (
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), T.StructField("groups", T.StringType())])
    return shards.drop("counts").repartition(parts, "shard").join(found, "shard", "left").mapInArrow(_documents(schema), schema)
