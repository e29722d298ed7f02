"""Token links and groups, compared with aligning every text byte by byte."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from restock.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "a", "The the THE", "  two  spaces ", "tab\tline\n\nend\n", "naïve café 日本語 \U0001f600\U0001f9d1‍\U0001f680",
         "<|endoftext|> </s> <0x41> [INST]", "a▁b", "nul\x00 \x1c \x85  x 　y", "é ﬁ ½", "don't can't 12345 3.14!!!",
         "x" * 5000, "word " * 3000, "The the THE", "กำ क्ष 가"]


def by_bytes(texts):
    a_model, b_model = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    level = {v: k for k, v in enumerate_bytes().items()}

    def owners(tokens):
        return [k for k, token in enumerate(tokens) for _ in token]

    aligned = []
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = a_model.encode(spaced.decode(), add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(level[c] for c in t) for t in a.tokens] if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_model.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            aligned.append(([], [], [], ""))
            continue
        pairs = sorted(set(zip(owners(a_bytes), owners(b_bytes))))
        groups, seen_a, seen_b = [], -1, -1
        for k, (i, j) in enumerate(zip(owners(a_bytes), owners(b_bytes))):
            last = k + 1 == len(spaced)
            if last or (owners_next(a_bytes, k) and owners_next(b_bytes, k)):
                groups.append(",".join(str(x) for x in a.ids[seen_a + 1:i + 1]) + "|" + ",".join(str(x) for x in b[seen_b + 1:j + 1]))
                seen_a, seen_b = i, j
        aligned.append((a.ids, b, [(a.ids[i], b[j]) for i, j in pairs], ";".join(groups)))
    counts = Counter(link for *_, links, _ in aligned for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(k, len(a), len(b), len(groups.split(";")) if groups else 0, len(links),
             sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
            for k, (a, b, links, groups) in enumerate(aligned)]


_ENDS = {}


def owners_next(tokens, k):
    """Whether one of the tokens ends after byte k."""
    key = id(tokens)
    if key not in _ENDS:
        ends, at = set(), 0
        for token in tokens:
            at += len(token)
            ends.add(at)
        _ENDS[key] = (tokens, ends)
    return k + 1 in _ENDS[key][1]


def enumerate_bytes():
    """The character that stands for each byte; the ASCII ones are checked with the library's decoder."""
    decoder = decoders.ByteLevel()
    ascii_sign = {}
    for c in map(chr, range(0x180)):
        back = decoder.decode([c])
        if len(back) == 1 and ord(back) < 128:
            ascii_sign[ord(back)] = c
    rest = iter(chr(0x100 + k) for k in range(68))
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    table = {b: chr(b) if b in printable else next(rest) for b in range(256)}
    assert all(table[b] == c for b, c in ascii_sign.items())
    return table


def test_links_and_groups_as_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARD_WORDS", 50)
    monkeypatch.setattr(token_alignment, "_BATCH", 7)
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(4)
    got = token_alignment.align_tokens(docs, BYTE_BPE, PIECES)
    assert sorted(tuple(r) for r in got.collect()) == by_bytes(TEXTS)


def test_pairs_of_ids(spark):
    docs = spark.createDataFrame([(1, "a a b")] * 2, "doc_id int, text string")
    rows = token_alignment.linked_ids(docs, BYTE_BPE, PIECES).collect()
    assert sorted((r.n, r.best) for r in rows) == [(2, True), (4, True)]
    assert token_alignment.align_tokens(docs.limit(0), BYTE_BPE, PIECES).count() == 0


def test_tasks_hold_few_shards_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "SHARD_WORDS", 5)
    docs = spark.createDataFrame([(k, "a b c d e f") for k in range(60)], "doc_id long, text string").coalesce(1)
    aligned = token_alignment.align_tokens(docs, BYTE_BPE, PIECES)
    files = [f for f in aligned.inputFiles() if f.endswith(".parquet")]
    assert len(set(files)) == 15
    assert aligned.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 10
    assert {r.count_sum for r in aligned.collect()} == {360}


def test_words_in_rows_as_alone():
    with open(BYTE_BPE, encoding="utf-8") as first, open(PIECES, "rb") as second:
        align = token_alignment._Aligner(first.read(), second.read())
    words = [word for text in TEXTS[2:] for word in token_alignment._WORD_START.split(text)][:300]
    for together, alone in zip(align(words), align(words, 1)):
        assert together.tolist() == alone.tolist()


def test_tokens_that_share_a_character_end_at_their_own_bytes():
    # The words "ab" and a character of three bytes with "a" after it, in tokens of 1, 1 and 1, 2, 1 bytes.
    ends = token_alignment.token_ends(np.array([1, 2, 1, 1, 2]), np.array([1, 1, 1, 2, 1]), np.array([0, 0, 1, 1, 1]),
                                      np.array([0, 2]), np.array([True, False]))
    assert ends.tolist() == [1, 2, 3, 5, 6]
