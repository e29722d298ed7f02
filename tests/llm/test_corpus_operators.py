"""Corpus operators against brute force, round trips and odd rows. All texts are made up."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from restock.llm import (chat, components, line_dedup, mixing, neighbours, packing, quality_classifier,
                         repetition, sharding, simhash, substring_dedup)
from restock.llm.scratch import Scratch

DOCS = "doc_id long, text string, source string, size string"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(words, rng=RNG):
    return " ".join(rng.choices(WORDS, k=words))


def docs_of(spark, *texts):
    """Documents 0, 1, ... with a column whose name clashes with a result of some operators."""
    return spark.createDataFrame([(k, t, f"s{k % 3}", "own") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    long = prose(30_000)
    return spark.createDataFrame(
        [(1, None, None, None), (2, "", "a", None), (3, " \n\t", "a", "x"), (4, long, "b", "x"), (4, long, "b", "x"),
         (None, "no id here", None, "x"), (None, None, None, None), (7, "é" * 50, "b", "x")], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


OPERATORS = {
    "lines": line_dedup.delete_common_blocks,
    "passages": substring_dedup.remove_repeats,
    "near copies": simhash.near_duplicates,
    "mix": mixing.mix_sources,
    "shards": sharding.shard_rows,
    "packing": lambda d: packing.pack(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    .where("piece = 0"),
    "repetition": lambda d: d.select("doc_id", repetition.repetition(F.col("text")).alias("m")).select("doc_id", "m.*"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd, name):
    rows = OPERATORS[name](odd).select("doc_id").collect()
    assert Counter(r.doc_id for r in rows) == Counter([1, 2, 3, 4, 4, None, None, 7])
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_patience_alignment_rises_and_matches():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randint(0, 9) for _ in range(rng.randint(0, 14))] for _ in range(2))
        found = line_dedup.aligned(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))
    assert line_dedup.aligned([1, 2, 3, 4], [9, 2, 3, 8, 4]) == [(1, 1), (2, 2), (3, 4)]


def test_common_blocks_go_from_the_later_document(spark):
    block = [prose(12) for _ in range(3)]
    texts = ["\n".join([prose(9), *block, prose(9)]), "\n".join(["short", *block, "new line"]), prose(40)]
    texts += [texts[0]] * 6  # more copies than a rare line may have
    rows = {r.doc_id: r for r in line_dedup.delete_common_blocks(docs_of(spark, *texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].text == "short\nnew line" and rows[1].removed_lines == [1, 2, 3]
    assert all(rows[k].text == "" for k in range(3, 9))


def test_blocks_of_short_lines_go_too(spark):
    verse = ["a line of verse", "", "and one more", "then a third one"]
    texts = ["\n".join([prose(9), *verse, "end"]), "\n".join(["own", *verse, prose(20)]), "\n".join(["own", *verse[:3]])]
    rows = {r.doc_id: r for r in line_dedup.delete_common_blocks(docs_of(spark, *texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert rows[1].removed_lines == [1, 2, 3, 4]


@pytest.mark.parametrize("seed", range(3))
def test_no_long_line_of_an_earlier_document_is_left(spark, seed):
    rng = random.Random(seed)
    long, short = [prose(9, rng) + " long enough to show a common block" for _ in range(12)], [prose(1, rng) for _ in range(4)]
    texts = ["\n".join(rng.choices(long + short + ["", prose(12, rng)], k=rng.randrange(14))) for _ in range(40)]
    rows = {r.doc_id: r for r in line_dedup.delete_common_blocks(docs_of(spark, *texts)).collect()}
    seen = set()
    for k, text in enumerate(texts):
        lines, gone = text.split("\n"), set(rows[k].removed_lines or [])
        assert {j for j, x in enumerate(lines) if len(x) >= 40 and x in seen} == {j for j in gone if len(lines[j]) >= 40}
        assert all(lines[j] in seen for j in gone)
        assert rows[k].text == "\n".join(x for j, x in enumerate(lines) if j not in gone)
        seen |= set(lines)


def test_moved_runs_of_short_lines_go(spark):
    verse = [f"short line {k} of a verse" for k in range(4)]
    texts = ["\n".join([prose(9), *verse, prose(9)]), "\n".join([*verse[2:], "own words", *verse[:2], *verse[:2]])]
    rows = {r.doc_id: r for r in line_dedup.delete_common_blocks(docs_of(spark, *texts)).collect()}
    assert rows[1].text == "own words"


def test_repeated_lines_go_by_their_own_digest(spark):
    line, notice = prose(15), prose(14)
    texts = [f"{prose(5)}\n{line}\n{notice}\n{line}", f"{notice}\n {line.upper()} \nits own end", f"inside {line} a line"]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs_of(spark, *texts)).collect()}
    assert rows[0].text == texts[0][:-len(line)]
    assert rows[1].text.split("\n")[0] == notice and rows[1].text.split()[14:] == ["its", "own", "end"]
    assert rows[2].text == texts[2] and rows[2].removed is None
    for k in (0, 1):
        (start, end), = rows[k].removed
        assert texts[k][:start] + texts[k][end:] == rows[k].text


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = prose(60)
    docs = spark.createDataFrame([(3, text, "a"), (3, text, "a"), (5, text, "b"), (None, text, "c"), (5, prose(60), "d"),
                                  (None, None, "e"), (None, "", "f"), (7, prose(60), "g")], "doc_id long, text string, fp string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fp for r in kept.collect() if r.fp not in "ef") == ["a", "d", "g"] and kept.count() == 4
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_long_passages_inside_lines_are_removed_once(spark):
    passage = ", ".join(prose(7) for _ in range(12)) + "."
    texts = [f"{prose(30)}. {passage} {prose(30)}.", f"{prose(50)}. {passage} {prose(5)}.", f"{prose(60)}."]
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs_of(spark, *texts)).collect()}
    assert rows[0].text == texts[0] and rows[2].text == texts[2] and rows[2].removed is None
    (start, end), = rows[1].removed
    assert texts[1][:start] + texts[1][end:] == rows[1].text
    assert set(texts[1][start:end].split()) <= set(passage.split())
    assert len(texts[1][start:end].split()) >= 12 * 7 - 7


def test_every_repeated_window_goes_and_its_first_place_stays(spark):
    passage = prose(45)  # no punctuation: it begins and ends inside longer clauses
    texts = [f"{prose(20)} {passage} {prose(20)}", f"{prose(9)}  {passage.upper()}\n{prose(9)}", prose(80),
             f"{prose(5)} {' '.join(passage.split()[:29])} {prose(5)}", "on and " * 100, f" {passage}\n"]
    seen, expected = set(), []
    for text in texts:
        words, gone, firsts = text.lower().split(), set(), {}
        for k in range(len(words) - 29):
            window = tuple(words[k:k + 30])
            if window in seen:
                gone |= set(range(max(k, firsts.get(window, -30) + 30), k + 30))
            else:
                seen.add(window)
                firsts[window] = k
        expected.append([w for k, w in enumerate(text.split()) if k not in gone])
    rows = {r.doc_id: r for r in substring_dedup.remove_repeats(docs_of(spark, *texts)).collect()}
    assert [rows[k].text.split() for k in range(len(texts))] == expected
    assert [len(e) for e in expected[:6]] == [85, 18, 80, 39, 30, 0] and rows[5].text == ""


def plain_fingerprint(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if runs else 0


def plain_components(prints):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= simhash.MOST_BITS:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(k) for k in range(len(prints))]


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(300) for _ in range(6)]
    texts = ["", " ", "One two", "one TWO"] + base
    for text in base:
        words = text.split()
        for _ in range(12):
            words = list(words)
            words[RNG.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(prints)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs_of(spark, *texts)).collect()}
    assert [int(rows[k].fingerprint, 16) for k in range(len(texts))] == prints
    assert [rows[k].component_id for k in range(len(texts))] == expected
    kept = simhash.keep_one_of_each(docs_of(spark, *texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected))


def test_long_lists_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_LIMIT", 3)
    rng = random.Random(3)
    prints = list({rng.getrandbits(64) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
                   for _ in range(3)} | {0x1234 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
                                         for _ in range(60)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    scratch = Scratch(spark, "test")
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), scratch)
    roots = {r.node: r.root for r in components.connected_components(links, scratch).collect()}
    groups, found = defaultdict(set), defaultdict(set)
    for p, s, root in zip(prints, signed, plain_components(prints)):
        groups[root].add(s)
        found[roots.get(s, s)].add(s)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links, Scratch(spark, "test")).collect()}
    assert roots == {**{k: 0 for k in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1001])
def test_shards_are_a_reproducible_permutation(spark, n):
    rows = spark.range(n).withColumnRenamed("id", "doc_id")
    places = [(r.doc_id, r.shard, r.slot) for r in sharding.shard_rows(rows).collect()]
    assert sorted(shard + 8 * slot for _, shard, slot in places) == list(range(n))
    assert sorted(places) == sorted((r.doc_id, r.shard, r.slot)
                                    for r in sharding.shard_rows(rows.repartition(5)).collect())


def test_mix_meets_targets(spark):
    rows = [(k, prose(RNG.randint(1, 60)), s, None) for k, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS)).collect()
    sizes, taken = Counter(), Counter()
    for r in mixed:
        assert r["size"] == len(rows[r.doc_id][1].split()) and 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    budget = 1.5 * sum(sizes.values())
    level = min(budget / 6, 2 * sizes[None] / 2)  # weights 3, 1, 2: null fills up first, then a
    assert level == 2 * sizes[None] / 2
    rest = budget - 2 * sizes[None]
    targets = {None: 2 * sizes[None], "a": rest * 3 / 4, "b": rest / 4}
    for r in mixed:
        assert math.isclose(r.target, targets[r.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60
    copies = {r.doc_id: r.copies for r in mixed}
    again = mixing.repeated(mixing.mix_sources(spark.createDataFrame(rows, DOCS).repartition(3)), ["doc_id"])
    assert Counter(r.doc_id for r in again.collect()) == Counter({k: n for k, n in copies.items() if n})


def test_packing_holds_all_tokens_in_few_sequences(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [prose(RNG.choice([3, 40, 90, 200, 900])) for _ in range(150)] + ["a  b\n c ", "", "don't\tstop "]
    rows = packing.pack(docs_of(spark, *texts), tokenizer).collect()
    plain, pieces, sequences = Tokenizer.from_file(tokenizer), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids, place = plain.encode(text, add_special_tokens=False).ids + [2], 0
        for n, r in enumerate(sorted(pieces[k], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, place) and (n == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[place:place + r.length], "<u4").tobytes())
            place += r.length
        assert place == len(ids)
    for places in sequences.values():
        ends = [0, *(a + n for a, n in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= sum(r.length for r in rows) / 1024 * 1.02 + 1


def test_tokens_are_those_of_the_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = ["plain words", "one text<|endoftext|>and another", "<|endoftext|>", "a <|endoftext|> b  c", "half <|endof"]
    plain = Tokenizer.from_file(tokenizer)
    for r in packing.token_pieces(docs_of(spark, *texts), tokenizer).collect():
        ids = [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, packing.END_ID]
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_bin_completion_finds_the_fewest_bins():
    def fewest(sizes, room, bins=()):
        if not sizes:
            return len(bins)
        first, rest = sizes[0], sizes[1:]
        options = [fewest(rest, room, (*bins, room - first))]
        options += [fewest(rest, room, (*bins[:k], b - first, *bins[k + 1:])) for k, b in enumerate(bins) if b >= first]
        return min(options)

    rng = random.Random(2)
    for _ in range(40):
        sizes = sorted((rng.randint(1, 20) for _ in range(7)), reverse=True)
        plan = packing.complete_bins(np.bincount(sizes, minlength=21), 20)
        assert Counter(x for times, f in plan for x in f * times) == Counter(sizes)
        assert sum(times for times, _ in plan) == fewest(sizes, 20)


def test_repetition_equals_brute_force():
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 70))) for _ in range(60)] + ["x " * 300, prose(400)]
    got = repetition._measure([t.encode() for t in texts])
    for k, text in enumerate(texts):
        words = text.split()
        n = len(words)
        windows = Counter(tuple(words[i:i + 5]) for i in range(n - 4))
        twice = {j for i in range(n - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        longest, covered = 0, set()
        for i in range(n if n < 350 else 0):
            most = max((next((m for m in range(n) if max(i, j) + m >= n or words[i + m] != words[j + m]), 0)
                        for j in range(n) if j != i), default=0)
            longest = max(longest, most)
            covered |= set(range(i, i + most)) if most >= repetition.LEAST_REPEAT else set()
        assert got.n_words[k] == n and got.n_repeat_words[k] == len(twice)
        if n < 350:
            assert got.covered_words[k] == len(covered)
            assert got.longest_repeat[k] == (longest if longest >= 5 else 0)


def test_quality_is_learned_from_held_in_rows(spark):
    good = [(k, ". ".join(prose(RNG.randint(4, 15)).capitalize() for _ in range(RNG.randint(1, 30))), 1) for k in range(300)]
    bad = [(k, prose(RNG.randint(20, 300)).upper().replace(" ", "!! "), 0) for k in range(300, 400)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, label int").withColumn(
        "stats", quality_classifier.statistics(F.col("text")))
    model = quality_classifier.fit(rows.where("doc_id % 4 != 2").select("stats", "label"))
    scored = rows.where("doc_id % 4 = 2").select("label", model.score(F.col("stats")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.label == 1) for r in scored]) > 0.98
    empty = quality_classifier.fit(rows.limit(0).select("stats", "label"))
    assert {round(r[0], 6) for r in rows.limit(5).select(empty.score(F.col("stats"))).collect()} == {0.5}


def test_nearest_vectors_and_unusable_ones(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(900, 8))
    x[400:430] = x[400]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    unusable = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4), (1004, [1.0])]
    vectors = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<float>")
    found = defaultdict(dict)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect():
        found[r.query_id][r["rank"]] = (r.vec_id, r.score)
    x, hits = x.astype(np.float32).astype(float), []
    for q in range(0, 900, 20):
        score = x @ x[q]
        best = sorted((k for k in range(900) if k != q), key=lambda k: (-score[k], k))[:20]
        assert sorted(found[q]) == list(range(1, 21))
        assert all(math.isclose(s, score[k], rel_tol=1e-9) for k, s in found[q].values())
        hits.append(len(set(best) & {k for k, _ in found[q].values()}) / 20)
    assert set(found) == set(range(0, 900, 20)) and np.mean(hits) >= 0.9
    assert neighbours.nearest(vectors.where("vec_id >= 1000"), vectors).count() == 0


def test_chats_survive_formatting(spark):
    said = [(1, 0, "system", "<|end|> <\\| <\\\\|text|>"), (1, 1, "user", None), (1, 2, "assistant", "<|start|>user"),
            (1, 3, "user", "more\n"), (1, 4, "assistant", ""), (2, 0, "user", "alone"), (None, None, None, "x")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    examples = chat.prefix_examples(turns)
    assert Counter(r.conv_id for r in examples.collect()) == {1: 2, 2: 1, None: 1}
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in back[conv].turns] == [(r or "", t or "") for c, _, r, t in said if c == conv]
    assert back[1].losses == ["<|start|>user", ""] and back[2].losses == [""]
