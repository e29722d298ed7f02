"""Phrases and their scores, compared with counting every window of every text."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from restock.llm import collocations

ODD = [("en", None), ("en", ""), (None, "one two. One two; ONE\ttwo! one  two"), ("xx", " .,;:!?\n\r\x0b\x0c\t"),
       ("en", "É é\x1fx ñ É é\x1fx ñ"), ("fr", "solo")]


def by_counting(rows, least, longest, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = {}
        for p, c in frequent.items():
            for n in range(2, len(p)):
                for k in range(len(p) - n + 1):
                    inside[p[k:k + n]] = max(c, inside.get(p[k:k + n], 0))
        found = []
        for p, a in frequent.items():
            if 100 * inside.get(p, 0) >= 100 * a:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            found.append((" ".join(p), a, l, r, totals[lang], score))
        found.sort(key=lambda x: (-x[5], -x[1], x[0].encode()))
        out += [(lang, k, *x) for k, x in enumerate(found[:most], 1)]
    return sorted(out)


def texts(seed, count, words):
    draw = np.random.default_rng(seed)
    vocabulary = np.array(["a", "b", "c", "the", "of", "x y", "p. q", "New York City", "é", "Z", "r s t u v", "w\n"])
    return [(("en", "de", None)[k % 3], " ".join(draw.choice(vocabulary, draw.integers(0, words)))) for k in range(count)]


@pytest.mark.parametrize("least,longest,most", [(3, 5, 2000), (8, 5, 7), (2, 2, 50), (2, 3, 50)])
def test_phrases_as_by_counting(spark, monkeypatch, least, longest, most):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 300)
    rows = texts(least, 120, 40) + ODD * 3 + [("en", "ha " * 3000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, n long").repartition(5)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least, longest, most).collect())
    assert got == by_counting(rows, least, longest, most)


def test_no_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_intervals_of_a_text():
    ids = np.array([0, 1, 2, 1, 2, 1, 0, 2, 1, 0], np.int32)
    found = {(length, tuple(ids[at:at + length].tolist())): n for length, places, counts in collocations.intervals(ids, 1, 3)
             for at, n in zip(places.tolist(), counts.tolist())}
    assert found == {(1, (1,)): 4, (1, (2,)): 3, (2, (1, 2)): 2, (2, (2, 1)): 3, (3, (1, 2, 1)): 2, (3, (2, 1, 2)): 1}
