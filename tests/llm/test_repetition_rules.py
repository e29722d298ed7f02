"""All counts of the repetition rules against plain ones. The texts are made up."""

import random
import re
from collections import Counter

from restock.llm import queries


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    times, repeated = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            repeated |= set(range(k, k + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n)


def test_counts_of_whole_texts(spark, tmp_path):
    rng = random.Random(3)
    words = ["word", "é", "#", "a*b", "<x>", " ", "$5%", "on", "and", "𝄞", *(f"w{k}" for k in range(60))]
    texts = [None, "", " \n\t", "a b c d e\n" * 9, "nine words are one too few for this rule"]
    texts += ["".join(rng.choice(words) + rng.choice(" \n \t") for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [f"{t}\n{t}" for t in texts[5:15]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repetition_rules(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        counts = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert counts == plain_counts(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)
    assert {r.kept for r in rows} == {True, False}
