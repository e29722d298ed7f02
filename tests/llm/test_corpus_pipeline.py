"""Stages of the corpus pipeline keep the columns that documents came with."""

import corpus_pipeline

SHARED = "a line that stands in two documents, word for word"


def rows_of(spark):
    texts = [f"first\n{SHARED}", f"second document\n{SHARED}\nits end", SHARED, None, "", "other words"]
    return spark.createDataFrame(
        [(k, 100 + k, t, "x" if k % 2 else None, f"r{k}", len(t or ""), None) for k, t in enumerate(texts)],
        "doc_id long, size int, text string, source string, removed_lines string, n_chars long, others string")


def test_line_dedup_keeps_columns_of_the_same_names(spark):
    docs = rows_of(spark)
    out = corpus_pipeline.drop_common_blocks(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in out.collect()}
    assert set(rows) == {0, 1, 3, 4, 5}  # document 2 had nothing of its own
    assert rows[1].text == "second document\nits end" and rows[1].n_chars == len(rows[1].text)
    assert all(r.size == 100 + k and r.removed_lines == f"r{k}" for k, r in rows.items())


def test_mix_keeps_columns_of_the_same_names(spark):
    docs = rows_of(spark)
    out = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString()
    before = {tuple(r) for r in docs.collect()}
    assert out.count() and {tuple(r) for r in out.collect()} <= before
    assert corpus_pipeline.mix_to_weights(spark, docs.limit(0), "").count() == 0
