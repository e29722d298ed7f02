"""Links between near-equal vectors, compared with all pairs."""

import numpy as np
import pytest

from restock.llm import vector_dedup


def by_all_pairs(rows, least):
    ids = [r[0] for r in rows]
    x = [np.array(r[1], float) if r[1] and None not in r[1] and r[2] is not None and np.isfinite(r[1]).all() and any(r[1])
         else None for r in rows]
    n, root = [0] * len(rows), list(range(len(rows)))

    def top(k):
        while root[k] != k:
            k = root[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            if x[i] is not None and x[j] is not None and rows[i][2] == rows[j][2] and (
                    x[i] @ x[j] / np.linalg.norm(x[i]) / np.linalg.norm(x[j]) >= least):
                n[i], n[j] = n[i] + 1, n[j] + 1
                root[top(i)] = top(j)
    smallest = {}
    for k in range(len(rows)):
        smallest[top(k)] = min(ids[k], smallest.get(top(k), ids[k]))
    return sorted((ids[k], n[k], smallest[top(k)], smallest[top(k)] == ids[k]) for k in range(len(rows)))


@pytest.mark.parametrize("width,least", [(6, 0.98), (12, 0.5)])
def test_links_as_by_all_pairs(spark, monkeypatch, width, least):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    draw = np.random.default_rng(width)
    centres = draw.normal(size=(25, width))
    x = centres[draw.integers(0, 25, 300)] * draw.uniform(0.1, 9, (300, 1)) + draw.normal(size=(300, width)) * 0.15
    x[50:120] = x[50]  # a third of one label are copies
    rows = [(1000 - k, [float(np.float32(c)) for c in v], [4, 4, 4, -2, None][k % 5]) for k, v in enumerate(x)]
    rows += [(1, None, 4), (2, [], 4), (3, [0.0] * width, 4), (4, [float("nan")] * width, 4), (5, [None] * width, 4),
             (6, [float("inf")] * width, 4)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    got = sorted(tuple(r) for r in vector_dedup.near_equal_vectors(df.repartition(7), least).collect())
    assert got == by_all_pairs(rows, least)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(7, [1.0, 2.0], 1)] * 2 + [(None, [1.0, 2.0], 1), (9, [1.0, 2.0, 3.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted(map(repr, (tuple(r) for r in vector_dedup.near_equal_vectors(df).collect())))
    assert got == ["(7, 1, 7, True)", "(7, 1, 7, True)", "(9, 0, 9, True)", "(None, 0, None, True)"]
    assert vector_dedup.near_equal_vectors(df.limit(0)).count() == 0
