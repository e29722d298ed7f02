"""Nearest neighbours of hard tables, compared with all vectors."""

import numpy as np

from restock.llm import neighbours


def search(spark, x, queries, most=20):
    df = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(df, df.where(df.vec_id.isin(queries)), most).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_equal_vectors_are_each_others_neighbours(spark):
    found = search(spark, np.ones((60, 4)), [0, 5, 59])
    assert {q: len(ids) for q, ids in found.items()} == {0: 20, 5: 20, 59: 20}
    assert found[5][:6] == [0, 1, 2, 3, 4, 6]


def test_a_few_very_long_vectors(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(20_000, 32)).astype(np.float32)
    x[::200] *= 20
    queries = list(range(0, 20_000, 400)) + list(range(7, 20_000, 400))
    found = search(spark, x, queries)
    near = x[queries].astype(float) @ x.astype(float).T
    near[np.arange(len(queries)), queries] = -np.inf
    right = [len(set(found[q]) & set(np.argsort(-row)[:20].tolist())) / 20 for q, row in zip(queries, near)]
    assert len(found) == len(queries) and np.mean(right) >= 0.9 and min(right) >= 0.5


def test_each_vector_is_dealt_once(spark):
    x = np.random.default_rng(5).normal(size=(9000, 16)).astype(np.float32)
    df = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    plan = neighbours.nearest(df, df.where("vec_id % 900 = 0"))._jdf.queryExecution().optimizedPlan().toString()
    # One exchange deals vectors and queries to the cells; the other gathers what was found.
    assert plan.count("RepartitionByExpression") == 1 and "Join" not in plan
    assert plan.count("Aggregate") == 1
