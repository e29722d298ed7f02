"""Laws that hold over the whole test tables where a query has no single exact answer."""

import pytest
from pyspark.sql import functions as F

from restock import queries
from restock.operators import grocery
from tests.compare import duck

POSITIVE_VOLUME = r"""
SELECT Product_ID AS product_id, sum(v)::BIGINT AS total FROM (
  SELECT Product_ID, CASE WHEN regexp_full_match(regexp_replace(Sales_Volume, '^\s+|\s+$', '', 'g'),
                                                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                          THEN trunc(CAST(regexp_replace(Sales_Volume, '^\s+|\s+$', '', 'g') AS DOUBLE))::BIGINT
                          ELSE 0 END AS v
  FROM grocery_feed) WHERE v > 0 GROUP BY 1"""


@pytest.mark.parametrize("name", ["spread_sales", "convert_grocery", "convert_cleaned_grocery"])
def test_spread_preserves_each_items_volume(spark, tables, name):
    out = getattr(queries, name)(spark, tables["odd"])
    got = {r[0]: r[1] for r in out.groupBy("product_id").agg(F.sum("sales")).collect()}
    want = dict(duck(tables["odd"]).execute(POSITIVE_VOLUME).fetchall())
    assert got == want
    assert out.filter(F.col("sales") <= 0).count() == 0


def test_approx_abc_close_to_exact(spark, tables):
    exact: dict = {}
    for pid, rev, pct in queries.abc_classes(spark, tables["odd"]).select(
            "product_id", "annual_revenue", "cum_pct").collect():
        exact.setdefault((pid, rev), []).append(pct)
    approx = queries.approx_abc_classes(spark, tables["odd"]).select(
        "product_id", "annual_revenue", "cum_pct").collect()
    assert len(approx) == sum(len(v) for v in exact.values())
    # Repeated SKU rows with equal revenue are interchangeable, so compare with the nearest.
    worst = max(min(abs(e - pct) for e in exact[(pid, rev)]) for pid, rev, pct in approx)
    assert worst <= 0.001 + 1e-12


def test_forecast_totals_match_delivered_rows(spark, tables):
    out = queries.forecast_totals(spark, tables["odd"])
    feed = spark.read.parquet(tables["odd"] + "/forecast_feed.parquet")
    assert out.count() == feed.select("product_id").distinct().count()
    assert out.agg(F.sum("n_steps")).collect()[0][0] == feed.count()


def test_spread_does_not_depend_on_partitioning(spark, tables):
    feed = queries._feed(spark, tables["odd"])
    one, other = (grocery.spread_sales(f, queries.PLANNING_DAY) for f in (feed, feed.repartition(7)))
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    exchanges = one._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges == 1
