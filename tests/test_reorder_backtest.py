"""The replay of sales under the reorder advice: a worked case and its balance on whole tables."""

import datetime as dt

from restock import queries
from restock.operators.reorder_backtest import reorder_backtest


def test_a_product_that_sells_four_a_day(spark):
    rows = [("a", dt.date(2024, 1, k), 4) for k in range(1, 8)] + [("b", dt.date(2024, 1, 1), 3)]
    daily = spark.createDataFrame(rows, "product_id string, date date, sales long")
    products = spark.createDataFrame([("a", 10, 5, 2), ("a", 10, 5, 2), ("b", -4, 0, 0), ("c", 1, 1, 1)],
                                     "product_id string, initial_stock long, reorder_level long, lead_time long")
    found = sorted(map(tuple, reorder_backtest(daily, products).collect()))
    assert found == [("a", 28, 14, 4, 2, 14, 6)] * 2 + [("b", 3, 3, 1, 0, 0, 0)]
    assert reorder_backtest(daily.limit(0), products).count() == 0


def test_units_balance_on_odd_rows(spark, tables):
    rows = queries.reorder_backtest(spark, tables["odd"]).collect()
    sold = {r.product_id: r.units for r in queries.daily_sales(spark, tables["odd"])
            .groupBy("product_id").agg({"sales": "sum"}).toDF("product_id", "units").collect()}
    assert rows
    for r in rows:
        assert r.demand_units == sold[r.product_id] and 0 <= r.lost_units <= r.demand_units
        assert r.end_stock >= 0 and (r.lost_units > 0) == (r.short_days > 0) and r.ordered_units >= r.n_orders
