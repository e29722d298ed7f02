"""Worked cases of the stock reports, lossless CSV and approximate shares."""

import datetime as dt

from pyspark.sql import functions as F

from restock import queries
from restock.operators import classify, stock_reports
from restock.session import work_dir
from restock.sources import writers


def test_orders_are_full_packs_of_at_least_the_minimum(spark):
    advice = spark.createDataFrame([("a", 13, dt.date(2025, 1, 9)), ("a", 5, dt.date(2025, 1, 3)), ("b", 25, None), ("c", 0, None), ("d", 7, None)],
                                   "product_id string, recommended_reorder_qty long, next_order_date date")
    products = spark.createDataFrame([(p, c) for p in "abcd" for c in (1.0, 2.0)], "product_id string, unit_cost double")
    terms = spark.createDataFrame([("a", "v1", 6, 20), ("b", "v2", 10, 20), ("d", "v3", 0, None)],
                                  "product_id string, supplier_id string, pack_size long, min_order_qty long")
    rows = {r.product_id: r for r in stock_reports.purchase_orders(advice, products, terms).collect()}
    assert {k: (r.order_qty, r.order_value) for k, r in rows.items()} == {"a": (24, 48.0), "b": (30, 60.0), "d": (7, 14.0)}
    assert rows["a"].next_order_date == dt.date(2025, 1, 3)


def test_unmatched_sales_and_catalogue_sales_make_up_the_log(spark, tables):
    missing = queries.unmatched_sales(spark, tables["odd"]).collect()
    log = queries.load_transactions(spark, tables["odd"])
    known = queries.load_products(spark, tables["odd"]).select("product_id").distinct()
    total, matched = (d.agg(F.sum("sales")).first()[0] for d in (log, log.join(known, "product_id", "left_semi")))
    assert sum(r.units for r in missing) + matched == total
    assert any(r.likely_product_id and r.likely_product_id != r.product_id for r in missing)


def test_surplus_counts_stock_that_never_sold(spark):
    inventory = spark.createDataFrame([("a", "x", 100, 1.5), ("b", None, 100, 1.5)], "product_id string, category string, current_stock long, unit_cost double")
    daily = spark.createDataFrame([("a", dt.date(2024, 5, 1), 2)], "product_id string, date date, sales long")
    forecasts = spark.createDataFrame([("a", 2.0)] * 30, "product_id string, yhat double")
    rows = {r.product_id: r for r in stock_reports.overstock_value(inventory, daily, forecasts).collect()}
    assert (rows["a"].excess_units, rows["a"].excess_value) == (40.0, 60.0)
    assert (rows["b"].excess_value, rows["b"].last_sale_date) == (150.0, None)


def test_chart_has_one_point_per_catalogue_row(spark, tables):
    assert queries.stock_vs_sales_by_row(spark, tables["odd"]).count() == queries.load_products(spark, tables["odd"]).count()


def test_reorder_advice_per_location(spark):
    as_of = dt.date(2025, 1, 1)
    sales = [(k, p, dt.date(2024, 12, 20 + k % 5), n) for k, p, n in
             [*((k, "a", 2) for k in range(5)), *((k, "a", 9) for k in range(5, 9)), *((k, "b", 1) for k in range(10, 15))]]
    txns = spark.createDataFrame(sales, "txn_id long, product_id string, date date, sales long")
    places = spark.createDataFrame([(k, "north" if k < 5 or k >= 10 else "south") for k in range(15)],
                                   "txn_id long, location_id string")
    stock = spark.createDataFrame([("north", "a", -4, None), ("south", "a", 50, 1), ("north", "b", 9, 3)],
                                  "location_id string, product_id string, on_hand long, reorder_level long")
    products = spark.createDataFrame([("a", 3, None), ("a", 5, as_of + dt.timedelta(days=4))],
                                     "product_id string, lead_time long, expiration_date date")
    row, = stock_reports.location_reorder_report(txns, places, stock, products, as_of).collect()
    # South sold on four days only, and b is not in the catalogue. Four days' demand until a expires.
    assert row.asDict() == {
        "location_id": "north", "product_id": "a", "lead_time": 5, "current_stock": 0.0, "reorder_level": 0.0,
        "projected_demand_lead_time": 8.0, "recommended_reorder_qty": 10, "needs_reorder": True,
        "next_order_date": as_of, "waste_estimate": 0.0}


def test_csv_keeps_spaces_blanks_and_nulls(spark):
    rows = [(" a ", "", None), (None, " ", 1), ('say "x", \\ y', "N", 2)]
    df = spark.createDataFrame(rows, "a string, b string, c long")
    path = work_dir(spark, "csv")
    writers.write_csv(df, path)
    assert sorted(map(repr, writers.read_csv(spark, path, df.schema).collect())) == sorted(map(repr, df.collect()))


def test_approximate_share_splits_ties_and_heavy_copies(spark):
    rows = [("k%05d" % k, 10.0) for k in range(3000)] + [("big", 9000.0)] * 3 + [("z%d" % k, 0.0) for k in range(500)] + [("n", None)]
    revenue = spark.createDataFrame(rows, "product_id string, annual_revenue double")
    exact = sorted(r.cum_pct for r in classify.abc_classes(revenue).collect())
    approx = {}
    for r in classify.approx_abc_classes(revenue).collect():
        approx.setdefault(r.product_id, []).append(r.cum_pct)
    by_key = {}
    for r in classify.abc_classes(revenue).collect():
        by_key.setdefault(r.product_id, []).append(r.cum_pct)
    assert len(exact) == len(rows)
    assert max(abs(a - b) for k in by_key for a, b in zip(sorted(by_key[k]), sorted(approx[k]))) <= 0.001
