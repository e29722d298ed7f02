"""Worked cases of the sales history, stock planning and redelivery jobs."""

import datetime as dt

from restock.operators import sales_history, stock_planning
from restock.session import work_dir
from restock.streaming import redeliveries
from restock.streaming.sales_stream import StreamPaths

AS_OF = dt.date(2025, 1, 1)


def day(d, month=1, year=2024):
    return dt.date(year, month, d)


def daily(spark, *rows):
    return spark.createDataFrame(rows, "product_id string, date date, sales long")


def test_two_units_a_day_and_then_none(spark):
    rows = [("a", day(k, 12), 2) for k in range(1, 21)] + [("a", day(25, 12), 0), ("a", AS_OF, 9), ("b", day(30, 12), 5)]
    row, = sales_history.suspected_stockouts(daily(spark, *rows), AS_OF).collect()
    assert (row.product_id, row.first_day, row.last_day, row.n_days, round(row.missed_units, 2)) == (
        "a", day(21, 12), day(31, 12), 11, 14.19)


def test_rates_of_a_product_that_rarely_sells(spark):
    rows = [("a", day(1), 4), ("a", day(5), 0), ("a", day(11), 2), ("a", day(16), 6), ("b", day(1), 4)]
    row, = sales_history.intermittent_forecast(daily(spark, *rows)).collect()
    assert (row.product_id, row.n_demand_days, round(row.demand_size, 9), row.demand_interval, round(row.daily_demand, 5)) == (
        "a", 3, 4.02, 9.5, 0.42316)


def test_stock_for_most_lead_times(spark):
    rows = [("a", dt.date(2024, 12, 28), 3), ("a", dt.date(2024, 12, 30), 5), ("a", dt.date(2024, 12, 31), 1), ("b", day(31, 12), 8)]
    products = spark.createDataFrame([("a", 1, 10), ("a", 2, 7), ("b", 2, 1)], "product_id string, lead_time long, reorder_level long")
    row, = stock_planning.service_level_stock(daily(spark, *rows), products, AS_OF).collect()
    assert tuple(row) == ("a", 2, 3, 6, 10)


def test_largest_surplus_goes_to_largest_shortage(spark):
    stock = spark.createDataFrame([("A", "p", 12, 2), ("B", "p", 4, None), ("C", "p", -3, 7), ("D", "p", None, 1), ("E", "p", 5, 5),
                                   ("A", "old", 9, 0), ("B", "old", 0, 9)],
                                  "location_id string, product_id string, on_hand long, reorder_level long")
    advice = spark.createDataFrame([("D", "p", 5.0)], "location_id string, product_id string, projected_demand_lead_time double")
    products = spark.createDataFrame([("p", None), ("old", AS_OF), ("old", None)], "product_id string, expiration_date date")
    rows = stock_planning.stock_transfers(stock, advice, products, AS_OF).collect()
    assert sorted(tuple(r) for r in rows) == [("p", "A", "C", 7), ("p", "A", "D", 3), ("p", "B", "D", 3)]


def test_orders_share_days(spark):
    advice = spark.createDataFrame([(f"p{d}", day(d)) for d in (1, 5, 8, 9, 20)] + [("p5", day(28)), ("x", None), ("q", day(5))],
                                   "product_id string, next_order_date date")
    terms = spark.createDataFrame([(f"p{d}", "v") for d in (1, 5, 8, 9, 20)] + [("x", "v"), ("q", "w")],
                                  "product_id string, supplier_id string")
    rows = {r.product_id: r.order_date.day for r in stock_planning.shared_order_days(advice, terms).collect()}
    assert rows == {"p1": 1, "p5": 1, "p8": 1, "p9": 9, "p20": 20, "q": 5}


def test_sales_delivered_again_change_nothing(spark):
    base = work_dir(spark, "again")
    paths = StreamPaths(f"{base}/landing", f"{base}/checkpoint", f"{base}/table")

    def land(*rows):
        (spark.createDataFrame([(i, d, "a", None, float(n), dt.datetime(2024, 2, at)) for i, d, n, at in rows],
                               "txn_id long, date string, product_id string, category string, sales double, loaded_at timestamp")
         .coalesce(1).write.mode("append").parquet(paths.landing))
        return sorted(tuple(r)[2:] for r in redeliveries.run_redelivered_sales(spark, paths).collect())

    first = [(1, "2024-01-05", 3, 2), (1, "2024-01-05", 3, 3), (2, "2024-01-06", 4, 3), (2, "2024-01-06", 4, 3)]
    assert land(*first) == [(3, 3), (4, 4)]
    # The same sale on another day and with other units is still a redelivery.
    assert land((1, "2024-01-07", 9, 5), (3, "2024-01-05", 1, 5)) == [(0, 9), (4, 3), (4, 4)]
    assert land(*first) == [(0, 9), (4, 9), (4, 12)]
    # The daily sums come from the deliveries that each micro-batch has marked, once.
    landed = spark.read.parquet(f"{paths.table}/landed")
    assert sorted(tuple(r) for r in landed.groupBy("batch", "again").sum("units").collect()) == [
        (0, False, 7), (0, True, 7), (1, False, 1), (1, True, 9), (2, True, 14)]
