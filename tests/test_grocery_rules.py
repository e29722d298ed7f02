"""Parsers, cleaning rules and the spreading laws of the grocery feed.

All inputs are made-up feed values; the junk among them is junk on purpose.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock.functions import parsing
from restock.operators import grocery


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_money(spark):
    assert one_col(spark, ["$1,234.50", "abc", None, " $3.20 ", "$", "free"], parsing.parse_money) == \
        [1234.5, 0.0, 0.0, 3.2, 0.0, 0.0]


def test_percent(spark):
    assert one_col(spark, ["089%", "-033%", "450%", "-", "1-2", "5.6%", None, "."],
                   parsing.parse_percent) == pytest.approx([0.89, -0.33, 3.0, 0.0, 0.0, 0.056, 0.0, 0.0])


def test_count(spark):
    assert one_col(spark, ["12.7", "-3.9", "1,200", "NaN", "inf", None, " 7 "], parsing.parse_count) == \
        [12, -3, 0, 0, 0, 0, 7]


def test_feed_dates(spark):
    assert one_col(spark, ["13/2/2025", "2025-01-02", "2/30/2025", "1/2/2025", "00/00/0000", None],
                   parsing.parse_feed_date) == \
        [dt.date(2025, 2, 13), dt.date(2025, 1, 2), None, dt.date(2025, 1, 2), None, None]


def test_status(spark):
    assert one_col(spark, [" BACKORDERED ", "unknown", None, "discontinued", ""],
                   parsing.normalize_status) == ["Backordered", "Active", "Active", "Discontinued", "Active"]


def test_fill_category(spark):
    df = spark.createDataFrame([("1", "Milk", None), ("2", "Whole Milk", " "), ("3", " Milk", ""),
                                ("4", "MILK", "\t"), ("5", None, None), ("6", "Bread", " Dairy ")],
                               "Product_ID string, Product_Name string, Category string")
    out = dict((r[0], r[1]) for r in grocery.fill_category(df).select("Product_ID", "Category").collect())
    assert out == {"1": "Dairy", "2": "Grocery", "3": "Grocery", "4": "Dairy", "5": "Grocery",
                   "6": " Dairy "}


def _feed(spark, data):
    cols = ["Product_ID", "Category", "Date_Received", "Last_Order_Date", "Sales_Volume"]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))


def test_spread_worked_example(spark):
    feed = _feed(spark, [("00-000-0001", "Dairy", "1/1/2024", "1/7/2024", "80")])
    out = grocery.spread_sales(feed, dt.date(2025, 1, 1)).collect()
    by_day = {r["date"]: r["sales"] for r in out}
    assert sum(by_day.values()) == 80
    for d in (dt.date(2024, 1, i) for i in range(1, 8)):
        floor = 13 if d.weekday() >= 5 else 10
        assert by_day.get(d, 0) >= floor


def test_spread_laws(spark):
    # Made-up feed rows: reversed spans, missing dates, repeats, zero and negative totals.
    data = [("a", "x", "3/1/2024", "1/15/2024", "500"), ("b", None, None, None, "37"),
            ("c", "y", "2024-06-01", None, "1,200"), ("d", "z", "5/5/2024", "5/5/2024", "3"),
            ("e", "z", "5/5/2024", "5/9/2024", "-4"), ("f", "z", "1/1/2024", "12/31/2024", "999"),
            ("f", "z", "1/1/2024", "12/31/2024", "999")]
    feed = _feed(spark, data)
    out = grocery.spread_sales(feed, dt.date(2025, 1, 1))
    totals = {r[0]: r[1] for r in out.groupBy("product_id").agg(F.sum("sales")).collect()}
    assert totals == {"a": 500, "b": 37, "d": 3, "f": 1998}
    a_days = out.filter(F.col("product_id") == "a").agg(F.min("date"), F.max("date")).collect()[0]
    assert a_days[0] >= dt.date(2024, 1, 15) and a_days[1] <= dt.date(2024, 3, 1)
    b_days = out.filter(F.col("product_id") == "b").agg(F.min("date"), F.max("date")).collect()[0]
    assert b_days[0] >= dt.date(2024, 10, 3) and b_days[1] <= dt.date(2025, 1, 1)
    assert out.filter(F.col("sales") <= 0).count() == 0


def test_spread_shares_the_days_of_few_rows_among_tasks(spark):
    feed = _feed(spark, [(f"p{k}", "x", "1/1/2024", "12/31/2024", "900") for k in range(100)])
    out = grocery.spread_sales(feed, dt.date(2025, 1, 1))
    assert out.select(F.spark_partition_id()).distinct().count() >= 8


def test_cleaning_audit_counts(spark):
    cols = ["Product_ID", "Product_Name", "Category", "Stock_Quantity", "Reorder_Level",
            "Reorder_Quantity", "Sales_Volume", "percentage", "Status"]
    data = [("1", "Milk", None, "-5", "3", "1", "2", "50%", "x"),
            ("2", "Bread", " ", "5", "-3", "1", "2", "50%", "Active"),
            ("3", "Cake", "Bakery", "5", "3", "1", "2", "50%", None)]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    out = dict((r[0], r[1]) for r in grocery.cleaning_audit(df).collect())
    assert out == {"filled_category": 2, "percentage_clipped": 0, "neg_Stock_Quantity_to_zero": 1,
                   "neg_Reorder_Level_to_zero": 1, "status_normalized": 3}
