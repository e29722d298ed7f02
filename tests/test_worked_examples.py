"""Boundary cases of each operator on small hand-built tables, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restock import settings
from restock.operators import classify, cleaning, demand, replenish

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# --- reorder advice -------------------------------------------------------------

REORDER_CASES = [
    # name, stock, level, lead, expiry, demand, qty, needs, next order, waste
    ("healthy", 100, 20, 3, None, 30.0, 0, False, D(2024, 1, 15), None),
    ("short", 10, 20, 3, None, 30.0, 26, True, D(2024, 1, 10), None),
    ("exactly at level", 50, 20, 3, None, 30.0, 0, False, D(2024, 1, 10), None),
    ("expires inside lead time", 50, 40, 5, D(2024, 1, 12), 20.0, 0, True, D(2024, 1, 10), 30.0),
    ("already expired", 50, 20, 3, D(2024, 1, 5), 0.0, 0, False, D(2024, 1, 10), None),
    ("beyond the horizon", 500, 20, 15, D(2024, 3, 10), 100.0, 0, False, None, 400.0),
    ("lead time raised to 1", 0, 0, 0, None, 10.0, 12, True, D(2024, 1, 10), None),
]


def test_reorder_worked_cases(spark):
    inv = spark.createDataFrame(
        [(c[0], c[3], c[2], c[1], c[4]) for c in REORDER_CASES],
        "product_id string, lead_time long, reorder_level long, current_stock long, expiration_date date")
    fc = spark.createDataFrame(
        [(c[0], k, D(2024, 1, 10) + dt.timedelta(days=k), 10.0, True)
         for c in REORDER_CASES for k in range(1, 11)],
        "product_id string, step int, ds date, yhat double, is_future boolean")
    out = replenish.reorder_plan(inv, fc, D(2024, 1, 10), horizon=10, safety_factor=1.2)
    got = {r["product_id"]: r for r in out.collect()}
    for name, _, _, _, _, demand_, qty, needs, nxt, waste in REORDER_CASES:
        r = got[name]
        assert r["projected_demand_lead_time"] == pytest.approx(demand_), name
        assert r["recommended_reorder_qty"] == qty, name
        assert r["needs_reorder"] == needs, name
        assert r["next_order_date"] == nxt, name
        assert (r["waste_estimate"] is None) == (waste is None), name
        if waste is not None:
            assert r["waste_estimate"] == pytest.approx(waste), name
    assert got["lead time raised to 1"]["lead_time"] == 1


def test_reorder_rounds_half_to_even_and_ignores_negative_forecasts(spark):
    inv = spark.createDataFrame([("a", 1, 0, 0, None), ("b", 1, 0, 1, None)],
                                "product_id string, lead_time long, reorder_level long, "
                                "current_stock long, expiration_date date")
    # Made-up forecasts: 2.5 * 1.2 = 3.0; day two is negative and must not count.
    fc = spark.createDataFrame([("a", 1, D(2024, 1, 2), 2.5 / 1.2 + 0.0), ("a", 2, D(2024, 1, 3), -4.0),
                                ("b", 1, D(2024, 1, 2), 3.75), ("b", 2, D(2024, 1, 3), -1.0)],
                               "product_id string, step int, ds date, yhat double")
    out = {r["product_id"]: r for r in
           replenish.reorder_plan(inv, fc, D(2024, 1, 1), horizon=2).collect()}
    # b: 3.75 * 1.2 - 1 = 3.5 -> 4 (half to even); a: 2.5 -> 2
    assert out["b"]["recommended_reorder_qty"] == 4
    assert out["a"]["recommended_reorder_qty"] == 2


def test_repeated_catalogue_rows_each_get_advice(spark):
    inv = spark.createDataFrame([("p", 2, 5, 10, None), ("p", 4, 5, 10, None)],
                                "product_id string, lead_time long, reorder_level long, "
                                "current_stock long, expiration_date date")
    fc = spark.createDataFrame([("p", k, D(2024, 1, k), 1.0) for k in range(1, 6)],
                               "product_id string, step int, ds date, yhat double")
    out = sorted(rows(replenish.reorder_recommendations(inv, fc, D(2024, 1, 1), horizon=5),
                      "lead_time", "projected_demand_lead_time"))
    assert out == [(2, 2.0), (4, 4.0)]


# --- ABC ------------------------------------------------------------------------

ABC_CASES = [
    ([80, 15, 5], ["A", "B", "C"]),
    ([90, 10], ["B", "C"]),
    ([50, 25, 25], ["A", "A", "C"]),
    ([0, 0], ["A", "A"]),
]


@pytest.mark.parametrize("values,classes", ABC_CASES)
@pytest.mark.parametrize("ranges", [1, 3])
def test_abc_cuts(spark, values, classes, ranges):
    df = spark.createDataFrame([(f"P{i}", "x", 1, float(v), float(v)) for i, v in enumerate(values)],
                               "product_id string, category string, sales long, unit_cost double, "
                               "annual_revenue double")
    out = classify.abc_classes(df, n_ranges=ranges).orderBy(F.desc("annual_revenue"), "product_id")
    assert [r["abc_class"] for r in out.collect()] == classes


def _revenue_with_ties(spark):
    # Made-up catalogue: many zero-revenue rows, repeated SKUs and tied revenues.
    data = [(f"P{i:04d}", "c", i % 7, 1.0, float((i % 7) * (i % 3))) for i in range(300)]
    data += [("P0001", "c", 2, 1.0, 2.0), ("P0002", "d", 0, 1.0, 0.0)]
    return spark.createDataFrame(data, "product_id string, category string, sales long, "
                                       "unit_cost double, annual_revenue double")


def test_abc_ranges_equal_single_ordered_pass(spark):
    df = _revenue_with_ties(spark)
    one = sorted(rows(classify.abc_classes(df, n_ranges=1), "product_id", "annual_revenue", "cum_pct"))
    many = sorted(rows(classify.abc_classes(df, n_ranges=7), "product_id", "annual_revenue", "cum_pct"))
    assert [r[:2] for r in one] == [r[:2] for r in many]
    for a, b in zip(one, many):
        assert a[2] == pytest.approx(b[2], abs=1e-12)


def test_approx_abc_within_tolerance(spark):
    df = _revenue_with_ties(spark)
    exact = classify.abc_classes(df, n_ranges=4).select(
        "product_id", "annual_revenue", F.col("cum_pct").alias("exact"))
    approx = classify.approx_abc_classes(df).select(
        "product_id", "annual_revenue", F.col("cum_pct").alias("approx"), "abc_class")
    exact_rows = sorted(rows(exact, "product_id", "annual_revenue", "exact"))
    approx_rows = sorted(rows(approx, "product_id", "annual_revenue", "approx"))
    assert len(exact_rows) == len(approx_rows)
    worst = max(abs(a[2] - b[2]) for a, b in zip(exact_rows, approx_rows))
    assert worst <= 0.001 + 1e-12
    ordered = approx.orderBy(F.desc("annual_revenue"), "product_id").collect()
    shares = [r["approx"] for r in ordered]
    assert all(x <= y + 1e-12 for x, y in zip(shares, shares[1:]))


# --- velocity and rolling features ------------------------------------------------

def _daily(spark, values, start=D(2024, 1, 1), pid="p"):
    return spark.createDataFrame([(pid, start + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "product_id string, date date, sales long")


def test_velocity_examples(spark):
    d = _daily(spark, [1, 1, 1, 5])
    r = classify.velocity(d, window=2).collect()[0]
    assert r["speed_ratio"] == pytest.approx(1.5) and r["velocity_label"] == "fast"
    r = classify.velocity(d, window=30).collect()[0]
    assert r["speed_ratio"] == pytest.approx(1.0) and r["velocity_label"] == "slow"
    r = classify.velocity(_daily(spark, [0, 0])).collect()[0]
    assert r["speed_ratio"] == 0.0 and r["velocity_label"] == "slow"


def test_rolling_features_count_rows_not_days(spark):
    d = spark.createDataFrame([("p", D(2024, 1, 1), 2), ("p", D(2024, 1, 2), 4), ("p", D(2024, 1, 20), 9)],
                              "product_id string, date date, sales long")
    out = demand.rolling_features(d, windows=(2,)).orderBy("date")
    assert rows(out, "rolling_2", "cumulative", "lag_1") == [(2.0, 2, None), (3.0, 6, 2), (6.5, 15, 4)]


# --- cleaning ----------------------------------------------------------------------

def _products(spark, data):
    return spark.createDataFrame(data, "product_id string, category string, lead_time double, "
                                       "reorder_level double, initial_stock double, unit_cost double")


def test_median_fill_then_truncate(spark):
    p = _products(spark, [("a", "x", 2.0, 1.0, 1.0, 1.0), ("b", "x", 5.0, 1.0, 1.0, 2.0),
                          ("c", "x", None, 1.0, 1.0, None)])
    out = dict(rows(cleaning.clean_products(p), "product_id", "lead_time"))
    assert out == {"a": 2, "b": 5, "c": 3}
    cost = dict(rows(cleaning.clean_products(p), "product_id", "unit_cost"))
    assert cost["c"] == pytest.approx(1.5)


def test_optional_fields_typed(spark):
    # Made-up junk values as a catalogue export might carry them.
    p = spark.createDataFrame(
        [("a", "x", 1.0, 1.0, 1.0, 1.0, "2025-02-30", "12.5"), ("b", "x", 1.0, 1.0, 1.0, 1.0, "soon", "NaN"),
         ("c", "x", 1.0, 1.0, 1.0, 1.0, "2025-03-01", "-7.9"), ("d", "x", 1.0, 1.0, 1.0, 1.0, None, "")],
        "product_id string, category string, lead_time double, reorder_level double, "
        "initial_stock double, unit_cost double, expiration_date string, current_stock string")
    out = {r[0]: r[1:] for r in rows(cleaning.clean_products(p), "product_id", "expiration_date",
                                     "current_stock")}
    assert out == {"a": (None, 12), "b": (None, 0), "c": (D(2025, 3, 1), -7), "d": (None, 0)}


def test_missing_columns_named_sorted(spark, tmp_path):
    from restock.sources import readers
    path = str(tmp_path / "p.parquet")
    spark.createDataFrame([("a", 1.0)], "product_id string, unit_cost double").write.parquet(path)
    with pytest.raises(ValueError) as err:
        readers.read_products(spark, path)
    assert "['category', 'initial_stock', 'lead_time', 'reorder_level']" in str(err.value)


def test_transaction_cleaning_rules(spark):
    # Made-up sales log rows covering each rule.
    log = spark.createDataFrame(
        [(1, "2024-01-01", "p", "c", None), (2, "2024-01-01 10:00:00", "p", "c", 2.9),
         (3, "2024-01-02", "p", "c", -0.5), (4, "2024-01-02", "p", "c", -1.0),
         (5, "2024-02-30", "p", "c", 1.0), (6, "31/12/2024", "p", "c", 1.0),
         (7, "2024-01-03", None, "c", 1.0), (8, "2024-01-03 25:00:00", "p", "c", 1.0)],
        "txn_id long, date string, product_id string, category string, sales double")
    log = log.withColumn("loaded_at", F.current_timestamp())
    kept = dict(rows(cleaning.clean_transactions(log), "txn_id", "sales"))
    assert kept == {1: 0, 2: 2, 3: 0}
    reasons = dict(rows(cleaning.rejected_transactions(log), "txn_id", "reason"))
    assert reasons == {4: "negative_sales", 5: "bad_date", 6: "bad_date", 7: "null_product",
                       8: "bad_date"}


def test_stock_never_below_zero(spark):
    p = _products(spark, [("a", "x", 1.0, 1.0, 10.0, 1.0)])
    prod = cleaning.clean_products(p)
    daily = spark.createDataFrame([("a", D(2024, 1, 1), 25)], "product_id string, date date, sales long")
    assert rows(demand.current_stock(prod, daily), "current_stock") == [(0,)]


def test_unknown_model_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        settings.resolve_model("lstm")
    from restock.plans import analysis
    with pytest.raises(ValueError):
        analysis.run_inventory_analysis(spark, "/nonexistent/p", "/nonexistent/t", "/nonexistent/r",
                                        model="arima")


def test_stockout_dates(spark):
    inv = spark.createDataFrame([("a", 25), ("b", 500), ("c", 0)], "product_id string, current_stock long")
    fc = spark.createDataFrame([(p, k, D(2024, 1, k), 10.0) for p in "abc" for k in range(1, 6)],
                               "product_id string, step int, ds date, yhat double")
    out = {r[0]: r[1:] for r in rows(replenish.stockout_dates(inv, fc, horizon=5),
                                     "product_id", "stockout_date", "days_of_cover")}
    # a: 25 - 30 < 0 at step 3; b lasts the horizon; c: 0 - 10 < 0 at step 1.
    assert out == {"a": (D(2024, 1, 3), 2), "b": (None, None), "c": (D(2024, 1, 1), 0)}


def test_empty_log_keeps_header(spark, tmp_path):
    from restock.sources import writers
    empty = spark.createDataFrame([], "date date, product_id string, category string, sales long")
    path = str(tmp_path / "transactions.csv")
    writers.write_csv(empty, path)
    assert spark.read.option("header", True).csv(path).columns == ["date", "product_id", "category",
                                                                   "sales"]


def test_catalogue_and_log_read_from_headed_csv(spark, tmp_path):
    from restock.plans import analysis
    from restock.sources import writers
    # Made-up catalogue and log written the way an export would deliver them.
    products = spark.createDataFrame(
        [("P1", "Home", "3", "20", "100", "2.50", "2025-02-01", "7"),
         ("P2", "Home", "", "20", "100", "1.50", "soon", "")],
        "product_id string, category string, lead_time string, reorder_level string, "
        "initial_stock string, unit_cost string, expiration_date string, current_stock string")
    log = spark.createDataFrame([("2024-01-01", "P1", "Home", "2"), ("bad", "P1", "Home", "1")],
                                "date string, product_id string, category string, sales string")
    writers.write_csv(products, str(tmp_path / "products.csv"))
    writers.write_csv(log, str(tmp_path / "transactions.csv"))
    prep = analysis.prepare_datasets(spark, str(tmp_path / "products.csv"),
                                     str(tmp_path / "transactions.csv"))
    inv = {r["product_id"]: r for r in prep.inventory.collect()}
    assert inv["P1"]["lead_time"] == 3 and inv["P2"]["lead_time"] == 3
    assert inv["P1"]["expiration_date"] == D(2025, 2, 1) and inv["P2"]["expiration_date"] is None
    assert inv["P1"]["current_stock"] == 7 and inv["P2"]["current_stock"] == 0
    assert inv["P1"]["total_sales_to_date"] == 2


def test_abc_ranges_stay_balanced_when_a_third_of_rows_tie(spark):
    # Made-up catalogue: one in three products never sold (revenue 0), the rest distinct.
    data = [(f"P{i:05d}", "c", 0 if i % 3 == 0 else i, 1.0, 0.0 if i % 3 == 0 else float(i))
            for i in range(3000)]
    df = spark.createDataFrame(data, "product_id string, category string, sales long, "
                                     "unit_cost double, annual_revenue double")
    from restock.session import cut_lineage
    ranged = cut_lineage(df.repartitionByRange(8, F.col("annual_revenue").desc_nulls_last(),
                                               F.col("product_id").asc_nulls_last())
                         .withColumn("r", F.spark_partition_id()))
    sizes = [r[1] for r in ranged.groupBy("r").count().collect()]
    assert max(sizes) < 2 * (3000 / 8)
    out = classify.abc_classes(df, n_ranges=8)
    zero = out.filter(F.col("annual_revenue") == 0).select("cum_pct").distinct().collect()
    assert len(zero) == 1 and zero[0][0] == pytest.approx(1.0)
