"""Whole runs: which products get advice, and the advice worked out again from the forecasts used."""

import datetime as dt
from itertools import accumulate

from restock import queries, settings
from restock.operators import classify, demand, forecast
from restock.plans import analysis, grocery
from restock.session import work_dir
from restock.sources import readers

AS_OF = queries.PLANNING_DAY


def by_hand(row, steps):
    """Advice for one inventory row from its forecast days."""
    lead, stock, level = max(row.lead_time, 1), float(row.current_stock), float(row.reorder_level)
    left = None if row.expiration_date is None else max((row.expiration_date - AS_OF).days, 0)
    sold = [0.0, *accumulate(max(yhat, 0.0) for _, yhat in steps)]

    def up_to(days):
        return sold[min(days, len(steps))]

    needed = up_to(lead if left is None else min(lead, left))
    dates = [day for (day, _), total in zip(steps, sold[1:]) if stock - total <= level]
    return (row.product_id, lead, stock, round(needed, 6), level, max(round(needed * settings.SAFETY_FACTOR - stock), 0),
            stock - needed < level, max(AS_OF, dates[0] - dt.timedelta(days=lead)) if dates else None,
            round(max(stock - up_to(left), 0.0), 6) if left else None)


def check(report, inventory, forecasts):
    steps = {}
    for r in forecasts.collect():
        if r.is_future:
            steps.setdefault(r.product_id, []).append((r.step, r.ds, r.yhat))
    steps = {p: [s[1:] for s in sorted(days)] for p, days in steps.items()}
    got = [(r.product_id, r.lead_time, r.current_stock, round(r.projected_demand_lead_time, 6), r.reorder_level,
            r.recommended_reorder_qty, r.needs_reorder, r.next_order_date,
            None if r.waste_estimate is None else round(r.waste_estimate, 6)) for r in report.collect()]
    want = [by_hand(r, steps[r.product_id]) for r in inventory.collect() if r.product_id in steps]
    assert got and sorted(map(repr, got)) == sorted(map(repr, want))
    return steps


def long_enough(daily):
    return {r.product_id for r in daily.groupBy("product_id").count().collect() if r["count"] >= settings.MIN_HISTORY_ROWS}


def prepared(spark, folder):
    return analysis.prepare_datasets(spark, readers.table_path(folder, "products"), readers.table_path(folder, "sale_txns"))


def test_additive_advice_for_every_product(spark, tables):
    prep = prepared(spark, tables["sf0.001"])
    steps = check(queries.reorder_additive_all(spark, tables["sf0.001"]), prep.inventory, forecast.forecast_additive(prep.daily))
    assert set(steps) == long_enough(prep.daily)


def test_additive_run_advises_the_top_products_and_writes_four_reports(spark, tables):
    prep, folder = prepared(spark, tables["odd"]), work_dir(spark, "run")
    focus = classify.focus_products(demand.product_revenue(prep.products, prep.daily))
    report = analysis.run_inventory_analysis(
        spark, readers.table_path(tables["odd"], "products"), readers.table_path(tables["odd"], "sale_txns"), folder,
        as_of=AS_OF, model=settings.MODEL_ADDITIVE)
    steps = check(report, prep.inventory, forecast.forecast_products(prep.daily, focus, settings.MODEL_ADDITIVE))
    assert set(steps) == long_enough(prep.daily) & {r.product_id for r in focus.collect()}
    query = queries.run_inventory_analysis_additive(spark, tables["odd"])
    assert sorted(map(repr, query.collect())) == sorted(map(repr, report.collect()))
    for name in analysis.REPORTS:
        assert spark.read.option("header", True).csv(f"{folder}/{name}").count() > 0


def test_grocery_advice_covers_every_converted_item(spark, tables):
    feed = readers.table_path(tables["odd"], "grocery_feed")
    converted = grocery.convert_grocery(spark, feed, work_dir(spark, "converted"), AS_OF, cleaned=True)
    prep = analysis.prepare_datasets(spark, converted.products_path, converted.transactions_path)
    steps = check(queries.grocery_reorder_report(spark, tables["odd"]), prep.inventory, forecast.forecast_naive(prep.daily))
    assert set(steps) == long_enough(prep.daily) & {r.product_id for r in prep.products.collect()}
