"""Ready-made jobs over a folder of tables, each a function of (spark, tables_dir).

The folder holds ``products``, ``sale_txns``, ``grocery_feed`` and
``forecast_feed`` as Parquet. Reports are produced for the planning day
``PLANNING_DAY`` with the analysis defaults of :mod:`restock.settings`. Jobs
that write files put them in a new folder under the session's checkpoint
location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock import settings
from restock.operators import (classify, cleaning, demand, forecast, grocery, replenish, sales_history,
                               seasonality, stock_planning, stock_reports)
from restock.operators import reorder_backtest as backtest
from restock.plans import analysis, grocery as grocery_plans
from restock.session import work_dir
from restock.sources import readers, writers

# The day the reports are produced for: the day after the sales log ends.
PLANNING_DAY = dt.date(2025, 1, 1)


def _prep(spark: SparkSession, tables_dir: str) -> analysis.Prepared:
    return analysis.prepare_datasets(spark, readers.table_path(tables_dir, "products"),
                                     readers.table_path(tables_dir, "sale_txns"))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_grocery_feed(spark, readers.table_path(tables_dir, "grocery_feed"))


def _clean_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grocery.clean_feed(_feed(spark, tables_dir))


def _forecast_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_forecast_feed(spark, readers.table_path(tables_dir, "forecast_feed"))


def _revenue(prep: analysis.Prepared) -> DataFrame:
    return demand.product_revenue(prep.products, prep.daily)


# --- catalogue and log ------------------------------------------------------

def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue: median-filled numbers, typed expiry and supplied stock."""
    return _prep(spark, tables_dir).products


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales log: valid dates and products only, whole non-negative units."""
    return _prep(spark, tables_dir).transactions


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows the cleaning drops, each with the first rule it failed."""
    raw = readers.read_sale_txns(spark, readers.table_path(tables_dir, "sale_txns"))
    return cleaning.rejected_transactions(raw)


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and calendar day; days without sales get no row."""
    return _prep(spark, tables_dir).daily


def prepare_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand with trailing means, running totals and the previous day's sales."""
    return _prep(spark, tables_dir).features()


def current_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue row with units sold to date and stock on hand (never below 0)."""
    return _prep(spark, tables_dir).inventory


def product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold over the whole history times unit cost, per catalogue row."""
    return _revenue(_prep(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and calendar month."""
    return demand.monthly_sales(_prep(spark, tables_dir).daily)


def stock_vs_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock, units sold, category and revenue per product (scatter-chart data)."""
    prep = _prep(spark, tables_dir)
    return demand.stock_vs_sales(prep.inventory, _revenue(prep))


# --- classification -----------------------------------------------------------

def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact running revenue share and A/B/C class per catalogue row."""
    return classify.abc_classes(_revenue(_prep(spark, tables_dir)))


def approx_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/B/C classes from a running share within 0.001, without a global sort."""
    return classify.approx_abc_classes(_revenue(_prep(spark, tables_dir)))


def abc_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and share of catalogue rows per ABC class (pie-chart data)."""
    return classify.abc_share(abc_classes(spark, tables_dir))


def focus_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-revenue catalogue rows, ranked."""
    return classify.focus_products(_revenue(_prep(spark, tables_dir)))


def focus_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of the three leading focus products (trend-chart data)."""
    prep = _prep(spark, tables_dir)
    focus = classify.focus_products(_revenue(prep))
    return classify.focus_monthly_trend(focus, demand.monthly_sales(prep.daily))


def velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent over all-history mean daily sales per product, labelled fast or slow."""
    return classify.velocity(_prep(spark, tables_dir).daily)


def abc_velocity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows counted per ABC class and velocity label."""
    prep = _prep(spark, tables_dir)
    return classify.abc_velocity_matrix(classify.abc_classes(_revenue(prep)),
                                        classify.velocity(prep.daily))


def seasonality_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly seasonality strength per product from robust STL."""
    return seasonality.seasonality_strength(_prep(spark, tables_dir).daily)


# --- forecasting ----------------------------------------------------------------

def forecast_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily history handed to the forecaster for focus products with enough rows."""
    prep = _prep(spark, tables_dir)
    return forecast.forecast_inputs(prep.daily, classify.focus_products(_revenue(prep)))


def forecast_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last observed daily sales repeated for 30 days, for every product with history."""
    return forecast.forecast_naive(_prep(spark, tables_dir).daily) \
        .select("product_id", "step", "ds", "yhat")


def forecast_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend plus weekly and yearly seasonality forecast with an 80% band, per product."""
    return forecast.forecast_additive(_prep(spark, tables_dir).daily)


def _held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.held_out_forecasts(_prep(spark, tables_dir).daily)


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the naive and the additive forecast on each product's last 30 days, kept from both."""
    return forecast.forecast_accuracy(_held_out(spark, tables_dir))


def forecast_additive_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and band coverage of the additive forecast by days ahead, over all products."""
    return forecast.additive_accuracy_by_day(_held_out(spark, tables_dir))


def forecast_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive forecasts of the focus products, all future days."""
    prep = _prep(spark, tables_dir)
    focus = classify.focus_products(_revenue(prep))
    return forecast.forecast_products(prep.daily, focus, settings.MODEL_NAIVE) \
        .select("product_id", "step", "ds", "yhat", "is_future")


def forecast_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total delivered forecast demand and step count per product."""
    return forecast.forecast_totals(_forecast_feed(spark, tables_dir))


# --- replenishment from the delivered forecasts ---------------------------------

def _feed_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = _prep(spark, tables_dir)
    return replenish.reorder_plan(prep.inventory, _forecast_feed(spark, tables_dir), PLANNING_DAY)


def stock_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock left after each delivered forecast day, per catalogue row."""
    return replenish.stock_projection(_prep(spark, tables_dir).inventory,
                                      _forecast_feed(spark, tables_dir))


def stockout_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When delivered forecasts run each catalogue row's stock out, and its days of cover."""
    return replenish.stockout_dates(_prep(spark, tables_dir).inventory,
                                    _forecast_feed(spark, tables_dir))


def lead_time_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast demand over the lead time, cut short by expiry."""
    return _feed_plan(spark, tables_dir).select(
        "product_id", "lead_time", "days_to_expiry", "projected_demand_lead_time")


def reorder_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order quantity with the safety margin, and the reorder flag."""
    return _feed_plan(spark, tables_dir).select(
        "product_id", "current_stock", "reorder_level", "projected_demand_lead_time",
        "recommended_reorder_qty", "needs_reorder")


def next_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When to order: lead time before stock first reaches its reorder level."""
    return _feed_plan(spark, tables_dir).select("product_id", "lead_time", "next_order_date")


def waste_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock likely left unsold when it expires."""
    return _feed_plan(spark, tables_dir).select(
        "product_id", "current_stock", "days_to_expiry", "waste_estimate")


def reorder_from_forecast_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full reorder advice from the delivered forecasts."""
    return _feed_plan(spark, tables_dir).select(*replenish.REPORT_COLUMNS)


# --- replenishment from our own forecasts -----------------------------------------

def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(readers.table_path(tables_dir, name))


def _all_products_naive(prep: analysis.Prepared) -> DataFrame:
    return replenish.reorder_recommendations(prep.inventory, forecast.forecast_naive(prep.daily),
                                             PLANNING_DAY)


def reorder_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder advice for every product with enough history; the report is written as CSV."""
    path = work_dir(spark, "reorder") + "/reorder_recommendations"
    writers.write_csv(_all_products_naive(_prep(spark, tables_dir)), path)
    return writers.read_reorder_report(spark, path)


def reorder_additive_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder advice for every product from the additive model."""
    prep = _prep(spark, tables_dir)
    return replenish.reorder_recommendations(prep.inventory, forecast.forecast_additive(prep.daily),
                                             PLANNING_DAY)


def purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier order lines in full packs for every product to reorder."""
    prep = _prep(spark, tables_dir)
    return stock_reports.purchase_orders(_all_products_naive(prep), prep.products, _table(spark, tables_dir, "supplier_terms"))


def shared_order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of each supplier's products bundled into as few days as possible."""
    return stock_planning.shared_order_days(_all_products_naive(_prep(spark, tables_dir)),
                                            _table(spark, tables_dir, "supplier_terms"))


def _location_advice(spark: SparkSession, tables_dir: str, prep: analysis.Prepared) -> DataFrame:
    places, stock = (_table(spark, tables_dir, name) for name in ("sale_locations", "location_stock"))
    return stock_reports.location_reorder_report(prep.transactions, places, stock, prep.products, PLANNING_DAY)


def location_reorder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder advice for every product at every location that sells and stocks it."""
    return _location_advice(spark, tables_dir, _prep(spark, tables_dir))


def stock_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus stock of one location that covers a shortage at another."""
    prep = _prep(spark, tables_dir)
    return stock_planning.stock_transfers(_table(spark, tables_dir, "location_stock"),
                                          _location_advice(spark, tables_dir, prep), prep.products, PLANNING_DAY)


def service_level_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock that would have met demand in 95 of 100 lead times."""
    prep = _prep(spark, tables_dir)
    return stock_planning.service_level_stock(prep.daily, prep.products, PLANNING_DAY)


def reorder_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reorder advice would have ordered in the past, and the sales still lost."""
    prep = _prep(spark, tables_dir)
    return backtest.reorder_backtest(prep.daily, prep.products)


def suspected_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long runs of days without a sale of products that usually sell."""
    return sales_history.suspected_stockouts(_prep(spark, tables_dir).daily, PLANNING_DAY)


def intermittent_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand by Croston's method, for products that rarely sell."""
    return sales_history.intermittent_forecast(_prep(spark, tables_dir).daily)


def daily_sales_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the daily sales table said on every earlier day."""
    return sales_history.daily_sales_as_known(_prep(spark, tables_dir).transactions)


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and products sold by location, category and month, with all subtotals."""
    prep = _prep(spark, tables_dir)
    return sales_history.sales_cube(prep.transactions, _table(spark, tables_dir, "sale_locations"), prep.products)


def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of product ids that the catalogue lacks, with the id probably meant."""
    prep = _prep(spark, tables_dir)
    return stock_reports.unmatched_sales(prep.transactions, prep.products)


def overstock_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money tied up in stock beyond the next 30 days' forecast demand."""
    prep = _prep(spark, tables_dir)
    return stock_reports.overstock_value(prep.inventory, prep.daily, forecast.forecast_naive(prep.daily))


def stock_vs_sales_by_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter-chart data with one point per catalogue row."""
    return stock_reports.stock_vs_sales_by_row(_prep(spark, tables_dir).inventory)


def top_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest recommended order quantities."""
    return replenish.top_reorders(_all_products_naive(_prep(spark, tables_dir)))


def earliest_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products to order soonest."""
    return replenish.earliest_orders(_all_products_naive(_prep(spark, tables_dir)))


def top_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest expiry-waste estimates."""
    return replenish.top_waste(_all_products_naive(_prep(spark, tables_dir)))


# --- whole runs -----------------------------------------------------------------

def run_inventory_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis run with the naive model; writes the four reports."""
    return analysis.run_inventory_analysis(
        spark, readers.table_path(tables_dir, "products"),
        readers.table_path(tables_dir, "sale_txns"), work_dir(spark, "analysis"),
        as_of=PLANNING_DAY, model=settings.MODEL_NAIVE)


def run_inventory_analysis_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis run with the additive model; writes the four reports."""
    return analysis.run_inventory_analysis(
        spark, readers.table_path(tables_dir, "products"),
        readers.table_path(tables_dir, "sale_txns"), work_dir(spark, "analysis"),
        as_of=PLANNING_DAY, model=settings.MODEL_ADDITIVE)


# --- grocery feed ------------------------------------------------------------------

def type_grocery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grocery feed text parsed into money, percentages, counts and dates."""
    typed = grocery.type_grocery(_feed(spark, tables_dir))
    return typed.select(*[c for c in grocery.CLEAN_COLUMNS if c in typed.columns])


def fill_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank grocery categories filled from the product name."""
    return grocery.fill_category(_feed(spark, tables_dir)) \
        .select("Product_ID", "Product_Name", "Category")


def clamp_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative stock, reorder and sales counts set to 0; percentages kept in bounds."""
    out = grocery.clamp_ranges(grocery.type_grocery(_feed(spark, tables_dir)))
    return out.select("Product_ID", "Stock_Quantity", "Reorder_Level", "Reorder_Quantity",
                      "Sales_Volume", "Inventory_Turnover_Rate", "percentage")


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text item status mapped onto Active, Backordered or Discontinued."""
    return grocery.normalize_status(_feed(spark, tables_dir)).select("Product_ID", "Status")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many feed rows each cleaning rule touched."""
    return grocery.cleaning_audit(_feed(spark, tables_dir))


def clean_grocery_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed and save the dated CSV and Parquet snapshot; returns the cleaned rows."""
    out = grocery_plans.clean_grocery_feed(
        spark, readers.table_path(tables_dir, "grocery_feed"), work_dir(spark, "grocery-clean"))
    return out.feed


def grocery_to_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw grocery feed projected onto the analysis catalogue."""
    return grocery.grocery_to_products(_feed(spark, tables_dir))


def spread_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's sales volume spread over its date span as daily sales."""
    return grocery.spread_sales(_feed(spark, tables_dir), PLANNING_DAY)


def convert_grocery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed converted into catalogue and daily log files; returns the log."""
    conv = grocery_plans.convert_grocery(
        spark, readers.table_path(tables_dir, "grocery_feed"), work_dir(spark, "grocery-convert"),
        PLANNING_DAY)
    return _spread_rows(conv)


def convert_cleaned_grocery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed converted into catalogue and daily log files; returns the log."""
    conv = grocery_plans.convert_grocery(
        spark, readers.table_path(tables_dir, "grocery_feed"), work_dir(spark, "grocery-convert"),
        PLANNING_DAY, cleaned=True)
    return _spread_rows(conv)


def _spread_rows(conv: grocery_plans.Converted) -> DataFrame:
    t = conv.transactions
    return t.select(F.to_date("date").alias("date"), "product_id", "category",
                    F.col("sales").cast("long").alias("sales"))


def grocery_reorder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole analysis on inputs converted from the cleaned grocery feed."""
    return grocery_plans.grocery_reorder_report(
        spark, readers.table_path(tables_dir, "grocery_feed"), work_dir(spark, "grocery-reorder"),
        PLANNING_DAY)


def low_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed rows at or below their reorder level."""
    return grocery.low_stock_items(_clean_feed(spark, tables_dir))


def expiring_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feed rows expiring within 30 days of the planning day."""
    return grocery.expiring_items(_clean_feed(spark, tables_dir), PLANNING_DAY)


def top_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten feed rows holding the most stock."""
    return grocery.top_stock(_clean_feed(spark, tables_dir))


def category_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten categories with the highest mean unit price."""
    return grocery.category_avg_price(_clean_feed(spark, tables_dir))


def category_avg_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stock per category (bar-chart data)."""
    return grocery.category_avg_stock(_clean_feed(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-missing count of every cleaned feed column."""
    return grocery.table_profile(_clean_feed(spark, tables_dir))
