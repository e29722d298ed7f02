"""Supplier orders, advice per location, surplus stock, sales without a catalogue entry, and chart rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators import demand, forecast, replenish


def purchase_orders(advice: DataFrame, products: DataFrame, terms: DataFrame) -> DataFrame:
    """One supplier order line per product that needs stock.

    The largest recommended quantity of a product is rounded up to full packs and to the
    supplier's minimum; a missing pack size or minimum, or one below 1, counts as 1. The line is
    valued at the highest unit cost the catalogue lists for the product.
    """
    wanted = (advice.where("recommended_reorder_qty > 0").groupBy("product_id")
              .agg(F.max("recommended_reorder_qty").alias("recommended_reorder_qty"),
                   F.min("next_order_date").alias("next_order_date")))
    costs = products.groupBy("product_id").agg(F.max("unit_cost").alias("unit_cost"))
    pack = F.greatest(F.coalesce("pack_size", F.lit(1)), F.lit(1))
    least = F.greatest(F.col("recommended_reorder_qty"), F.coalesce("min_order_qty", F.lit(1)))
    return (wanted.join(terms, "product_id", "left").join(costs, "product_id")
            .withColumn("order_qty", (F.ceil(least / pack) * pack).cast("long"))
            .select("product_id", "supplier_id", F.col("recommended_reorder_qty").cast("long").alias("recommended_reorder_qty"),
                    "order_qty", (F.col("order_qty") * F.col("unit_cost")).alias("order_value"), "next_order_date"))


def unmatched_sales(clean_txns: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids that sell but are not in the catalogue, with the id probably meant.

    That is the smallest catalogue id that is equal without outer spaces and with A-Z in lower case.
    """
    def plain(column: str):
        return F.translate(F.trim(F.col(column)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    known = products.select("product_id").distinct()
    likely = known.groupBy(plain("product_id").alias("plain")).agg(F.min("product_id").alias("likely_product_id"))
    sold = clean_txns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sales").cast("long").alias("units"),
        F.min(F.to_date("date")).alias("first_date"), F.max(F.to_date("date")).alias("last_date"))
    # An anti join would be moved before the sums, where it sorts the whole log by product.
    return (sold.join(known.withColumn("__known", F.lit(True)), "product_id", "left")
            .where("__known is null").drop("__known").withColumn("plain", plain("product_id"))
            .join(likely, "plain", "left").drop("plain"))


def overstock_value(inventory: DataFrame, daily: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Stock of each catalogue row beyond its forecast demand, and the money tied up in it.

    A product without a forecast has no demand, so stock that hardly ever sold is all surplus.
    """
    last = daily.where("sales > 0").groupBy("product_id").agg(F.max("date").alias("last_sale_date"))
    demand = forecasts.groupBy("product_id").agg(F.sum("yhat").alias("forecast_demand"))
    return (inventory.join(last, "product_id", "left").join(demand, "product_id", "left")
            .withColumn("forecast_demand", F.coalesce("forecast_demand", F.lit(0.0)))
            .withColumn("excess_units", F.greatest(F.col("current_stock") - F.col("forecast_demand"), F.lit(0.0)))
            .select("product_id", "category", "current_stock", "last_sale_date", "forecast_demand", "excess_units",
                    (F.col("excess_units") * F.col("unit_cost")).alias("excess_value")))


def stock_vs_sales_by_row(inventory: DataFrame) -> DataFrame:
    """Stock, units sold and revenue with exactly one point per catalogue row, at its own cost."""
    return inventory.select("product_id", "category", "current_stock", "total_sales_to_date",
                            (F.col("total_sales_to_date") * F.col("unit_cost")).alias("annual_revenue"))


def location_reorder_report(clean_txns: DataFrame, sale_locations: DataFrame, location_stock: DataFrame,
                            products: DataFrame, as_of: dt.date) -> DataFrame:
    """Reorder advice per location, from the sales made there and the stock held there.

    Sales without a location are left out. A location's product needs five days with sales there,
    a count of its stock and a catalogue entry. Of repeated catalogue entries the longest lead time
    and the earliest expiry count. Missing or negative stock is none; a missing reorder level is 0.
    """
    # Forecasts and advice are made per product_id: here that is the pair of location and product.
    pair = F.struct("location_id", "product_id").alias("product_id")
    placed = clean_txns.join(sale_locations.select("txn_id", "location_id"), "txn_id")
    daily = demand.daily_sales(placed.select(pair, "date", "sales"))
    catalogue = products.groupBy("product_id").agg(
        F.max("lead_time").alias("lead_time"), F.min("expiration_date").alias("expiration_date"))
    held = location_stock.join(catalogue, "product_id").select(
        pair, "lead_time", "expiration_date",
        F.greatest(F.coalesce("on_hand", F.lit(0)), F.lit(0)).alias("current_stock"),
        F.coalesce("reorder_level", F.lit(0)).alias("reorder_level"))
    advice = replenish.reorder_recommendations(held, forecast.forecast_naive(daily), as_of)
    return advice.select("product_id.location_id", "product_id.product_id",
                         *[c for c in replenish.REPORT_COLUMNS if c != "product_id"])
