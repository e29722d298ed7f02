"""Demand tables: daily and monthly sales, rolling features, stock and revenue.

The daily table is the workhorse: one row per product and day with sales, so it
is bounded by products x days however large the raw log grows. Every per-product
window below runs on it, partitioned by product, never on the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock import settings


def daily_sales(clean_txns: DataFrame) -> DataFrame:
    """Units sold per exact product_id and calendar day; days without sales get no row.

    The aggregate is partial per task before the shuffle, so a product holding
    a large share of the log costs one combined row per task, not its rows.
    """
    return (clean_txns
            .groupBy("product_id", F.to_date("date").alias("date"))
            .agg(F.sum("sales").cast("long").alias("sales")))


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Units per product and calendar month (first day of the month)."""
    return (daily
            .groupBy("product_id", F.trunc("date", "MM").alias("month"))
            .agg(F.sum("sales").cast("long").alias("monthly_sales")))


def rolling_features(daily: DataFrame, windows=settings.ROLLING_WINDOWS) -> DataFrame:
    """Trailing means over the last n rows, running totals and the previous row's sales.

    Frames count rows, not calendar days, within each product ordered by date.
    """
    w = Window.partitionBy("product_id").orderBy("date")
    cols = {f"rolling_{n}": F.avg("sales").over(w.rowsBetween(-(n - 1), 0)) for n in windows}
    cols["cumulative"] = F.sum("sales").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    cols["lag_1"] = F.lag("sales", 1).over(w).cast("long")
    return daily.withColumns(cols)


def sales_totals(daily_or_txns: DataFrame, name: str = "total_sales") -> DataFrame:
    """Total units per product_id."""
    return (daily_or_txns.groupBy("product_id")
            .agg(F.sum("sales").cast("long").alias(name)))


def current_stock(products: DataFrame, clean_txns_or_daily: DataFrame) -> DataFrame:
    """Inventory: each catalogue row with units sold to date and stock on hand, floored at 0.

    A supplied ``current_stock`` column wins (junk there has already become 0);
    otherwise stock is initial stock less units sold. Totals are aggregated
    before the join, so the join is catalogue-sized on both sides.
    """
    totals = sales_totals(clean_txns_or_daily, "total_sales_to_date")
    joined = products.join(totals, "product_id", "left")
    sold = F.coalesce(F.col("total_sales_to_date"), F.lit(0).cast("long"))
    if "current_stock" in products.columns:
        stock = F.coalesce(F.col("current_stock"), F.lit(0).cast("long"))
    else:
        stock = F.col("initial_stock") - sold
    keep = [c for c in products.columns if c not in ("current_stock",)]
    return joined.select(*keep, sold.alias("total_sales_to_date"),
                         F.greatest(stock, F.lit(0)).cast("long").alias("current_stock"))


def product_revenue(products: DataFrame, daily: DataFrame) -> DataFrame:
    """Units sold over the whole history times unit cost, per catalogue row."""
    totals = sales_totals(daily, "sales")
    sales = F.coalesce(F.col("sales"), F.lit(0).cast("long"))
    return (products.join(totals, "product_id", "left")
            .select("product_id", "category", "unit_cost", sales.alias("sales"),
                    (sales * F.col("unit_cost")).alias("annual_revenue")))


def stock_vs_sales(inventory: DataFrame, revenue: DataFrame) -> DataFrame:
    """Stock, units sold, category and revenue per product, for the scatter chart.

    A SKU listed k times in the catalogue meets its k revenue rows, giving k*k
    rows, as the analysis has always reported it.
    """
    rev = revenue.select("product_id", "annual_revenue")
    return (inventory.select("product_id", "category", "current_stock", "total_sales_to_date")
            .join(rev, "product_id", "left"))
