"""Views of the sales history: as known on an earlier day, with all subtotals, its gaps and its usual rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USUAL_DAYS = 7
SMOOTHING = 0.1


def daily_sales_as_known(clean_txns: DataFrame) -> DataFrame:
    """Every version of each daily sales row, with the days on which it was the latest.

    A version starts on the UTC day on which more rows of that product and day landed, and counts all
    rows landed by the end of it. known_until is NULL for the version still valid.
    """
    landed = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    versions = Window.partitionBy("product_id", "date").orderBy("known_from")
    return (clean_txns.groupBy("product_id", F.to_date("date").alias("date"), landed.alias("known_from"))
            .agg(F.sum("sales").alias("sales"))
            .select("product_id", "date", "known_from",
                    F.date_sub(F.lead("known_from").over(versions), 1).alias("known_until"),
                    F.sum("sales").over(versions).cast("long").alias("sales")))


def sales_cube(clean_txns: DataFrame, sale_locations: DataFrame, products: DataFrame) -> DataFrame:
    """Units and products sold by location, category and month, with the subtotals of every level.

    by_location, by_category and by_month tell which columns a row splits by. Sales without a
    location, and products without a category, form a group of their own under NULL. The log is
    summed per product and month first, so the levels are built from far fewer rows. Each product is
    in one category, so the products of a level without categories are the sum over its categories.
    """
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    monthly = (clean_txns.join(sale_locations.select("txn_id", "location_id"), "txn_id", "left")
               .groupBy("location_id", "product_id", F.trunc(F.to_date("date"), "MM").alias("month"))
               .agg(F.sum("sales").alias("units")))
    product, place, month = map(F.col, ("product_id", "location_id", "month"))
    sold = (monthly.groupingSets([[product, place, month], [product, place], [product, month], [product]], product, place, month)
            .agg((F.grouping("location_id") == 0).alias("by_location"), (F.grouping("month") == 0).alias("by_month"),
                 F.sum("units").alias("units")))
    level = [F.col(c) for c in ("location_id", "month", "by_location", "by_month")]
    category = F.col("category")
    by_category = (sold.join(categories, "product_id", "left").groupBy(*level, category)
                   .agg(F.sum("units").alias("units"), F.count("product_id").alias("n_products")))
    return (by_category.groupingSets([[*level, category], level], *level, category)
            .agg((F.grouping("category") == 0).alias("by_category"), F.sum("units").cast("long").alias("units"),
                 F.sum("n_products").alias("n_products"))
            .select("location_id", "category", "month", "by_location", "by_category", "by_month", "units", "n_products"))


def suspected_stockouts(daily: DataFrame, as_of: dt.date, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Runs of days without a sale on which a product would usually have sold on ``usual_days`` or more.

    What is usual is the product's share of days with sales, from its first one to the day before
    ``as_of``. missed_units is what it sells on average in as many days.
    """
    end = F.lit(as_of)
    sold = daily.where((F.col("sales") > 0) & (F.col("date") < end))
    product = Window.partitionBy("product_id")
    span = F.datediff(end, F.min("date").over(product))
    gaps = sold.select(
        "product_id", F.date_add("date", 1).alias("first_day"),
        F.date_sub(F.coalesce(F.lead("date").over(product.orderBy("date")), end), 1).alias("last_day"),
        F.count(F.lit(1)).over(product).alias("sale_days"), F.sum("sales").over(product).alias("units"), span.alias("span"))
    return (gaps.withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("long"))
            .where((F.col("n_days") > 0) & (F.col("n_days") * F.col("sale_days") >= usual_days * F.col("span")))
            .select("product_id", "first_day", "last_day", "n_days",
                    (F.col("n_days") * F.col("units") / F.col("span")).alias("missed_units")))


def intermittent_forecast(daily: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Daily demand of products that sell now and then (Croston, 1972).

    The usual size of a sale and the usual days between two are smoothed apart; their ratio is the
    demand. Products with fewer than two days with sales get none. The days of a product, a few
    hundred a year, are folded in order inside the JVM.
    """
    days = F.array_sort(F.collect_list(F.struct("date", F.col("sales").cast("double").alias("units"))))
    sold = daily.where("sales > 0").groupBy("product_id").agg(days.alias("days")).where(F.size("days") > 1)

    def moved(old, new):
        return old + smoothing * (new - old)

    first, second = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    start = F.struct(first["units"].alias("size"), F.datediff(second["date"], first["date"]).cast("double").alias("gap"),
                     first["date"].alias("date"))
    end = F.aggregate(F.slice("days", 2, F.size("days")), start, lambda so_far, day: F.struct(
        moved(so_far["size"], day["units"]).alias("size"),
        moved(so_far["gap"], F.datediff(day["date"], so_far["date"])).alias("gap"), day["date"].alias("date")))
    return (sold.select("product_id", F.size("days").cast("long").alias("n_demand_days"), end.alias("end"))
            .select("product_id", "n_demand_days", F.col("end.size").alias("demand_size"),
                    F.col("end.gap").alias("demand_interval"), (F.col("end.size") / F.col("end.gap")).alias("daily_demand")))
