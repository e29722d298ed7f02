"""Grocery stock feed: typing, cleaning rules, audit, reports and conversion.

The feed arrives as text. Typing and every cleaning rule are column
expressions over the whole feed; the conversion into a daily sales log spreads
each item's sales volume over its date span with ``explode(sequence)`` and a
hashed, partition-independent placement of leftover units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock import settings
from restock.functions import parsing
from restock.operators.ranking import top_k
from restock.session import python_stage_partitions

COUNT_COLUMNS = ("Stock_Quantity", "Reorder_Level", "Reorder_Quantity", "Sales_Volume",
                 "Inventory_Turnover_Rate")
CLAMPED_COLUMNS = ("Stock_Quantity", "Reorder_Level", "Reorder_Quantity", "Sales_Volume")
DATE_COLUMNS = ("Date_Received", "Last_Order_Date", "Expiration_Date")
CLEAN_COLUMNS = ("Product_ID", "Product_Name", "Category", "Supplier_Name", "Supplier_ID",
                 "Warehouse_Location", "Status", "Date_Received", "Last_Order_Date",
                 "Expiration_Date", "Stock_Quantity", "Reorder_Level", "Reorder_Quantity",
                 "Unit_Price", "Sales_Volume", "Inventory_Turnover_Rate", "percentage",
                 "Lead_Time")
PERCENT_BOUNDS = (-3.0, 3.0)


def type_grocery(feed: DataFrame) -> DataFrame:
    """Parse money, percentage, count and date text into typed columns (one pass)."""
    cols = set(feed.columns)
    typed: dict[str, Column] = {}
    if "Unit_Price" in cols:
        typed["Unit_Price"] = parsing.parse_money(F.col("Unit_Price"))
    if "percentage" in cols:
        typed["percentage"] = parsing.parse_percent(F.col("percentage"), *PERCENT_BOUNDS)
    for c in COUNT_COLUMNS:
        if c in cols:
            typed[c] = parsing.parse_count(F.col(c))
    for c in DATE_COLUMNS:
        if c in cols:
            typed[c] = parsing.parse_feed_date(F.col(c))
    return feed.withColumns(typed)


def fill_category(feed: DataFrame) -> DataFrame:
    """A blank Category (NULL or white space) is taken from the product name; others stay."""
    return feed.withColumn(
        "Category",
        F.when(parsing.is_blank(F.col("Category")),
               parsing.category_from_name(F.col("Product_Name"))).otherwise(F.col("Category")))


def clamp_ranges(typed: DataFrame) -> DataFrame:
    """Negative stock, reorder and sales counts become 0; percentages stay within bounds."""
    lo, hi = PERCENT_BOUNDS
    changes = {c: F.greatest(F.col(c), F.lit(0).cast("long")) for c in CLAMPED_COLUMNS
               if c in typed.columns}
    if "percentage" in typed.columns:
        changes["percentage"] = F.least(F.greatest(F.col("percentage"), F.lit(lo)), F.lit(hi))
    return typed.withColumns(changes)


def normalize_status(feed: DataFrame) -> DataFrame:
    """Status becomes Active, Backordered or Discontinued; anything else is Active."""
    return feed.withColumn("Status", parsing.normalize_status(F.col("Status")))


def clean_feed(raw: DataFrame) -> DataFrame:
    """Typed and cleaned feed: type, fill categories, clamp ranges, normalise status."""
    out = normalize_status(clamp_ranges(fill_category(type_grocery(raw))))
    keep = [c for c in CLEAN_COLUMNS if c in out.columns]
    return out.select(*keep, *[c for c in out.columns if c not in CLEAN_COLUMNS])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """How many feed rows each cleaning rule touched, as (rule, n_rows).

    All counts come from one aggregate over the typed feed.
    """
    typed = type_grocery(raw)
    lo, hi = PERCENT_BOUNDS
    pct = F.col("percentage")
    aggs = [F.count_if(parsing.is_blank(F.col("Category"))).alias("filled_category"),
            F.count_if((pct < lo) | (pct > hi)).alias("percentage_clipped")]
    aggs += [F.count_if(F.col(c) < 0).alias(f"neg_{c}_to_zero") for c in CLAMPED_COLUMNS]
    aggs.append(F.count(F.lit(1)).alias("status_normalized"))
    counts = typed.agg(*aggs)
    names = [a for a in counts.columns]
    long = counts.unpivot([], names, "rule", "n_rows")
    optional = [f"neg_{c}_to_zero" for c in CLAMPED_COLUMNS]
    return long.filter(~F.col("rule").isin(optional) | (F.col("n_rows") > 0)) \
        .select("rule", F.col("n_rows").cast("long"))


def grocery_to_products(raw: DataFrame,
                        default_lead_time: int = settings.DEFAULT_LEAD_TIME) -> DataFrame:
    """Project the feed onto the analysis catalogue, one row per feed row.

    Works on raw text or on a cleaned feed: values already typed pass through.
    """
    def count(c: str) -> Column:
        col = F.col(c)
        return col if dict(raw.dtypes).get(c) == "bigint" else parsing.parse_count(col)

    def money(c: str) -> Column:
        return F.col(c) if dict(raw.dtypes).get(c) == "double" else parsing.parse_money(F.col(c))

    def day(c: str) -> Column:
        return F.col(c) if dict(raw.dtypes).get(c) == "date" else parsing.parse_feed_date(F.col(c))

    lead = (F.col("Lead_Time").cast("long") if "Lead_Time" in raw.columns
            else F.lit(default_lead_time).cast("long"))
    category = F.col("Category") if "Category" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        F.col("Product_ID").alias("product_id"),
        category.alias("category"),
        lead.alias("lead_time"),
        count("Reorder_Level").alias("reorder_level"),
        count("Stock_Quantity").alias("initial_stock"),
        money("Unit_Price").alias("unit_cost"),
        day("Expiration_Date").alias("expiration_date"),
        count("Stock_Quantity").alias("current_stock"))


def spread_sales(feed: DataFrame, as_of: dt.date, seed: int = 42,
                 default_span_days: int = settings.DEFAULT_SPAN_DAYS) -> DataFrame:
    """Spread each feed row's sales volume over its receipt-to-last-order days.

    Weekdays weigh 10 and weekend days 13 (weekends +30%). Each day gets
    floor(T * w / S) units, w its weight and S the span's weight sum (the
    weekend count has a closed form); the remaining units (fewer than the days)
    each go to a day drawn uniformly with replacement. Draws hash (seed, row
    content, copy number, unit index), so the result does not depend on
    partitioning or retries. Days left at 0 are dropped; each row's days sum to
    its total. Repeated feed rows are numbered and spread separately.
    """
    def count(c: str) -> Column:
        col = F.col(c)
        return col if dict(feed.dtypes).get(c) == "bigint" else parsing.parse_count(col)

    def day(c: str) -> Column:
        return F.col(c) if dict(feed.dtypes).get(c) == "date" else parsing.parse_feed_date(F.col(c))

    day0 = F.lit(as_of).cast("date")
    start = F.coalesce(day("Date_Received"), F.date_sub(day0, default_span_days))
    end = F.coalesce(day("Last_Order_Date"), day0)
    category = F.col("Category") if "Category" in feed.columns else F.lit(None).cast("string")
    base = feed.select(
        F.col("Product_ID").alias("product_id"), category.alias("category"),
        count("Sales_Volume").alias("total"),
        F.least(start, end).alias("first_day"), F.greatest(start, end).alias("last_day"),
        F.xxhash64(*[F.col(c).cast("string") for c in feed.columns]).alias("__row"))
    # The one shuffle: feed rows by content, before they are spread over days. A feed row is small
    # and its days are many: an explicit partition count keeps adaptive coalescing from leaving
    # them to a few tasks.
    copies = Window.partitionBy("__row").orderBy("product_id")
    base = base.filter(F.col("total") > 0).repartition(2 * python_stage_partitions(feed.sparkSession), "__row")
    base = base.withColumn("__copy", F.row_number().over(copies))
    n_days = (F.datediff("last_day", "first_day") + 1).cast("long")
    # Weekend days in the span: two per full week plus those in the last partial week.
    tail_start = F.date_add("first_day", (F.floor(n_days / 7) * 7).cast("int"))
    tail_weekend = F.size(F.filter(
        F.sequence(F.lit(0), F.lit(6)),
        lambda i: (i < F.pmod(n_days, F.lit(7))) & F.dayofweek(F.date_add(tail_start, i)).isin(1, 7)))
    spans = base.select("product_id", "category", "total", "first_day", "__row", "__copy",
                        n_days.alias("n_days"),
                        (F.floor(n_days / 7) * 2 + tail_weekend).cast("long").alias("n_weekend"))
    wsum = F.col("n_days") * 10 + F.col("n_weekend") * 3
    spans = spans.select(
        "*",
        F.expr("(total * 10) div (n_days * 10 + n_weekend * 3)").alias("per_weekday"),
        F.expr("(total * 13) div (n_days * 10 + n_weekend * 3)").alias("per_weekend"),
        wsum.alias("wsum"))
    spans = spans.withColumn(
        "__left", F.col("total") - (F.col("n_days") - F.col("n_weekend")) * F.col("per_weekday")
        - F.col("n_weekend") * F.col("per_weekend"))
    # Numbers below n_days are the days themselves, those from there on the leftover units
    # (fewer than the days), each hashed onto one day of the span.
    keys = ["__row", "__copy", "product_id", "category", "first_day"]
    at, unit = F.col("__at"), F.col("__at") - F.col("n_days").cast("int") + 1
    drawn = F.pmod(F.xxhash64(F.lit(seed), "__row", "__copy", unit), F.col("n_days")).cast("int")
    weekend = F.dayofweek(F.date_add("first_day", at)).isin(1, 7)
    is_day = at < F.col("n_days")
    spread = (spans.select("*", F.explode(F.sequence(F.lit(0), (F.col("n_days") + F.col("__left") - 1).cast("int"))).alias("__at"))
              .select(*keys, F.when(is_day, at).otherwise(drawn).alias("__i"),
                      F.when(~is_day, 1).when(weekend, F.col("per_weekend")).otherwise(F.col("per_weekday")).alias("units"))
              .filter(F.col("units") > 0).groupBy(*keys, "__i").agg(F.sum("units").alias("sales"))
              .filter(F.col("sales") > 0))
    return spread.select(F.date_add("first_day", F.col("__i")).alias("date"), "product_id",
                         "category", F.col("sales").cast("long").alias("sales"))


def low_stock_items(clean: DataFrame) -> DataFrame:
    return (clean.filter(F.col("Stock_Quantity") <= F.col("Reorder_Level"))
            .select("Product_ID", "Product_Name", "Category", "Stock_Quantity", "Reorder_Level"))


def expiring_items(clean: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Items expiring on or before as_of + days, already expired ones included."""
    limit = F.date_add(F.lit(as_of).cast("date"), days)
    return (clean.filter(F.col("Expiration_Date") <= limit)
            .select("Product_ID", "Product_Name", "Category", "Expiration_Date", "Stock_Quantity"))


def top_stock(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` feed rows holding the most stock, ties by Product_ID."""
    return top_k(clean, k, [F.col("Stock_Quantity").desc_nulls_last(),
                            F.col("Product_ID").asc_nulls_last()],
                 ["Product_ID", "Stock_Quantity"])


def category_avg_price(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest mean unit price, ties by Category."""
    means = clean.groupBy("Category").agg(F.avg("Unit_Price").alias("avg_unit_price"))
    return top_k(means, k, [F.col("avg_unit_price").desc_nulls_last(),
                            F.col("Category").asc_nulls_last()],
                 ["Category", "avg_unit_price"])


def category_avg_stock(clean: DataFrame) -> DataFrame:
    return clean.groupBy("Category").agg(F.avg("Stock_Quantity").alias("avg_stock_quantity"),
                                         F.count(F.lit(1)).alias("n_rows"))


def table_profile(clean: DataFrame) -> DataFrame:
    """Each column's type and non-NULL count, with the row count, from one aggregate."""
    types = dict(clean.dtypes)
    names = clean.columns
    counts = clean.agg(F.count(F.lit(1)).alias("__rows"),
                       *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(names)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit("long" if types[c] == "bigint" else types[c]).alias("data_type"),
                 F.col(f"__nn_{i}").alias("non_null"))
        for i, c in enumerate(names)])).alias("__c")
    return counts.select(stack, F.col("__rows").alias("n_rows")).select(
        "__c.column_name", "__c.data_type", "__c.non_null", "n_rows")
