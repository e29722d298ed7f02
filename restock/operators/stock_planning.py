"""Stock moved between locations, stock for a service level, and orders bundled by supplier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUNDLE_DAYS = 7


def stock_transfers(location_stock: DataFrame, location_advice: DataFrame, products: DataFrame,
                    as_of: dt.date) -> DataFrame:
    """Units of each product to send from locations with a surplus to those with a shortage.

    A location needs its reorder level and the demand until new stock could arrive, as
    ``location_reorder_report`` forecasts it. The largest surplus goes to the largest shortage
    first. Products that have expired stay where they are.
    """
    expired = products.groupBy("product_id").agg(F.min("expiration_date").alias("expiry")).where(F.col("expiry") <= F.lit(as_of))
    whole = F.floor(F.greatest(F.coalesce("on_hand", F.lit(0)), F.lit(0)) - F.coalesce("reorder_level", F.lit(0))
                    - F.coalesce("projected_demand_lead_time", F.lit(0.0)))
    balances = (location_stock.join(expired, "product_id", "left_anti")
                .join(location_advice.select("location_id", "product_id", "projected_demand_lead_time"),
                      ["location_id", "product_id"], "left")
                .select("product_id", "location_id", whole.alias("balance")).where("balance != 0"))
    # Both sides are lined up unit by unit. The last units of each location cut that line into
    # stretches that go from one location to one other.
    side = Window.partitionBy("product_id", F.signum("balance")).orderBy(F.abs("balance").desc(), "location_id")
    cuts = (balances.withColumn("last_unit", F.sum(F.abs("balance")).over(side.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("product_id", "last_unit")
            .agg(F.max(F.when(F.col("balance") > 0, F.col("location_id"))).alias("giver"),
                 F.max(F.when(F.col("balance") < 0, F.col("location_id"))).alias("taker")))
    from_the_end = Window.partitionBy("product_id").orderBy(F.desc("last_unit"))
    return (cuts.select("product_id", F.last("giver", ignorenulls=True).over(from_the_end).alias("from_location_id"),
                        F.last("taker", ignorenulls=True).over(from_the_end).alias("to_location_id"),
                        (F.col("last_unit") - F.lead("last_unit", 1, 0).over(from_the_end)).cast("long").alias("units"))
            .where("from_location_id is not null and to_location_id is not null"))


def service_level_stock(daily: DataFrame, products: DataFrame, as_of: dt.date, percent: int = 95) -> DataFrame:
    """Stock that would have met the demand of ``percent`` in 100 lead times in each product's history.

    Every run of as many days as the lead time counts, from the first day in the daily table to the
    day before ``as_of``. The demand of such a run changes only when a day with sales enters or
    leaves it, so the work follows the daily rows and not the calendar.
    """
    terms = products.groupBy("product_id").agg(
        F.greatest(F.max("lead_time"), F.lit(1)).cast("long").alias("lead_time"), F.max("reorder_level").alias("reorder_level"))
    end = F.lit(as_of)
    first = F.min("date").over(Window.partitionBy("product_id").orderBy("date"))
    history = (daily.where(F.col("date") < end).withColumn("first", first).join(terms, "product_id")
               .withColumn("n_cases", (F.datediff(end, "first") - F.col("lead_time") + 1).cast("long")).where("n_cases > 0"))
    # A case is named by its last day. Units come in on the day of sale and go out a lead time later.
    changes = F.array(F.struct(F.col("date").alias("day"), F.col("sales").alias("units")),
                      F.struct(F.expr("date_add(date, cast(lead_time as int))").alias("day"), (-F.col("sales")).alias("units")))
    facts = ["product_id", "lead_time", "n_cases", "reorder_level"]
    steps = history.select(*facts, F.expr("date_add(first, cast(lead_time - 1 as int))").alias("first_case"),
                           F.inline(changes))
    # Both sums take in all rows of the same day or demand. Of the changes of one day only the last lasts.
    by_day = Window.partitionBy("product_id").orderBy("day")
    lasting = F.datediff(F.least(F.coalesce(F.lead("day").over(by_day), end), end), F.greatest("day", "first_case"))
    demand = steps.select(*facts, F.sum("units").over(by_day).alias("demand"), lasting.alias("cases")).where("cases > 0")
    met = F.sum("cases").over(Window.partitionBy("product_id").orderBy("demand"))
    return (demand.withColumn("met", met).where(F.col("met") * 100 >= F.col("n_cases") * percent)
            .groupBy(*facts).agg(F.min("demand").cast("long").alias("service_level_stock"))
            .select("product_id", "lead_time", "n_cases", "service_level_stock", "reorder_level"))


def shared_order_days(advice: DataFrame, terms: DataFrame, bundle_days: int = BUNDLE_DAYS) -> DataFrame:
    """The fewest order days per supplier on which every product is ordered in time.

    A product may be ordered up to ``bundle_days`` before its next_order_date. Each order day is the
    earliest date still open and takes all products due soon after it. Only a supplier's different
    dates are put in order, which the forecast horizon bounds, so a supplier of most products is no
    heavier than the others.
    """
    due = (advice.groupBy("product_id").agg(F.min("next_order_date").alias("next_order_date"))
           .where("next_order_date is not null").join(terms.select("product_id", "supplier_id"), "product_id"))
    dates = (due.select("supplier_id", "next_order_date").distinct().groupBy("supplier_id")
             .agg(F.array_sort(F.collect_list("next_order_date")).alias("dates")))

    def add(plan, date):
        open_day = F.try_element_at(plan, F.lit(-1))["order_date"]
        day = F.when(F.datediff(date, open_day) <= bundle_days, open_day).otherwise(date)
        return F.concat(plan, F.array(F.struct(date.alias("next_order_date"), day.alias("order_date"))))

    plan = F.aggregate("dates", F.expr("cast(array() as array<struct<next_order_date: date, order_date: date>>)"), add)
    days = dates.select("supplier_id", F.inline(plan))
    return due.join(days, ["supplier_id", "next_order_date"]).select("product_id", "supplier_id", "next_order_date", "order_date")
