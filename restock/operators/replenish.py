"""Expiry-aware reorder advice from any forecast table.

Forecast rows are first folded per product into an ordered array of
cumulative non-negative demand (at most ``horizon`` entries), so the join to
the catalogue is one row per product on each side, and every quantity below is
an array lookup on that row: no per-row Python, no second pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock import settings
from restock.operators.ranking import top_k


def cumulative_demand(forecasts: DataFrame, horizon: int = settings.HORIZON_DAYS) -> DataFrame:
    """Future forecast rows with cum_demand = running sum of max(yhat, 0) by step."""
    fut = forecasts.filter(F.col("is_future")) if "is_future" in forecasts.columns else forecasts
    fut = fut.filter((F.col("step") >= 1) & (F.col("step") <= horizon))
    w = (Window.partitionBy("product_id").orderBy("step")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return fut.select("product_id", "step", "ds",
                      F.sum(F.greatest(F.col("yhat"), F.lit(0.0))).over(w).alias("cum_demand"))


def demand_curves(forecasts: DataFrame, horizon: int = settings.HORIZON_DAYS) -> DataFrame:
    """One row per product: arrays of cumulative demand and forecast days, ordered by step."""
    cum = cumulative_demand(forecasts, horizon)
    curve = F.array_sort(F.collect_list(F.struct("step", "ds", "cum_demand")))
    return (cum.groupBy("product_id").agg(curve.alias("__curve"))
            .select("product_id",
                    F.transform("__curve", lambda s: s["cum_demand"]).alias("cum"),
                    F.transform("__curve", lambda s: s["ds"]).alias("days")))


def _cum_at(k: Column) -> Column:
    """C(k): cumulative demand over the first min(k, available) steps; 0 for k <= 0."""
    size = F.size("cum")
    kk = F.least(k.cast("int"), size)
    return F.when(kk >= 1, F.element_at("cum", kk)).otherwise(F.lit(0.0))


def reorder_plan(inventory: DataFrame, forecasts: DataFrame, as_of: dt.date,
                 horizon: int = settings.HORIZON_DAYS,
                 safety_factor: float = settings.SAFETY_FACTOR) -> DataFrame:
    """Every reorder quantity for each inventory row whose product has a forecast.

    Columns: product_id, lead_time (at least 1), current_stock and
    reorder_level as doubles, days_to_expiry, projected_demand_lead_time,
    recommended_reorder_qty, needs_reorder, next_order_date, waste_estimate.
    Repeated catalogue rows each keep their own row.
    """
    cols = set(inventory.columns)
    lead = F.col("lead_time") if "lead_time" in cols else F.lit(settings.DEFAULT_LEAD_TIME)
    stock = F.col("current_stock") if "current_stock" in cols else F.lit(0)
    level = F.col("reorder_level") if "reorder_level" in cols else F.lit(0)
    expiry = F.col("expiration_date") if "expiration_date" in cols else F.lit(None).cast("date")
    inv = inventory.select(
        "product_id",
        F.greatest(lead.cast("long"), F.lit(1).cast("long")).alias("lead_time"),
        stock.cast("double").alias("current_stock"),
        level.cast("double").alias("reorder_level"),
        expiry.cast("date").alias("__expiry"))
    curves = demand_curves(forecasts, horizon)
    day0 = F.lit(as_of).cast("date")
    W = F.when(F.col("__expiry").isNotNull(),
               F.greatest(F.datediff(F.col("__expiry"), day0), F.lit(0)))
    L = F.col("lead_time")
    S = F.col("current_stock")
    R = F.col("reorder_level")
    joined = inv.join(curves, "product_id", "inner").withColumn("days_to_expiry", W.cast("int"))
    W = F.col("days_to_expiry")
    demand = _cum_at(F.when(W.isNull(), L).otherwise(F.least(L, W.cast("long"))))
    joined = joined.withColumn("projected_demand_lead_time", demand)
    D = F.col("projected_demand_lead_time")
    qty = F.greatest(F.bround(D * F.lit(safety_factor) - S, 0), F.lit(0.0)).cast("long")
    hit = F.array_position(F.transform("cum", lambda c: (S - c) <= R), True).cast("int")
    next_date = F.when(hit > 0, F.greatest(day0, F.date_sub(F.element_at("days", hit), L.cast("int"))))
    waste = F.when(W > 0, F.greatest(S - _cum_at(W), F.lit(0.0)))
    return joined.select(
        "product_id", "lead_time", "current_stock", "reorder_level", "days_to_expiry",
        "projected_demand_lead_time",
        qty.alias("recommended_reorder_qty"),
        (S - D < R).alias("needs_reorder"),
        next_date.alias("next_order_date"),
        waste.cast("double").alias("waste_estimate"))


REPORT_COLUMNS = ("product_id", "lead_time", "current_stock", "projected_demand_lead_time",
                  "reorder_level", "recommended_reorder_qty", "needs_reorder",
                  "next_order_date", "waste_estimate")


def reorder_recommendations(inventory: DataFrame, forecasts: DataFrame, as_of: dt.date,
                            horizon: int = settings.HORIZON_DAYS,
                            safety_factor: float = settings.SAFETY_FACTOR) -> DataFrame:
    """The nine-column reorder report."""
    return reorder_plan(inventory, forecasts, as_of, horizon, safety_factor).select(*REPORT_COLUMNS)


def stockout_dates(inventory: DataFrame, forecasts: DataFrame,
                   horizon: int = settings.HORIZON_DAYS) -> DataFrame:
    """First forecast day on which each catalogue row's stock runs out, and its days of cover.

    Stock runs out at the first step k where stock on hand less cumulative
    non-negative demand falls below 0; days_of_cover is k - 1. Both are NULL
    when the stock lasts the whole horizon. Rows without a forecast drop out.
    """
    curves = demand_curves(forecasts, horizon)
    inv = inventory.select("product_id", F.col("current_stock").cast("double").alias("__s"))
    hit = F.array_position(F.transform("cum", lambda c: F.col("__s") - c < 0), True).cast("int")
    return (inv.join(curves, "product_id", "inner")
            .withColumn("__k", hit)
            .select("product_id", F.col("__s").alias("current_stock"),
                    F.when(F.col("__k") > 0, F.element_at("days", F.col("__k"))).alias("stockout_date"),
                    F.when(F.col("__k") > 0, F.col("__k") - 1).alias("days_of_cover")))


def stock_projection(inventory: DataFrame, forecasts: DataFrame,
                     horizon: int = settings.HORIZON_DAYS) -> DataFrame:
    """Stock left after each forecast step: stock on hand less cumulative non-negative demand."""
    cum = cumulative_demand(forecasts, horizon)
    inv = inventory.select("product_id", "current_stock")
    return (inv.join(cum, "product_id", "inner")
            .select("product_id", "step", "ds", "current_stock", "cum_demand",
                    (F.col("current_stock") - F.col("cum_demand")).alias("stock_left")))


def top_reorders(report: DataFrame, k: int = 10) -> DataFrame:
    return top_k(report, k, [F.col("recommended_reorder_qty").desc_nulls_last(),
                             F.col("product_id").asc_nulls_last()],
                 ["product_id", "recommended_reorder_qty"])


def earliest_orders(report: DataFrame, k: int = 10) -> DataFrame:
    dated = report.filter(F.col("next_order_date").isNotNull())
    return top_k(dated, k, [F.col("next_order_date").asc(), F.col("product_id").asc_nulls_last()],
                 ["product_id", "next_order_date"])


def top_waste(report: DataFrame, k: int = 10) -> DataFrame:
    return top_k(report, k, [F.col("waste_estimate").desc_nulls_last(),
                             F.col("product_id").asc_nulls_last()],
                 ["product_id", "waste_estimate"])
