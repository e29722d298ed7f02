"""How the reorder advice would have done on the sales already made."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of the daily table a product needs before the advice may order.
LEAST_ROWS = 5
#: Days of demand that an order covers at most.
MOST_DAYS = 30

_RESULT = "demand_units long, lost_units long, short_days long, n_orders long, ordered_units long, end_stock long"


def replay(days: list[int], sales: list[int], stock: int, level: int, lead_time: int) -> tuple[int, ...]:
    """Plays one product's history day by day; days are rising day numbers. Returns the result columns."""
    sold, due = dict(zip(days, sales)), {}
    lost = short = orders = ordered = on_order = latest = rows = 0
    for day in range(days[0], days[-1] + 1):
        arrived = due.pop(day, 0)
        stock, on_order = stock + arrived, on_order - arrived
        if day in sold:
            latest, rows = sold[day], rows + 1
            missing = max(latest - stock, 0)
            stock -= latest - missing
            lost, short = lost + missing, short + (missing > 0)
        if rows < LEAST_ROWS:
            continue
        position, demand = stock + on_order, latest * min(lead_time, MOST_DAYS)
        units = (12 * demand - 10 * position + 5) // 10  # 1.2 times the demand, rounded
        if position - demand < level and units > 0:
            due[day + lead_time] = units
            on_order, orders, ordered = on_order + units, orders + 1, ordered + units
    return sum(sales), lost, short, orders, ordered, stock


def reorder_backtest(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Replays each product's sales under the reorder advice: lost sales, days short, and orders.

    Stock starts at initial_stock. Every day orders arrive, then sales leave stock, then the advice
    may order from the latest day's sales, to arrive a lead time later. Units that stock lacks are
    lost. Products without sales are left out; repeated catalogue rows are replayed each. A product's
    history is one row of at most as many entries as there are days.
    """
    history = daily.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "sales"))).alias("history"))

    @F.pandas_udf(_RESULT)
    def replayed(days: pd.Series, sales: pd.Series, stock: pd.Series, level: pd.Series, lead: pd.Series) -> pd.DataFrame:
        rows = [replay(d.tolist(), s.tolist(), *map(int, terms)) for d, s, *terms in zip(days, sales, stock, level, lead)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in _RESULT.split(", ")])

    terms = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(least)).cast("long")
             for c, least in (("initial_stock", 0), ("reorder_level", -2**62), ("lead_time", 1))]
    return (products.join(history, "product_id")
            .select("product_id", replayed("history.day", "history.sales", *terms).alias("r")).select("product_id", "r.*"))
