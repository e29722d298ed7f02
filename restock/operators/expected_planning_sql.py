"""DuckDB SQL stating what the sales history and stock planning jobs return.

Each statement takes the definition at its word: one row per day, per unit or per step, where the
jobs work on sums and changes.
"""

from __future__ import annotations

from restock.operators.expected_sql import CLEAN_LOG_CTE, CLEAN_PRODUCTS_CTE, REORDER_RECOMMENDATIONS_SQL

_LOG = f"WITH RECURSIVE {CLEAN_LOG_CTE}"
_BOTH = f"WITH RECURSIVE {CLEAN_PRODUCTS_CTE}, {CLEAN_LOG_CTE}"
_AS_OF = "DATE '2025-01-01'"

DAILY_SALES_AS_KNOWN_SQL = _LOG + """,
landed AS (SELECT product_id, date::DATE AS date, (loaded_at AT TIME ZONE 'UTC')::DATE AS day, sales FROM clean_log),
versions AS (SELECT DISTINCT product_id, date, day FROM landed)
SELECT v.product_id, v.date, v.day AS known_from,
       (SELECT min(n.day) - 1 FROM versions n WHERE n.product_id = v.product_id AND n.date = v.date AND n.day > v.day)::DATE AS known_until,
       sum(l.sales)::BIGINT AS sales
FROM versions v JOIN landed l ON l.product_id = v.product_id AND l.date = v.date AND l.day <= v.day
GROUP BY ALL"""

SALES_CUBE_SQL = _BOTH + """,
categories AS (SELECT product_id, min(category) AS category FROM clean_products GROUP BY 1),
rows AS (
  SELECT s.location_id, c.category, date_trunc('month', l.date)::DATE AS month, l.product_id, l.sales
  FROM clean_log l LEFT JOIN sale_locations s USING (txn_id) LEFT JOIN categories c USING (product_id)
)
SELECT location_id, category, month, grouping(location_id) = 0 AS by_location, grouping(category) = 0 AS by_category,
       grouping(month) = 0 AS by_month, sum(sales)::BIGINT AS units, count(DISTINCT product_id) AS n_products
FROM rows GROUP BY CUBE (location_id, category, month)"""

SUSPECTED_STOCKOUTS_SQL = _LOG + f""",
sold AS (SELECT * FROM daily WHERE sales > 0 AND date < {_AS_OF}),
spans AS (SELECT product_id, min(date) AS first, count(*) AS sale_days, sum(sales) AS units, {_AS_OF} - min(date) AS span
          FROM sold GROUP BY 1),
empty_days AS (
  SELECT product_id, (first + d::INTEGER)::DATE AS day FROM spans, unnest(range(span)) t(d)
  EXCEPT SELECT product_id, date FROM sold
),
runs AS (SELECT product_id, day, day - row_number() OVER (PARTITION BY product_id ORDER BY day)::INTEGER AS run FROM empty_days)
SELECT product_id, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       count(*) * any_value(units) / any_value(span) AS missed_units
FROM runs JOIN spans USING (product_id) GROUP BY product_id, run
HAVING count(*) * any_value(sale_days) >= 7 * any_value(span)"""

INTERMITTENT_FORECAST_SQL = _LOG + """,
sold AS (SELECT *, row_number() OVER w AS nth, date - lag(date) OVER w AS gap
         FROM daily WHERE sales > 0 WINDOW w AS (PARTITION BY product_id ORDER BY date)),
smoothed AS (
  SELECT product_id, 2 AS nth, f.sales + 0.1::DOUBLE * (s.sales - f.sales) AS size, s.gap::DOUBLE AS gap
  FROM sold f JOIN sold s USING (product_id) WHERE f.nth = 1 AND s.nth = 2
  UNION ALL
  SELECT product_id, s.nth, m.size + 0.1::DOUBLE * (s.sales - m.size), m.gap + 0.1::DOUBLE * (s.gap - m.gap)
  FROM smoothed m JOIN sold s USING (product_id) WHERE s.nth = m.nth + 1
)
SELECT product_id, max(nth)::BIGINT AS n_demand_days, arg_max(size, nth) AS demand_size,
       arg_max(gap, nth) AS demand_interval, arg_max(size / gap, nth) AS daily_demand
FROM smoothed GROUP BY 1"""

SERVICE_LEVEL_STOCK_SQL = _BOTH + f""",
terms AS (SELECT product_id, greatest(max(lead_time), 1) AS lead_time, max(reorder_level) AS reorder_level
          FROM clean_products GROUP BY 1),
firsts AS (SELECT product_id, min(date) AS first FROM daily GROUP BY 1),
days AS (SELECT product_id, lead_time, reorder_level, first, (first + d::INTEGER)::DATE AS date
         FROM terms JOIN firsts USING (product_id), unnest(range({_AS_OF} - first)) t(d)),
cases AS (
  SELECT product_id, lead_time, reorder_level, date - first + 1 AS nth,
         sum(coalesce(sales, 0)) OVER (PARTITION BY product_id ORDER BY date) AS so_far
  FROM days LEFT JOIN daily USING (product_id, date)
),
demand AS (
  SELECT c.*, c.so_far - coalesce(b.so_far, 0) AS units
  FROM cases c LEFT JOIN cases b ON b.product_id = c.product_id AND b.nth = c.nth - c.lead_time
  WHERE c.nth >= c.lead_time
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY units) AS rank, count(*) OVER (PARTITION BY product_id) AS n
           FROM demand)
SELECT product_id, lead_time, n AS n_cases, min(units)::BIGINT AS service_level_stock, reorder_level
FROM ranked WHERE 100 * rank >= 95 * n GROUP BY ALL"""

STOCK_TRANSFERS_SQL = _BOTH + f""",
sold_there AS (SELECT location_id, product_id, date::DATE AS date, sum(sales) AS sales
               FROM clean_log JOIN sale_locations USING (txn_id) GROUP BY ALL),
last_sale AS (SELECT location_id, product_id, arg_max(sales, date) AS sales FROM sold_there GROUP BY ALL HAVING count(*) >= 5),
catalogue AS (SELECT product_id, greatest(max(lead_time), 1) AS lead_time, min(expiration_date) AS expiry
              FROM clean_products GROUP BY 1),
balances AS (
  SELECT location_id, product_id, greatest(coalesce(on_hand, 0), 0) - coalesce(reorder_level, 0)
         - CASE WHEN lead_time IS NULL THEN 0 ELSE coalesce(sales * least(lead_time, 30, expiry - {_AS_OF}), 0) END AS balance
  FROM location_stock LEFT JOIN last_sale USING (location_id, product_id) LEFT JOIN catalogue USING (product_id)
  WHERE expiry IS NULL OR expiry > {_AS_OF}
),
units AS (
  SELECT product_id, location_id, balance > 0 AS surplus,
         row_number() OVER (PARTITION BY product_id, balance > 0 ORDER BY abs(balance) DESC, location_id) AS nth
  FROM balances, unnest(range(abs(balance)::BIGINT)) t(u)
)
SELECT product_id, g.location_id AS from_location_id, t.location_id AS to_location_id, count(*) AS units
FROM units g JOIN units t USING (product_id, nth) WHERE g.surplus AND NOT t.surplus GROUP BY ALL"""

SHARED_ORDER_DAYS_SQL = f"""
WITH RECURSIVE due AS (
  SELECT product_id, supplier_id, min(next_order_date) AS next_order_date
  FROM ({REORDER_RECOMMENDATIONS_SQL}) JOIN supplier_terms USING (product_id)
  WHERE next_order_date IS NOT NULL GROUP BY ALL
),
order_days AS (
  SELECT supplier_id, min(next_order_date) AS day FROM due GROUP BY 1
  UNION ALL
  SELECT supplier_id, (SELECT min(d.next_order_date) FROM due d
                       WHERE d.supplier_id = o.supplier_id AND d.next_order_date > o.day + 7) FROM order_days o WHERE day IS NOT NULL
)
SELECT product_id, supplier_id, next_order_date, max(day) AS order_date
FROM due JOIN order_days USING (supplier_id) WHERE day <= next_order_date GROUP BY ALL"""

REDELIVERED_SALES_SQL = _LOG + """,
delivered AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at) = 1 AS first FROM clean_log)
SELECT product_id, date::DATE AS date, coalesce(sum(sales) FILTER (first), 0)::BIGINT AS sales,
       coalesce(sum(sales) FILTER (NOT first), 0)::BIGINT AS redelivered_units
FROM delivered GROUP BY ALL"""

BY_QUERY = {
    "daily_sales_as_known": DAILY_SALES_AS_KNOWN_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "suspected_stockouts": SUSPECTED_STOCKOUTS_SQL,
    "intermittent_forecast": INTERMITTENT_FORECAST_SQL,
    "service_level_stock": SERVICE_LEVEL_STOCK_SQL,
    "stock_transfers": STOCK_TRANSFERS_SQL,
    "shared_order_days": SHARED_ORDER_DAYS_SQL,
}
