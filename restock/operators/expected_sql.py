"""DuckDB SQL stating what the exactly-checkable jobs return.

Each constant is a complete query over views named ``products``,
``sale_txns``, ``grocery_feed`` and ``forecast_feed``. The tests run them in
DuckDB and compare with the Spark jobs. They restate the definitions in plain
SQL (single global windows, no range buckets), so they are a check of the
distributed plans, not a second implementation of them.
"""

from __future__ import annotations

_NUM = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _count(x: str) -> str:
    t = _strip(f"CAST({x} AS VARCHAR)")
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUM}') "
            f"THEN trunc(CAST({t} AS DOUBLE))::BIGINT END, 0)")


def _money(x: str) -> str:
    t = f"regexp_replace({_strip(x)}, '[$,]', '', 'g')"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN CAST({t} AS DOUBLE) END, 0.0)"


def _percent(x: str) -> str:
    t = rf"regexp_replace({_strip(x)}, '[^0-9.\-]', '', 'g')"
    v = f"coalesce(CASE WHEN regexp_full_match({t}, '{_NUM}') THEN CAST({t} AS DOUBLE) / 100.0 END, 0.0)"
    return f"least(greatest({v}, -3.0), 3.0)"


def _feed_date(x: str) -> str:
    t = _strip(x)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y')::DATE END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END, "
            f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%d/%m/%Y')::DATE END)")


CLEAN_PRODUCTS_CTE = f"""
med AS (
  SELECT median(lead_time) AS m_lead, median(reorder_level) AS m_level,
         median(initial_stock) AS m_init, median(unit_cost) AS m_cost
  FROM products
),
clean_products AS (
  SELECT product_id, category,
         trunc(coalesce(lead_time, m_lead))::BIGINT AS lead_time,
         trunc(coalesce(reorder_level, m_level))::BIGINT AS reorder_level,
         trunc(coalesce(initial_stock, m_init))::BIGINT AS initial_stock,
         coalesce(unit_cost, m_cost)::DOUBLE AS unit_cost,
         CASE WHEN regexp_full_match(expiration_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_strptime(expiration_date, '%Y-%m-%d')::DATE END AS expiration_date,
         {_count('current_stock')} AS current_stock
  FROM products, med
)"""

CLEAN_LOG_CTE = r"""
typed_log AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(date, '%Y-%m-%d')
              WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts,
         trunc(coalesce(sales, 0.0))::BIGINT AS whole_sales
  FROM sale_txns
),
clean_log AS (
  SELECT txn_id, ts AS date, product_id, category, whole_sales AS sales, loaded_at
  FROM typed_log
  WHERE ts IS NOT NULL AND product_id IS NOT NULL AND whole_sales >= 0
),
daily AS (
  SELECT product_id, date::DATE AS date, sum(sales)::BIGINT AS sales
  FROM clean_log GROUP BY 1, 2
)"""

INVENTORY_CTE = """
totals AS (SELECT product_id, sum(sales)::BIGINT AS total FROM daily GROUP BY 1),
inventory AS (
  SELECT p.product_id, p.category, p.lead_time, p.reorder_level, p.initial_stock, p.unit_cost,
         p.expiration_date, coalesce(t.total, 0)::BIGINT AS total_sales_to_date,
         greatest(p.current_stock, 0)::BIGINT AS current_stock
  FROM clean_products p LEFT JOIN totals t USING (product_id)
),
revenue AS (
  SELECT p.product_id, p.category, p.unit_cost, coalesce(t.total, 0)::BIGINT AS sales,
         coalesce(t.total, 0) * p.unit_cost AS annual_revenue
  FROM clean_products p LEFT JOIN totals t USING (product_id)
)"""

ABC_CTE = """
abc AS (
  SELECT product_id, category, sales, unit_cost, annual_revenue,
         sum(annual_revenue) OVER (ORDER BY annual_revenue DESC NULLS LAST, product_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / coalesce(nullif((SELECT sum(annual_revenue) FROM revenue), 0), 1) AS cum_pct
  FROM revenue
),
abc_classes AS (
  SELECT *, CASE WHEN cum_pct <= 0.8 THEN 'A' WHEN cum_pct <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
  FROM abc
),
focus AS (
  SELECT row_number() OVER (ORDER BY annual_revenue DESC NULLS LAST, product_id)::INTEGER AS rank,
         product_id, annual_revenue
  FROM revenue ORDER BY annual_revenue DESC NULLS LAST, product_id LIMIT 20
)"""

VELOCITY_CTE = """
ranked_daily AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM daily
),
velocity AS (
  SELECT product_id,
         CASE WHEN avg(sales) > 0 THEN avg(CASE WHEN rn <= 30 THEN sales END) / avg(sales)
              ELSE 0.0 END AS speed_ratio
  FROM ranked_daily GROUP BY 1
)"""

NAIVE_CTE = """
last_sale AS (
  SELECT product_id, count(*) AS n_rows, max(date) AS last_date, arg_max(sales, date) AS last_sales
  FROM daily GROUP BY 1
),
naive AS (
  SELECT product_id, step::INTEGER AS step, (last_date + step::INTEGER)::DATE AS ds,
         last_sales::DOUBLE AS yhat
  FROM last_sale, range(1, 31) r(step)
  WHERE n_rows >= 5
)"""


def _reorder_cte(forecasts: str) -> str:
    return f"""
fc AS (
  SELECT product_id, step, ds,
         sum(greatest(yhat, 0.0)) OVER (PARTITION BY product_id ORDER BY step
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM {forecasts} WHERE step BETWEEN 1 AND 30
),
inv AS (
  SELECT row_number() OVER () AS inv_row, product_id,
         greatest(lead_time, 1)::BIGINT AS L, current_stock::DOUBLE AS S,
         reorder_level::DOUBLE AS R,
         CASE WHEN expiration_date IS NOT NULL
              THEN greatest(date_diff('day', DATE '2025-01-01', expiration_date), 0) END AS W
  FROM inventory WHERE product_id IN (SELECT product_id FROM fc)
),
plan AS (
  SELECT i.inv_row, i.product_id, i.L, i.S, i.R, i.W,
         coalesce(max(CASE WHEN f.step = least(CASE WHEN i.W IS NULL THEN i.L ELSE least(i.L, i.W) END,
                                               (SELECT max(step) FROM fc f2 WHERE f2.product_id = i.product_id))
                      THEN f.cum END), 0.0) AS D,
         coalesce(max(CASE WHEN f.step = least(i.W, (SELECT max(step) FROM fc f3
                                                      WHERE f3.product_id = i.product_id))
                      THEN f.cum END), 0.0) AS CW,
         min(CASE WHEN i.S - f.cum <= i.R THEN f.step END) AS hit
  FROM inv i JOIN fc f USING (product_id)
  GROUP BY 1, 2, 3, 4, 5, 6
),
report AS (
  SELECT p.product_id, p.L AS lead_time, p.S AS current_stock, p.W::INTEGER AS days_to_expiry,
         p.D AS projected_demand_lead_time, p.R AS reorder_level,
         greatest(round_even(p.D * 1.2 - p.S, 0), 0)::BIGINT AS recommended_reorder_qty,
         (p.S - p.D < p.R) AS needs_reorder,
         CASE WHEN p.hit IS NOT NULL
              THEN greatest(DATE '2025-01-01', (f.ds - p.L::INTEGER)::DATE) END AS next_order_date,
         CASE WHEN p.W > 0 THEN greatest(p.S - p.CW, 0.0) END AS waste_estimate
  FROM plan p LEFT JOIN fc f ON f.product_id = p.product_id AND f.step = p.hit
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = (CLEAN_PRODUCTS_CTE, CLEAN_LOG_CTE, INVENTORY_CTE)

LOAD_PRODUCTS_SQL = _with(CLEAN_PRODUCTS_CTE) + "SELECT * FROM clean_products"

LOAD_TRANSACTIONS_SQL = _with(CLEAN_LOG_CTE) + """
SELECT txn_id, date::TIMESTAMP AS date, product_id, category, sales, loaded_at FROM clean_log"""

REJECTED_TRANSACTIONS_SQL = _with(CLEAN_LOG_CTE) + """
SELECT txn_id, date, product_id, sales, loaded_at,
       CASE WHEN ts IS NULL THEN 'bad_date' WHEN product_id IS NULL THEN 'null_product'
            ELSE 'negative_sales' END AS reason
FROM typed_log WHERE ts IS NULL OR product_id IS NULL OR whole_sales < 0"""

DAILY_SALES_SQL = _with(CLEAN_LOG_CTE) + "SELECT product_id, date, sales FROM daily"

MONTHLY_SALES_SQL = _with(CLEAN_LOG_CTE) + """
SELECT product_id, date_trunc('month', date)::DATE AS month, sum(sales)::BIGINT AS monthly_sales
FROM daily GROUP BY 1, 2"""

PREPARE_DATASETS_SQL = _with(CLEAN_LOG_CTE) + """
SELECT product_id, date, sales,
  avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7,
  avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS rolling_14,
  avg(sales) OVER (PARTITION BY product_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30,
  sum(sales) OVER (PARTITION BY product_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative,
  lag(sales) OVER (PARTITION BY product_id ORDER BY date)::BIGINT AS lag_1
FROM daily"""

CURRENT_STOCK_SQL = _with(*_BASE) + "SELECT * FROM inventory"

PRODUCT_REVENUE_SQL = _with(*_BASE) + "SELECT * FROM revenue"

STOCK_VS_SALES_SQL = _with(*_BASE) + """
SELECT i.product_id, i.category, i.current_stock, i.total_sales_to_date, r.annual_revenue
FROM inventory i LEFT JOIN revenue r USING (product_id)"""

ABC_CLASSES_SQL = _with(*_BASE, ABC_CTE) + "SELECT * FROM abc_classes"

ABC_SHARE_SQL = _with(*_BASE, ABC_CTE) + """
SELECT abc_class, count(*)::BIGINT AS n_products,
       count(*) / (SELECT count(*) FROM abc_classes)::DOUBLE AS share
FROM abc_classes GROUP BY 1"""

FOCUS_PRODUCTS_SQL = _with(*_BASE, ABC_CTE) + "SELECT * FROM focus"

FOCUS_MONTHLY_TREND_SQL = _with(*_BASE, ABC_CTE) + """
SELECT product_id, date_trunc('month', date)::DATE AS month, sum(sales)::BIGINT AS monthly_sales
FROM daily WHERE product_id IN (SELECT product_id FROM focus WHERE rank <= 3)
GROUP BY 1, 2"""

VELOCITY_SQL = _with(CLEAN_LOG_CTE, VELOCITY_CTE) + """
SELECT product_id, speed_ratio, CASE WHEN speed_ratio >= 1.3 THEN 'fast' ELSE 'slow' END AS velocity_label
FROM velocity"""

ABC_VELOCITY_MATRIX_SQL = _with(*_BASE, ABC_CTE, VELOCITY_CTE) + """
SELECT a.abc_class,
       CASE WHEN v.speed_ratio IS NULL THEN NULL WHEN v.speed_ratio >= 1.3 THEN 'fast' ELSE 'slow' END
         AS velocity_label,
       count(*)::BIGINT AS n_products
FROM abc_classes a LEFT JOIN velocity v USING (product_id) GROUP BY 1, 2"""

FORECAST_INPUTS_SQL = _with(*_BASE, ABC_CTE) + """
SELECT product_id, date AS ds, sales AS y FROM daily
WHERE product_id IN (SELECT product_id FROM focus)
  AND product_id IN (SELECT product_id FROM daily GROUP BY 1 HAVING count(*) >= 5)"""

FORECAST_NAIVE_SQL = _with(CLEAN_LOG_CTE, NAIVE_CTE) + "SELECT * FROM naive"

FORECAST_PRODUCTS_SQL = _with(*_BASE, ABC_CTE, NAIVE_CTE) + """
SELECT *, true AS is_future FROM naive WHERE product_id IN (SELECT product_id FROM focus)"""

FORECAST_TOTALS_SQL = """
SELECT product_id, sum(yhat) AS total_demand, count(*)::BIGINT AS n_steps
FROM forecast_feed GROUP BY 1"""

STOCK_PROJECTION_SQL = _with(*_BASE) + """
, fc AS (
  SELECT product_id, step, ds,
         sum(greatest(yhat, 0.0)) OVER (PARTITION BY product_id ORDER BY step
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_demand
  FROM forecast_feed WHERE step BETWEEN 1 AND 30
)
SELECT i.product_id, f.step, f.ds, i.current_stock, f.cum_demand, i.current_stock - f.cum_demand AS stock_left
FROM inventory i JOIN fc f USING (product_id)"""

STOCKOUT_DATES_SQL = _with(*_BASE) + """
, fc AS (
  SELECT product_id, step, ds,
         sum(greatest(yhat, 0.0)) OVER (PARTITION BY product_id ORDER BY step
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM forecast_feed WHERE step BETWEEN 1 AND 30
),
inv AS (SELECT row_number() OVER () AS inv_row, product_id, current_stock::DOUBLE AS s FROM inventory
        WHERE product_id IN (SELECT product_id FROM fc)),
hit AS (SELECT i.inv_row, i.product_id, i.s, min(CASE WHEN i.s - f.cum < 0 THEN f.step END) AS k
        FROM inv i JOIN fc f USING (product_id) GROUP BY 1, 2, 3)
SELECT h.product_id, h.s AS current_stock, f.ds AS stockout_date, (h.k - 1)::INTEGER AS days_of_cover
FROM hit h LEFT JOIN fc f ON f.product_id = h.product_id AND f.step = h.k"""

_FEED_REORDER = _with(*_BASE, _reorder_cte("forecast_feed"))
_NAIVE_REORDER = _with(*_BASE, NAIVE_CTE, _reorder_cte("naive"))
_FOCUS_REORDER = _with(*_BASE, ABC_CTE, NAIVE_CTE,
                       _reorder_cte("(SELECT * FROM naive WHERE product_id IN (SELECT product_id FROM focus))"))
_REPORT_COLUMNS = """product_id, lead_time, current_stock, projected_demand_lead_time, reorder_level,
       recommended_reorder_qty, needs_reorder, next_order_date, waste_estimate"""

LEAD_TIME_DEMAND_SQL = _FEED_REORDER + \
    "SELECT product_id, lead_time, days_to_expiry, projected_demand_lead_time FROM report"
REORDER_QUANTITY_SQL = _FEED_REORDER + """
SELECT product_id, current_stock, reorder_level, projected_demand_lead_time, recommended_reorder_qty,
       needs_reorder FROM report"""
NEXT_ORDER_DATE_SQL = _FEED_REORDER + "SELECT product_id, lead_time, next_order_date FROM report"
WASTE_ESTIMATE_SQL = _FEED_REORDER + \
    "SELECT product_id, current_stock, days_to_expiry, waste_estimate FROM report"
REORDER_FROM_FORECAST_FEED_SQL = _FEED_REORDER + f"SELECT {_REPORT_COLUMNS} FROM report"
REORDER_RECOMMENDATIONS_SQL = _NAIVE_REORDER + f"SELECT {_REPORT_COLUMNS} FROM report"
RUN_INVENTORY_ANALYSIS_SQL = _FOCUS_REORDER + f"SELECT {_REPORT_COLUMNS} FROM report"

TOP_REORDERS_SQL = _NAIVE_REORDER + """
SELECT row_number() OVER (ORDER BY recommended_reorder_qty DESC, product_id)::INTEGER AS rank,
       product_id, recommended_reorder_qty
FROM report ORDER BY recommended_reorder_qty DESC, product_id LIMIT 10"""

EARLIEST_ORDERS_SQL = _NAIVE_REORDER + """
SELECT row_number() OVER (ORDER BY next_order_date, product_id)::INTEGER AS rank,
       product_id, next_order_date
FROM report WHERE next_order_date IS NOT NULL ORDER BY next_order_date, product_id LIMIT 10"""

TOP_WASTE_SQL = _NAIVE_REORDER + """
SELECT row_number() OVER (ORDER BY waste_estimate DESC NULLS LAST, product_id)::INTEGER AS rank,
       product_id, waste_estimate
FROM report ORDER BY waste_estimate DESC NULLS LAST, product_id LIMIT 10"""

# --- grocery feed ---------------------------------------------------------------

TYPED_FEED_CTE = f"""
typed AS (
  SELECT Product_ID, Product_Name, Catagory AS Category, Supplier_Name, Supplier_ID,
         Warehouse_Location, Status,
         {_feed_date('Date_Received')} AS Date_Received,
         {_feed_date('Last_Order_Date')} AS Last_Order_Date,
         {_feed_date('Expiration_Date')} AS Expiration_Date,
         {_count('Stock_Quantity')} AS Stock_Quantity,
         {_count('Reorder_Level')} AS Reorder_Level,
         {_count('Reorder_Quantity')} AS Reorder_Quantity,
         {_money('Unit_Price')} AS Unit_Price,
         {_count('Sales_Volume')} AS Sales_Volume,
         {_count('Inventory_Turnover_Rate')} AS Inventory_Turnover_Rate,
         {_percent('percentage')} AS percentage,
         Lead_Time
  FROM grocery_feed
)"""

_BLANK = r"(Category IS NULL OR regexp_replace(Category, '\s', '', 'g') = '')"
_FILLED = f"""CASE WHEN {_BLANK} THEN CASE lower(Product_Name)
      WHEN 'milk' THEN 'Dairy' WHEN 'cheese' THEN 'Dairy' WHEN 'yogurt' THEN 'Dairy'
      WHEN 'apple' THEN 'Produce' WHEN 'banana' THEN 'Produce' WHEN 'carrot' THEN 'Produce'
      WHEN 'bread' THEN 'Bakery' WHEN 'cake' THEN 'Bakery' ELSE 'Grocery' END
    ELSE Category END"""
_STATUS = rf"""CASE lower(regexp_replace(Status, '^\s+|\s+$', '', 'g'))
      WHEN 'active' THEN 'Active' WHEN 'backordered' THEN 'Backordered'
      WHEN 'discontinued' THEN 'Discontinued' ELSE 'Active' END"""

CLEAN_FEED_CTE = TYPED_FEED_CTE + f""",
clean_feed AS (
  SELECT Product_ID, Product_Name, {_FILLED} AS Category, Supplier_Name, Supplier_ID,
         Warehouse_Location, {_STATUS} AS Status, Date_Received, Last_Order_Date, Expiration_Date,
         greatest(Stock_Quantity, 0) AS Stock_Quantity, greatest(Reorder_Level, 0) AS Reorder_Level,
         greatest(Reorder_Quantity, 0) AS Reorder_Quantity, Unit_Price,
         greatest(Sales_Volume, 0) AS Sales_Volume, Inventory_Turnover_Rate,
         least(greatest(percentage, -3.0), 3.0) AS percentage, Lead_Time
  FROM typed
)"""

TYPE_GROCERY_SQL = _with(TYPED_FEED_CTE) + "SELECT * FROM typed"

FILL_CATEGORY_SQL = _with(TYPED_FEED_CTE) + f"SELECT Product_ID, Product_Name, {_FILLED} AS Category FROM typed"

CLAMP_RANGES_SQL = _with(TYPED_FEED_CTE) + """
SELECT Product_ID, greatest(Stock_Quantity, 0) AS Stock_Quantity, greatest(Reorder_Level, 0) AS Reorder_Level,
       greatest(Reorder_Quantity, 0) AS Reorder_Quantity, greatest(Sales_Volume, 0) AS Sales_Volume,
       Inventory_Turnover_Rate, least(greatest(percentage, -3.0), 3.0) AS percentage
FROM typed"""

NORMALIZE_STATUS_SQL = f"SELECT Product_ID, {_STATUS} AS Status FROM grocery_feed"

CLEANING_AUDIT_SQL = _with(TYPED_FEED_CTE) + f"""
, counts AS (
  SELECT count(*) FILTER (WHERE {_BLANK}) AS filled_category,
         count(*) FILTER (WHERE percentage < -3 OR percentage > 3) AS percentage_clipped,
         count(*) FILTER (WHERE Stock_Quantity < 0) AS neg_Stock_Quantity_to_zero,
         count(*) FILTER (WHERE Reorder_Level < 0) AS neg_Reorder_Level_to_zero,
         count(*) FILTER (WHERE Reorder_Quantity < 0) AS neg_Reorder_Quantity_to_zero,
         count(*) FILTER (WHERE Sales_Volume < 0) AS neg_Sales_Volume_to_zero,
         count(*) AS status_normalized
  FROM typed
)
SELECT rule, n_rows::BIGINT AS n_rows FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE n_rows)
WHERE NOT starts_with(rule, 'neg_') OR n_rows > 0"""

GROCERY_TO_PRODUCTS_SQL = _with(TYPED_FEED_CTE) + """
SELECT Product_ID AS product_id, Category AS category, Lead_Time AS lead_time,
       Reorder_Level AS reorder_level, Stock_Quantity AS initial_stock, Unit_Price AS unit_cost,
       Expiration_Date AS expiration_date, Stock_Quantity AS current_stock
FROM typed"""

CLEAN_GROCERY_FEED_SQL = _with(CLEAN_FEED_CTE) + "SELECT * FROM clean_feed"

LOW_STOCK_ITEMS_SQL = _with(CLEAN_FEED_CTE) + """
SELECT Product_ID, Product_Name, Category, Stock_Quantity, Reorder_Level
FROM clean_feed WHERE Stock_Quantity <= Reorder_Level"""

EXPIRING_ITEMS_SQL = _with(CLEAN_FEED_CTE) + """
SELECT Product_ID, Product_Name, Category, Expiration_Date, Stock_Quantity
FROM clean_feed WHERE Expiration_Date <= DATE '2025-01-31'"""

TOP_STOCK_SQL = _with(CLEAN_FEED_CTE) + """
SELECT row_number() OVER (ORDER BY Stock_Quantity DESC, Product_ID)::INTEGER AS rank, Product_ID, Stock_Quantity
FROM clean_feed ORDER BY Stock_Quantity DESC, Product_ID LIMIT 10"""

CATEGORY_AVG_PRICE_SQL = _with(CLEAN_FEED_CTE) + """
, means AS (SELECT Category, avg(Unit_Price) AS avg_unit_price FROM clean_feed GROUP BY 1)
SELECT row_number() OVER (ORDER BY avg_unit_price DESC, Category)::INTEGER AS rank, Category, avg_unit_price
FROM means ORDER BY avg_unit_price DESC, Category LIMIT 10"""

CATEGORY_AVG_STOCK_SQL = _with(CLEAN_FEED_CTE) + """
SELECT Category, avg(Stock_Quantity) AS avg_stock_quantity, count(*)::BIGINT AS n_rows
FROM clean_feed GROUP BY 1"""

TABLE_PROFILE_SQL = _with(CLEAN_FEED_CTE) + """
, counts AS (SELECT COLUMNS(*)::VARCHAR FROM clean_feed)
SELECT column_name, data_type, non_null, (SELECT count(*) FROM clean_feed)::BIGINT AS n_rows
FROM (VALUES
  ('Product_ID', 'string'), ('Product_Name', 'string'), ('Category', 'string'),
  ('Supplier_Name', 'string'), ('Supplier_ID', 'string'), ('Warehouse_Location', 'string'),
  ('Status', 'string'), ('Date_Received', 'date'), ('Last_Order_Date', 'date'),
  ('Expiration_Date', 'date'), ('Stock_Quantity', 'long'), ('Reorder_Level', 'long'),
  ('Reorder_Quantity', 'long'), ('Unit_Price', 'double'), ('Sales_Volume', 'long'),
  ('Inventory_Turnover_Rate', 'long'), ('percentage', 'double'), ('Lead_Time', 'long')
) t(column_name, data_type)
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_feed) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
USING (column_name)"""

CURRENT_STOCK_TOTALS_SQL = _with(*_BASE) + \
    "SELECT product_id, total_sales_to_date, current_stock FROM inventory"

# Query name -> expected SQL statement, for the jobs whose result is stated exactly.
BY_QUERY = {
    "load_products": LOAD_PRODUCTS_SQL,
    "load_transactions": LOAD_TRANSACTIONS_SQL,
    "rejected_transactions": REJECTED_TRANSACTIONS_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "prepare_datasets": PREPARE_DATASETS_SQL,
    "current_stock": CURRENT_STOCK_SQL,
    "product_revenue": PRODUCT_REVENUE_SQL,
    "stock_vs_sales": STOCK_VS_SALES_SQL,
    "abc_classes": ABC_CLASSES_SQL,
    "abc_share": ABC_SHARE_SQL,
    "focus_products": FOCUS_PRODUCTS_SQL,
    "focus_monthly_trend": FOCUS_MONTHLY_TREND_SQL,
    "velocity": VELOCITY_SQL,
    "abc_velocity_matrix": ABC_VELOCITY_MATRIX_SQL,
    "forecast_inputs": FORECAST_INPUTS_SQL,
    "forecast_naive": FORECAST_NAIVE_SQL,
    "forecast_products": FORECAST_PRODUCTS_SQL,
    "forecast_totals": FORECAST_TOTALS_SQL,
    "stock_projection": STOCK_PROJECTION_SQL,
    "stockout_dates": STOCKOUT_DATES_SQL,
    "lead_time_demand": LEAD_TIME_DEMAND_SQL,
    "reorder_quantity": REORDER_QUANTITY_SQL,
    "next_order_date": NEXT_ORDER_DATE_SQL,
    "waste_estimate": WASTE_ESTIMATE_SQL,
    "reorder_from_forecast_feed": REORDER_FROM_FORECAST_FEED_SQL,
    "reorder_recommendations": REORDER_RECOMMENDATIONS_SQL,
    "run_inventory_analysis": RUN_INVENTORY_ANALYSIS_SQL,
    "top_reorders": TOP_REORDERS_SQL,
    "earliest_orders": EARLIEST_ORDERS_SQL,
    "top_waste": TOP_WASTE_SQL,
    "type_grocery": TYPE_GROCERY_SQL,
    "fill_category": FILL_CATEGORY_SQL,
    "clamp_ranges": CLAMP_RANGES_SQL,
    "normalize_status": NORMALIZE_STATUS_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "grocery_to_products": GROCERY_TO_PRODUCTS_SQL,
    "clean_grocery_feed": CLEAN_GROCERY_FEED_SQL,
    "low_stock_items": LOW_STOCK_ITEMS_SQL,
    "expiring_items": EXPIRING_ITEMS_SQL,
    "top_stock": TOP_STOCK_SQL,
    "category_avg_price": CATEGORY_AVG_PRICE_SQL,
    "category_avg_stock": CATEGORY_AVG_STOCK_SQL,
    "table_profile": TABLE_PROFILE_SQL,
}
