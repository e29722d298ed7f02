"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred, so a file that lacks
a column or carries a wrong type fails at read time, not deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("lead_time", T.DoubleType()),
    T.StructField("reorder_level", T.DoubleType()),
    T.StructField("initial_stock", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("expiration_date", T.StringType()),
    T.StructField("current_stock", T.StringType()),
])
PRODUCTS_REQUIRED = ("product_id", "category", "lead_time", "reorder_level",
                     "initial_stock", "unit_cost")

SALE_TXNS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])
SALE_TXNS_REQUIRED = ("date", "product_id", "category", "sales")

GROCERY_TEXT_COLUMNS = (
    "Product_ID", "Product_Name", "Catagory", "Supplier_Name", "Supplier_ID",
    "Warehouse_Location", "Status", "Date_Received", "Last_Order_Date",
    "Expiration_Date", "Stock_Quantity", "Reorder_Level", "Reorder_Quantity",
    "Unit_Price", "Sales_Volume", "Inventory_Turnover_Rate", "percentage",
)
GROCERY_FEED = T.StructType(
    [T.StructField(c, T.StringType()) for c in GROCERY_TEXT_COLUMNS]
    + [T.StructField("Lead_Time", T.LongType())]
)

FORECAST_FEED = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("model", T.StringType()),
])

# Long daily-demand table shared by most operators.
DAILY = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("sales", T.LongType()),
])

# Output of every forecaster: one row per product and horizon step.
FORECAST = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ds", T.DateType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("is_future", T.BooleanType()),
])
