"""Readers for the catalogue, the sales log, the grocery feed and forecasts.

Parquet is read with the declared schema (column pruning and filter pushdown
reach the scan); CSV is read as headed text and cast by name, never by
position.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else tables_dir.rstrip("/") + f"/{name}.parquet"


def _is_csv(path: str) -> bool:
    return path.lower().rstrip("/").endswith(".csv")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet or headed CSV table, typing the known columns by name.

    Columns of ``schema`` that the file lacks are simply absent from the
    result, so callers can check required columns; extra columns pass through.
    """
    if _is_csv(path):
        raw = (spark.read.option("header", True).option("escape", '"').option("nullValue", r"\N")
               .option("inferSchema", False).csv(path))
        raw = raw.toDF(*[c.strip() for c in raw.columns])
        known = {f.name: f.dataType for f in schema.fields}
        cols = []
        for c in raw.columns:
            if c in known and not isinstance(known[c], T.StringType):
                cols.append(F.expr(f"try_cast(`{c}` AS {known[c].simpleString()})").alias(c))
            else:
                cols.append(F.col(f"`{c}`"))
        return raw.select(*cols)
    names = {f.name: f for f in schema.fields}
    declared = T.StructType([names.get(f.name, f) for f in spark.read.parquet(path).schema])
    first = [c for c in schema.names if c in declared.names]
    return (spark.read.schema(declared).parquet(path)
            .select(*first, *(c for c in declared.names if c not in names)))


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail when ``df`` lacks any required column, naming the missing ones sorted."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{what} missing columns: {missing}")
    return df


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return require_columns(read_table(spark, path, schemas.PRODUCTS),
                           schemas.PRODUCTS_REQUIRED, "Products table")


def read_sale_txns(spark: SparkSession, path: str) -> DataFrame:
    return require_columns(read_table(spark, path, schemas.SALE_TXNS),
                           schemas.SALE_TXNS_REQUIRED, "Sales log")


def read_grocery_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw grocery feed with every value as text (Lead_Time excepted).

    Header names are trimmed and the misspelt ``Catagory`` becomes
    ``Category`` unless a ``Category`` column already exists.
    """
    if _is_csv(path):
        raw = (spark.read.option("header", True).option("escape", '"').option("nullValue", r"\N")
               .option("inferSchema", False).csv(path))
    else:
        raw = spark.read.parquet(path)
    names = [c.strip() for c in raw.columns]
    if "Catagory" in names and "Category" not in names:
        names = ["Category" if n == "Catagory" else n for n in names]
    raw = raw.toDF(*names)
    cols = []
    for c in raw.columns:
        if c == "Lead_Time":
            cols.append(F.expr(f"try_cast(`{c}` AS BIGINT)").alias(c))
        else:
            cols.append(F.col(f"`{c}`").cast("string").alias(c))
    return raw.select(*cols)


def read_forecast_feed(spark: SparkSession, path: str) -> DataFrame:
    return require_columns(read_table(spark, path, schemas.FORECAST_FEED),
                           ("product_id", "step", "ds", "yhat"), "Forecast feed")
