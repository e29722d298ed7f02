"""Grocery feed jobs: clean with an audit and snapshot, convert to analysis inputs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from restock import settings
from restock.operators import grocery
from restock.plans import analysis
from restock.sources import readers, writers


@dataclass
class CleanedFeed:
    feed: DataFrame
    audit: DataFrame
    snapshot: dict[str, str] | None


def clean_grocery_feed(spark: SparkSession, feed_path: str, snapshot_dir: str | None = None,
                       stamp: str | None = None) -> CleanedFeed:
    """Read the feed as text, clean it, count rule hits and save a dated snapshot."""
    raw = readers.read_grocery_feed(spark, feed_path)
    clean = grocery.clean_feed(raw)
    audit = grocery.cleaning_audit(raw)
    snap = None
    if snapshot_dir is not None:
        stamp = stamp or dt.datetime.now().strftime("%Y%m%d_%H%M%S")
        snap = writers.write_snapshot(clean, snapshot_dir, stamp)
        snap["audit"] = f"{snapshot_dir.rstrip('/')}/cleaning_audit_{stamp}.csv"
        writers.write_csv(audit, snap["audit"])
        # Later steps read the saved snapshot rather than re-parsing the text.
        clean = spark.read.parquet(snap["parquet"])
    return CleanedFeed(clean, audit, snap)


@dataclass
class Converted:
    products_path: str
    transactions_path: str
    products: DataFrame
    transactions: DataFrame


def convert_feed(spark: SparkSession, feed: DataFrame, out_dir: str, as_of: dt.date,
                 default_lead_time: int = settings.DEFAULT_LEAD_TIME) -> Converted:
    """Write the catalogue and the spread daily sales log as headed CSV folders."""
    products = grocery.grocery_to_products(feed, default_lead_time)
    txns = grocery.spread_sales(feed, as_of)
    p_path = out_dir.rstrip("/") + "/products.csv"
    t_path = out_dir.rstrip("/") + "/transactions.csv"
    writers.write_csv(products, p_path)
    writers.write_csv(txns, t_path)
    return Converted(p_path, t_path, readers.read_products(spark, p_path),
                     readers.read_sale_txns(spark, t_path))


def convert_grocery(spark: SparkSession, feed_path: str, out_dir: str, as_of: dt.date,
                    default_lead_time: int = settings.DEFAULT_LEAD_TIME,
                    cleaned: bool = False) -> Converted:
    """Convert the raw feed (or, with ``cleaned``, the cleaned feed) into analysis inputs."""
    if cleaned:
        feed = clean_grocery_feed(spark, feed_path, out_dir.rstrip("/") + "/snapshot").feed
    else:
        feed = readers.read_grocery_feed(spark, feed_path)
    return convert_feed(spark, feed, out_dir, as_of, default_lead_time)


def grocery_reorder_report(spark: SparkSession, feed_path: str, out_dir: str, as_of: dt.date,
                           model: str = settings.MODEL_NAIVE, cleaned: bool = True,
                           top_n: int | None = None) -> DataFrame:
    """Full analysis on inputs converted from the grocery feed: expiry-aware reorder advice."""
    conv = convert_grocery(spark, feed_path, out_dir.rstrip("/") + "/converted", as_of,
                           cleaned=cleaned)
    return analysis.run_inventory_analysis(
        spark, conv.products_path, conv.transactions_path, out_dir.rstrip("/") + "/reports",
        as_of=as_of, model=model, top_n=top_n)
