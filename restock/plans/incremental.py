"""Incremental upkeep in batch: merge late sales into the daily table, ingest appended rows.

``merge_daily_sales`` adds a batch of newly landed log rows to an existing daily
table in place. It is safe to rerun after a stop at any point: each batch counts
exactly once (see :mod:`restock.tables`).

``ingest_appended`` copies rows landed since the previous run from a landing
folder into the ingested log with Structured Streaming's exactly-once file
sink (trigger ``availableNow``), so each landed file is ingested once across
runs and restarts; ``refresh_reports`` then reruns the analysis on the full
ingested history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import settings, tables
from restock.operators import cleaning, demand
from restock.plans import analysis
from restock.sources import schemas

# Partitioned by month. A merge batch carries late rows from up to a few weeks back,
# so it touches two or three months either way; monthly folders rewrite about the same
# volume as daily ones with a thirtieth of the files.
DAILY_TABLE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("sales", T.LongType()), T.StructField("month", T.DateType())])


def write_daily_table(daily: DataFrame, path: str) -> None:
    """Save a daily table partitioned by month, the layout the merge updates in place."""
    (daily.withColumn("month", F.trunc("date", "MM")).select(*DAILY_TABLE.fieldNames())
     .hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path))


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_or_empty(spark, path, DAILY_TABLE).select("product_id", "date", "sales")


def merge_daily_sales(spark: SparkSession, table: str, new_rows: DataFrame, batch_id: str) -> None:
    """Add the clean sales of ``new_rows`` (raw log rows) to the daily table at ``table``.

    Matching (product_id, date) rows are increased, new pairs inserted, nothing deleted. Only the
    months that the batch touches are rewritten, and a batch_id counts once.
    """
    daily = demand.daily_sales(cleaning.clean_transactions(new_rows)).withColumn("month", F.trunc("date", "MM"))
    tables.add_totals(spark, table, daily, batch_id, DAILY_TABLE, "sales", "month")


def ingest_appended(spark: SparkSession, landing: str, store: str, checkpoint: str) -> None:
    """Copy log files landed since the previous run into ``store``, each exactly once."""
    stream = spark.readStream.schema(schemas.SALE_TXNS).option("latestFirst", "false").parquet(landing)
    q = (stream.writeStream.format("parquet").option("path", store)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def refresh_reports(spark: SparkSession, products_path: str, landing: str, work: str,
                    as_of: dt.date, model: str = settings.MODEL_NAIVE) -> DataFrame:
    """Ingest what landed since the last run, then rewrite the four reports over all history."""
    store = f"{work.rstrip('/')}/ingested_log"
    ingest_appended(spark, landing, store, f"{work.rstrip('/')}/ingest_checkpoint")
    return analysis.run_inventory_analysis(spark, products_path, store,
                                           f"{work.rstrip('/')}/reports", as_of=as_of, model=model)
