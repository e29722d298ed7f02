"""Streaming upkeep of daily and monthly sales, current stock and velocity.

The sales log arrives as Parquet files in a landing folder, oldest first. Each micro-batch is
cleaned as the batch loader does, summed, and added to a partitioned Parquet table under its
number. A sale may land weeks late and still corrects its day. The stream keeps no state but its
position in the log: a restart goes on from there, and a micro-batch that is tried again counts
once.

Stock and velocity follow from the daily table, which is far smaller than the log.

A table belongs to one checkpoint folder: start a new table with a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import settings, tables
from restock.operators import classify, cleaning, demand
from restock.plans import incremental
from restock.sources import schemas

MONTHLY_TABLE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("monthly_sales", T.LongType())])


@dataclass
class StreamPaths:
    landing: str        # folder the log files land in
    checkpoint: str     # stream progress
    table: str          # maintained output table


def run_batches(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None,
                add: Callable[[SparkSession, DataFrame, int], None]) -> None:
    """Hand every landed file not yet seen to ``add``, in micro-batches, then stop."""
    reader = spark.readStream.schema(schemas.SALE_TXNS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    query = (reader.parquet(paths.landing).writeStream
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(lambda rows, number: add(rows.sparkSession, rows, number))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _run(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None,
         add: Callable[[SparkSession, DataFrame, str], None]) -> None:
    run_batches(spark, paths, files_per_trigger,
                lambda session, rows, number: add(session, rows, f"stream-{number}"))


def run_daily_sales(spark: SparkSession, paths: StreamPaths,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file into the daily table; return the table."""
    _run(spark, paths, files_per_trigger,
         lambda session, rows, batch_id: incremental.merge_daily_sales(session, paths.table, rows, batch_id))
    return incremental.read_daily_table(spark, paths.table)


def run_monthly_sales(spark: SparkSession, paths: StreamPaths,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file into the monthly table; return the table."""
    def add(session: SparkSession, rows: DataFrame, batch_id: str) -> None:
        monthly = (cleaning.clean_transactions(rows)
                   .groupBy("product_id", F.trunc(F.to_date("date"), "MM").alias("month"))
                   .agg(F.sum("sales").cast("long").alias("monthly_sales")))
        tables.add_totals(session, paths.table, monthly, batch_id, MONTHLY_TABLE, "monthly_sales", "month")

    _run(spark, paths, files_per_trigger, add)
    return tables.read_or_empty(spark, paths.table, MONTHLY_TABLE).select(*MONTHLY_TABLE.fieldNames())


def run_current_stock(spark: SparkSession, paths: StreamPaths, products: DataFrame,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily table up to date; return units sold and stock per cleaned catalogue row."""
    daily = run_daily_sales(spark, paths, files_per_trigger)
    return demand.current_stock(products, daily).select("product_id", "total_sales_to_date", "current_stock")


def run_velocity(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None,
                 window: int = settings.VELOCITY_WINDOW,
                 threshold: float = settings.VELOCITY_THRESHOLD) -> DataFrame:
    """Bring the daily table up to date; return each product's fast or slow label."""
    return classify.velocity(run_daily_sales(spark, paths, files_per_trigger), window, threshold)
