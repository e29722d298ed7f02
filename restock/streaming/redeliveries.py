"""Daily sales with every sale counted once, kept current while the log arrives as a stream.

Tills send some sales again, up to weeks later. The first row of a txn_id to land is the sale; all
later ones are redeliveries. The deliveries that have landed are a table of their own, with one folder
for each micro-batch: a micro-batch that is tried again replaces its folder and does not see it, so
that it comes to the same result. The daily sums are taken from that folder, so that a micro-batch is
cleaned and compared with earlier ones only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock import tables
from restock.operators import cleaning
from restock.streaming.sales_stream import StreamPaths, run_batches

DELIVERED_TABLE = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("again", T.BooleanType()), T.StructField("units", T.LongType()), T.StructField("month", T.DateType())])
_LANDED_TABLE = T.StructType([
    T.StructField("txn_id", T.LongType()), *DELIVERED_TABLE.fields[:4], T.StructField("batch", T.LongType())])


def first_deliveries(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Adds again: false for the first row of each txn_id, unless ``landed`` has it; true for all others.

    Rows that landed at the same time are copies: one of them is the first.
    """
    nth = F.row_number().over(Window.partitionBy("txn_id").orderBy("loaded_at"))
    return (rows.withColumn("__nth", nth)
            .join(landed.select("txn_id", F.lit(True).alias("__landed")), "txn_id", "left")
            .withColumn("again", (F.col("__nth") > 1) | F.col("__landed").isNotNull()).drop("__nth", "__landed"))


def run_redelivered_sales(spark: SparkSession, paths: StreamPaths, files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file; return (product_id, date, sales, redelivered_units).

    The files must land in the order of loaded_at. There is a row for every day with a delivery,
    also if all were redeliveries.
    """
    delivered, landed = f"{paths.table}/delivered", f"{paths.table}/landed"

    def add(session: SparkSession, rows: DataFrame, batch_id: int) -> None:
        # Parquet keeps the range of txn_id of each file, so that only files with such ids are read.
        low, high = rows.agg(F.min("txn_id"), F.max("txn_id")).first()
        earlier = (tables.read_or_empty(session, landed, _LANDED_TABLE)
                   .where((F.col("batch") < batch_id) & F.col("txn_id").between(low, high) & F.expr("again is not true")))
        kept = cleaning.clean_transactions(rows).select(
            "txn_id", "product_id", F.to_date("date").alias("date"), F.col("sales").alias("units"), "loaded_at")
        folder = f"{landed}/batch={batch_id}"
        first_deliveries(kept, earlier).drop("loaded_at").write.mode("overwrite").parquet(folder)
        sums = (session.read.schema(T.StructType(_LANDED_TABLE.fields[:-1])).parquet(folder)
                .groupBy("product_id", "date", "again").agg(F.sum("units").cast("long").alias("units"))
                .withColumn("month", F.trunc("date", "MM")))
        tables.add_totals(session, delivered, sums, f"stream-{batch_id}", DELIVERED_TABLE, "units", "month")

    run_batches(spark, paths, files_per_trigger, add)
    counted = tables.read_or_empty(spark, delivered, DELIVERED_TABLE)

    def units(again: bool):
        return F.coalesce(F.sum(F.when(F.col("again") == again, F.col("units"))), F.lit(0)).cast("long")

    return counted.groupBy("product_id", "date").agg(units(False).alias("sales"), units(True).alias("redelivered_units"))
