"""Report and snapshot writers (headed CSV and Parquet folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {"header": True, "escape": '"', "dateFormat": "yyyy-MM-dd", "nullValue": r"\N"}

REORDER_REPORT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("lead_time", T.LongType()),
    T.StructField("current_stock", T.DoubleType()),
    T.StructField("projected_demand_lead_time", T.DoubleType()),
    T.StructField("reorder_level", T.DoubleType()),
    T.StructField("recommended_reorder_qty", T.LongType()),
    T.StructField("needs_reorder", T.BooleanType()),
    T.StructField("next_order_date", T.DateType()),
    T.StructField("waste_estimate", T.DoubleType()),
])


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder, replacing what was there. An empty table still gets a header.

    Outer spaces, empty text and NULL (written as ``\\N``) all read back as they were.
    """
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_reorder_report(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, REORDER_REPORT)


def write_snapshot(df: DataFrame, folder: str, stamp: str) -> dict[str, str]:
    """Save ``df`` as CSV and as Parquet under names carrying the run's ``stamp``."""
    base = folder.rstrip("/")
    paths = {"csv": f"{base}/grocery_clean_{stamp}.csv",
             "parquet": f"{base}/grocery_clean_{stamp}.parquet"}
    write_csv(df, paths["csv"])
    write_parquet(df, paths["parquet"])
    return paths
