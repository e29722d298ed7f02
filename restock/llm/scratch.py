"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restock.session import work_dir


class Scratch:
    """A new folder for one operator call, holding the tables it reads more than once.

    A written table is read again after an executor is lost, where a cached one would be
    recomputed. Tables that a returned DataFrame still reads stay in the folder; ``drop``
    removes the others as soon as they are used up.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.base = work_dir(spark, job)
        self._made = 0

    def save(self, df: DataFrame, **options: str) -> DataFrame:
        """Writes a table and returns it as read again. options: those of Parquet files."""
        path = f"{self.base}/{self._made:03d}"
        self._made += 1
        df.write.options(**options).parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Removes tables that ``save`` returned."""
        jvm = self.spark._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
