"""Partitioned Parquet tables of totals that grow by batches, each counted exactly once.

A batch's sums are added to the rows already there. The new content of the partitions it touches
is written beside the table first and then put in place, so a job that stops at any point can be
run again: a batch that was ready is put in place before anything else is added, and one that has
been counted is left out.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.session import delete_folder, read_note, write_note


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_totals(spark: SparkSession, table: str, batch: DataFrame, batch_id: str,
               schema: T.StructType, total: str, partition: str) -> None:
    """Add the sums in ``batch`` to the table's rows with the same other columns, or insert them.

    Only the partitions of the batch are rewritten. One job at a time may add to a table.
    """
    _finish(spark, table, schema, partition)
    if read_note(spark, f"{_notes(table)}/counted/{batch_id}") is not None:
        return
    name = f"ready-{uuid.uuid4().hex}"
    folder = f"{_notes(table)}/{name}"
    columns = schema.fieldNames()
    batch.select(*columns).write.parquet(f"{folder}/added")
    added = spark.read.schema(schema).parquet(f"{folder}/added")
    touched = [r[0] for r in added.select(partition).distinct().collect()]
    if touched:
        old = read_or_empty(spark, table, schema).select(*columns).where(F.col(partition).isin(touched))
        (old.union(added).groupBy(*[c for c in columns if c != total])
         .agg(F.sum(total).cast("long").alias(total)).write.parquet(f"{folder}/merged"))
        write_note(spark, f"{_notes(table)}/next", f"{batch_id}\n{name}")
        _finish(spark, table, schema, partition)
    delete_folder(spark, folder)


def _notes(table: str) -> str:
    # Spark does not read folders whose names start with an underscore as part of the table.
    return f"{table.rstrip('/')}/_batches"


def _finish(spark: SparkSession, table: str, schema: T.StructType, partition: str) -> None:
    """Put the batch that is ready in place, unless that was done. Doing it twice is harmless."""
    note = read_note(spark, f"{_notes(table)}/next")
    if note is None:
        return
    batch_id, name = note.rsplit("\n", 1)
    counted = f"{_notes(table)}/counted/{batch_id}"
    if read_note(spark, counted) is None:
        replace_partitions(spark.read.schema(schema).parquet(f"{_notes(table)}/{name}/merged"), table, partition)
        write_note(spark, counted, name)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Write ``rows`` in place of the table's partitions that they belong to, in few files each."""
    (rows.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table))
