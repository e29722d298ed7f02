"""Tables that grow by batches: every sale counts once, wherever a job stops."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from restock import tables
from restock.plans import incremental
from restock.session import delete_folder, work_dir
from restock.sources import schemas
from restock.streaming import sales_stream

MARCH, APRIL = dt.date(2024, 3, 5), dt.date(2024, 4, 1)


def log_rows(spark, *sales):
    """Log rows from (product number, units, day)."""
    rows = spark.createDataFrame([(f"p{k}", float(n), str(day)) for k, n, day in sales],
                                 "product_id string, sales double, date string")
    return rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SALE_TXNS])


def totals(table):
    return {(r.product_id, r.date): r.sales for r in table.collect()}


def stopped_before(rows, table, partition):
    raise RuntimeError("stopped")


def stopped_half_way(rows, table, partition):
    """The old March is gone and the new one is not there yet."""
    delete_folder(rows.sparkSession, f"{table}/month=2024-03-01")
    raise RuntimeError("stopped")


@pytest.mark.parametrize("stop", [stopped_before, stopped_half_way])
def test_interrupted_merge_is_finished_before_the_next(spark, monkeypatch, stop):
    table = work_dir(spark, "merge-test") + "/daily"
    first, second = log_rows(spark, (1, 10, MARCH)), log_rows(spark, (1, 100, MARCH), (2, 5, APRIL))
    incremental.merge_daily_sales(spark, table, log_rows(spark, (1, 1, MARCH), (3, 7, MARCH)), "start")
    with monkeypatch.context() as crash:
        crash.setattr(tables, "replace_partitions", stop)
        with pytest.raises(RuntimeError):
            incremental.merge_daily_sales(spark, table, first, "first")
    incremental.merge_daily_sales(spark, table, second, "second")
    incremental.merge_daily_sales(spark, table, first, "first")
    assert totals(incremental.read_daily_table(spark, table)) == {
        ("p1", MARCH): 111, ("p2", APRIL): 5, ("p3", MARCH): 7}


def test_batch_without_usable_rows_changes_nothing(spark):
    table = work_dir(spark, "merge-test") + "/daily"
    incremental.merge_daily_sales(spark, table, log_rows(spark, (1, -3, MARCH)), "returns")
    assert totals(incremental.read_daily_table(spark, table)) == {}


@pytest.mark.parametrize("stop", [stopped_before, stopped_half_way])
def test_stream_goes_on_after_a_stop(spark, monkeypatch, stop):
    base = work_dir(spark, "stream-test")
    paths = sales_stream.StreamPaths(f"{base}/landing", f"{base}/checkpoint", f"{base}/table")
    log_rows(spark, (1, 1, MARCH), (3, 7, MARCH)).coalesce(1).write.parquet(paths.landing)
    sales_stream.run_daily_sales(spark, paths)
    log_rows(spark, (1, 10, MARCH), (2, 5, APRIL)).coalesce(1).write.mode("append").parquet(paths.landing)
    with monkeypatch.context() as crash:
        crash.setattr(tables, "replace_partitions", stop)
        with pytest.raises(StreamingQueryException):
            sales_stream.run_daily_sales(spark, paths)
    expected = {("p1", MARCH): 11, ("p2", APRIL): 5, ("p3", MARCH): 7}
    assert totals(sales_stream.run_daily_sales(spark, paths)) == expected
    assert totals(sales_stream.run_daily_sales(spark, paths)) == expected
