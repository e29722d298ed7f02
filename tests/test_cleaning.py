"""Edge cases of the cleaning steps."""

import datetime as dt
import statistics

import numpy as np
import pytest

from restock.operators import cleaning
from restock.session import work_dir
from restock.sources import readers, schemas


def test_kept_and_rejected_rows_make_up_the_log(spark):
    odd = [("2024-01-05", "a", 2.9), ("2024-01-05\n", "a", 1.0), ("2024-01-05 10:00:00\n", "a", 1.0), ("2024-01-05", "a", float("nan")),
           ("2024-01-05", "a", float("inf")), ("2024-01-05", "a", 1e300), ("2024-01-05", "a", -0.5), ("2024-01-05", "a", -1.0),
           ("2024-01-05", None, None), ("2024-01-05", "a", None)]
    log = spark.createDataFrame([(k, d, p, None, s, dt.datetime(2024, 1, 6)) for k, (d, p, s) in enumerate(odd)],
                                "txn_id long, date string, product_id string, category string, sales double, loaded_at timestamp")
    kept = {r.txn_id: r.sales for r in cleaning.clean_transactions(log).collect()}
    dropped = {r.txn_id: r.reason for r in cleaning.rejected_transactions(log).collect()}
    assert kept == {0: 2, 6: 0, 9: 0}
    assert dropped == {1: "bad_date", 2: "bad_date", 3: "bad_sales", 4: "bad_sales", 5: "bad_sales", 7: "negative_sales",
                       8: "null_product"}


@pytest.mark.parametrize("count", [1, 2, 1000, 1001])
def test_medians_are_exact(spark, count):
    draw = np.random.default_rng(count)
    a, b = draw.lognormal(3, 2, count), draw.integers(-3, 4, count).astype(float)
    c = np.where(draw.random(count) < 0.5, 1.0, np.nextafter(1.0, 2))
    rows = [(*map(float, r), None) for r in zip(a, b, c)] + [(None, float("nan"), None, None)]
    found = cleaning.medians(spark.createDataFrame(rows, "a double, b double, c double, d double"), ("a", "b", "c", "d"))
    assert found == {"a": statistics.median(a), "b": statistics.median(b), "c": statistics.median(c), "d": None}


def test_parquet_is_read_with_the_declared_types(spark):
    path = work_dir(spark, "typed") + "/products.parquet"
    spark.sql("select 5 lead_time, 'p' product_id, 'x' extra, cast(2 as float) unit_cost").write.parquet(path)
    read = readers.read_table(spark, path, schemas.PRODUCTS)
    assert read.columns == ["product_id", "lead_time", "unit_cost", "extra"]
    assert tuple(read.first()) == ("p", 5.0, 2.0, "x")
