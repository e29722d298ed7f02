"""Plan shapes: Python runs only in the two numerical kernels, and ABC avoids one-task windows."""

import pytest

from restock import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

NATIVE = ["load_products", "load_transactions", "daily_sales", "prepare_datasets", "current_stock",
          "product_revenue", "abc_classes", "approx_abc_classes", "velocity", "forecast_naive", "forecast_products",
          "reorder_from_forecast_feed", "stock_projection", "type_grocery", "spread_sales",
          "cleaning_audit", "table_profile", "top_reorders"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE)
def test_no_python_outside_kernels(spark, tables, name):
    text = plan(getattr(queries, name)(spark, tables["sf0.001"]))
    assert not any(node in text for node in PYTHON_NODES), name


def test_abc_running_share_is_computed_per_range(spark, tables):
    from restock.operators import classify
    df = queries.product_revenue(spark, tables["sf0.001"])
    text = plan(classify.abc_classes(df, n_ranges=8))
    # The running sum is a window partitioned by value range; only the offsets table,
    # one row per range, is ever ordered as a whole.
    assert "windowspecdefinition(__range" in text


def test_parquet_scan_reads_only_needed_columns(spark, tables):
    text = plan(queries.daily_sales(spark, tables["sf0.001"]))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<date:string,product_id:string,sales:double>")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_log_is_summed_before_it_meets_the_catalogue(spark, tables):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = optimized(queries.unmatched_sales(spark, tables["sf0.001"]))
    finally:
        spark.conf.set(key, before)
    assert "LeftAnti" not in text


def test_service_level_joins_the_daily_rows_once(spark, tables):
    assert optimized(queries.service_level_stock(spark, tables["sf0.001"])).count("Join ") == 1


def test_sales_cube_keeps_no_product_ids_beyond_its_first_level(spark, tables):
    assert "distinct" not in optimized(queries.sales_cube(spark, tables["sf0.001"]))
