"""ABC classes, focus products and fast/slow movers.

ABC needs a running share over the whole catalogue ordered by revenue. An
unpartitioned window would pull every row into one task, so the exact version
range-partitions the rows by (revenue desc, product_id), sums each range once,
broadcasts the few range offsets and runs the running sum inside each range.
Ties, including a large block of zero-revenue products, are split across ranges
by product_id, so no range grows with a hot value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock import settings
from restock.operators.ranking import top_k
from restock.session import cut_lineage

_DEC = "decimal(38,10)"


def _classify(cum_pct):
    return (F.when(cum_pct <= settings.ABC_CUT_A, F.lit("A"))
            .when(cum_pct <= settings.ABC_CUT_B, F.lit("B"))
            .otherwise(F.lit("C")))


def _abc_columns(revenue: DataFrame) -> list[str]:
    lead = ["product_id", "category", "sales", "unit_cost", "annual_revenue"]
    return [c for c in lead if c in revenue.columns] + [c for c in revenue.columns if c not in lead]


def _ranged_running_sum(df: DataFrame, order: list, n_ranges: int) -> DataFrame:
    """Add ``__cum``: the running sum of ``__vd`` along ``order``.

    Rows are range-partitioned on ``order`` and reliably checkpointed, so equal
    keys and large ties are split across ranges by the trailing sort keys and
    every later pass sees the same ranges. Each range is summed once; those few
    sums give each range the total of earlier ranges (n_ranges rows at most,
    broadcast), and the running sum inside a range finishes the job.
    """
    ranged = cut_lineage(df.repartitionByRange(n_ranges, *order)
                         .withColumn("__range", F.spark_partition_id()))
    sums = ranged.groupBy("__range").agg(F.sum("__vd").alias("__range_sum"))
    w_prior = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    prior = sums.select("__range", F.coalesce(F.sum("__range_sum").over(w_prior),
                                              F.lit(0).cast(_DEC)).alias("__prior"))
    w = (Window.partitionBy("__range").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(F.broadcast(prior), "__range")
            .withColumn("__cum", F.col("__prior") + F.sum("__vd").over(w)))


def abc_classes(revenue: DataFrame, value_col: str = "annual_revenue",
                n_ranges: int | None = None) -> DataFrame:
    """Exact running revenue share and ABC class for every catalogue row.

    Rows are ordered by ``value_col`` descending (missing values last), ties by
    product_id. ``cum_pct`` includes the row itself and is divided by the grand
    total, or by 1 when that total is 0. Sums are taken in decimal so the
    result does not depend on partitioning or task order.
    """
    spark = revenue.sparkSession
    if n_ranges is None:
        n_ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [F.col(value_col).desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    base = revenue.withColumn("__vd", F.coalesce(F.col(value_col).cast(_DEC), F.lit(0).cast(_DEC)))
    summed = _ranged_running_sum(base, order, n_ranges)
    # The grand total is one scalar, read from the checkpointed rows.
    total = summed.agg(F.sum("__vd")).first()[0]
    t = float(total) if total else 0.0
    cum_pct = F.col("__cum").cast("double") / F.lit(t if t != 0 else 1.0)
    return summed.select(*_abc_columns(revenue), cum_pct.alias("cum_pct")) \
        .withColumn("abc_class", _classify(F.col("cum_pct")))


def approx_abc_classes(revenue: DataFrame, value_col: str = "annual_revenue",
                       tolerance: float = 0.001) -> DataFrame:
    """ABC classes from a running share that is off by at most ``tolerance``, without a global order.

    Rows are added up by ranges of revenue, each 0.02% wide, so that there are as many ranges at any
    size of the catalogue. A row gets the share up to the end of its range. Only the rows of ranges
    that hold more than ``tolerance`` of the total, mostly equal revenues, are put in order.
    """
    # Several passes read the revenue table: compute it once.
    revenue = cut_lineage(revenue)
    value = F.coalesce(F.col(value_col).cast("double"), F.lit(0.0))
    # Rows without revenue come last and add nothing.
    ranged = revenue.withColumn("__v", value).withColumn(
        "__at", F.when(F.col("__v") > 0, F.floor(F.log2("__v") * -4096)).otherwise(F.lit(1 << 40)))
    sums = cut_lineage(ranged.groupBy("__at").agg(F.sum("__v").alias("__sum"), F.count(F.lit(1)).alias("__n")))
    total = sums.agg(F.sum("__sum")).first()[0] or 1.0
    large = (F.col("__n") > 1) & (F.col("__sum") > tolerance * total)
    # One row per range of revenue: some 200,000 for all amounts from a cent to a trillion.
    up_to = Window.orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sums.select("__at", F.sum("__sum").over(up_to).alias("__end"), large.alias("__large"),
                          F.sum(F.when(large, F.col("__sum")).otherwise(0.0)).over(up_to).alias("__large_end"))
    placed = ranged.join(F.broadcast(offsets), "__at")
    shares = placed.where(~F.col("__large")).withColumn("__share", F.col("__end") / total)
    if not sums.where(large).isEmpty():
        order = [F.desc("__v"), F.col("product_id").asc_nulls_last()]
        summed = _ranged_running_sum(placed.where("__large").withColumn("__vd", F.col("__v").cast(_DEC)), order,
                                     int(revenue.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        before = F.col("__end") - F.col("__large_end")
        shares = shares.unionByName(summed.select(*placed.columns, (
            (before + F.col("__cum").cast("double")) / total).alias("__share")))
    return (shares.select(*_abc_columns(revenue), F.col("__share").alias("cum_pct"))
            .withColumn("abc_class", _classify(F.col("cum_pct"))))


def abc_share(abc: DataFrame) -> DataFrame:
    """Number and share of catalogue rows per ABC class (the pie chart's data)."""
    counts = abc.groupBy("abc_class").agg(F.count(F.lit(1)).alias("n_products"))
    w = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # At most three rows reach this window.
    return counts.select("abc_class", "n_products",
                         (F.col("n_products") / F.sum("n_products").over(w)).alias("share"))


def focus_products(revenue: DataFrame, top_n: int = settings.FOCUS_TOP_N,
                   value_col: str = "annual_revenue") -> DataFrame:
    """The top ``top_n`` catalogue rows by revenue (ties by product_id), with their rank."""
    return top_k(revenue, top_n, [F.col(value_col).desc_nulls_last(),
                                  F.col("product_id").asc_nulls_last()],
                 ["product_id", value_col])


def velocity(daily: DataFrame, window: int = settings.VELOCITY_WINDOW,
             threshold: float = settings.VELOCITY_THRESHOLD) -> DataFrame:
    """Recent over all-history mean daily sales per product, labelled fast or slow.

    The recent mean covers the product's last ``window`` daily rows (rows, not
    calendar days). A ratio of 0 is reported when the overall mean is not
    positive.
    """
    w = Window.partitionBy("product_id").orderBy(F.col("date").desc())
    ranked = daily.withColumn("__rn", F.row_number().over(w))
    agg = ranked.groupBy("product_id").agg(
        F.avg("sales").alias("__all"),
        F.avg(F.when(F.col("__rn") <= window, F.col("sales"))).alias("__recent"))
    ratio = F.when(F.col("__all") > 0, F.col("__recent") / F.col("__all")).otherwise(F.lit(0.0))
    return agg.select("product_id", ratio.alias("speed_ratio")).withColumn(
        "velocity_label", F.when(F.col("speed_ratio") >= threshold, "fast").otherwise("slow"))


def abc_velocity_matrix(abc: DataFrame, vel: DataFrame) -> DataFrame:
    """Count catalogue rows per (ABC class, velocity label); NULL label when a product never sold."""
    return (abc.select("product_id", "abc_class")
            .join(vel.select("product_id", "velocity_label"), "product_id", "left")
            .groupBy("abc_class", "velocity_label")
            .agg(F.count(F.lit(1)).alias("n_products")))


def focus_monthly_trend(focus: DataFrame, monthly: DataFrame,
                        examples: int = settings.PLOT_EXAMPLES) -> DataFrame:
    """Monthly series of the products at the first ``examples`` focus ranks."""
    chosen = focus.filter(F.col("rank") <= examples).select("product_id").distinct()
    # ``chosen`` holds at most ``examples`` rows.
    return monthly.join(F.broadcast(chosen), "product_id", "left_semi") \
        .select("product_id", "month", "monthly_sales")
