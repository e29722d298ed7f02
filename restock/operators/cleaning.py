"""Cleaning of the product catalogue and the sales log."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions import parsing

_MEDIAN_FILLED = ("lead_time", "reorder_level", "initial_stock", "unit_cost")
_TRUNCATED = ("lead_time", "reorder_level", "initial_stock")


def medians(table: DataFrame, columns: tuple[str, ...]) -> dict[str, float | None]:
    """Exact medians of numeric columns, None for a column without values; NULL and NaN are none.

    The values are counted by ranges, about 1% wide at first. Only the range that holds the middle is
    counted again, in 4096 parts, until it is down to one value. So no task or driver ever holds more
    than a few thousand ranges, however many different values there are.
    """
    pairs = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns))
    values = table.select(F.inline(pairs)).where("value is not null and not isnan(value)")
    counted = values.withColumn("part", F.floor(F.signum("value") * F.log2(1 + F.abs("value")) * 64))
    found, below = dict.fromkeys(columns), dict.fromkeys(columns, 0)
    middle = {}
    while True:
        parts = counted.groupBy("name", "part").agg(
            F.count(F.lit(1)).alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
        narrower = None
        for name in {r.name for r in parts}:
            own = sorted((r for r in parts if r.name == name), key=lambda r: r.part)
            total = sum(r.n for r in own)
            middle.setdefault(name, ((total - 1) // 2, total // 2))
            ends = list(accumulate((r.n for r in own), initial=below[name]))
            first, last = (bisect_right(ends, k) - 1 for k in middle[name])
            if own[first].low == own[first].high and own[last].low == own[last].high:
                found[name] = (own[first].low + own[last].low) / 2
                continue
            below[name], low, high = ends[first], own[first].low, own[last].high
            inside = (F.col("name") == name) & F.col("value").between(low, high)
            part = F.floor((F.col("value") - low) / (high - low) * 4096)
            narrower = F.when(inside, part) if narrower is None else narrower.when(inside, part)
        if narrower is None:
            return found
        counted = values.withColumn("part", narrower).where("part is not null")


def clean_products(products: DataFrame) -> DataFrame:
    """Fill missing numbers with column medians and type the optional fields.

    One output row per input row; repeated rows and SKUs stay. The medians enter the plan as
    constants. A column that is entirely NULL has no median and is an error. lead_time,
    reorder_level and initial_stock are truncated to whole numbers after filling. When present, expiration_date becomes a date
    (``yyyy-MM-dd`` only, else NULL) and current_stock a whole count (junk,
    NaN or NULL give 0).
    """
    middle = medians(products, _MEDIAN_FILLED)
    for c in _MEDIAN_FILLED:
        if middle[c] is None and not products.where(F.col(c).isNull()).isEmpty():
            raise ValueError(f"Products column {c!r} has no values to take a median from")
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(middle[c]).cast("double")) for c in _MEDIAN_FILLED}
    for c in _TRUNCATED:
        filled[c] = filled[c].try_cast("long")
    out = [F.col("product_id").cast("string").alias("product_id"),
           F.col("category").cast("string").alias("category")]
    out += [filled[c].alias(c) for c in _MEDIAN_FILLED]
    cols = set(products.columns)
    if "expiration_date" in cols:
        out.append(parsing.parse_iso_date(F.col("expiration_date")).alias("expiration_date"))
    if "current_stock" in cols:
        out.append(parsing.parse_count(F.col("current_stock")).alias("current_stock"))
    fixed = {"product_id", "category", *_MEDIAN_FILLED, "expiration_date", "current_stock"}
    out += [F.col(c) for c in products.columns if c not in fixed]
    return products.select(*out)


def _typed_log(txns: DataFrame) -> DataFrame:
    ts = parsing.parse_log_timestamp(F.col("date"))
    whole = F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).try_cast("long")
    return txns.withColumns({"__ts": ts, "__sales": whole})


def clean_transactions(txns: DataFrame) -> DataFrame:
    """Keep log rows with a valid date and a product; sales become whole, non-negative units.

    A date is valid when written exactly ``yyyy-MM-dd`` or
    ``yyyy-MM-dd HH:mm:ss`` and naming a real day and time. NULL sales count
    as 0; sales are truncated toward zero and rows still below 0 are dropped
    (returns), as are sales that are no whole number in 64 bits: NaN, infinite or
    larger. Repeated rows are kept, as the log delivers them.
    """
    typed = _typed_log(txns)
    kept = typed.filter(F.col("__ts").isNotNull() & F.col("product_id").isNotNull()
                        & (F.col("__sales") >= 0))
    out = []
    for c in txns.columns:
        if c == "date":
            out.append(F.col("__ts").alias("date"))
        elif c == "sales":
            out.append(F.col("__sales").alias("sales"))
        else:
            out.append(F.col(c))
    return kept.select(*out)


def rejected_transactions(txns: DataFrame) -> DataFrame:
    """The log rows that ``clean_transactions`` drops, with the first failing reason.

    Reasons, tested in order: ``bad_date``, ``null_product``, ``bad_sales`` (NaN, infinite or too
    large to count) and ``negative_sales``.
    Values are the raw input values, so bad rows can be traced to their source.
    """
    typed = _typed_log(txns)
    reason = (F.when(F.col("__ts").isNull(), F.lit("bad_date"))
              .when(F.col("product_id").isNull(), F.lit("null_product"))
              .when(F.col("__sales").isNull(), F.lit("bad_sales"))
              .when(F.col("__sales") < 0, F.lit("negative_sales")))
    return (typed.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("txn_id", "date", "product_id", "sales", "loaded_at", "reason"))
