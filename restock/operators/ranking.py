"""Top-k reports with a rank column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list, cols: list[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank.

    Runs as a distributed top-k (``TakeOrderedAndProject``); the ranking window
    then sees at most ``k`` rows.
    """
    top = df.select(*cols).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)
