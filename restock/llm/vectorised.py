"""Pandas functions as column functions that can be defined before a session exists."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column
from pyspark.sql import functions as F


def vectorised(returns: str) -> Callable:
    """Like ``pandas_udf``, but the return type is parsed when the function is first applied."""
    def decorate(function: Callable) -> Callable[..., Column]:
        @wraps(function)
        def apply(*columns) -> Column:
            return F.pandas_udf(function, returns)(*columns)

        return apply

    return decorate
