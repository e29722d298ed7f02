"""Safe parsers for messy text, written as native Spark column expressions.

Each function takes a column and returns a column, so the parsing runs inside
whole-stage code generation over whole tables instead of per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first and month-first layouts tried, in this order, for feed dates.
FEED_DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d", "d/M/yyyy")

# Status values recognised after trimming and lower-casing.
STATUS_NAMES = {"active": "Active", "backordered": "Backordered",
                "discontinued": "Discontinued"}

# Blank grocery categories are filled from an exact (lower-cased, untrimmed)
# product name match; anything else becomes "Grocery".
CATEGORY_BY_NAME = {
    "milk": "Dairy", "cheese": "Dairy", "yogurt": "Dairy",
    "apple": "Produce", "banana": "Produce", "carrot": "Produce",
    "bread": "Bakery", "cake": "Bakery",
}
DEFAULT_CATEGORY = "Grocery"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only drops spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == F.lit(""))


def number_or_null(c: Column) -> Column:
    """Finite decimal number after trimming white space, else NULL."""
    t = strip_ws(c.cast("string"))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def truncate_to_long(x: Column) -> Column:
    """Truncate a double toward zero into a long (NULL stays NULL)."""
    return x.try_cast("long")


def parse_count(c: Column) -> Column:
    """Whole count from text: decimal read, truncated toward zero; junk, NaN, infinity or NULL is 0."""
    return F.coalesce(truncate_to_long(number_or_null(c)), F.lit(0).cast("long"))


def parse_money(c: Column) -> Column:
    """Money from text such as ``$1,234.50``: strip space, ``$`` and ``,``; junk or NULL is 0.0."""
    t = F.regexp_replace(strip_ws(c.cast("string")), r"[$,]", "")
    return F.coalesce(F.when(t.rlike(_NUMBER), t.try_cast("double")), F.lit(0.0))


def parse_percent(c: Column, lo: float = -3.0, hi: float = 3.0) -> Column:
    """Percentage text such as ``089%`` as a fraction, clipped to [lo, hi]; junk or NULL is 0.0.

    Only digits, ``-`` and ``.`` are kept before reading the number.
    """
    kept = F.regexp_replace(strip_ws(c.cast("string")), r"[^0-9.\-]", "")
    value = F.when(kept.rlike(_NUMBER), kept.try_cast("double") / F.lit(100.0))
    return F.least(F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(lo)), F.lit(hi))


def parse_feed_date(c: Column, formats=FEED_DATE_FORMATS) -> Column:
    """First of ``formats`` that gives a real calendar date, else NULL."""
    t = strip_ws(c.cast("string"))
    return F.coalesce(*[F.try_to_date(t, f) for f in formats])


def parse_iso_date(c: Column) -> Column:
    """Calendar date of text written exactly ``yyyy-MM-dd``; anything else is NULL."""
    t = c.cast("string")
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_log_timestamp(c: Column) -> Column:
    """Timestamp (without time zone) of text ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.

    The layout is checked exactly; the cast then rejects impossible days and
    times (``2024-02-30``, ``25:00:00``). Junk and NULL give NULL. The result
    does not depend on the session time zone.
    """
    t = c.cast("string")
    shape = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    return F.when(shape, t.try_cast("timestamp_ntz"))


def normalize_status(c: Column) -> Column:
    """Active, Backordered or Discontinued from free text; anything else is Active."""
    key = F.lower(strip_ws(c))
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), F.lit("Active"))


def category_from_name(name: Column) -> Column:
    """Category implied by an exact lower-cased product name, defaulting to Grocery."""
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_BY_NAME.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.lower(name)), F.lit(DEFAULT_CATEGORY))
