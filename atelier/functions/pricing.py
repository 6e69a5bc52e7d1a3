"""Shop prices and sale windows.

The catalog feed carries most prices in source units (0.01..0.3); the shop
shows them in shop units. A price strictly between 0 and 100 is converted,
prices already in shop units stay, and null or 0 stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lowest shop price and the step used when converting source-unit prices.
MIN_SHOP_PRICE = 990
PRICE_SCALE = 1000
PRICE_STEP = 100
PRICE_ENDING = 10


def shop_price(col: str | Column = "price") -> Column:
    """greatest(990, round(price * 1000) * 100 - 10) for 0 < price < 100, else price."""
    p = F.col(col) if isinstance(col, str) else col
    converted = F.greatest(
        F.lit(MIN_SHOP_PRICE).cast("decimal(20,2)"),
        (F.round(p * PRICE_SCALE, 0) * PRICE_STEP - PRICE_ENDING).cast("decimal(20,2)"),
    )
    return F.when((p > 0) & (p < 100), converted).otherwise(p).cast("decimal(10,2)")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp_ntz")


def sale_active(as_of, pct: str = "sale_discount_pct", start: str = "sale_starts_at",
                end: str = "sale_ends_at") -> Column:
    """A sale runs when its percentage is positive and as_of lies in [start, end];
    a null start or end leaves that side open."""
    t = _ts(as_of)
    return (F.coalesce(F.col(pct), F.lit(0)) > 0) & \
        (F.col(start).isNull() | (F.col(start) <= t)) & \
        (F.col(end).isNull() | (t <= F.col(end)))


def sale_price(price: Column, as_of, pct: str = "sale_discount_pct") -> Column:
    """round(price * (100 - pct) / 100, 2) while a sale is active, else price."""
    discounted = F.round(price * (F.lit(100) - F.col(pct)) / F.lit(100), 2)
    return F.when(sale_active(as_of, pct), discounted).otherwise(price).cast("decimal(10,2)")


def stock_status(stock: str | Column = "stock", low: int = 5) -> Column:
    """'Out of Stock' at 0, 'Low Stock' below ``low``, else 'In Stock'."""
    s = F.col(stock) if isinstance(stock, str) else stock
    return (F.when(s == 0, F.lit("Out of Stock"))
            .when(s < low, F.lit("Low Stock"))
            .otherwise(F.lit("In Stock")))
