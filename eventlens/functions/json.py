"""Canonical JSON rendering of orders.

The wire format keeps the order topic's member names in sorted order:
``citeName`` (city), ``itemId``, ``price``, ``timeStamp`` (epoch ms) and
``userId``.  ``to_json`` omits null members and writes non-ASCII text as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_json(city: Column, item_id: Column, price: Column, ts_ms: Column, user_id: Column) -> Column:
    """JSON text ``{"citeName":..,"itemId":..,"price":..,"timeStamp":..,"userId":..}``, nulls omitted."""
    return F.to_json(F.struct(city.alias("citeName"), item_id.alias("itemId"),
                              price.cast("double").alias("price"), ts_ms.alias("timeStamp"),
                              user_id.alias("userId")))
