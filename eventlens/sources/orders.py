"""Order messages of the order topic: de-duplication, schema validation and typing.

A message is valid when its value parses as one JSON object whose exact-case
keys ``userId`` and ``timeStamp`` hold integers (no fraction or exponent, 64-bit)
and ``price`` a finite number.  Quoted numbers do not qualify.  ``itemId`` may be
absent or null, else an integer; ``citeName`` (the city) absent or null, else a
string; other keys are ignored.

The value is parsed once into a VARIANT (``try_parse_json``), whose stored type
per member tells integers, decimals, doubles and strings apart exactly.  All of
it is built-in expressions, so no row leaves the JVM.  Invalid messages get a
reason: ``not_json`` (null, not a JSON object, or unparsable), ``missing_field``
(userId, price or timeStamp absent or null) or ``bad_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_TOPIC = "orders"
ORDER_COLUMNS = ["msg_partition", "msg_offset", "msg_time", "user_id", "item_id", "city",
                 "price", "ts_ms"]
REJECT_COLUMNS = ["msg_partition", "msg_offset", "value", "reason"]
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, msg_partition, msg_offset)``.

    Rows sharing that key are copies of one dump row, so a whole-row ``distinct``
    gives the same result as de-duplicating on the key, and plans as a hash
    aggregate whose map side folds copies before the shuffle.
    """
    return messages.distinct()


def _member(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _kind(member: Column) -> Column:
    return F.schema_of_variant(member)


def _absent_or_null(member: Column) -> Column:
    return member.isNull() | F.is_variant_null(member)


def classify_orders(messages: DataFrame) -> DataFrame:
    """Distinct order-topic messages with typed order columns and a ``reason`` (null if valid)."""
    return classify_order_messages(distinct_messages(messages.filter(F.col("topic") == ORDER_TOPIC)))


def classify_order_messages(orders: DataFrame) -> DataFrame:
    """Type each message row as an order (no de-duplication, so it also runs on streams)."""
    # The parser stops after the first value.  In an array that ends with the text's own hash, text after the
    # order can't hide: to close the array early and still pass, it would have to hold that hash.
    end = F.xxhash64("value")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(","), end.cast("string"), F.lit("]")))
    staged = orders.select("msg_partition", "msg_offset", "msg_time", "value", listed.alias("_v"))
    v = F.variant_get(F.col("_v"), "$[0]", "variant")
    alone = ((F.try_variant_get(F.col("_v"), "$[1]", "bigint") == end)
             & F.variant_get(F.col("_v"), "$[2]", "variant").isNull())
    user, stamp, price = _member(v, "userId"), _member(v, "timeStamp"), _member(v, "price")
    item, city = _member(v, "itemId"), _member(v, "citeName")
    price_kind = _kind(price)
    price_value = F.try_variant_get(v, "$.price", "double")
    is_object = F.coalesce(_kind(v).startswith("OBJECT") & alone, F.lit(False))
    missing = _absent_or_null(user) | _absent_or_null(stamp) | _absent_or_null(price)
    types_ok = ((_kind(user) == "BIGINT") & (_kind(stamp) == "BIGINT")
                & ((price_kind == "BIGINT") | (price_kind == "DOUBLE") | price_kind.startswith("DECIMAL"))
                & ~F.isnan(price_value) & (F.abs(price_value) != F.lit(float("inf")))
                & (_absent_or_null(item) | (_kind(item) == "BIGINT"))
                & (_absent_or_null(city) | (_kind(city) == "STRING")))
    reason = (F.when(~is_object, F.lit("not_json"))
               .when(missing, F.lit("missing_field"))
               .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_type")))
    return staged.select(
        "msg_partition", "msg_offset", "msg_time", "value",
        F.try_variant_get(v, "$.userId", "bigint").alias("user_id"),
        F.try_variant_get(v, "$.itemId", "bigint").alias("item_id"),
        F.try_variant_get(v, "$.citeName", "string").alias("city"),
        price_value.alias("price"),
        F.try_variant_get(v, "$.timeStamp", "bigint").alias("ts_ms"),
        reason.alias("reason"))


def _rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, as an ``explode`` of a zero-or-one element array.

    A plain ``filter`` on ``reason`` would be pushed below the de-duplication
    with the parsed VARIANT substituted into it, re-parsing every message once
    per field check; the generator is not a filter, so it stays where it is and
    reads the already-parsed columns.
    """
    one = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.inline(one))


def valid_orders(classified: DataFrame) -> DataFrame:
    """Typed orders: msg_partition, msg_offset, msg_time, user_id, item_id, city, price, ts_ms."""
    return _rows_where(classified, F.col("reason").isNull(), ORDER_COLUMNS)


def rejected_orders(classified: DataFrame) -> DataFrame:
    """Quarantine rows: msg_partition, msg_offset, value (unchanged) and reason."""
    return _rows_where(classified, F.col("reason").isNotNull(), REJECT_COLUMNS)


def parse_orders(messages: DataFrame) -> DataFrame:
    """Valid typed orders straight from raw topic messages."""
    return valid_orders(classify_orders(messages))
