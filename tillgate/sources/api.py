"""Marketplace API responses: classification, envelope unwrapping.

A stored response body is ``{"metadata": {...}, "data": [element, ...]}``.
Bodies are parsed once into a VARIANT (``try_parse_json``), which tells
invalid JSON, a missing ``data`` field, a non-list and an empty list apart
without any Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import parse_json
from ..functions.money import try_amount
from ..functions.time import parse_instant
from ..session import stored

# Element fields of an order response, all read as text first.
ORDER_FIELDS = ("order_id", "created_at", "processed_at", "order_item_id", "product_id", "SKU",
                "quantity", "price", "currency", "total_price", "customer_id", "is_b2b")
# Element fields of a catalog response (every value is text or null).
CATALOG_FIELDS = ("product_id", "asin", "seller_sku", "title", "brand", "model", "product_type",
                  "status", "quantity", "attributes_json", "price", "currency")


def _text_struct(fields) -> str:
    return "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``_body`` (VARIANT, null for invalid JSON) and ``_data`` (the ``data`` field)."""
    return (responses.withColumn("_body", parse_json("body"))
            .withColumn("_data", F.expr("try_variant_get(_body, '$.data', 'variant')")))


def outcome(status_code: Column | str = "status_code") -> Column:
    """Classify a parsed response: ``http_error``, ``invalid_json``, ``missing_data``,
    ``not_a_list``, ``empty`` or ``ok``, as if checked in that order."""
    sc = F.col(status_code) if isinstance(status_code, str) else status_code
    is_obj = F.expr("try_variant_get(_body, '$', 'map<string,variant>')").isNotNull()
    arr = F.expr("try_variant_get(_data, '$', 'array<variant>')")
    return (F.when(sc >= 400, "http_error")
            .when(F.array_size(arr) > 0, "ok")  # early, as it spares nearly all responses the other checks
            .when(F.col("_body").isNull(), "invalid_json")
            .when(~is_obj | F.col("_data").isNull(), "missing_data")
            .when(arr.isNull(), "not_a_list")
            .otherwise("empty"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its outcome and, for a list, its element count."""
    p = with_parsed_body(responses).withColumn("outcome", outcome())
    n = F.array_size(F.expr("try_variant_get(_data, '$', 'array<variant>')"))
    return p.withColumn("elements", F.when(F.col("outcome").isin("ok", "empty"), n).cast("bigint")) \
        .drop("_body", "_data")


def _elements(responses: DataFrame, endpoint: str, fields, keep) -> DataFrame:
    """Elements of the usable responses of ``endpoint``, every field as text.

    The ``data`` path of the parsed body cast to an array of structs
    is null for invalid JSON, a non-object body, a missing ``data`` or a
    non-list, and ``explode`` yields nothing for null or empty arrays, so only
    the ``ok`` responses of :func:`outcome` contribute rows.
    """
    r = responses.where((F.col("endpoint") == endpoint) & (F.col("status_code") < 400))
    return _exploded(r.select(*keep, parse_json("body", ".data", _text_struct(fields)).alias("data")), keep)


def _exploded(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per element of the array ``data``."""
    # For a bare column Spark would add a filter on its size, and parse every body again for it.
    return parsed.select(*keep, F.explode(F.coalesce("data", F.array())).alias("_e")).select(*keep, "_e.*")


def order_elements(responses: DataFrame, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """One typed row per element of the usable order responses.

    Fields map by name (unknown ones dropped, missing ones null); values that
    do not convert give null.  ``response_id`` and ``requested_at`` are kept.
    Only the named ``fields`` are unwrapped.
    """
    return _typed(_elements(responses, "orders", fields, ["response_id", "requested_at"]))


def _typed(raw: DataFrame) -> DataFrame:
    """Order elements with every field in its type."""
    typed = {"created_at": parse_instant("created_at"), "processed_at": parse_instant("processed_at"),
             "product_id": F.col("product_id").try_cast("bigint"), "quantity": F.col("quantity").try_cast("bigint"),
             "price": try_amount("price"), "total_price": try_amount("total_price"), "is_b2b": F.col("is_b2b").try_cast("boolean")}
    return raw.select("response_id", "requested_at", *(typed.get(f, F.col(f)).alias(f.lower()) for f in ORDER_FIELDS if f in raw.columns))


def _usable() -> Column:
    return ~F.coalesce(F.col("status_code") >= 400, F.lit(False)) & (F.coalesce(F.size("data"), F.lit(0)) > 0)


def parse_orders(responses: DataFrame) -> DataFrame:
    """Every order response with its elements in the array ``data``, stored; unusable ones keep their ``body``.

    A load both judges the responses and unwraps them, some loads more than
    once; from this table they do so without parsing all bodies again.
    """
    parsed = responses.where(F.col("endpoint") == "orders").withColumn("data", parse_json("body", ".data", _text_struct(ORDER_FIELDS)))
    return stored(parsed.select("response_id", "endpoint", "requested_at", "status_code", F.when(~_usable(), F.col("body")).alias("body"), "data"), "parsed-orders")


def parsed_elements(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`order_elements`, from the result of :func:`parse_orders`."""
    return _typed(_exploded(parsed.where("status_code < 400"), ["response_id", "requested_at"]))


def unusable_orders(parsed: DataFrame) -> DataFrame:
    """The order responses that hold no elements, with their ``outcome``, from the result of :func:`parse_orders`."""
    judged = classify_responses(parsed.where(~_usable())).select("response_id", "endpoint", "requested_at", "status_code", "outcome")
    return stored(judged, "unusable-orders")


def catalog_elements(responses: DataFrame) -> DataFrame:
    """One text row per element of the usable catalog responses."""
    return _elements(responses, "catalog", CATALOG_FIELDS, ["response_id", "requested_at"])
