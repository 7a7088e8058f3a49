"""Declared schemas of the retail tables.

Reads always pass these schemas, so no file footer is sampled for inference and a type
change in the files surfaces as an error instead of a silent widening.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)
BONUS = DecimalType(20, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(("category_id", IntegerType()), ("category_name", StringType()))

CATEGORY_DELETES = _schema(
    ("request_id", LongType()), ("batch_id", IntegerType()), ("category_id", IntegerType())
)

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("city", StringType()),
    ("created_at", TimestampNTZType()),
    ("total_spent", TOTAL),
    ("loyalty_tier", StringType()),
)

STAFF = _schema(("staff_id", LongType()), ("staff_name", StringType()), ("store_id", LongType()))

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("brand_id", IntegerType()),
    ("category_id", IntegerType()),
    ("model_year", IntegerType()),
    ("list_price", PRICE),
)

STOCKS = _schema(("store_id", LongType()), ("product_id", LongType()), ("quantity", IntegerType()))

STORE_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("staff_id", LongType()),
    ("order_date", DateType()),
    ("order_status", StringType()),
    ("created_at", TimestampNTZType()),
)

ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
)

RESTOCK_REQUESTS = _schema(
    ("request_id", LongType()),
    ("store_id", LongType()),
    ("product_id", LongType()),
    ("restock_qty", IntegerType()),
    ("requested_at", TimestampNTZType()),
)

ORDER_REQUESTS = _schema(
    ("request_id", LongType()),
    ("customer_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("store_id", LongType()),
    ("requested_at", TimestampNTZType()),
)

PRICE_UPDATES = _schema(
    ("update_id", LongType()),
    ("product_id", LongType()),
    ("list_price", PRICE),
    ("updated_at", TimestampNTZType()),
    ("updated_by", StringType()),
)

PRICE_EDITS = _schema(
    ("edit_id", LongType()),
    ("product_id", LongType()),
    ("list_price", PRICE),
    ("edited_at", TimestampNTZType()),
    ("edited_by", StringType()),
)

DISCONTINUE_REQUESTS = _schema(
    ("request_id", LongType()),
    ("product_id", LongType()),
    ("replacement_product_id", LongType()),
    ("requested_at", TimestampNTZType()),
)

# Logs written by the change-driven jobs.
CUSTOMER_LOG = _schema(
    ("log_id", LongType()),
    ("customer_id", LongType()),
    ("action", StringType()),
    ("log_date", TimestampNTZType()),
)

PRICE_HISTORY = _schema(
    ("history_id", LongType()),
    ("product_id", LongType()),
    ("old_price", PRICE),
    ("new_price", PRICE),
    ("change_date", TimestampNTZType()),
    ("changed_by", StringType()),
)

ORDER_AUDIT = _schema(
    ("audit_id", LongType()),
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("store_id", LongType()),
    ("staff_id", LongType()),
    ("order_date", DateType()),
    ("audit_timestamp", TimestampNTZType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "categories": CATEGORIES,
    "category_deletes": CATEGORY_DELETES,
    "customers": CUSTOMERS,
    "staff": STAFF,
    "products": PRODUCTS,
    "stocks": STOCKS,
    "store_orders": STORE_ORDERS,
    "order_items": ORDER_ITEMS,
    "restock_requests": RESTOCK_REQUESTS,
    "order_requests": ORDER_REQUESTS,
    "price_updates": PRICE_UPDATES,
    "price_edits": PRICE_EDITS,
    "discontinue_requests": DISCONTINUE_REQUESTS,
}
