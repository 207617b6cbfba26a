"""Declared schemas of the five exported tables.

Columns are read by name with fixed types, never inferred, so a changed export
fails loudly instead of silently changing types.  Every field is nullable; the
loading checks decide what a row must carry.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)

CUSTOMERS = StructType([
    StructField("customer_id", StringType()),
    StructField("customer_unique_id", StringType()),
    StructField("customer_zip_code_prefix", StringType()),
    StructField("customer_city", StringType()),
    StructField("customer_state", StringType()),
])

PURCHASES = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("order_status", StringType()),
    StructField("order_purchase_timestamp", TimestampNTZType()),
    StructField("order_approved_at", TimestampNTZType()),
    StructField("order_delivered_carrier_date", TimestampNTZType()),
    StructField("order_delivered_customer_date", TimestampNTZType()),
    StructField("order_estimated_delivery_date", TimestampNTZType()),
    StructField("exported_at", TimestampNTZType()),
])

PURCHASE_ITEMS = StructType([
    StructField("order_id", StringType()),
    StructField("order_item_id", IntegerType()),
    StructField("product_id", StringType()),
    StructField("seller_id", StringType()),
    StructField("shipping_limit_date", TimestampNTZType()),
    StructField("price", MONEY),
    StructField("freight_value", MONEY),
])

REVIEWS = StructType([
    StructField("review_id", StringType()),
    StructField("order_id", StringType()),
    StructField("review_score", IntegerType()),
    StructField("review_comment_title", StringType()),
    StructField("review_comment_message", StringType()),
    StructField("review_creation_date", TimestampNTZType()),
    StructField("review_answer_timestamp", TimestampNTZType()),
])

PRODUCTS = StructType([
    StructField("product_id", StringType()),
    StructField("product_category_name", StringType()),
    StructField("product_name_length", IntegerType()),
    StructField("product_description_length", IntegerType()),
    StructField("product_photos_qty", IntegerType()),
    StructField("product_weight_g", IntegerType()),
])

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "purchase_items": PURCHASE_ITEMS,
    "reviews": REVIEWS,
    "products": PRODUCTS,
}

# Id columns a row must carry to be kept, per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "purchases": ("order_id", "customer_id"),
    "purchase_items": ("order_id", "order_item_id", "product_id"),
    "reviews": ("review_id", "order_id"),
    "products": ("product_id",),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
