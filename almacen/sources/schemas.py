"""Declared schemas of the raw operational tables.

Ids are 64-bit integers, money is ``decimal(18,2)`` and timestamps carry no
zone.  Three kinds of column stay text at this layer because their builders
parse them: ``sales_order.order_date``, ``nps_response.responded_at`` and the
four measures of ``sales_order_item``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
    "DECIMAL(18,2)": DecimalType(18, 2),
}


def _schema(ddl: str) -> StructType:
    """Parse the small ``name TYPE, ...`` lists below without a Spark session."""
    fields = []
    for item in ddl.split(", "):
        name, dtype = item.split(" ")
        fields.append(StructField(name, _TYPES[dtype], True))
    return StructType(fields)

_DDL = {
    "sales_channel": "channel_id BIGINT, code STRING, name STRING",
    "province": "province_id BIGINT, name STRING, code STRING",
    "product_category": "category_id BIGINT, name STRING, parent_id BIGINT",
    "product": (
        "product_id BIGINT, sku STRING, name STRING, category_id BIGINT, "
        "list_price DECIMAL(18,2), status STRING, created_at TIMESTAMP_NTZ"
    ),
    "retail_store": "store_id BIGINT, name STRING, address_id BIGINT",
    "shopper": (
        "customer_id BIGINT, email STRING, first_name STRING, last_name STRING, "
        "phone STRING, status STRING, created_at TIMESTAMP_NTZ"
    ),
    "address": (
        "address_id BIGINT, line1 STRING, line2 STRING, city STRING, province_id BIGINT, "
        "postal_code STRING, country_code STRING, created_at TIMESTAMP_NTZ"
    ),
    "sales_order": (
        "order_id BIGINT, customer_id BIGINT, channel_id BIGINT, store_id BIGINT, "
        "order_date STRING, billing_address_id BIGINT, shipping_address_id BIGINT, "
        "status STRING, currency_code STRING, subtotal DECIMAL(18,2), "
        "tax_amount DECIMAL(18,2), shipping_fee DECIMAL(18,2), total_amount DECIMAL(18,2)"
    ),
    "sales_order_item": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity STRING, "
        "unit_price STRING, discount_amount STRING, line_total STRING"
    ),
    "payment": (
        "payment_id BIGINT, order_id BIGINT, method STRING, status STRING, "
        "amount DECIMAL(18,2), paid_at TIMESTAMP_NTZ, transaction_ref STRING"
    ),
    "shipment": (
        "shipment_id BIGINT, order_id BIGINT, carrier STRING, tracking_number STRING, "
        "status STRING, shipped_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ"
    ),
    "web_session": (
        "session_id BIGINT, customer_id BIGINT, started_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, source STRING, device STRING"
    ),
    "nps_response": (
        "nps_id BIGINT, customer_id BIGINT, channel_id BIGINT, score INT, "
        "comment STRING, responded_at STRING"
    ),
}

RAW_SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# The raw tables every full refresh reads; web_session is optional.
RAW_TABLES: tuple[str, ...] = (
    "sales_channel",
    "province",
    "product_category",
    "product",
    "retail_store",
    "shopper",
    "address",
    "sales_order",
    "sales_order_item",
    "payment",
    "shipment",
    "nps_response",
)
