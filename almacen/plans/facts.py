"""Warehouse facts and their documented (conformed) variants.

Facts carry natural ids.  The conformed variants add surrogate and date keys
and dictionary names on top of them without changing the base facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.functions.timestamps import date_key, timestamp_of
from almacen.operators.columns import default_columns, project_strict, project_tolerant, require_rows
from almacen.operators.keys import dense_key
from almacen.plans import dimensions
from almacen.plans.orders import LINE_COLUMNS, order_line_fact, sql_decimal, sql_timestamp
from almacen.sources.catalog import RawCatalog

ORDER_COLUMNS = (
    "order_id", "customer_id", "channel_id", "store_id", "order_date_id", "billing_address_id",
    "shipping_address_id", "status", "currency_code", "subtotal", "tax_amount", "shipping_fee", "total_amount",
)
PAYMENT_COLUMNS = ("payment_id", "order_id", "method", "status", "amount", "paid_at", "transaction_ref")
SHIPMENT_COLUMNS = (
    "shipment_id", "order_id", "carrier", "tracking_number", "status", "shipped_at", "delivered_at",
)
WEB_SESSION_COLUMNS = ("session_id", "customer_id", "started_at", "ended_at", "source", "device")
NPS_COLUMNS = ("nps_id", "customer_id", "channel_id", "score", "comment", "responded_at")


def with_order_timestamp(orders: DataFrame) -> DataFrame:
    """``orders`` with the parsed date ``order_at``; a non-null date that does not parse fails the job.

    The check is a filter that no optimisation drops, so it costs no extra
    pass and fires whichever columns the job reads.
    """
    types = {f.name: f.dataType for f in orders.schema.fields}
    raw = F.col("order_date")
    parsed = timestamp_of(raw, types.get("order_date"))
    message = F.concat(F.lit("malformed order_date: "), raw.cast("string"))
    sound = F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return orders.where(sound).withColumn("order_at", parsed)


def fact_sales_order(raw: RawCatalog, *, exact: bool = False) -> DataFrame:
    """Order headers with the order date replaced by its calendar day key.

    ``order_date_id`` is the ``YYYYMMDD`` of the order's day.  With ``exact``
    only orders placed exactly at midnight get a key, as a lookup of the
    full timestamp against calendar days would.
    """
    orders = with_order_timestamp(raw["sales_order"])
    at = F.col("order_at")
    key = date_key(at)
    if exact:
        key = F.when(at == F.date_trunc("day", at), key)
    return project_strict(orders.withColumn("order_date_id", key), ORDER_COLUMNS)


def fact_sales_order_item(raw: RawCatalog) -> DataFrame:
    """Order lines with parsed measures, zero-filled discounts and imputed totals; fails if none remains."""
    return require_rows(order_line_fact(raw.get("sales_order_item")), "the order line fact")


def fact_payment(raw: RawCatalog) -> DataFrame:
    """Raw payments projected to the seven warehouse columns (missing ones left out)."""
    return project_tolerant(raw["payment"], PAYMENT_COLUMNS)


def fact_shipment(raw: RawCatalog) -> DataFrame:
    """Raw shipments projected to the seven warehouse columns (missing ones left out)."""
    return project_tolerant(raw["shipment"], SHIPMENT_COLUMNS)


def fact_web_session(sessions: DataFrame) -> DataFrame:
    """Web sessions projected to the six warehouse columns (missing ones left out)."""
    return project_tolerant(sessions, WEB_SESSION_COLUMNS)


def fact_web_session_keyed(raw: RawCatalog) -> DataFrame:
    """Web sessions with a customer surrogate key, start and end day keys and an ended flag."""
    customers = _smallest_key(dimensions.dim_customer(raw), "customer_bk", "customer_sk", "customer_id")
    return raw["web_session"].join(customers, "customer_id", "left").select(
        F.col("session_id").alias("session_bk"),
        F.col("customer_sk").cast("bigint"),
        date_key(F.col("started_at")).alias("start_date_sk"),
        date_key(F.col("ended_at")).alias("end_date_sk"),
        "device",
        F.col("ended_at").isNotNull().alias("is_ended"),
    )


def fact_nps_response(raw: RawCatalog) -> DataFrame:
    """Survey answers with a lenient parse of ``responded_at`` and a guaranteed comment."""
    nps = default_columns(raw["nps_response"], {"comment": (None, "string")})
    types = {f.name: f.dataType for f in nps.schema.fields}
    if "responded_at" in nps.columns:
        nps = nps.withColumn("responded_at", timestamp_of(F.col("responded_at"), types.get("responded_at")))
    return project_tolerant(nps, NPS_COLUMNS)


# -- documented variants -----------------------------------------------------

def fact_order_item_keyed(raw: RawCatalog) -> DataFrame:
    """Clean lines with a dense key and a gross amount of quantity x unit price."""
    lines = fact_sales_order_item(raw)
    keyed = dense_key(lines, "order_item_sk", list(LINE_COLUMNS))
    gross = F.round(F.col("quantity") * F.col("unit_price"), 2).try_cast("decimal(18,2)")
    return keyed.select(
        "order_item_sk", "order_item_id", "order_id", "product_id", "quantity",
        F.col("unit_price").alias("list_price"), gross.alias("total_amount"),
    )


def order_discount(raw: RawCatalog) -> DataFrame:
    """For each distinct order id, the sum of its clean lines' discounts (null without lines)."""
    lines = fact_sales_order_item(raw)
    per_order = lines.groupBy("order_id").agg(F.sum("discount_amount").cast("decimal(38,2)").alias("discount_amount"))
    ids = raw["sales_order"].select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return ids.join(per_order, "order_id", "left")


def _smallest_key(dim: DataFrame, bk: str, sk: str, as_id: str) -> DataFrame:
    return dim.where(F.col(bk).isNotNull()).groupBy(bk).agg(F.min(sk).alias(sk)).withColumnRenamed(bk, as_id)


def fact_sales_order_keyed(raw: RawCatalog) -> DataFrame:
    """Order fact with customer, channel and store surrogate keys."""
    orders = fact_sales_order(raw)
    customers = _smallest_key(dimensions.dim_customer(raw), "customer_bk", "customer_sk", "customer_id")
    channels = _smallest_key(dimensions.dim_channel_keyed(raw), "channel_id", "channel_sk", "channel_id")
    stores = _smallest_key(dimensions.dim_store(raw), "store_bk", "store_sk", "store_id")
    joined = (
        orders.join(customers, "customer_id", "left")
        .join(channels, "channel_id", "left")
        .join(stores, "store_id", "left")
    )
    return joined.select(
        "order_id", "customer_id", "customer_sk", "channel_id", "channel_sk", "store_id", "store_sk",
        F.col("order_date_id").alias("order_date_sk"),
    )


def fact_sales_order_documented(raw: RawCatalog) -> DataFrame:
    """Order fact under the documented names, with the order-level discount."""
    orders = fact_sales_order(raw)
    discounts = order_discount(raw)
    joined = orders.join(discounts, "order_id", "left")
    return joined.select(
        F.col("order_id").alias("order_bk"), "customer_id", "channel_id", "store_id",
        F.col("order_date_id").alias("order_date_sk"), F.col("subtotal").alias("subtotal_amount"),
        "shipping_fee", "discount_amount", "total_amount", "currency_code", "status",
    )


def fact_nps_keyed(raw: RawCatalog) -> DataFrame:
    """Survey answers with customer and channel surrogate keys and a response day key."""
    nps = fact_nps_response(raw)
    customers = _smallest_key(dimensions.dim_customer(raw), "customer_bk", "customer_sk", "customer_id")
    channels = _smallest_key(dimensions.dim_channel_keyed(raw), "channel_id", "channel_sk", "channel_id")
    joined = nps.join(customers, "customer_id", "left").join(channels, "channel_id", "left")
    return joined.select(
        "nps_id", "customer_sk", "channel_sk", date_key(F.col("responded_at")).alias("responded_date_sk"),
        "score", "comment",
    )


def fact_payment_conformed(raw: RawCatalog) -> DataFrame:
    """Payments under their dictionary names with a paid day key."""
    pay = fact_payment(raw)
    return pay.select(
        "payment_id", F.col("order_id").alias("order_bk"), date_key(F.col("paid_at")).alias("paid_date_sk"),
        "status", F.col("method").alias("payment_method"), "amount", "transaction_ref",
    )


def fact_shipment_conformed(raw: RawCatalog) -> DataFrame:
    """Shipments with shipped and delivered day keys and a delivered flag."""
    ship = fact_shipment(raw)
    return ship.select(
        "shipment_id", F.col("order_id").alias("order_bk"), "carrier", "tracking_number",
        date_key(F.col("shipped_at")).alias("shipped_date_sk"),
        date_key(F.col("delivered_at")).alias("delivered_date_sk"),
        F.col("delivered_at").isNotNull().alias("is_delivered"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _sql_date_key(col: str) -> str:
    return f"CAST(strftime(CAST({col} AS DATE), '%Y%m%d') AS INTEGER)"


FACT_SALES_ORDER_SQL = f"""
SELECT order_id, customer_id, channel_id, store_id, {_sql_date_key(sql_timestamp('order_date'))} AS order_date_id,
       billing_address_id, shipping_address_id, status, currency_code, subtotal, tax_amount, shipping_fee, total_amount
FROM sales_order"""

_ALL_CLEAN_LINES_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount,
       COALESCE(line_total, TRY_CAST(round(quantity * unit_price - discount_amount, 2) AS DECIMAL(18,2))) AS line_total
FROM (SELECT order_item_id, order_id, product_id,
             {sql_decimal('quantity', 12, 3)} AS quantity,
             {sql_decimal('unit_price', 18, 2)} AS unit_price,
             COALESCE({sql_decimal('discount_amount', 18, 2)}, CAST(0 AS DECIMAL(18,2))) AS discount_amount,
             {sql_decimal('line_total', 18, 2)} AS line_total
      FROM sales_order_item
      WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL)"""

FACT_SALES_ORDER_ITEM_SQL = _ALL_CLEAN_LINES_SQL

FACT_WEB_SESSION_SQL = "SELECT session_id, customer_id, started_at, ended_at, source, device FROM web_session"

FACT_WEB_SESSION_KEYED_SQL = f"""
WITH c AS ({dimensions.DIM_CUSTOMER_SQL}),
k AS (SELECT customer_bk, MIN(customer_sk) AS customer_sk FROM c GROUP BY customer_bk)
SELECT session_id AS session_bk, customer_sk, {_sql_date_key('started_at')} AS start_date_sk,
       {_sql_date_key('ended_at')} AS end_date_sk, device, ended_at IS NOT NULL AS is_ended
FROM web_session LEFT JOIN k ON customer_id = customer_bk"""

FACT_PAYMENT_SQL = "SELECT payment_id, order_id, method, status, amount, paid_at, transaction_ref FROM payment"

FACT_SHIPMENT_SQL = (
    "SELECT shipment_id, order_id, carrier, tracking_number, status, shipped_at, delivered_at FROM shipment"
)

FACT_NPS_RESPONSE_SQL = f"""
SELECT nps_id, customer_id, channel_id, score, comment, {sql_timestamp('responded_at')} AS responded_at FROM nps_response"""

FACT_ORDER_ITEM_KEYED_SQL = f"""
WITH l AS ({_ALL_CLEAN_LINES_SQL})
SELECT row_number() OVER (ORDER BY order_item_id NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST,
                          quantity NULLS FIRST, unit_price NULLS FIRST, discount_amount NULLS FIRST,
                          line_total NULLS FIRST) AS order_item_sk,
       order_item_id, order_id, product_id, quantity, unit_price AS list_price,
       TRY_CAST(round(quantity * unit_price, 2) AS DECIMAL(18,2)) AS total_amount
FROM l"""

ORDER_DISCOUNT_SQL = f"""
WITH l AS ({_ALL_CLEAN_LINES_SQL}),
d AS (SELECT order_id, CAST(SUM(discount_amount) AS DECIMAL(38,2)) AS discount_amount FROM l GROUP BY order_id)
SELECT o.order_id, d.discount_amount
FROM (SELECT DISTINCT order_id FROM sales_order WHERE order_id IS NOT NULL) o LEFT JOIN d USING (order_id)"""

_CUSTOMER_SK_SQL = f"""
cust AS (SELECT customer_id, MIN(customer_sk) AS customer_sk FROM ({dimensions.DIM_CUSTOMER_SQL.replace('customer_id AS customer_bk', 'customer_id')}) WHERE customer_id IS NOT NULL GROUP BY customer_id),
chan AS (SELECT channel_id, MIN(channel_sk) AS channel_sk FROM ({dimensions.DIM_CHANNEL_KEYED_SQL}) WHERE channel_id IS NOT NULL GROUP BY channel_id)"""

FACT_SALES_ORDER_KEYED_SQL = f"""
WITH {_CUSTOMER_SK_SQL},
st AS (SELECT store_bk AS store_id, MIN(store_sk) AS store_sk FROM ({dimensions.DIM_STORE_SQL}) WHERE store_bk IS NOT NULL GROUP BY store_bk),
o AS ({FACT_SALES_ORDER_SQL})
SELECT o.order_id, o.customer_id, cust.customer_sk, o.channel_id, chan.channel_sk, o.store_id, st.store_sk,
       o.order_date_id AS order_date_sk
FROM o LEFT JOIN cust USING (customer_id) LEFT JOIN chan USING (channel_id) LEFT JOIN st USING (store_id)"""

FACT_SALES_ORDER_DOCUMENTED_SQL = f"""
WITH o AS ({FACT_SALES_ORDER_SQL}), d AS ({ORDER_DISCOUNT_SQL})
SELECT o.order_id AS order_bk, customer_id, channel_id, store_id, order_date_id AS order_date_sk,
       subtotal AS subtotal_amount, shipping_fee, d.discount_amount, total_amount, currency_code, status
FROM o LEFT JOIN d USING (order_id)"""

FACT_NPS_KEYED_SQL = f"""
WITH {_CUSTOMER_SK_SQL}, n AS ({FACT_NPS_RESPONSE_SQL})
SELECT n.nps_id, cust.customer_sk, chan.channel_sk, {_sql_date_key('n.responded_at')} AS responded_date_sk, n.score, n.comment
FROM n LEFT JOIN cust USING (customer_id) LEFT JOIN chan USING (channel_id)"""

FACT_PAYMENT_CONFORMED_SQL = f"""
SELECT payment_id, order_id AS order_bk, {_sql_date_key('paid_at')} AS paid_date_sk, status, method AS payment_method,
       amount, transaction_ref FROM payment"""

FACT_SHIPMENT_CONFORMED_SQL = f"""
SELECT shipment_id, order_id AS order_bk, carrier, tracking_number, {_sql_date_key('shipped_at')} AS shipped_date_sk,
       {_sql_date_key('delivered_at')} AS delivered_date_sk, delivered_at IS NOT NULL AS is_delivered FROM shipment"""
