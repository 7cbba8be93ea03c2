"""Order lines and order headers: cleaning and the valid-sales join.

Most sales figures share one definition:

* *clean lines* follow the order line fact rules (text measures parsed,
  discounts zero-filled, missing totals imputed, lines without ids dropped);
* a line is *valid* when it joins, on ``order_id``, a header whose status is
  exactly ``PAID`` or ``FULFILLED`` (case and spaces matter);
* exact repeated rows of either input count once, and a line joins each
  distinct header row of its order.

Exact copies are removed with ``distinct()``, whose partial aggregation
collapses copies before the shuffle, so even a row copied a huge number of
times never lands whole in one task.  The line/header join then runs on
de-duplicated data keyed by ``order_id``, which is spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from almacen.functions.numbers import parse_decimal
from almacen.functions.timestamps import timestamp_of, year_month
from almacen.operators.columns import require_columns, status_in_set

LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "line_total",
)
VALID_STATUSES = ("PAID", "FULFILLED")

MONEY = DecimalType(18, 2)


def clean_lines(items: DataFrame) -> DataFrame:
    """Apply the order line rules to raw lines (no guards, no de-duplication).

    Measures are parsed from text (quantity to 3 decimals, money to 2, half
    up); a null discount becomes 0; a null total becomes quantity x price -
    discount, rounded half up; lines with a null id are dropped.
    """
    types = {f.name: f.dataType for f in items.schema.fields}
    qty = parse_decimal(F.col("quantity"), 12, 3, types.get("quantity"))
    price = parse_decimal(F.col("unit_price"), 18, 2, types.get("unit_price"))
    discount = F.coalesce(
        parse_decimal(F.col("discount_amount"), 18, 2, types.get("discount_amount")), F.lit(0).cast(MONEY)
    )
    supplied = parse_decimal(F.col("line_total"), 18, 2, types.get("line_total"))
    parsed = items.where(
        F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        qty.alias("quantity"),
        price.alias("unit_price"),
        discount.alias("discount_amount"),
        supplied.alias("line_total"),
    )
    imputed = F.round(F.col("quantity") * F.col("unit_price") - F.col("discount_amount"), 2).try_cast(MONEY)
    return parsed.withColumn("line_total", F.coalesce(F.col("line_total"), imputed))


def order_line_fact(items: DataFrame | None) -> DataFrame:
    """The order line fact: every raw line cleaned, repeats kept.

    Fails when the table or one of its seven columns is missing.
    """
    require_columns(items, "sales_order_item", LINE_COLUMNS)
    return clean_lines(items.select(*LINE_COLUMNS))


def distinct_clean_lines(items: DataFrame) -> DataFrame:
    """Clean lines of the distinct raw line rows."""
    raw = items.select(*LINE_COLUMNS).where(
        F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return clean_lines(raw.distinct())


def parsed_headers(orders: DataFrame) -> DataFrame:
    """Distinct header rows with ``order_at`` (parsed, lenient), ``order_day`` and ``year_month``."""
    types = {f.name: f.dataType for f in orders.schema.fields}
    at = timestamp_of(F.col("order_date"), types.get("order_date"))
    return (
        orders.distinct()
        .withColumn("order_at", at)
        .withColumn("order_day", F.to_date("order_at"))
        .withColumn("year_month", year_month(F.col("order_at")))
    )


def valid_headers(orders: DataFrame, currency: str | None = None) -> DataFrame:
    """Distinct headers with status exactly PAID or FULFILLED (and the currency, if given)."""
    cond = status_in_set(F.col("status"), VALID_STATUSES) & F.col("order_id").isNotNull()
    if currency is not None:
        cond = cond & (F.col("currency_code") == F.lit(currency))
    return parsed_headers(orders.where(cond))


HEADER_FIELDS = (
    "order_id",
    "customer_id",
    "channel_id",
    "store_id",
    "shipping_address_id",
    "billing_address_id",
    "status",
    "currency_code",
    "order_at",
    "order_day",
    "year_month",
)


def valid_lines(orders: DataFrame, items: DataFrame, currency: str | None = None) -> DataFrame:
    """Clean lines joined to each distinct valid header of their order.

    Columns: the seven line columns plus the header's customer, channel,
    store, addresses, status, currency, order time, day and ``year_month``.
    """
    headers = valid_headers(orders, currency).select(*[c for c in HEADER_FIELDS if c != "order_id"], "order_id")
    return distinct_clean_lines(items).join(headers, "order_id", "inner")


def per_order_sales(lines: DataFrame, *group: str) -> DataFrame:
    """Valid sales of each order within the given grouping columns.

    Lines are summed per ``order_id`` first, which needs no shuffle after the
    line/header join (both are keyed by ``order_id``), so the grouping that
    follows works on one row per order and group instead of one per line.
    """
    return lines.groupBy("order_id", *group).agg(F.sum("line_total").alias("order_sales"))


def sales_by(lines: DataFrame, *group: str) -> DataFrame:
    """Valid sales (sum of non-null totals) and valid orders (distinct ids) per group."""
    per_order = per_order_sales(lines, *group)
    return per_order.groupBy(*group).agg(
        F.sum("order_sales").cast("decimal(38,2)").alias("valid_sales"),
        F.count(F.lit(1)).alias("valid_orders"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same rules, used by the tests to check the
# Spark plans.  Each constant is a chain of CTEs to prefix a query with.

def _sql_trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def sql_decimal(col: str, precision: int, scale: int) -> str:
    t = _sql_trim(f"CAST({col} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL({precision},{scale})) END"
    )


def sql_timestamp(col: str) -> str:
    t = _sql_trim(f"CAST({col} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-5][0-9])?') "
        f"THEN COALESCE(try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S'), "
        f"try_strptime({t}, '%Y-%m-%d')) END"
    )


CLEAN_LINES_SQL = f"""
raw_lines AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_amount, line_total
              FROM sales_order_item
              WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL),
parsed_lines AS (
  SELECT order_item_id, order_id, product_id,
         {sql_decimal('quantity', 12, 3)} AS quantity,
         {sql_decimal('unit_price', 18, 2)} AS unit_price,
         COALESCE({sql_decimal('discount_amount', 18, 2)}, CAST(0 AS DECIMAL(18,2))) AS discount_amount,
         {sql_decimal('line_total', 18, 2)} AS line_total
  FROM raw_lines),
clean_lines AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount,
         COALESCE(line_total, TRY_CAST(round(quantity * unit_price - discount_amount, 2) AS DECIMAL(18,2))) AS line_total
  FROM parsed_lines)"""

VALID_HEADERS_SQL = f"""
headers AS (
  SELECT DISTINCT * FROM sales_order),
parsed_headers AS (
  SELECT *, {sql_timestamp('order_date')} AS order_at FROM headers),
valid_headers AS (
  SELECT *, CAST(order_at AS DATE) AS order_day, strftime(order_at, '%Y-%m') AS year_month
  FROM parsed_headers
  WHERE status IN ('PAID', 'FULFILLED') AND order_id IS NOT NULL)"""

VALID_LINES_SQL = f"""{CLEAN_LINES_SQL},{VALID_HEADERS_SQL},
valid_lines AS (
  SELECT l.*, h.customer_id, h.channel_id, h.store_id, h.shipping_address_id, h.billing_address_id,
         h.status, h.currency_code, h.order_at, h.order_day, h.year_month
  FROM clean_lines l JOIN valid_headers h USING (order_id))"""
