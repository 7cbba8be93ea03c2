"""Warehouse dimensions.

Surrogate keys are dense (1..N) and repeatable: rows are numbered in the
order of the business key, then the other input columns in output order
(ascending, nulls first, text by code point), so identical rows take
consecutive keys and the keys do not depend on file order or partitioning.
Numbering uses :func:`almacen.operators.keys.dense_key`, which never moves a
whole table into one task.

Lookups (category, address, province) are plain left joins without a
broadcast hint: the planner broadcasts a side only when its measured size is
under the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.timestamps import (
    date_key,
    day_of_week,
    is_weekend,
    spanish_month_name,
    timestamp_of,
    year_month,
)
from almacen.operators.columns import project_strict, project_tolerant, rename_keys, require_columns
from almacen.operators.keys import dense_key
from almacen.plans.orders import sql_timestamp
from almacen.sources.catalog import RawCatalog

# Calendar used when no order date parses at all.
FALLBACK_CALENDAR = (dt.date(2021, 1, 1), dt.date(2021, 12, 31))

CUSTOMER_COLUMNS = ("customer_sk", "customer_bk", "email", "first_name", "last_name", "phone", "status", "created_at")
PRODUCT_COLUMNS = (
    "product_sk", "product_bk", "sku", "name", "category_bk", "category_name",
    "category_parent_bk", "list_price", "status", "created_at",
)
STORE_COLUMNS = (
    "store_sk", "store_bk", "name", "address_bk", "city", "province_id", "postal_code", "country_code",
)
ADDRESS_COLUMNS = (
    "address_sk", "address_bk", "line1", "line2", "city", "province_id", "province_code",
    "province_name", "postal_code", "country_code", "created_at",
)


def _keyed(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Number rows by the present output columns (after the key) and project tolerantly."""
    order = [c for c in columns[1:] if c in df.columns]
    return project_tolerant(dense_key(df, key, order), columns)


def dim_channel(raw: RawCatalog) -> DataFrame:
    """The distinct raw channel rows, unchanged, without a surrogate key."""
    return project_strict(raw["sales_channel"].distinct(), ["channel_id", "code", "name"])


def dim_customer(raw: RawCatalog) -> DataFrame:
    """Every customer row with a dense key; the id becomes ``customer_bk``.

    Exact repeats and changed copies of a customer all stay, each with its
    own key.
    """
    customers = rename_keys(raw["shopper"], {"customer_id": "customer_bk"})
    return _keyed(customers, "customer_sk", CUSTOMER_COLUMNS)


def dim_product(raw: RawCatalog) -> DataFrame:
    """Every product row with a dense key, enriched with its category.

    Keys are given before the lookup, so a category id held by k category
    rows repeats the product k times under one key.  Without a category
    table the three category columns are absent.
    """
    products = rename_keys(raw["product"], {"product_id": "product_bk"})
    order = [c for c in ("product_bk", "sku", "name", "category_id", "list_price", "status", "created_at")
             if c in products.columns]
    keyed = dense_key(products, "product_sk", order)
    categories = raw.get("product_category")
    if categories is None:
        return project_tolerant(keyed, [c for c in PRODUCT_COLUMNS if not c.startswith("category")])
    lookup = categories.select(
        F.col("category_id").alias("category_bk"),
        F.col("name").alias("category_name"),
        F.col("parent_id").alias("category_parent_bk"),
    )
    joined = keyed.withColumnRenamed("category_id", "category_bk").join(lookup, "category_bk", "left")
    return project_tolerant(joined, PRODUCT_COLUMNS)


def dim_store(raw: RawCatalog) -> DataFrame:
    """Stores with a dense key, enriched with city, province, postal code and country.

    Keys are given to store rows before the lookup; an address id held by k
    address rows gives k rows sharing the store's key.
    """
    stores = rename_keys(raw["retail_store"], {"store_id": "store_bk", "address_id": "address_bk"})
    order = [c for c in ("store_bk", "name", "address_bk") if c in stores.columns]
    keyed = dense_key(stores, "store_sk", order)
    addresses = raw.get("address")
    if addresses is None or "address_bk" not in keyed.columns:
        return project_tolerant(keyed, STORE_COLUMNS)
    lookup = addresses.select(
        F.col("address_id").alias("address_bk"), "city", "province_id", "postal_code", "country_code"
    )
    return project_tolerant(keyed.join(lookup, "address_bk", "left"), STORE_COLUMNS)


def product_lookup(raw: RawCatalog) -> DataFrame:
    """Product rows with their category name and parent, without a surrogate key."""
    products = raw["product"]
    categories = raw.get("product_category")
    if categories is None:
        return products
    lookup = categories.select(
        F.col("category_id").alias("category_bk"),
        F.col("name").alias("category_name"),
        F.col("parent_id").alias("category_parent_bk"),
    )
    return products.withColumnRenamed("category_id", "category_bk").join(lookup, "category_bk", "left")


def store_lookup(raw: RawCatalog) -> DataFrame:
    """Store rows with their address's city, province, postal code and country, without a key."""
    stores = raw["retail_store"].withColumnRenamed("address_id", "address_bk")
    addresses = raw.get("address")
    if addresses is None:
        return stores
    lookup = addresses.select(
        F.col("address_id").alias("address_bk"), "city", "province_id", "postal_code", "country_code"
    )
    return stores.join(lookup, "address_bk", "left")


def dim_address(raw: RawCatalog) -> DataFrame:
    """Every address row with its province name and code and a dense key.

    The province table is required.
    """
    provinces = raw.get("province")
    require_columns(provinces, "province", ["province_id", "name", "code"])
    lookup = provinces.select("province_id", F.col("code").alias("province_code"), F.col("name").alias("province_name"))
    addresses = rename_keys(raw["address"], {"address_id": "address_bk"})
    joined = addresses.join(lookup, "province_id", "left")
    return _keyed(joined, "address_sk", ADDRESS_COLUMNS)


def order_date_bounds(orders: DataFrame) -> DataFrame:
    """One row: the earliest and latest parsed order timestamps (null when none parses)."""
    types = {f.name: f.dataType for f in orders.schema.fields}
    at = timestamp_of(F.col("order_date"), types.get("order_date"))
    return orders.select(at.alias("at")).agg(F.min("at").alias("first_order_at"), F.max("at").alias("last_order_at"))


def calendar_days(orders: DataFrame | None) -> DataFrame:
    """One row per day from the first to the last order day, or all of 2021.

    The day sequence is generated from a one-row table of bounds; its length
    is the number of days covered, not the number of orders.
    """
    first, last = FALLBACK_CALENDAR
    if orders is not None and "order_date" in orders.columns:
        b = order_date_bounds(orders)
        start, end = F.to_date("first_order_at"), F.to_date("last_order_at")
        both = start.isNotNull() & end.isNotNull()
        bounds = b.select(
            F.when(both, start).otherwise(F.lit(first)).alias("s"),
            F.when(both, end).otherwise(F.lit(last)).alias("e"),
        )
    else:
        bounds = SparkSession.active().range(1).select(F.lit(first).alias("s"), F.lit(last).alias("e"))
    return bounds.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("date"))


def calendar_attributes(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_sk"),
        d.alias("date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        spanish_month_name(d).alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.weekofyear(d).cast("int").alias("week_number"),
        is_weekend(d).alias("is_weekend"),
        year_month(d).alias("year_month"),
        F.trunc(d, "month").alias("month_date"),
    )


def dim_calendar(raw: RawCatalog) -> DataFrame:
    """Gap-free daily calendar over the order days, sorted by ``date_sk``."""
    return calendar_attributes(calendar_days(raw.get("sales_order"))).orderBy("date_sk")


def dim_calendar_conformed(raw: RawCatalog) -> DataFrame:
    """Gap-free calendar over the days of all facts, so that every date key has its day; 2021 without any."""
    times = {
        "sales_order": ("order_date",),
        "payment": ("paid_at",),
        "shipment": ("shipped_at", "delivered_at"),
        "web_session": ("started_at", "ended_at"),
        "nps_response": ("responded_at",),
    }
    bounds = None
    for table, columns in times.items():
        if table not in raw:
            continue
        rows = raw[table]
        days = [F.to_date(timestamp_of(F.col(c), rows.schema[c].dataType)) for c in columns if c in rows.columns]
        for day in days:
            found = rows.agg(F.min(day).alias("s"), F.max(day).alias("e"))
            bounds = found if bounds is None else bounds.union(found)
    if bounds is None:
        raise ValueError("a calendar needs one table with times at least")
    first, last = FALLBACK_CALENDAR
    span = bounds.agg(F.coalesce(F.min("s"), F.lit(first)).alias("s"), F.coalesce(F.max("e"), F.lit(last)).alias("e"))
    days = span.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 1 DAY"))).alias("date"))
    named = calendar_attributes(days).withColumn("dow", day_of_week(F.col("date")).cast("int"))
    return named.select("date_sk", "date", "year", "quarter", "month", "month_name", "day", "dow", "is_weekend")


def calendar_day_of_week(raw: RawCatalog) -> DataFrame:
    """The calendar days with ``dow`` from Monday 1 to Sunday 7."""
    days = calendar_days(raw.get("sales_order"))
    return days.select(date_key(F.col("date")).alias("date_sk"), "date", day_of_week(F.col("date")).alias("dow"))


def dim_province(raw: RawCatalog) -> DataFrame:
    """Each province with a dense key and its name (the code is not carried)."""
    provinces = raw["province"].select(F.col("province_id").alias("province_bk"), "name")
    return dense_key(provinces, "province_sk", ["province_bk", "name"])


def dim_channel_keyed(raw: RawCatalog) -> DataFrame:
    """Distinct channels keyed by code, then id, then name; the code is the business key."""
    channels = dim_channel(raw).withColumn("channel_bk", F.col("code"))
    keyed = dense_key(channels, "channel_sk", ["channel_bk", "channel_id", "name"])
    return keyed.select("channel_sk", "channel_bk", "channel_id", "code", "name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _nf(*cols: str) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


DIM_CHANNEL_SQL = "SELECT DISTINCT channel_id, code, name FROM sales_channel"

DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nf('customer_id', 'email', 'first_name', 'last_name', 'phone', 'status', 'created_at')}) AS customer_sk,
       customer_id AS customer_bk, email, first_name, last_name, phone, status, created_at
FROM shopper"""

DIM_PRODUCT_SQL = f"""
WITH k AS (
  SELECT row_number() OVER (ORDER BY {_nf('product_id', 'sku', 'name', 'category_id', 'list_price', 'status', 'created_at')}) AS product_sk, *
  FROM product)
SELECT product_sk, product_id AS product_bk, sku, k.name, category_id AS category_bk, c.name AS category_name,
       c.parent_id AS category_parent_bk, list_price, status, created_at
FROM k LEFT JOIN product_category c USING (category_id)"""

DIM_STORE_SQL = f"""
WITH k AS (SELECT row_number() OVER (ORDER BY {_nf('store_id', 'name', 'address_id')}) AS store_sk, * FROM retail_store)
SELECT store_sk, store_id AS store_bk, name, k.address_id AS address_bk, a.city, a.province_id, a.postal_code, a.country_code
FROM k LEFT JOIN address a ON a.address_id = k.address_id"""

DIM_ADDRESS_SQL = f"""
WITH j AS (SELECT a.*, p.code AS province_code, p.name AS province_name
           FROM address a LEFT JOIN province p USING (province_id))
SELECT row_number() OVER (ORDER BY {_nf('address_id', 'line1', 'line2', 'city', 'province_id', 'province_code', 'province_name', 'postal_code', 'country_code', 'created_at')}) AS address_sk,
       address_id AS address_bk, line1, line2, city, province_id, province_code, province_name, postal_code, country_code, created_at
FROM j"""

CALENDAR_DAYS_SQL = f"""
b AS (SELECT CAST(MIN(t) AS DATE) AS s, CAST(MAX(t) AS DATE) AS e
      FROM (SELECT {sql_timestamp('order_date')} AS t FROM sales_order)),
r AS (SELECT CASE WHEN s IS NULL THEN DATE '2021-01-01' ELSE s END AS s,
             CASE WHEN e IS NULL THEN DATE '2021-12-31' ELSE e END AS e FROM b),
days AS (SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date FROM r)"""

DIM_CALENDAR_SQL = f"""
WITH {CALENDAR_DAYS_SQL}
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sk, date,
       CAST(day(date) AS INTEGER) AS day, CAST(month(date) AS INTEGER) AS month, CAST(year(date) AS INTEGER) AS year,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(date)] AS month_name,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week_number,
       isodow(date) >= 6 AS is_weekend, strftime(date, '%Y-%m') AS year_month,
       CAST(date_trunc('month', date) AS DATE) AS month_date
FROM days"""

CALENDAR_DAY_OF_WEEK_SQL = f"""
WITH {CALENDAR_DAYS_SQL}
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sk, date, CAST(isodow(date) AS INTEGER) AS dow FROM days"""

ORDER_DATE_BOUNDS_SQL = f"""
SELECT MIN(t) AS first_order_at, MAX(t) AS last_order_at
FROM (SELECT {sql_timestamp('order_date')} AS t FROM sales_order)"""

DIM_PROVINCE_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nf('province_id', 'name')}) AS province_sk, province_id AS province_bk, name
FROM province"""

DIM_CHANNEL_KEYED_SQL = f"""
SELECT row_number() OVER (ORDER BY {_nf('code', 'channel_id', 'name')}) AS channel_sk, code AS channel_bk, channel_id, code, name
FROM (SELECT DISTINCT channel_id, code, name FROM sales_channel)"""

DIM_CALENDAR_CONFORMED_SQL = f"""
WITH t AS (
  SELECT CAST({sql_timestamp('order_date')} AS DATE) AS d FROM sales_order
  UNION ALL SELECT CAST({sql_timestamp('responded_at')} AS DATE) FROM nps_response
  UNION ALL SELECT CAST(paid_at AS DATE) FROM payment
  UNION ALL SELECT CAST(shipped_at AS DATE) FROM shipment
  UNION ALL SELECT CAST(delivered_at AS DATE) FROM shipment
  UNION ALL SELECT CAST(started_at AS DATE) FROM web_session
  UNION ALL SELECT CAST(ended_at AS DATE) FROM web_session),
b AS (SELECT COALESCE(MIN(d), DATE '2021-01-01') AS s, COALESCE(MAX(d), DATE '2021-12-31') AS e FROM t),
days AS (SELECT CAST(UNNEST(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_sk, date, CAST(year(date) AS INTEGER) AS year,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(date)] AS month_name,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS dow, isodow(date) >= 6 AS is_weekend
FROM days"""
