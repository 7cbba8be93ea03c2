"""The star schema of the data dictionary, with keys that all resolve.

Each dimension has one row per natural id, so a key in a fact finds exactly
one row.  Facts carry surrogate keys instead of natural ids and day keys
instead of times.  Documented columns that no raw table provides are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.timestamps import date_key
from almacen.operators.joins import join_guarded
from almacen.operators.keys import dense_key
from almacen.plans import dimensions, facts
from almacen.plans.orders import sql_timestamp
from almacen.sources import fs
from almacen.sources.catalog import RawCatalog
from almacen.sources.versions import WarehouseVersions
from almacen.sources.writers import warehouse_dir

REFERENCES = ("customer_sk", "channel_sk", "store_sk")


def _dimension(rows: DataFrame, natural_id: str, key: str, columns: dict[str, str]) -> DataFrame:
    """One row per non-null id, the smallest where versions differ, with a dense key and renamed columns.

    ``natural_id`` stays beside the documented columns, for the facts to look keys up.
    """
    others = [F.col(source).alias(name) for name, source in columns.items()]
    versions = rows.filter(F.col(natural_id).isNotNull()).groupBy(F.col(natural_id).alias("natural_id"))
    one = versions.agg(F.min(F.struct(*others)).alias("row")).select("natural_id", "row.*")
    return dense_key(one, key, ["natural_id"])


def documented_dimensions(raw: RawCatalog) -> dict[str, DataFrame]:
    """The keyed dimensions, each with its ``natural_id``, and the calendar."""
    named = raw["product"].join(
        raw["product_category"].groupBy("category_id").agg(F.min("name").alias("category_name")), "category_id", "left"
    )
    return {
        "dim_channel": _dimension(raw["sales_channel"], "channel_id", "channel_sk", {"channel_bk": "code", "code": "code", "name": "name"}),
        "dim_product": _dimension(named, "product_id", "product_sk", {
            "product_bk": "sku", "sku": "sku", "name": "name", "category_bk": "category_id",
            "category_name": "category_name", "list_price": "list_price", "status": "status", "created_at": "created_at",
        }),
        "dim_customer": _dimension(raw["shopper"], "customer_id", "customer_sk", {
            "customer_bk": "customer_id", "first_name": "first_name", "last_name": "last_name", "email": "email", "phone": "phone",
        }),
        "dim_address": _dimension(raw["address"], "address_id", "address_sk", {
            "address_bk": "address_id", "street": "line1", "postal_code": "postal_code", "province_bk": "province_id",
        }),
        "dim_province": _dimension(raw["province"], "province_id", "province_sk", {"province_bk": "province_id", "name": "name"}),
        "dim_store": _dimension(raw["retail_store"], "store_id", "store_sk", {
            "store_bk": "store_id", "name": "name", "address_bk": "address_id",
        }),
        "dim_calendar": dimensions.dim_calendar_conformed(raw),
    }


def documented_facts(raw: RawCatalog, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The facts, with the keys of ``dims``; fails on a malformed order date."""

    def keyed(fact: DataFrame, row_id: str, *names: str) -> DataFrame:
        for name in names:
            keys = dims[f"dim_{name}"].select(F.col("natural_id").alias(f"{name}_id"), f"{name}_sk")
            fact = join_guarded(fact, keys, f"{name}_id", spread_by=row_id)
        return fact

    orders = keyed(facts.fact_sales_order(raw), "order_id", "customer", "channel", "store")
    lines = facts.fact_order_item_keyed(raw)
    skus = dims["dim_product"].select(F.col("natural_id").alias("product_id"), "product_bk")
    sessions = keyed(raw["web_session"], "session_id", "customer")
    nps = keyed(facts.fact_nps_response(raw), "nps_id", "customer", "channel")
    return {
        "fact_sales_order": join_guarded(orders, facts.order_discount(raw), "order_id").select(
            F.col("order_id").alias("order_bk"), *REFERENCES, F.col("order_date_id").alias("order_date_sk"),
            F.col("subtotal").alias("subtotal_amount"), "shipping_fee", "discount_amount", "total_amount", "currency_code", "status",
        ),
        "fact_order_item": join_guarded(lines, skus, "product_id").select(
            "order_item_sk", F.col("order_item_id").alias("order_item_bk"), F.col("order_id").alias("sales_order_bk"),
            "product_bk", "quantity", "list_price", "total_amount",
        ),
        "fact_payment": facts.fact_payment_conformed(raw).drop("payment_id"),
        "fact_shipment": facts.fact_shipment_conformed(raw).drop("shipment_id"),
        "fact_web_session": sessions.select(
            F.col("session_id").alias("session_bk"), "customer_sk", date_key(F.col("started_at")).alias("start_date_sk"),
            date_key(F.col("ended_at")).alias("end_date_sk"), "device", F.col("ended_at").isNotNull().alias("is_ended"),
        ),
        "fact_nps_response": nps.select(
            F.col("nps_id").alias("nps_bk"), "customer_sk", "channel_sk",
            date_key(F.col("responded_at")).alias("responded_date_sk"), "score", "comment",
        ),
    }


def refresh_documented_warehouse(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whole star schema as one version, and report rows and null references of every table.

    The tables go to a folder of their own, ``documented`` in the warehouse
    folder unless ``out_dir`` is given.  Readers see the new tables only when
    all are written.
    """
    raw = RawCatalog.from_folder(spark, raw_dir)
    versions = WarehouseVersions(spark, out_dir or fs.join(warehouse_dir(spark), "documented"))
    load = versions.load()
    dims = documented_dimensions(raw)
    for name, table in (dims | documented_facts(raw, dims)).items():
        load.stage(name, table.drop("natural_id"))
    load.commit()
    reports = []
    for name, table in versions.read().items():
        keys = [c for c in table.columns if name.startswith("fact_") and (c in REFERENCES or c.endswith("_date_sk"))]
        nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(k).isNull()) for k in keys], F.lit(0))
        reports.append(table.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("null_keys")).select(
            F.lit(name).alias("table_name"), "row_count", "null_keys"
        ))
    return reduce(DataFrame.unionByName, reports)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _sql_rows(table: str, source: str, nulls: str = "0") -> str:
    return f"SELECT '{table}' AS table_name, COUNT(*) AS row_count, CAST(COALESCE(SUM({nulls}), 0) AS BIGINT) AS null_keys FROM {source}"


def _sql_missing(table: str, column: str, of: str | None = None) -> str:
    return f"CAST({of or column} IS NULL OR {of or column} NOT IN (SELECT {column} FROM {table}) AS INTEGER)"


_CUSTOMER = _sql_missing("shopper", "customer_id")
_CHANNEL = _sql_missing("sales_channel", "channel_id")


def _sql_undated(*times: str) -> str:
    return " + ".join(f"CAST({t} IS NULL AS INTEGER)" for t in times)


REFRESH_DOCUMENTED_WAREHOUSE_SQL = " UNION ALL ".join([
    *[
        _sql_rows(name, f"(SELECT DISTINCT {key} FROM {source} WHERE {key} IS NOT NULL)")
        for name, source, key in (
            ("dim_channel", "sales_channel", "channel_id"), ("dim_product", "product", "product_id"),
            ("dim_customer", "shopper", "customer_id"), ("dim_address", "address", "address_id"),
            ("dim_province", "province", "province_id"), ("dim_store", "retail_store", "store_id"),
        )
    ],
    _sql_rows("dim_calendar", f"({dimensions.DIM_CALENDAR_CONFORMED_SQL})"),
    _sql_rows("fact_order_item", f"({facts.FACT_SALES_ORDER_ITEM_SQL})"),
    _sql_rows("fact_sales_order", "sales_order", " + ".join([
        _CUSTOMER, _CHANNEL, _sql_missing("retail_store", "store_id"), _sql_undated(sql_timestamp("order_date"))])),
    _sql_rows("fact_payment", "payment", _sql_undated("paid_at")),
    _sql_rows("fact_shipment", "shipment", _sql_undated("shipped_at", "delivered_at")),
    _sql_rows("fact_web_session", "web_session", f"{_CUSTOMER} + {_sql_undated('started_at', 'ended_at')}"),
    _sql_rows("fact_nps_response", "nps_response", f"{_CUSTOMER} + {_CHANNEL} + {_sql_undated(sql_timestamp('responded_at'))}"),
])
