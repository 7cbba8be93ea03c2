"""Warehouse refreshes, exports and quarantine tables: the jobs that write.

Every refresh builds its tables as lazy plans and stages them
(:class:`almacen.sources.writers.Publication`): each is written in full to a
staging folder of the run, the guards that need data (an empty line fact)
run on the staged files, and only then are all tables moved into place
together.  A failure part-way (a malformed order date raises inside the
staged write) therefore leaves every previously published table untouched.
The wide table is built from the staged facts rather than recomputed.
Surrogate keys are deterministic, so a rerun on the same inputs writes
identical tables.

Each job returns one row per written table with the number of rows written,
counted from the written files.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators.columns import require_rows
from almacen.plans import customers, dimensions, facts, quality, wide
from almacen.sources import fs
from almacen.sources.catalog import RawCatalog
from almacen.sources.schemas import RAW_SCHEMAS
from almacen.sources.versions import Load, WarehouseVersions
from almacen.sources.writers import Publication, publish_table, read_table, warehouse_dir

WIDE_TABLE = "wide_sales_table"


def build_dimensions(raw: RawCatalog) -> dict[str, DataFrame]:
    """The six dimensions as lazy DataFrames."""
    return {
        "dim_channel": dimensions.dim_channel(raw),
        "dim_customer": dimensions.dim_customer(raw),
        "dim_product": dimensions.dim_product(raw),
        "dim_store": dimensions.dim_store(raw),
        "dim_address": dimensions.dim_address(raw),
        "dim_calendar": dimensions.dim_calendar(raw),
    }


def build_facts(raw: RawCatalog) -> dict[str, DataFrame]:
    """The facts as lazy DataFrames (plus web sessions when that table exists)."""
    built = {
        "fact_sales_order": facts.fact_sales_order(raw),
        "fact_sales_order_item": facts.fact_sales_order_item(raw),
        "fact_payment": facts.fact_payment(raw),
        "fact_shipment": facts.fact_shipment(raw),
        "fact_nps_response": facts.fact_nps_response(raw),
    }
    if "web_session" in raw:
        built["fact_web_session"] = facts.fact_web_session(raw["web_session"])
    return built


def _row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    frames = [
        read_table(spark, path, fmt).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts and checksums of lazily built tables, as one union of aggregates (nothing is written).

    The checksum reads every column, so each value is parsed and every check
    runs; it notices repeated rows and does not depend on the order of the rows.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("checksum")).select(
            F.lit(name).alias("table_name"), "row_count", "checksum"
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stage(
    publication: Publication | Load, spark: SparkSession, raw: RawCatalog, tables: Mapping[str, DataFrame], with_wide: bool
) -> None:
    """Write ``tables`` (and the wide table built from the staged facts) where readers do not see them, and check them."""
    for name, df in tables.items():
        publication.stage(name, df)
    staged = {name: spark.read.parquet(path) for name, path in publication.staged.items()}
    if "fact_sales_order_item" in staged:
        require_rows(staged["fact_sales_order_item"], "the order line fact")
    if with_wide:
        table = wide.wide_sales_table(
            raw, header=staged.get("fact_sales_order"), lines=staged.get("fact_sales_order_item")
        )
        publication.stage(WIDE_TABLE, table)


def _refresh(
    spark: SparkSession, raw: RawCatalog, tables: Mapping[str, DataFrame], out_dir: str | None, with_wide: bool
) -> DataFrame:
    """Stage ``tables`` (and the wide table), check, then publish."""
    publication = Publication(spark, warehouse_dir(spark, out_dir))
    _stage(publication, spark, raw, tables, with_wide)
    return _row_counts(spark, publication.commit())


def publish_warehouse(versions: WarehouseVersions, raw: RawCatalog) -> dict[str, str]:
    """Build all dimensions, facts and the wide table, and publish them as one version.

    Returns the path of each table.  A load that fails or stops leaves the
    current version in place.
    """
    load = versions.load()
    _stage(load, versions.spark, raw, build_dimensions(raw) | build_facts(raw), with_wide=True)
    return load.commit()


def version_row_counts(versions: WarehouseVersions) -> DataFrame:
    """``version`` (previous or current), ``table_name`` and the rows read back from that version."""
    counts = [
        _row_counts(versions.spark, versions.paths(version)).select(F.lit(version).alias("version"), "table_name", "row_count")
        for version in ("previous", "current")
        if versions.paths(version)
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_dimensions(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the six dimension tables only."""
    raw = RawCatalog.from_folder(spark, raw_dir)
    return _refresh(spark, raw, build_dimensions(raw), out_dir, with_wide=False)


def refresh_facts(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the fact tables only (dimensions are not written)."""
    raw = RawCatalog.from_folder(spark, raw_dir)
    return _refresh(spark, raw, build_facts(raw), out_dir, with_wide=False)


def refresh_wide_table(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the wide sales table only."""
    raw = RawCatalog.from_folder(spark, raw_dir)
    return _refresh(spark, raw, {}, out_dir, with_wide=True)


def refresh_warehouse(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every dimension, fact and the wide sales table as one publication.

    The wide table is built from the order and line facts staged by the same
    run, so the line cleaning and date parsing run once.
    """
    raw = RawCatalog.from_folder(spark, raw_dir)
    return _refresh(spark, raw, {**build_dimensions(raw), **build_facts(raw)}, out_dir, with_wide=True)


def export_wide_table_by_month(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide sales table as headed UTF-8 CSV, one folder per ``year_month``.

    Undated rows go to one folder of their own.  The export replaces the
    previous one as a whole.  The rows per partition are counted from the
    written files.
    """
    raw = RawCatalog.from_folder(spark, raw_dir)
    publication = Publication(spark, fs.join(warehouse_dir(spark, out_dir), "exports"))
    publication.stage(WIDE_TABLE, wide.wide_sales_table(raw), fmt="csv", partition_by=["year_month"])
    exported = read_export(spark, publication.commit()[WIDE_TABLE])
    return exported.groupBy("year_month").agg(F.count(F.lit(1)).alias("row_count"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide-table CSV export back by column name, every column as text."""
    names = [c for c in wide.WIDE_COLUMNS if c != "year_month"] + ["year_month"]
    schema = ", ".join(f"`{c}` STRING" for c in names)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def quarantine_order_lines(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw line with a defect, and its reasons, to the quarantine table."""
    raw = RawCatalog.from_folder(spark, raw_dir, ["sales_order_item", "sales_order", "product"])
    path = publish_table(spark, quality.line_defects(raw), warehouse_dir(spark, out_dir), "quarantine_order_lines")
    return read_table(spark, path)


def email_validation_quarantine(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer rows whose email is missing, malformed or untidy to their own table."""
    raw = RawCatalog.from_folder(spark, raw_dir, ["shopper"])
    path = publish_table(
        spark, customers.email_problem_rows(raw["shopper"]), warehouse_dir(spark, out_dir), "email_quarantine"
    )
    return read_table(spark, path).select("customer_id", "email", "problem")


def scan_raw_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every declared raw table found in ``raw_dir``, with its column and row counts."""
    raw = RawCatalog.from_folder(spark, raw_dir)
    frames = [
        raw[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(raw[name].columns)).alias("column_count"), "row_count"
        )
        for name in raw
        if name in RAW_SCHEMAS
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the row counts each refresh writes.

def _counts_sql(tables: Mapping[str, str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql})" for name, sql in tables.items()
    )


_DIMENSION_SQL = {
    "dim_channel": dimensions.DIM_CHANNEL_SQL,
    "dim_customer": dimensions.DIM_CUSTOMER_SQL,
    "dim_product": dimensions.DIM_PRODUCT_SQL,
    "dim_store": dimensions.DIM_STORE_SQL,
    "dim_address": dimensions.DIM_ADDRESS_SQL,
    "dim_calendar": dimensions.DIM_CALENDAR_SQL,
}
_FACT_SQL = {
    "fact_sales_order": facts.FACT_SALES_ORDER_SQL,
    "fact_sales_order_item": facts.FACT_SALES_ORDER_ITEM_SQL,
    "fact_payment": facts.FACT_PAYMENT_SQL,
    "fact_shipment": facts.FACT_SHIPMENT_SQL,
    "fact_nps_response": facts.FACT_NPS_RESPONSE_SQL,
    "fact_web_session": facts.FACT_WEB_SESSION_SQL,
}

REFRESH_DIMENSIONS_SQL = _counts_sql(_DIMENSION_SQL)
REFRESH_FACTS_SQL = _counts_sql(_FACT_SQL)
REFRESH_WIDE_TABLE_SQL = _counts_sql({WIDE_TABLE: wide.WIDE_SALES_TABLE_SQL})
REFRESH_WAREHOUSE_SQL = _counts_sql({**_DIMENSION_SQL, **_FACT_SQL, WIDE_TABLE: wide.WIDE_SALES_TABLE_SQL})
EXPORT_WIDE_TABLE_BY_MONTH_SQL = (
    f"SELECT year_month, COUNT(*) AS row_count FROM ({wide.WIDE_SALES_TABLE_SQL}) GROUP BY year_month"
)
SCAN_RAW_CATALOG_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {len(RAW_SCHEMAS[t].fields)} AS column_count, COUNT(*) AS row_count FROM {t}"
    for t in ("sales_channel", "province", "product_category", "product", "retail_store", "shopper", "address",
              "sales_order", "sales_order_item", "payment", "shipment", "nps_response", "web_session")
)
QUARANTINE_ORDER_LINES_SQL = quality.LINE_DEFECTS_SQL
EMAIL_VALIDATION_QUARANTINE_SQL = customers.EMAIL_PROBLEMS_SQL
