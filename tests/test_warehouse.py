"""Wide table, refresh jobs, exports and quarantine writers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from almacen import jobs
from almacen.plans import warehouse
from almacen.sources.catalog import RawCatalog
from almacen.sources.writers import OPEN_FOLDERS, write_table

from conftest import assert_same, rows_of


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="almacen-test-")


def test_refresh_warehouse_counts_and_rerun_is_identical(spark, small_dir, out_dir):
    first = warehouse.refresh_warehouse(spark, small_dir, out_dir)
    assert_same(first, small_dir, warehouse.REFRESH_WAREHOUSE_SQL)
    before = rows_of(spark.read.parquet(os.path.join(out_dir, "dim_customer")))
    second = warehouse.refresh_warehouse(spark, small_dir, out_dir)
    assert rows_of(second) == rows_of(first)
    assert rows_of(spark.read.parquet(os.path.join(out_dir, "dim_customer"))) == before


def test_refresh_dimensions_leaves_facts_alone(spark, small_dir, out_dir):
    counts = warehouse.refresh_dimensions(spark, small_dir, out_dir)
    assert_same(counts, small_dir, warehouse.REFRESH_DIMENSIONS_SQL)
    assert not os.path.exists(os.path.join(out_dir, "fact_sales_order"))


def test_failed_refresh_replaces_nothing(spark, small_dir, out_dir):
    warehouse.refresh_facts(spark, small_dir, out_dir)
    bad_dir = tempfile.mkdtemp(prefix="almacen-bad-")
    raw = RawCatalog.from_folder(spark, small_dir)
    for name in raw:
        df = raw[name]
        if name == "sales_order":
            # A malformed order date, made up for this test.
            df = df.withColumn("order_date", F.when(F.col("order_id") == F.lit(df.first()["order_id"]),
                                                    F.lit("31/02/2023")).otherwise(F.col("order_date")))
        df.write.parquet(os.path.join(bad_dir, f"{name}.parquet"))
    before = rows_of(spark.read.parquet(os.path.join(out_dir, "fact_sales_order")))
    with pytest.raises(Exception):
        warehouse.refresh_facts(spark, bad_dir, out_dir)
    assert rows_of(spark.read.parquet(os.path.join(out_dir, "fact_sales_order"))) == before


def test_export_writes_its_rows_once(spark, small_dir, out_dir):
    # A second copy in another format would double what a large export puts on disk.
    warehouse.export_wide_table_by_month(spark, small_dir, out_dir)
    written = [name for _, _, names in os.walk(out_dir) for name in names if name.startswith("part-")]
    assert written and all(name.endswith(".csv") for name in written)


def test_partitioned_tables_hold_all_rows_beyond_the_open_folders(spark, out_dir):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, n = spark.conf.get(setting), 2 * OPEN_FOLDERS
    rows = spark.range(3 * n, numPartitions=1).withColumn("part", F.col("id") % n)
    write_table(rows, os.path.join(out_dir, "t"), partition_by=["part"])
    assert rows_of(spark.read.parquet(os.path.join(out_dir, "t"))) == rows_of(rows)
    assert spark.conf.get(setting) == before


def test_scan_raw_catalog_csv_and_parquet(spark, small_dir, out_dir):
    assert_same(warehouse.scan_raw_catalog(spark, small_dir), small_dir, warehouse.SCAN_RAW_CATALOG_SQL)
    raw = RawCatalog.from_folder(spark, small_dir)
    for name in raw:
        write_table(raw[name], os.path.join(out_dir, name), "csv")
    again = RawCatalog.from_folder(spark, out_dir)
    for name in raw:
        df = raw[name]
        # CSV has no null: empty text and the tokens NA and null read back as null.
        expected = df.select([
            F.when(~F.col(f.name).isin("", "NA", "null"), F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
        assert rows_of(again[name]) == rows_of(expected), name


def test_refresh_without_provinces_fails_before_writing(spark, small_dir, out_dir):
    folder = tempfile.mkdtemp(prefix="almacen-noprov-")
    raw = RawCatalog.from_folder(spark, small_dir)
    for name in raw:
        if name != "province":
            raw[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    with pytest.raises(ValueError):
        warehouse.refresh_dimensions(spark, folder, out_dir)
    assert not os.path.exists(os.path.join(out_dir, "dim_channel"))


def test_missing_line_column_fails(spark, small_dir):
    raw = RawCatalog.from_folder(spark, small_dir)
    broken = raw.with_table("sales_order_item", raw["sales_order_item"].drop("line_total"))
    from almacen.plans import facts
    with pytest.raises(ValueError, match="line_total"):
        facts.fact_sales_order_item(broken)


def test_lines_join_products_before_they_carry_order_columns(spark, small_dir):
    # A later join on the product would shuffle every line with all its order, customer and address columns.
    plan = jobs.wide_sales_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join LeftOuter" in line)
    assert "order_id" in last_join


def test_orders_are_not_moved_to_each_large_lookup(spark, small_dir):
    # Else orders would be shuffled with all their columns once per lookup, wider each time.
    plan = jobs.wide_sales_table(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    for key in ("customer_id", "billing_address_id", "shipping_address_id", "store_id"):
        own = [line for line in joins if f"({key}#" in line]
        assert own and all("order_id#" in line for line in own), key


def test_tables_are_written_compactly(spark, out_dir):
    write_table(spark.range(10), os.path.join(out_dir, "t"))
    assert all(name.endswith(".zstd.parquet") for name in os.listdir(os.path.join(out_dir, "t")) if name.startswith("part-"))
