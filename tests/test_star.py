"""The documented star schema: counts against SQL, and every key resolves to one row."""

import tempfile

import pytest
from pyspark.sql import functions as F

from almacen.functions.numbers import parse_decimal
from almacen.plans import dimensions, star
from almacen.plans.warehouse import count_tables
from almacen.sources.catalog import RawCatalog
from almacen.sources.versions import WarehouseVersions

from conftest import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_star_schema_resolves(spark, request, which):
    folder, out = request.getfixturevalue(which), tempfile.mkdtemp(prefix="almacen-star-")
    assert_same(star.refresh_documented_warehouse(spark, folder, out), folder, star.REFRESH_DOCUMENTED_WAREHOUSE_SQL)
    tables = WarehouseVersions(spark, out).read()
    assert {"street", "address_bk"} <= set(tables["dim_address"].columns) and "product_bk" in tables["fact_order_item"].columns
    for name, table in tables.items():
        for column in [c for c in table.columns if name.startswith("fact_") and c != "order_item_sk" and c.endswith("_sk")]:
            dimension = "calendar" if column.endswith("date_sk") else column[:-3]
            key = "date_sk" if dimension == "calendar" else column
            held = tables[f"dim_{dimension}"].groupBy(F.col(key).alias(column)).count()
            found = table.filter(F.col(column).isNotNull()).select(column).distinct().join(held, column, "left")
            assert found.filter("count is null or count > 1").isEmpty(), (name, column)
    skus = tables["dim_product"].select("product_bk").distinct()
    assert tables["fact_order_item"].filter("product_bk is not null").join(skus, "product_bk", "left_anti").isEmpty()


def test_calendar_without_orders_is_2021(spark):
    found = dimensions.dim_calendar(RawCatalog({})).agg(F.min("date_sk"), F.max("date_sk"), F.count("*")).first()
    assert tuple(found) == (20210101, 20211231, 365)


def test_checksum_notices_repeated_rows(spark):
    one, three = (spark.createDataFrame([(1, "a")] * n, "x int, y string") for n in (1, 3))
    sums = {r.table_name: r.checksum for r in count_tables(spark, {"one": one, "three": three, "none": one.limit(0)}).collect()}
    assert len(set(sums.values())) == 3


def test_numbers_end_where_the_text_ends(spark):
    # Line ends that are no outer white space; made up for this test.
    rows = spark.createDataFrame([("12",), (" 12\n",), ("12\u0085",), ("12 ",)], "t string")
    assert [r[0] is not None for r in rows.select(parse_decimal(F.col("t"), 12, 3)).collect()] == [True, True, False, False]
