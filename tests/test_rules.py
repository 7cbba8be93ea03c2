"""The shared rules on small rows built here, including odd ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from almacen.functions.timestamps import parse_timestamp_text, timestamp_form
from almacen.plans import dimensions, facts, orders
from almacen.sources.catalog import RawCatalog

LINE_SCHEMA = ("order_item_id bigint, order_id bigint, product_id bigint, quantity string, unit_price string, "
               "discount_amount string, line_total string")


def test_line_rules(spark):
    rows = [
        (1, 1, 1, "2", "10", "1", None),
        (2, 1, 1, "2", "10", None, None),
        (3, 1, 1, "2", "10", "bad", "bad"),
        (4, 1, 1, "2", "10", "1", "99"),
        (5, 1, 1, "2", "10", "1", "0"),
        (6, 1, 1, "bad", "10", "1", None),
        (7, 1, 1, "1", "10", "15", None),
        (8, 1, 1, " 1.005 ", "1,5", "NaN", "1e3"),
        (9, None, 1, "1", "1", "0", "1"),
    ]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r["order_item_id"]: (r["discount_amount"], r["line_total"])
           for r in facts.fact_sales_order_item(RawCatalog({"sales_order_item": df})).collect()}
    assert got == {
        1: (Decimal("1.00"), Decimal("19.00")),
        2: (Decimal("0.00"), Decimal("20.00")),
        3: (Decimal("0.00"), Decimal("20.00")),
        4: (Decimal("1.00"), Decimal("99.00")),
        5: (Decimal("1.00"), Decimal("0.00")),
        6: (Decimal("1.00"), None),
        7: (Decimal("15.00"), Decimal("-5.00")),
        8: (Decimal("0.00"), None),
    }


@pytest.mark.parametrize("text,expected,form", [
    ("2024-03-05 14:30:00", dt.datetime(2024, 3, 5, 14, 30), "datetime"),
    (" 2024-03-05T14:30:00\n", dt.datetime(2024, 3, 5, 14, 30), "datetime_t"),
    ("2024-02-29", dt.datetime(2024, 2, 29), "date"),
    ("2023-02-29", None, "unparseable"),
    ("0000-00-00 00:00:00", None, "unparseable"),
    ("31/02/2023", None, "unparseable"),
    ("05/03/2024 14:30", None, "unparseable"),
    ("2024-03-05 24:00:00", None, "unparseable"),
    ("2024-03-05 10:00:60", None, "unparseable"),
    ("ayer", None, "unparseable"),
    (None, None, "null"),
])
def test_timestamp_layouts(spark, text, expected, form):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_timestamp_text(F.col("t")).alias("p"), timestamp_form(F.col("t")).alias("f")
    ).first()
    assert row["p"] == expected and row["f"] == form


def _orders(spark, dates):
    rows = [(i, 1, 1, None, d, None, None, "PAID", "ARS", None, None, None, None) for i, d in enumerate(dates)]
    return spark.createDataFrame(
        rows,
        "order_id bigint, customer_id bigint, channel_id bigint, store_id bigint, order_date string, "
        "billing_address_id bigint, shipping_address_id bigint, status string, currency_code string, "
        "subtotal decimal(18,2), tax_amount decimal(18,2), shipping_fee decimal(18,2), total_amount decimal(18,2)",
    )


def test_calendar_spans_order_days_including_leap_day(spark):
    cal = dimensions.dim_calendar(RawCatalog({"sales_order": _orders(spark, ["2024-02-28 23:59:59", "2024-03-01"])}))
    rows = cal.collect()
    assert [r["date_sk"] for r in rows] == [20240228, 20240229, 20240301]
    assert rows[1]["month_name"] == "Febrero" and rows[2]["month_name"] == "Marzo"


def test_calendar_falls_back_to_2021(spark):
    cal = dimensions.dim_calendar(RawCatalog({"sales_order": _orders(spark, [None, "junk"])}))
    rows = cal.collect()
    assert len(rows) == 365 and rows[0]["date"] == dt.date(2021, 1, 1)
    assert rows[0]["week_number"] == 53 and rows[0]["year"] == 2021
    assert rows[1]["is_weekend"] and rows[1]["date"] == dt.date(2021, 1, 2)


def test_order_fact_matches_by_day_and_rejects_bad_dates(spark):
    ok = facts.fact_sales_order(RawCatalog({"sales_order": _orders(spark, ["2024-03-05 14:30:00", None])}))
    assert sorted((r["order_date_id"] is None, r["order_date_id"]) for r in ok.collect()) == [
        (False, 20240305), (True, None)]
    exact = facts.fact_sales_order(RawCatalog({"sales_order": _orders(spark, ["2024-03-05 14:30:00"])}), exact=True)
    assert exact.first()["order_date_id"] is None
    bad = facts.fact_sales_order(RawCatalog({"sales_order": _orders(spark, ["not a date"])}))
    with pytest.raises(Exception):
        bad.collect()


def test_valid_status_is_exact(spark):
    hdr = _orders(spark, ["2024-01-01"] * 5).withColumn(
        "status", F.element_at(F.array(*[F.lit(s) for s in ("PAID", "FULFILLED", "CANCELLED", "paid", "x")]),
                               (F.col("order_id") + 1).cast("int"))
    ).withColumn("status", F.when(F.col("order_id") == 4, F.lit(None)).otherwise(F.col("status")))
    lines = spark.createDataFrame([(10 + i, i, 1, "1", "10", None, None) for i in range(5)], LINE_SCHEMA)
    valid = orders.valid_lines(hdr, lines)
    assert sorted(r["order_id"] for r in valid.collect()) == [0, 1]


def test_column_operators(spark):
    from almacen.operators import columns as C

    # Made-up rows for this test.
    df = spark.createDataFrame([(1, "a", None), (None, "b", 2)], "id bigint, OrderDate string, x int")
    assert C.resolve_column_alias(df, ["order_date", "orderdate", "date"]) == "OrderDate"
    assert C.drop_columns(df, ["x", "absent"]).columns == ["id", "OrderDate"]
    assert C.rename_keys(df, {"id": "id_bk", "absent": "y"}).columns == ["id_bk", "OrderDate", "x"]
    assert C.drop_null_keys(df, ["id"]).count() == 1
    assert C.project_tolerant(df, ["x", "absent", "id"]).columns == ["x", "id"]
    with pytest.raises(ValueError):
        C.project_strict(df, ["id", "absent"])
    with_defaults = C.default_columns(df, {"comment": (None, "string"), "x": (0, "int")})
    assert with_defaults.columns == ["id", "OrderDate", "x", "comment"]
    with pytest.raises(ValueError, match="absent"):
        C.require_columns(df, "t", ["id", "absent"])


def test_date_from_parts(spark):
    from almacen.functions.timestamps import date_from_parts

    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (None, 1, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None]
