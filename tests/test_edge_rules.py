"""Rules on hand-made rows, invented for these tests, that the shared tables do not hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almacen.functions.text import carrier_key
from almacen.functions.timestamps import parse_timestamp_text
from almacen.operators.components import connected_components
from almacen.plans import facts


def test_line_terminators_after_a_date_are_unparseable(spark):
    rows = spark.createDataFrame([("2024-01-01\u0085",), ("2024-01-01 ",), ("2024-01-01",)], "t string")
    assert [r[0] for r in rows.select(parse_timestamp_text(F.col("t"))).collect()] == [None, None, dt.datetime(2024, 1, 1)]


def test_carrier_spellings_share_a_key(spark):
    names = ["Envíos Rápidos", "envíos  RÁPIDOS", "Envíos Rápidos", "ệnvíos rápidos"]
    found = {r[0] for r in spark.createDataFrame([(n,) for n in names], "c string").select(carrier_key(F.col("c"))).collect()}
    assert found == {"envios rapidos"}


def test_malformed_order_date_fails_a_count(spark):
    orders = spark.createDataFrame([(1, "2024-13-45")], "order_id long, order_date string")
    with pytest.raises(Exception, match="malformed order_date"):
        facts.with_order_timestamp(orders).select("order_id").count()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links, "a", "b").collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
