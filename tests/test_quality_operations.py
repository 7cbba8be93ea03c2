"""Operational figures and data-quality reports against their reference SQL."""

import pytest
from almacen.plans import customers, operations
from almacen.sources.catalog import RawCatalog

from conftest import assert_same, sql_rows, rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_email_problems_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = RawCatalog.from_folder(spark, folder)
    assert_same(customers.email_problems(raw["shopper"]), folder, customers.EMAIL_PROBLEMS_SQL)


def test_parcels_on_the_way_count_as_waiting(spark):
    parcels = spark.sql("""
        SELECT id AS shipment_id, 'Correo' AS carrier, status, timestamp'2024-01-01' + make_dt_interval(start) AS shipped_at,
               timestamp'2024-01-01' + make_dt_interval(end) AS delivered_at
        FROM VALUES (1, 'DELIVERED', 0, 1), (2, 'DELIVERED', 0, 3), (3, 'SHIPPED', 1, null), (4, 'DELIVERED', 0, 3),
                    (5, 'LOST', 0, null), (6, 'DELIVERED', 2, 1) AS t(id, status, start, end)""")
    found = operations.delivery_waiting_curve({"shipment": parcels}).orderBy("days").collect()
    # Parcel 3 has waited two days at the latest time, so it leaves before day 3; 5 and 6 do not count.
    assert [tuple(r) for r in found] == [("correo", 1, 4, 1, 0.75), ("correo", 3, 2, 2, 0.0)]
