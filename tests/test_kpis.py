"""Dashboard figures against their reference SQL, on the small and the odd tables."""

import pytest

from almacen import jobs
from almacen.plans import kpis

from conftest import assert_same

CASES = [
    (jobs.kpi_sales_by_channel, kpis.KPI_SALES_BY_CHANNEL_SQL),
    (jobs.kpi_sales_monthly, kpis.KPI_SALES_MONTHLY_SQL),
    (jobs.kpi_products, kpis.KPI_PRODUCTS_SQL),
    (jobs.kpi_customers, kpis.KPI_CUSTOMERS_SQL),
    (jobs.kpi_payments, kpis.KPI_PAYMENTS_SQL),
    (jobs.kpi_shipments, kpis.KPI_SHIPMENTS_SQL),
    (jobs.kpi_nps, kpis.KPI_NPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
