"""Dimensions and facts against their reference SQL."""

import pytest

from almacen import jobs
from almacen.plans import dimensions, facts

from conftest import assert_same

CASES = [
    (jobs.dim_channel, dimensions.DIM_CHANNEL_SQL),
    (jobs.dim_customer, dimensions.DIM_CUSTOMER_SQL),
    (jobs.dim_product, dimensions.DIM_PRODUCT_SQL),
    (jobs.dim_store, dimensions.DIM_STORE_SQL),
    (jobs.dim_address, dimensions.DIM_ADDRESS_SQL),
    (jobs.dim_calendar, dimensions.DIM_CALENDAR_SQL),
    (jobs.dim_province, dimensions.DIM_PROVINCE_SQL),
    (jobs.dim_channel_keyed, dimensions.DIM_CHANNEL_KEYED_SQL),
    (jobs.calendar_day_of_week, dimensions.CALENDAR_DAY_OF_WEEK_SQL),
    (jobs.order_date_bounds, dimensions.ORDER_DATE_BOUNDS_SQL),
    (jobs.fact_sales_order, facts.FACT_SALES_ORDER_SQL),
    (jobs.fact_sales_order_item, facts.FACT_SALES_ORDER_ITEM_SQL),
    (jobs.fact_payment, facts.FACT_PAYMENT_SQL),
    (jobs.fact_shipment, facts.FACT_SHIPMENT_SQL),
    (jobs.fact_nps_response, facts.FACT_NPS_RESPONSE_SQL),
    (jobs.fact_order_item_keyed, facts.FACT_ORDER_ITEM_KEYED_SQL),
    (jobs.order_discount, facts.ORDER_DISCOUNT_SQL),
    (jobs.fact_sales_order_keyed, facts.FACT_SALES_ORDER_KEYED_SQL),
    (jobs.fact_sales_order_documented, facts.FACT_SALES_ORDER_DOCUMENTED_SQL),
    (jobs.fact_nps_keyed, facts.FACT_NPS_KEYED_SQL),
    (jobs.fact_payment_conformed, facts.FACT_PAYMENT_CONFORMED_SQL),
    (jobs.fact_shipment_conformed, facts.FACT_SHIPMENT_CONFORMED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
