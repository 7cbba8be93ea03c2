"""Estimates against exact figures, and the audit sample's sizes and reproducibility."""

import math

import pytest

from almacen.plans import approx
from almacen.sources.catalog import RawCatalog

from conftest import duck


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, RawCatalog.from_folder(spark, folder)


def test_distinct_customers_within_five_percent(case):
    folder, raw = case
    exact = dict(duck(folder).execute(approx.EXACT_DISTINCT_CUSTOMERS_MONTHLY_SQL).fetchall())
    got = {r["year_month"]: r["customers_estimate"] for r in approx.approx_distinct_customers_monthly(raw).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_order_value_quantiles_within_tolerance(case):
    folder, raw = case
    exact = {c: (n, xs) for c, n, xs in duck(folder).execute(approx.EXACT_ORDER_VALUE_QUANTILES_SQL).fetchall()}
    got = {r["channel_id"]: r for r in approx.approx_order_value_quantiles(raw).collect()}
    assert got.keys() == exact.keys()
    for channel, (n, xs) in exact.items():
        assert got[channel]["orders"] == n
        for p, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            lo = xs[max(0, math.ceil((p - 1) * n / 100) - 1)]
            hi = xs[min(n - 1, math.ceil((p + 1) * n / 100) - 1)]
            q = xs[max(0, math.ceil(p * n / 100) - 1)]
            v = got[channel][name]
            assert lo <= v <= hi or abs(v - q) <= 0.05 * abs(q), (channel, name)


def test_heavy_products(case):
    folder, raw = case
    exact = {p: (k, s) for p, k, s in duck(folder).execute(approx.EXACT_HEAVY_PRODUCTS_SQL).fetchall()}
    got = {r["product_id"]: r for r in approx.approx_heavy_products(raw).collect()}
    for p, (k, s) in exact.items():
        if s >= 0.01:
            assert p in got and abs(got[p]["lines_estimate"] - k) <= 0.05 * k
        if s < 0.005:
            assert p not in got


def test_audit_sample_sizes_and_seed(case):
    folder, raw = case
    population = duck(folder).execute(approx.AUDIT_POPULATION_SQL).fetchall()
    strata = {}
    for order_id, ym, ch in population:
        strata.setdefault((ym, ch), set()).add(order_id)
    sample = approx.sample_orders_for_audit(raw, seed=11).collect()
    drawn = {}
    for r in sample:
        key = (r["year_month"], r["channel_id"])
        assert r["order_id"] in strata[key]
        drawn.setdefault(key, set()).add(r["order_id"])
    for key, members in strata.items():
        assert len(drawn.get(key, ())) == max(1, math.ceil(0.01 * len(members))), key
    again = approx.sample_orders_for_audit(raw, seed=11).collect()
    assert sorted(r["order_id"] for r in again) == sorted(r["order_id"] for r in sample)
