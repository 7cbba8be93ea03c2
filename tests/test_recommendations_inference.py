"""Recommendations against best sellers on planted tastes, and inferred types against plain rules."""

import datetime
import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from almacen import jobs
from almacen.plans import recommendations
from almacen.plans.recommendations import recommend


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark):
    # Made-up customers of four tastes, who buy mostly products of their own.
    rng = random.Random(11)
    bought, held_out = [], {}
    for customer in range(400):
        taste = customer % 4
        basket = {60 * taste + int(60 * rng.random() ** 2) for _ in range(14)} | {rng.randrange(240) for _ in range(2)}
        own = sorted(basket)
        rng.shuffle(own)
        held_out[10**12 + customer] = set(own[:3])
        bought += [(10**12 + customer, product, rng.randrange(1, 4)) for product in own[3:]]
    table = spark.createDataFrame(bought, "customer_id long, product_id long, orders long")
    found = defaultdict(dict)
    for row in recommend(table, limit=10).collect():
        found[row.customer_id][row.position] = row.product_id
    known = defaultdict(set)
    for customer, product, _ in bought:
        known[customer].add(product)
    assert set(found) == set(held_out)
    for customer, products in found.items():
        assert sorted(products) == list(range(1, 11)) and not known[customer] & set(products.values())
    sellers = [product for product, _ in Counter(p for _, p, _ in bought).most_common()]
    plain = {c: [p for p in sellers if p not in known[c]][:10] for c in held_out}
    hits = [sum(len(held_out[c] & set(best[c])) for c in held_out) for best in ({c: p.values() for c, p in found.items()}, plain)]
    assert hits[0] > 1.5 * hits[1], hits


def test_recommendations_on_odd_tables(spark, odd_dir):
    found = jobs.product_recommendations(spark, odd_dir)
    assert found.columns == ["customer_id", "position", "product_id", "product_name", "score"]
    assert found.count() > 0 and found.groupBy("customer_id", "product_id").count().filter("count > 1").isEmpty()
    assert recommend(spark.createDataFrame([], "customer_id long, product_id long, orders long")).isEmpty()


def test_best_products_equal_a_full_ranking(monkeypatch):
    # Made-up factors in quarters, so sums are exact and many scores tie; one customer has bought nearly everything.
    monkeypatch.setattr(recommendations, "SCORED_AT_ONCE", 7)
    monkeypatch.setattr(recommendations, "PARTLY_RANKED", 8)
    rng = np.random.default_rng(5)
    customers, products = (rng.integers(-8, 9, (n, 4)).astype(np.float32) / 4 for n in (40, 90))
    bought = [sorted(rng.choice(90, 88 if c == 3 else 12, replace=False).tolist()) for c in range(40)]
    people = pa.table({
        "customer": pa.array(range(40), pa.int32()), "product": pa.nulls(40, pa.int32()),
        "factors": pa.array(customers.tolist(), pa.list_(pa.float32())), "bought": pa.array(bought, pa.list_(pa.int32())),
    })
    order = np.argsort(-np.linalg.norm(products, axis=1))
    goods = pa.table({
        "customer": pa.nulls(90, pa.int32()), "product": pa.array(order, pa.int32()),
        "factors": pa.array(products[order].tolist(), pa.list_(pa.float32())), "bought": pa.nulls(90, pa.list_(pa.int32())),
    })
    batches = pa.concat_tables([people, goods]).combine_chunks().to_batches(max_chunksize=25)
    found = [tuple(row.values()) for batch in recommendations._rank_products(5)(iter(batches)) for row in batch.to_pylist()]
    want = []
    for c in range(40):
        scores = customers[c] @ products.T
        best = sorted((p for p in range(90) if p not in bought[c]), key=lambda p: (-scores[p], p))[:5]
        want += [(c, p, i + 1, scores[p]) for i, p in enumerate(best)]
    assert found == want


VALUES = [
    None, "", "NA", "null", "0", "-0", "-12", "12", "+1", "007", "9223372036854775807", "9223372036854775808", "1.50", "1.", ".5", "00.5",
    "-3.25", " 4", "4 ", "1e3", "NaN", "2024-02-29", "2023-02-29", "2024-02-29 23:59:59", "2024-02-29T00:00:00.123", "2024-02-29 24:00:00",
    "2024-2-9", "2024-13-01", "12\u0085", "٣", "na", "two\nlines", 'with "quotes", and comma',
]


def plain_fits(value):
    whole = re.fullmatch(r"-?(0|[1-9][0-9]*)", value, re.ASCII)
    stamp = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?)?", value)
    try:
        stamp = stamp and (datetime.date.fromisoformat(stamp[1]), stamp[3] and datetime.datetime.strptime(stamp[3], "%H:%M:%S"))
    except ValueError:
        stamp = None
    return (bool(whole) and -(2**63) <= int(value) < 2**63, bool(re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?", value, re.ASCII)), bool(stamp))
