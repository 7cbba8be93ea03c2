"""Approximate and sampled figures.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partial states map-side, so their cost per group is
bounded by the sketch size, not by the group.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.operators.columns import status_in_set
from almacen.operators.keys import position_in_group, prefix_sum
from almacen.plans.orders import VALID_STATUSES, parsed_headers, sql_timestamp
from almacen.sources.catalog import RawCatalog

# Relative standard deviation of the distinct-count sketch (errors stay well inside 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(raw: RawCatalog) -> DataFrame:
    """Estimated distinct ordering customers per month, from every dated header."""
    headers = parsed_headers(raw["sales_order"]).where(F.col("order_at").isNotNull())
    return headers.groupBy("year_month").agg(
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).cast("double").alias("customers_estimate")
    )


def approx_order_value_quantiles(raw: RawCatalog) -> DataFrame:
    """Exact count and estimated median, 90th and 99th percentile of valid order totals per channel."""
    orders = raw["sales_order"].distinct().where(
        status_in_set(F.col("status"), VALID_STATUSES) & F.col("total_amount").isNotNull()
    )
    value = F.col("total_amount").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return orders.groupBy("channel_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "channel_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_heavy_products(raw: RawCatalog, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines with a product, with their counts.

    Counting per product is one partial aggregation (the best seller is
    combined map-side), so the counts are exact; the total comes from the
    range-partitioned running total, never from one task.
    """
    lines = raw["sales_order_item"].where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    with_total = prefix_sum(per_product, [F.col("product_id").asc()], "lines", "__before", total="n")
    share = F.col("lines") / F.col("n")
    return with_total.where(share >= F.lit(min_share)).select(
        "product_id", F.col("lines").cast("double").alias("lines_estimate"), share.cast("double").alias("share_estimate")
    )


def sample_orders_for_audit(raw: RawCatalog, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """A stratified random sample of valid orders: ``max(1, ceil(fraction * s))`` per month and channel.

    Each order gets a pseudo-random key from a hash of its id and the seed,
    so a seeded draw is the same under any partitioning.  The orders with
    the smallest keys of each stratum are taken; their positions come from
    :func:`position_in_group`, so no stratum is ranked inside one task.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    headers = parsed_headers(raw["sales_order"]).where(
        status_in_set(F.col("status"), VALID_STATUSES) & F.col("order_at").isNotNull() & F.col("order_id").isNotNull()
    )
    first = headers.groupBy("order_id").agg(F.min_by(F.struct("year_month", "channel_id"), F.struct("order_at", "channel_id")).alias("s"))
    population = first.select(
        "order_id",
        F.col("s.year_month").alias("year_month"),
        F.col("s.channel_id").alias("channel_id"),
        (F.abs(F.xxhash64("order_id", F.lit(seed))) / F.lit(float(2**63))).alias("key"),
    )
    stratum = ["year_month", "channel_id"]
    sizes = population.groupBy(*stratum).agg(F.count(F.lit(1)).alias("size")).select(
        F.col("year_month").alias("s_month"),
        F.col("channel_id").alias("s_channel"),
        F.greatest(F.lit(1), F.ceil(F.col("size") * F.lit(fraction))).cast("bigint").alias("wanted"),
    )
    ranked = position_in_group(population, stratum, [F.col("key").asc(), F.col("order_id").asc()], "position")
    same_stratum = F.col("year_month").eqNullSafe(F.col("s_month")) & F.col("channel_id").eqNullSafe(F.col("s_channel"))
    return ranked.join(sizes, same_stratum).where(F.col("position") < F.col("wanted")).select(
        "order_id", "year_month", "channel_id"
    )


# ---------------------------------------------------------------------------
# Exact reference SQL (DuckDB) that the estimates are checked against.

EXACT_DISTINCT_CUSTOMERS_MONTHLY_SQL = f"""
SELECT strftime(t, '%Y-%m') AS year_month, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, {sql_timestamp('order_date')} AS t FROM sales_order) WHERE t IS NOT NULL GROUP BY 1"""

EXACT_ORDER_VALUE_QUANTILES_SQL = """
WITH v AS (SELECT channel_id, CAST(total_amount AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM sales_order)
           WHERE status IN ('PAID', 'FULFILLED') AND total_amount IS NOT NULL),
r AS (SELECT channel_id, x, ROW_NUMBER() OVER (PARTITION BY channel_id ORDER BY x) AS rn,
             COUNT(*) OVER (PARTITION BY channel_id) AS n FROM v)
SELECT channel_id, MAX(n) AS orders, list_sort(list(x)) AS xs FROM r GROUP BY channel_id"""

EXACT_HEAVY_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, COUNT(*) AS k FROM sales_order_item WHERE product_id IS NOT NULL GROUP BY product_id),
n AS (SELECT SUM(k) AS n FROM c)
SELECT product_id, k, CAST(k AS DOUBLE) / n.n AS share FROM c, n"""

AUDIT_POPULATION_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM sales_order),
p AS (SELECT order_id, channel_id, {sql_timestamp('order_date')} AS t FROM h
      WHERE status IN ('PAID', 'FULFILLED') AND order_id IS NOT NULL),
f AS (SELECT order_id, arg_min(strftime(t, '%Y-%m'), t) AS year_month, arg_min(channel_id, t) AS channel_id
      FROM p WHERE t IS NOT NULL GROUP BY order_id)
SELECT * FROM f"""

APPROX_HEAVY_PRODUCTS_SQL = f"""
SELECT product_id, CAST(k AS DOUBLE) AS lines_estimate, share AS share_estimate
FROM ({EXACT_HEAVY_PRODUCTS_SQL}) WHERE share >= 0.01"""
