"""Dashboard figures: sales, products, customers, payments, shipments, NPS.

All sales figures use the valid-sales rules of :mod:`almacen.plans.orders`.
Sums of money stay decimal (``decimal(38,2)``) until the end; ratios use
``try_divide`` so that an empty denominator gives null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.timestamps import timestamp_of, year_month
from almacen.plans.orders import VALID_LINES_SQL, sales_by, sql_timestamp, valid_lines
from almacen.sources.catalog import RawCatalog


def kpi_sales_by_channel(raw: RawCatalog) -> DataFrame:
    """Valid sales and valid orders per month, sales channel and currency.

    ``year_month`` is null for headers whose order date does not parse;
    unknown and null channels and currencies are groups of their own.
    """
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"])
    return sales_by(lines, "year_month", "channel_id", "currency_code").select(
        "year_month", "channel_id", "currency_code", "valid_sales", "valid_orders"
    )


KPI_SALES_BY_CHANNEL_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT year_month, channel_id, currency_code,
       CAST(SUM(line_total) AS DECIMAL(38,2)) AS valid_sales,
       COUNT(DISTINCT order_id) AS valid_orders
FROM valid_lines GROUP BY year_month, channel_id, currency_code"""


def kpi_sales_monthly(raw: RawCatalog) -> DataFrame:
    """Valid sales, valid orders and average order value per month and currency."""
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"])
    return sales_by(lines, "year_month", "currency_code").select(
        "year_month",
        "currency_code",
        "valid_sales",
        "valid_orders",
        F.try_divide(F.col("valid_sales").cast("double"), F.col("valid_orders")).alias("avg_order_value"),
    )


KPI_SALES_MONTHLY_SQL = f"""
WITH {VALID_LINES_SQL},
g AS (SELECT year_month, currency_code, SUM(line_total) AS s, COUNT(DISTINCT order_id) AS n
      FROM valid_lines GROUP BY year_month, currency_code)
SELECT year_month, currency_code, CAST(s AS DECIMAL(38,2)) AS valid_sales, n AS valid_orders,
       CAST(s AS DOUBLE) / n AS avg_order_value
FROM g"""


def _product_category(products: DataFrame) -> DataFrame:
    """Smallest non-null category of each product id."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_id").alias("category_id"))
    )


def kpi_products(raw: RawCatalog) -> DataFrame:
    """Valid units and sales per product, ranked by sales within its category.

    Ranks skip after ties (1, 1, 3); products without a known category form
    one group.  The ranking window is partitioned by category, whose number
    of products is bounded by the catalogue, not by the number of lines.
    """
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"])
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("decimal(38,3)").alias("valid_units"),
        F.sum("line_total").cast("decimal(38,2)").alias("valid_sales"),
    )
    with_cat = per_product.join(_product_category(raw["product"]), "product_id", "left")
    rank = F.rank().over(Window.partitionBy("category_id").orderBy(F.col("valid_sales").desc_nulls_last()))
    return with_cat.select(
        "product_id", "category_id", "valid_units", "valid_sales", rank.cast("int").alias("sales_rank")
    )


KPI_PRODUCTS_SQL = f"""
WITH {VALID_LINES_SQL},
p AS (SELECT product_id, SUM(quantity) AS u, SUM(line_total) AS s FROM valid_lines GROUP BY product_id),
c AS (SELECT product_id, MIN(category_id) AS category_id FROM product WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, c.category_id, CAST(u AS DECIMAL(38,3)) AS valid_units, CAST(s AS DECIMAL(38,2)) AS valid_sales,
       CAST(RANK() OVER (PARTITION BY c.category_id ORDER BY s DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM p LEFT JOIN c USING (product_id)"""


def kpi_customers(raw: RawCatalog) -> DataFrame:
    """Valid orders, spend and first and last valid order day per customer.

    Customers absent from the customer master still appear; spend covers all
    currencies.  Grouping by customer uses partial aggregation, so the shared
    counter-sale account that takes a large share of orders stays cheap.
    """
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(F.col("customer_id").isNotNull())
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.sum("line_total").alias("s"), F.min("order_day").alias("first_day"), F.max("order_day").alias("last_day")
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.sum("s").cast("decimal(38,2)").alias("spend"),
        F.min("first_day").alias("first_valid_order_date"),
        F.max("last_day").alias("last_valid_order_date"),
    )


KPI_CUSTOMERS_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT customer_id, COUNT(DISTINCT order_id) AS valid_orders, CAST(SUM(line_total) AS DECIMAL(38,2)) AS spend,
       MIN(order_day) AS first_valid_order_date, MAX(order_day) AS last_valid_order_date
FROM valid_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def kpi_payments(raw: RawCatalog) -> DataFrame:
    """Number and amount of distinct payment rows per raw method and status."""
    pay = raw["payment"].distinct()
    return pay.groupBy("method", "status").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("amount")
    )


KPI_PAYMENTS_SQL = """
SELECT method, status, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM (SELECT DISTINCT * FROM payment) GROUP BY method, status"""


def kpi_shipments(raw: RawCatalog) -> DataFrame:
    """Shipments, share delivered and mean calendar days in transit per raw carrier."""
    ship = raw["shipment"].distinct()
    transit = F.datediff(F.to_date("delivered_at"), F.to_date("shipped_at"))
    return ship.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.try_divide(F.count("delivered_at"), F.count(F.lit(1))).cast("double").alias("delivered_share"),
        F.avg(transit).cast("double").alias("mean_transit_days"),
    )


KPI_SHIPMENTS_SQL = """
SELECT carrier, COUNT(*) AS shipments, CAST(COUNT(delivered_at) AS DOUBLE) / COUNT(*) AS delivered_share,
       AVG(date_diff('day', CAST(shipped_at AS DATE), CAST(delivered_at AS DATE))) AS mean_transit_days
FROM (SELECT DISTINCT * FROM shipment) GROUP BY carrier"""


def nps_figures(answers: DataFrame, *group: str) -> DataFrame:
    """Responses, promoters (9-10), detractors (0-6) and NPS per group."""
    counted = answers.where(F.col("score").between(0, 10))
    g = counted.groupBy(*group).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"),
    )
    nps = F.try_divide((F.col("promoters") - F.col("detractors")) * F.lit(100.0), F.col("responses"))
    return g.withColumn("nps", nps.cast("double"))


def kpi_nps(raw: RawCatalog) -> DataFrame:
    """Net promoter score per response month and raw channel."""
    nps = raw["nps_response"]
    types = {f.name: f.dataType for f in nps.schema.fields}
    answers = nps.distinct().withColumn(
        "year_month", year_month(timestamp_of(F.col("responded_at"), types.get("responded_at")))
    )
    return nps_figures(answers, "year_month", "channel_id").select(
        "year_month", "channel_id", "responses", "promoters", "detractors", "nps"
    )


KPI_NPS_SQL = f"""
WITH a AS (SELECT *, strftime({sql_timestamp('responded_at')}, '%Y-%m') AS year_month
           FROM (SELECT DISTINCT * FROM nps_response) WHERE score BETWEEN 0 AND 10)
SELECT year_month, channel_id, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE score >= 9) AS promoters, COUNT(*) FILTER (WHERE score <= 6) AS detractors,
       100.0 * (COUNT(*) FILTER (WHERE score >= 9) - COUNT(*) FILTER (WHERE score <= 6)) / COUNT(*) AS nps
FROM a GROUP BY year_month, channel_id"""

