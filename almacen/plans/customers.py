"""Customer analytics and customer master data quality.

The shared counter-sale account takes a sizeable share of all orders, so
per-customer work is done with aggregations (combined map-side) and with
windows whose partitions are bounded by the calendar (one row per customer
and day), never by the number of orders of one customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.numbers import strip_outer_space
from almacen.functions.text import email_key, phone_key, well_formed_email
from almacen.functions.timestamps import timestamp_of
from almacen.operators.components import connected_components
from almacen.operators.keys import count_before_many
from almacen.plans.dimensions import order_date_bounds
from almacen.plans.orders import VALID_LINES_SQL, sql_timestamp, valid_lines
from almacen.sources.catalog import RawCatalog

DEFAULT_CURRENCY = "ARS"


def customer_rfm_segments(raw: RawCatalog, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for customers with valid orders.

    A score is ``1 + floor(5c / n)`` where ``c`` counts customers with a
    strictly smaller frequency or monetary value (strictly larger recency)
    among ``n`` customers; ``c`` comes from :func:`count_before_many`, which
    ranks the distinct values of all three columns in one range-partitioned
    pass instead of in one task.  ``as_of`` is the
    day after the latest parsed order day of all headers.
    """
    orders = raw["sales_order"]
    lines = valid_lines(orders, raw["sales_order_item"], currency).where(
        F.col("order_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.sum("line_total").alias("s"), F.max("order_day").alias("day")
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("s").cast("decimal(38,2)").alias("monetary"),
        F.max("day").alias("last_day"),
    )
    latest = order_date_bounds(orders).first()["last_order_at"]
    as_of = F.date_add(F.lit(latest.date()), 1) if latest is not None else F.lit(None).cast("date")
    base = per_customer.withColumn("recency_days", F.datediff(as_of, F.col("last_day")).cast("int"))
    scored = count_before_many(
        base, [("frequency", "c_f", False), ("monetary", "c_m", False), ("recency_days", "c_r", True)], total="n"
    )

    def score(c: str) -> F.Column:
        return (F.floor(F.col(c) * 5 / F.col("n")) + 1).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("c_r").alias("r_score"),
        score("c_f").alias("f_score"),
        score("c_m").alias("m_score"),
    ).withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH {VALID_LINES_SQL},
as_of AS (SELECT CAST(MAX({sql_timestamp('order_date')}) AS DATE) + 1 AS d FROM sales_order),
o AS (SELECT order_id, customer_id, SUM(line_total) AS s, MAX(order_day) AS day FROM valid_lines
      WHERE currency_code = 'ARS' AND order_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, COUNT(*) AS frequency, CAST(SUM(s) AS DECIMAL(38,2)) AS monetary,
             CAST((SELECT d FROM as_of) - MAX(day) AS INTEGER) AS recency_days FROM o GROUP BY customer_id),
r AS (SELECT *, COUNT(*) OVER () AS n,
             RANK() OVER (ORDER BY frequency) - 1 AS cf,
             CASE WHEN monetary IS NULL THEN 0 ELSE RANK() OVER (ORDER BY monetary NULLS LAST) - 1 END AS cm,
             RANK() OVER (ORDER BY recency_days DESC) - 1 AS cr FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * cr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * cf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * cm / n) AS INTEGER) AS m_score,
       CAST(CAST(1 + floor(5 * cr / n) AS INTEGER) AS VARCHAR) || CAST(CAST(1 + floor(5 * cf / n) AS INTEGER) AS VARCHAR)
       || CAST(CAST(1 + floor(5 * cm / n) AS INTEGER) AS VARCHAR) AS segment
FROM r"""


def _month_index(ym: F.Column) -> F.Column:
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int")


def customer_cohort_retention(raw: RawCatalog) -> DataFrame:
    """Share of each first-purchase monthly cohort that buys again in later months."""
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(
        F.col("order_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    active = lines.select("customer_id", "year_month").distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_id").select(
        "cohort_month", (_month_index(F.col("year_month")) - _month_index(F.col("cohort_month"))).alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {VALID_LINES_SQL},
a AS (SELECT DISTINCT customer_id, year_month FROM valid_lines WHERE order_at IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(year_month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
o AS (SELECT c.cohort_month,
             CAST(substr(a.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.year_month, 6, 2) AS INTEGER)
             - CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 - CAST(substr(c.cohort_month, 6, 2) AS INTEGER) AS month_offset
      FROM a JOIN c USING (customer_id))
SELECT cohort_month, CAST(month_offset AS INTEGER) AS month_offset, cohort_size, COUNT(*) AS active_customers,
       CAST(COUNT(*) AS DOUBLE) / cohort_size AS retention
FROM o JOIN s USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size"""


def customer_lifetime_value(raw: RawCatalog, months: int = 12, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Twelve-month value of each first-purchase cohort.

    Over valid, dated orders in one currency: a customer's cohort is the
    month of their first such order; their window is that month and the
    ``months - 1`` after it.  Per cohort: ``cohort_size``; ``total_value``,
    the members' valid sales inside the window, and ``avg_value`` per
    member; ``avg_orders``; and ``repeat_share``, the share of members with
    two or more orders in it.
    All steps are aggregations per customer and per cohort.
    """
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"], currency).where(
        F.col("order_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.sum("line_total").alias("s"), F.min("year_month").alias("ym")
    )
    first = per_order.groupBy("customer_id").agg(F.min("ym").alias("cohort_month"))
    offset = _month_index(F.col("ym")) - _month_index(F.col("cohort_month"))
    windowed = per_order.join(first, "customer_id").where(offset < months)
    per_customer = windowed.groupBy("customer_id", "cohort_month").agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("value"), F.count(F.lit(1)).alias("orders")
    )
    cohorts = per_customer.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"),
        F.sum("orders").alias("orders"),
        F.count_if(F.col("orders") >= 2).alias("repeaters"),
    )
    # Sums are exact; each ratio is one division, so it does not depend on summation order.
    size = F.col("cohort_size").cast("double")
    return cohorts.select(
        "cohort_month",
        "cohort_size",
        "total_value",
        (F.col("total_value").cast("double") / size).alias("avg_value"),
        (F.col("orders").cast("double") / size).alias("avg_orders"),
        (F.col("repeaters").cast("double") / size).alias("repeat_share"),
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {VALID_LINES_SQL},
o AS (SELECT customer_id, order_id, SUM(line_total) AS s, MIN(year_month) AS ym FROM valid_lines
      WHERE currency_code = 'ARS' AND order_at IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, MIN(ym) AS cohort_month FROM o GROUP BY customer_id),
w AS (SELECT o.customer_id, f.cohort_month, o.s FROM o JOIN f USING (customer_id)
      WHERE CAST(substr(o.ym, 1, 4) AS INTEGER) * 12 + CAST(substr(o.ym, 6, 2) AS INTEGER)
          - CAST(substr(f.cohort_month, 1, 4) AS INTEGER) * 12 - CAST(substr(f.cohort_month, 6, 2) AS INTEGER) < 12),
c AS (SELECT customer_id, cohort_month, COALESCE(SUM(s), 0) AS value, COUNT(*) AS orders FROM w GROUP BY 1, 2)
SELECT cohort_month, COUNT(*) AS cohort_size, CAST(SUM(value) AS DECIMAL(38,2)) AS total_value,
       CAST(CAST(SUM(value) AS DECIMAL(38,2)) AS DOUBLE) / COUNT(*) AS avg_value,
       CAST(SUM(orders) AS DOUBLE) / COUNT(*) AS avg_orders,
       CAST(COUNT(*) FILTER (WHERE orders >= 2) AS DOUBLE) / COUNT(*) AS repeat_share
FROM c GROUP BY cohort_month"""


def customer_order_gaps(raw: RawCatalog) -> DataFrame:
    """Mean, median and longest gap in days between consecutive valid orders of repeat customers.

    Orders are first counted per customer and day.  ``k`` orders on one day
    give ``k - 1`` zero gaps and the distinct days give the positive gaps, so
    the ordering window runs over at most one row per customer and day.
    """
    headers = raw["sales_order"]
    at = timestamp_of(F.col("order_date"), headers.schema["order_date"].dataType)
    # The day comes from all headers of the order, also those without a customer or with another status.
    order_day = headers.groupBy("order_id").agg(F.min(F.to_date(at)).alias("day")).where("day is not null")
    lines = valid_lines(headers, raw["sales_order_item"]).where(F.col("customer_id").isNotNull())
    customer_orders = lines.select("order_id", "customer_id").distinct().join(order_day, "order_id")
    per_day = customer_orders.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("k"))
    prev = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    with_gap = per_day.withColumn("gap", F.datediff(F.col("day"), prev))
    per_customer = with_gap.groupBy("customer_id").agg(
        F.sum("k").alias("valid_orders"),
        F.sum(F.col("k") - 1).alias("zeros"),
        F.array_sort(F.collect_list("gap")).alias("gaps"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    ).where(F.col("valid_orders") >= 2)

    m = F.col("valid_orders") - 1

    def nth(i: F.Column) -> F.Column:
        # Position i (0-based) of the sorted gaps: zeros first, then positive gaps.
        return F.when(i < F.col("zeros"), F.lit(0)).otherwise(F.element_at("gaps", (i - F.col("zeros") + 1).cast("int")))

    median = (nth(F.floor((m - 1) / 2)) + nth(F.floor(m / 2))) / 2.0
    longest = F.coalesce(F.array_max("gaps"), F.lit(0))
    return per_customer.select(
        "customer_id",
        "valid_orders",
        (F.datediff("last_day", "first_day") / m).cast("double").alias("mean_gap_days"),
        median.cast("double").alias("median_gap_days"),
        longest.cast("int").alias("max_gap_days"),
    )


CUSTOMER_ORDER_GAPS_SQL = f"""
WITH {VALID_LINES_SQL},
od AS (SELECT order_id, MIN(CAST({sql_timestamp('order_date')} AS DATE)) AS day FROM sales_order GROUP BY order_id),
co AS (SELECT DISTINCT v.order_id, v.customer_id FROM valid_lines v JOIN od USING (order_id)
       WHERE od.day IS NOT NULL AND customer_id IS NOT NULL),
g AS (SELECT co.customer_id, od.day - LAG(od.day) OVER (PARTITION BY co.customer_id ORDER BY od.day) AS gap
      FROM co JOIN od USING (order_id))
SELECT customer_id, COUNT(*) AS valid_orders, AVG(gap) AS mean_gap_days, MEDIAN(gap) AS median_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2"""


def customer_email_dedup(raw: RawCatalog) -> DataFrame:
    """Normalised emails held by two or more distinct customer ids."""
    keyed = raw["shopper"].select(email_key(F.col("email")).alias("email_key"), "customer_id").where(
        F.col("email_key").isNotNull() & F.col("customer_id").isNotNull()
    )
    ids = keyed.distinct().groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return ids.where(F.col("customers") >= 2)


CUSTOMER_EMAIL_DEDUP_SQL = """
WITH k AS (SELECT DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id
           FROM shopper WHERE customer_id IS NOT NULL)
SELECT email_key, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING COUNT(*) >= 2"""


def customer_conflicting_versions(raw: RawCatalog) -> DataFrame:
    """Customer ids held by differing rows, with the columns that differ (in table order)."""
    shopper = raw["shopper"]
    others = [c for c in shopper.columns if c != "customer_id"]
    counts = shopper.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    versions = shopper.where(F.col("customer_id").isNotNull()).distinct()
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs.append(F.count_distinct(F.col(c)).alias(f"__d_{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"__n_{c}"))
    per_id = versions.groupBy("customer_id").agg(*aggs).where(F.col("versions") >= 2)
    flags = [F.when(F.col(f"__d_{c}") + F.col(f"__n_{c}") > 1, F.lit(c)) for c in others]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return per_id.join(counts, "customer_id").select(
        "customer_id", "rows", "versions", differing.alias("differing_columns")
    )


CUSTOMER_CONFLICTING_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM shopper WHERE customer_id IS NOT NULL),
r AS (SELECT customer_id, COUNT(*) AS rows FROM shopper WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (SELECT customer_id, COUNT(*) AS versions,
             COUNT(DISTINCT email) + MAX(CAST(email IS NULL AS INTEGER)) > 1 AS d_email,
             COUNT(DISTINCT first_name) + MAX(CAST(first_name IS NULL AS INTEGER)) > 1 AS d_first_name,
             COUNT(DISTINCT last_name) + MAX(CAST(last_name IS NULL AS INTEGER)) > 1 AS d_last_name,
             COUNT(DISTINCT phone) + MAX(CAST(phone IS NULL AS INTEGER)) > 1 AS d_phone,
             COUNT(DISTINCT status) + MAX(CAST(status IS NULL AS INTEGER)) > 1 AS d_status,
             COUNT(DISTINCT created_at) + MAX(CAST(created_at IS NULL AS INTEGER)) > 1 AS d_created_at
      FROM v GROUP BY customer_id HAVING COUNT(*) >= 2)
SELECT customer_id, rows, versions,
       list_filter([CASE WHEN d_email THEN 'email' END, CASE WHEN d_first_name THEN 'first_name' END,
                    CASE WHEN d_last_name THEN 'last_name' END, CASE WHEN d_phone THEN 'phone' END,
                    CASE WHEN d_status THEN 'status' END, CASE WHEN d_created_at THEN 'created_at' END],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM g JOIN r USING (customer_id)"""


def customer_identity_components(raw: RawCatalog) -> DataFrame:
    """Group customer ids linked, directly or through others, by a shared email or phone.

    Every customer is linked to the smallest customer id that holds the same
    contact key, so a key shared by many customers gives one link each and no
    pairs of customers are ever built.  The components of these links are the
    identities.
    """
    shopper = raw["shopper"].where(F.col("customer_id").isNotNull())
    em = email_key(F.col("email"))
    one_at = F.size(F.split(F.coalesce(em, F.lit("")), "@")) == 2
    email_edges = shopper.select("customer_id", F.concat(F.lit("e:"), F.when(one_at, em)).alias("key"))
    phone_edges = shopper.select("customer_id", F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("key"))
    edges = email_edges.unionByName(phone_edges).where(F.col("key").isNotNull()).distinct()
    holders = edges.groupBy("key").agg(F.min("customer_id").alias("first_holder"))
    links = edges.join(holders, "key").select("customer_id", "first_holder")
    found = connected_components(links, "customer_id", "first_holder")
    labels = (
        shopper.select("customer_id")
        .distinct()
        .join(found, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("component_id"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("customer_id", "component_id", "component_size")


def email_problem_rows(shopper: DataFrame) -> DataFrame:
    """Distinct customer rows whose email is missing, malformed, untrimmed or uppercase.

    The first problem that applies is kept in a ``problem`` column.
    """
    email = F.col("email")
    trimmed = strip_outer_space(email)
    problem = (
        F.when(email.isNull() | (email == ""), F.lit("missing"))
        .when(~well_formed_email(trimmed), F.lit("malformed"))
        .when(trimmed != email, F.lit("untrimmed"))
        .when(F.lower(email) != email, F.lit("uppercase"))
    )
    return shopper.distinct().withColumn("problem", problem).where(F.col("problem").isNotNull())


def email_problems(shopper: DataFrame) -> DataFrame:
    """One row per distinct customer row with an email problem: id, raw email, problem."""
    return email_problem_rows(shopper).select("customer_id", "email", "problem")


EMAIL_PROBLEMS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shopper),
t AS (SELECT customer_id, email, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS tr FROM d)
SELECT customer_id, email, p AS problem FROM (
  SELECT customer_id, email,
         CASE WHEN email IS NULL OR email = '' THEN 'missing'
              WHEN NOT regexp_full_match(tr, '[^@]+@[^@\\s.]+(\\.[^@\\s.]+)+') THEN 'malformed'
              WHEN tr <> email THEN 'untrimmed'
              WHEN lower(email) <> email THEN 'uppercase' END AS p
  FROM t) WHERE p IS NOT NULL"""
