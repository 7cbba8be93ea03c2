"""Payments, shipments and survey answers: operational figures.

Carrier spellings and payment methods arrive dirty, so several figures work
on normalised keys (see :mod:`almacen.functions.text`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.numbers import strip_outer_space
from almacen.functions.text import carrier_key, squeeze_spaces
from almacen.functions.timestamps import timestamp_of, year_month
from almacen.operators.asof import last_value_so_far
from almacen.operators.stats import nearest_rank_percentiles
from almacen.plans.kpis import nps_figures
from almacen.plans.orders import sql_timestamp, valid_headers
from almacen.sources.catalog import RawCatalog

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _elapsed_micros(later: str, earlier: str) -> F.Column:
    """Microseconds from ``earlier`` to ``later``; zone-free for timestamps without zone."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later))


def carrier_name_standardization(raw: RawCatalog) -> DataFrame:
    """Each raw carrier spelling, its canonical key and its number of shipment rows."""
    ship = raw["shipment"].where(F.col("carrier").isNotNull())
    counts = ship.groupBy(F.col("carrier").alias("raw_carrier")).agg(F.count(F.lit(1)).alias("shipments"))
    return counts.select("raw_carrier", carrier_key(F.col("raw_carrier")).alias("carrier_key"), "shipments")


def delivery_time_percentiles(raw: RawCatalog) -> DataFrame:
    """Exact nearest-rank transit-time percentiles (hours) per standardised carrier."""
    ship = raw["shipment"].distinct()
    deliveries = ship.where(
        F.col("shipped_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & (F.col("delivered_at") >= F.col("shipped_at"))
    ).select(
        carrier_key(F.col("carrier")).alias("carrier_key"),
        (_elapsed_micros("delivered_at", "shipped_at") / F.lit(_MICROS_PER_HOUR)).alias("hours"),
    )
    pct = nearest_rank_percentiles(
        deliveries, "carrier_key", "hours", {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99}, "deliveries"
    )
    return pct.select("carrier_key", "deliveries", "p50_hours", "p90_hours", "p99_hours")


def delivery_waiting_curve(raw: RawCatalog) -> DataFrame:
    """Share of parcels still undelivered after each day, per standardised carrier (Kaplan-Meier).

    Parcels on the way count as waiting up to the latest time in the table,
    so recent, slow parcels do not make a carrier look faster than it is.
    Only days on which a parcel was delivered have a row.
    """
    ship = raw["shipment"].distinct()
    as_of = raw["shipment"].agg(F.greatest(F.max("shipped_at"), F.max("delivered_at"))).scalar()
    on_the_way = F.col("delivered_at").isNull() & (F.col("status") == "SHIPPED")
    counted = ship.where(on_the_way | (F.col("delivered_at") >= F.col("shipped_at"))).where("shipped_at is not null")
    waited = counted.withColumn("until", F.coalesce("delivered_at", as_of))
    per_day = waited.groupBy(
        carrier_key(F.col("carrier")).alias("carrier_key"),
        F.floor(_elapsed_micros("until", "shipped_at") / F.lit(_MICROS_PER_DAY)).cast("int").alias("days"),
    ).agg(F.count(F.lit(1)).alias("parcels"), F.count("delivered_at").alias("delivered"))
    # A carrier has one row per number of days here, however many parcels it moves.
    by_days = Window.partitionBy("carrier_key").orderBy("days")
    later = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("at_risk", F.sum("parcels").over(later))
    still = F.product(1 - F.col("delivered") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("waiting_share", still).where("delivered > 0").select(
        "carrier_key", "days", "at_risk", "delivered", "waiting_share"
    )


def late_delivery_by_province(raw: RawCatalog) -> DataFrame:
    """Share of deliveries taking more than seven days, per destination province and shipping month."""
    ship = raw["shipment"].distinct().where(
        F.col("shipped_at").isNotNull()
        & F.col("delivered_at").isNotNull()
        & (F.col("delivered_at") >= F.col("shipped_at"))
    )
    addr = raw["address"].where(F.col("address_id").isNotNull()).groupBy("address_id").agg(
        F.min("province_id").alias("province_id")
    )
    order_province = (
        raw["sales_order"].select("order_id", F.col("shipping_address_id").alias("address_id"))
        .where(F.col("order_id").isNotNull() & F.col("address_id").isNotNull())
        .distinct()
        .join(addr, "address_id")
        .groupBy("order_id")
        .agg(F.min("province_id").alias("province_id"))
    )
    late = _elapsed_micros("delivered_at", "shipped_at") > F.lit(7 * _MICROS_PER_DAY)
    located = ship.join(order_province, "order_id", "left").select(
        "province_id", year_month(F.col("shipped_at")).alias("year_month"), late.alias("late")
    )
    return located.groupBy("province_id", "year_month").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("late").alias("late")
    ).withColumn("late_share", F.col("late") / F.col("deliveries"))


def refund_rate_by_method(raw: RawCatalog) -> DataFrame:
    """Refund rate and refunded amount per payment method, ignoring case and outer spaces."""
    pay = raw["payment"].distinct().select(
        F.upper(strip_outer_space(F.col("method"))).alias("method_key"),
        F.upper(strip_outer_space(F.col("status"))).alias("status_key"),
        "amount",
    )
    g = pay.groupBy("method_key").agg(
        F.count_if(F.col("status_key") == "PAID").alias("paid_payments"),
        F.count_if(F.col("status_key") == "REFUNDED").alias("refunds"),
        F.sum(F.when(F.col("status_key") == "REFUNDED", F.col("amount"))).alias("refunded"),
    )
    return g.select(
        "method_key",
        "paid_payments",
        "refunds",
        F.when(F.col("paid_payments") > 0, F.col("refunds") / F.col("paid_payments")).alias("refund_rate"),
        F.coalesce(F.col("refunded"), F.lit(0)).cast("decimal(38,2)").alias("refunded_amount"),
    )


def nps_vs_delivery(raw: RawCatalog) -> DataFrame:
    """Net promoter score by the transit time of the customer's latest delivery before answering.

    This is an as-of join done without pairing answers with shipments: the
    answers and the delivered shipments of each customer are put in one
    time-ordered stream, and each answer takes the last shipment before it
    (:func:`last_value_so_far`, which splits a customer with very many events
    over several tasks).  Shipments sort before answers at the same instant;
    among shipments delivered at the same instant the smallest id wins, and
    among rows of one id the latest ``shipped_at``.
    """
    nps = raw["nps_response"]
    types = {f.name: f.dataType for f in nps.schema.fields}
    answers = (
        nps.distinct()
        .withColumn("t", timestamp_of(F.col("responded_at"), types.get("responded_at")))
        .where(F.col("score").between(0, 10) & F.col("customer_id").isNotNull() & F.col("t").isNotNull())
        .select(
            "customer_id",
            "t",
            F.lit(1).alias("kind"),
            F.lit(None).cast("bigint").alias("sid"),
            F.lit(None).cast("string").alias("bucket_if_last"),
            F.lit(None).cast("timestamp_ntz").alias("shipped"),
            "score",
        )
    )
    headers = raw["sales_order"].select("order_id", "customer_id").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    days = F.floor(_elapsed_micros("delivered_at", "shipped_at") / F.lit(_MICROS_PER_DAY))
    bucket = (
        F.when(F.col("shipped_at").isNull(), F.lit("unknown"))
        .when(days <= 2, F.lit("0-2"))
        .when(days <= 5, F.lit("3-5"))
        .when(days <= 9, F.lit("6-9"))
        .otherwise(F.lit("10+"))
    )
    shipments = (
        raw["shipment"].distinct().where(F.col("delivered_at").isNotNull())
        .join(headers, "order_id")
        .select(
            "customer_id",
            F.col("delivered_at").alias("t"),
            F.lit(0).alias("kind"),
            F.col("shipment_id").alias("sid"),
            bucket.alias("bucket_if_last"),
            F.col("shipped_at").alias("shipped"),
            F.lit(None).cast("int").alias("score"),
        )
    )
    events = answers.unionByName(shipments)
    order = [F.col("t").asc(), F.col("kind").asc(), F.col("sid").desc_nulls_last(), F.col("shipped").asc_nulls_first()]
    latest = last_value_so_far(events, "customer_id", order, "bucket_if_last", "latest")
    tagged = latest.withColumn("bucket", F.coalesce("latest", F.lit("none"))).where(F.col("kind") == 1)
    return nps_figures(tagged, "bucket").select("bucket", "responses", "promoters", "detractors", "nps")


def address_standardization(raw: RawCatalog) -> DataFrame:
    """Distinct address rows with tidy text, upper-cased country and postal code, and checks."""
    provinces = raw["province"].select("province_id").where(F.col("province_id").isNotNull()).distinct()
    addr = raw["address"].distinct()
    postal = F.upper(strip_outer_space(F.col("postal_code")))
    kind = (
        F.when(postal.isNull() | (postal == ""), F.lit("missing"))
        .when(postal.rlike(r"^[0-9]{4}\z"), F.lit("numeric"))
        .when(postal.rlike(r"^[A-Z][0-9]{4}[A-Z]{3}\z"), F.lit("lettered"))
        .otherwise(F.lit("invalid"))
    )
    known = provinces.withColumn("province_known", F.lit(True))
    return addr.join(known, "province_id", "left").select(
        "address_id",
        F.upper(squeeze_spaces(F.col("line1"))).alias("line1_std"),
        F.upper(squeeze_spaces(F.col("city"))).alias("city_std"),
        F.upper(strip_outer_space(F.col("country_code"))).alias("country_std"),
        postal.alias("postal_std"),
        kind.alias("postal_kind"),
        F.coalesce(F.col("province_known"), F.lit(False)).alias("province_known"),
    )


def order_fulfilment_lag(raw: RawCatalog) -> DataFrame:
    """Days from order to first shipment and to first delivery, per channel and order month.

    Valid, dated orders (one time per order: its earliest header) are joined
    to the first ``shipped_at`` and first ``delivered_at`` of their distinct
    shipment rows.  Per raw channel and ``year_month`` of the order:
    ``valid_orders``; ``shipped_orders`` with any shipment time;
    ``mean_days_to_ship`` and ``mean_days_to_deliver`` as fractional days
    (negative lags, from shipments stamped before the order, included);
    ``delivered_7d_share``, the share of delivered orders delivered within
    seven days of the order.
    """
    headers = valid_headers(raw["sales_order"]).where(F.col("order_at").isNotNull())
    per_order = headers.groupBy("order_id", "channel_id").agg(F.min("order_at").alias("order_at"))
    ships = raw["shipment"].distinct().where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("shipped_at").alias("first_shipped"), F.min("delivered_at").alias("first_delivered")
    )
    days = F.lit(float(_MICROS_PER_DAY))
    to_ship = F.timestamp_diff("MICROSECOND", F.col("order_at"), F.col("first_shipped")) / days
    to_deliver = F.timestamp_diff("MICROSECOND", F.col("order_at"), F.col("first_delivered")) / days
    joined = per_order.join(ships, "order_id", "left").select(
        "channel_id", year_month(F.col("order_at")).alias("year_month"),
        to_ship.alias("to_ship"), to_deliver.alias("to_deliver"),
    )
    return joined.groupBy("channel_id", "year_month").agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count("to_ship").alias("shipped_orders"),
        F.avg("to_ship").alias("mean_days_to_ship"),
        F.avg("to_deliver").alias("mean_days_to_deliver"),
        F.try_divide(F.count_if(F.col("to_deliver") <= 7), F.count("to_deliver")).cast("double").alias(
            "delivered_7d_share"
        ),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_SQUEEZE = "regexp_replace(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
_CARRIER_KEY_SQL = "strip_accents(lower(" + _SQUEEZE.format("carrier") + "))"

CARRIER_NAME_STANDARDIZATION_SQL = f"""
SELECT carrier AS raw_carrier, {_CARRIER_KEY_SQL.replace('carrier', 'carrier')} AS carrier_key, COUNT(*) AS shipments
FROM shipment WHERE carrier IS NOT NULL GROUP BY carrier"""

DELIVERY_TIME_PERCENTILES_SQL = f"""
WITH d AS (SELECT {_CARRIER_KEY_SQL} AS carrier_key,
                  (epoch_us(delivered_at) - epoch_us(shipped_at)) / 3600000000.0 AS h
           FROM (SELECT DISTINCT * FROM shipment)
           WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL AND delivered_at >= shipped_at),
r AS (SELECT carrier_key, h, ROW_NUMBER() OVER (PARTITION BY carrier_key ORDER BY h) AS rn,
             COUNT(*) OVER (PARTITION BY carrier_key) AS n FROM d)
SELECT carrier_key, MAX(n) AS deliveries,
       MIN(h) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50_hours,
       MIN(h) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90_hours,
       MIN(h) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99_hours
FROM r GROUP BY carrier_key"""

DELIVERY_WAITING_CURVE_SQL = f"""
WITH d AS (SELECT {_CARRIER_KEY_SQL} AS carrier_key, delivered_at IS NOT NULL AS arrived,
                  (epoch_us(COALESCE(delivered_at, (SELECT GREATEST(MAX(shipped_at), MAX(delivered_at)) FROM shipment)))
                   - epoch_us(shipped_at)) // 86400000000 AS days
           FROM (SELECT DISTINCT * FROM shipment)
           WHERE shipped_at IS NOT NULL AND (delivered_at >= shipped_at OR (delivered_at IS NULL AND status = 'SHIPPED'))),
e AS (SELECT carrier_key, days, COUNT(*) AS delivered FROM d WHERE arrived GROUP BY carrier_key, days),
r AS (SELECT e.*, (SELECT COUNT(*) FROM d WHERE d.carrier_key IS NOT DISTINCT FROM e.carrier_key AND d.days >= e.days) AS at_risk
      FROM e)
SELECT carrier_key, CAST(days AS INTEGER) AS days, at_risk, delivered,
       PRODUCT(1 - delivered / at_risk) OVER (PARTITION BY carrier_key ORDER BY days) AS waiting_share
FROM r"""

LATE_DELIVERY_BY_PROVINCE_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT * FROM shipment)
           WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL AND delivered_at >= shipped_at),
a AS (SELECT address_id, MIN(province_id) AS province_id FROM address WHERE address_id IS NOT NULL GROUP BY address_id),
op AS (SELECT o.order_id, MIN(a.province_id) AS province_id
       FROM (SELECT DISTINCT order_id, shipping_address_id FROM sales_order) o JOIN a ON a.address_id = o.shipping_address_id
       WHERE o.order_id IS NOT NULL GROUP BY o.order_id)
SELECT op.province_id, strftime(s.shipped_at, '%Y-%m') AS year_month, COUNT(*) AS deliveries,
       COUNT(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(shipped_at) > 7 * 86400000000) AS late,
       CAST(COUNT(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(shipped_at) > 7 * 86400000000) AS DOUBLE) / COUNT(*) AS late_share
FROM s LEFT JOIN op USING (order_id) GROUP BY 1, 2"""

REFUND_RATE_BY_METHOD_SQL = f"""
WITH p AS (SELECT upper({_TRIM.format('method')}) AS method_key, upper({_TRIM.format('status')}) AS status_key, amount
           FROM (SELECT DISTINCT * FROM payment))
SELECT method_key, COUNT(*) FILTER (WHERE status_key = 'PAID') AS paid_payments,
       COUNT(*) FILTER (WHERE status_key = 'REFUNDED') AS refunds,
       CASE WHEN COUNT(*) FILTER (WHERE status_key = 'PAID') = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE status_key = 'REFUNDED') AS DOUBLE) / COUNT(*) FILTER (WHERE status_key = 'PAID') END AS refund_rate,
       CAST(COALESCE(SUM(amount) FILTER (WHERE status_key = 'REFUNDED'), 0) AS DECIMAL(38,2)) AS refunded_amount
FROM p GROUP BY method_key"""

NPS_VS_DELIVERY_SQL = f"""
WITH a AS (SELECT *, {sql_timestamp('responded_at')} AS t FROM (SELECT DISTINCT * FROM nps_response)),
ans AS (SELECT row_number() OVER () AS aid, * FROM a WHERE score BETWEEN 0 AND 10 AND customer_id IS NOT NULL AND t IS NOT NULL),
h AS (SELECT DISTINCT order_id, customer_id FROM sales_order WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
s AS (SELECT DISTINCT sh.*, h.customer_id FROM (SELECT DISTINCT * FROM shipment) sh JOIN h USING (order_id)
      WHERE sh.delivered_at IS NOT NULL),
m AS (SELECT ans.aid, ans.score, s.shipped_at, s.delivered_at,
             ROW_NUMBER() OVER (PARTITION BY ans.aid ORDER BY s.delivered_at DESC, s.shipment_id ASC,
                                s.shipped_at DESC NULLS LAST) AS rn
      FROM ans LEFT JOIN s ON s.customer_id = ans.customer_id AND s.delivered_at <= ans.t),
b AS (SELECT score, CASE WHEN delivered_at IS NULL THEN 'none' WHEN shipped_at IS NULL THEN 'unknown'
             WHEN floor((epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400000000.0) <= 2 THEN '0-2'
             WHEN floor((epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400000000.0) <= 5 THEN '3-5'
             WHEN floor((epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400000000.0) <= 9 THEN '6-9'
             ELSE '10+' END AS bucket FROM m WHERE rn = 1)
SELECT bucket, COUNT(*) AS responses, COUNT(*) FILTER (WHERE score >= 9) AS promoters,
       COUNT(*) FILTER (WHERE score <= 6) AS detractors,
       100.0 * (COUNT(*) FILTER (WHERE score >= 9) - COUNT(*) FILTER (WHERE score <= 6)) / COUNT(*) AS nps
FROM b GROUP BY bucket"""

ADDRESS_STANDARDIZATION_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM address),
p AS (SELECT DISTINCT province_id FROM province WHERE province_id IS NOT NULL)
SELECT address_id, upper({_SQUEEZE.format('line1')}) AS line1_std, upper({_SQUEEZE.format('city')}) AS city_std,
       upper({_TRIM.format('country_code')}) AS country_std, upper({_TRIM.format('postal_code')}) AS postal_std,
       CASE WHEN postal_code IS NULL OR upper({_TRIM.format('postal_code')}) = '' THEN 'missing'
            WHEN regexp_full_match(upper({_TRIM.format('postal_code')}), '[0-9]{{4}}') THEN 'numeric'
            WHEN regexp_full_match(upper({_TRIM.format('postal_code')}), '[A-Z][0-9]{{4}}[A-Z]{{3}}') THEN 'lettered'
            ELSE 'invalid' END AS postal_kind,
       a.province_id IN (SELECT province_id FROM p) AND a.province_id IS NOT NULL AS province_known
FROM a"""

ORDER_FULFILMENT_LAG_SQL = f"""
WITH h AS (SELECT order_id, channel_id, {sql_timestamp('order_date')} AS t FROM (SELECT DISTINCT * FROM sales_order)
           WHERE status IN ('PAID', 'FULFILLED') AND order_id IS NOT NULL),
o AS (SELECT order_id, channel_id, MIN(t) AS order_at FROM h WHERE t IS NOT NULL GROUP BY order_id, channel_id),
s AS (SELECT order_id, MIN(shipped_at) AS fs, MIN(delivered_at) AS fd FROM (SELECT DISTINCT * FROM shipment)
      WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT o.channel_id, strftime(o.order_at, '%Y-%m') AS year_month,
             (epoch_us(s.fs) - epoch_us(o.order_at)) / 86400000000.0 AS to_ship,
             (epoch_us(s.fd) - epoch_us(o.order_at)) / 86400000000.0 AS to_deliver
      FROM o LEFT JOIN s USING (order_id))
SELECT channel_id, year_month, COUNT(*) AS valid_orders, COUNT(to_ship) AS shipped_orders,
       AVG(to_ship) AS mean_days_to_ship, AVG(to_deliver) AS mean_days_to_deliver,
       CASE WHEN COUNT(to_deliver) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE to_deliver <= 7) AS DOUBLE) / COUNT(to_deliver) END AS delivered_7d_share
FROM j GROUP BY channel_id, year_month"""
