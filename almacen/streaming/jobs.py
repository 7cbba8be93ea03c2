"""Structured Streaming jobs over raw tables that grow by appended files.

Every job keeps its progress in a checkpoint folder, so a stop at any point
followed by a restart neither loses nor repeats rows: file sinks commit each
micro-batch atomically through their log, and the ``foreachBatch`` tables
write one version per micro-batch id (see :mod:`almacen.streaming.state`).
Nothing is dropped for lateness: no watermark discards rows.  What arrived
earlier is kept in tables and compared by joins that spill to disk, not in
operator state, which would have to hold every row in the executors' memory.

Each function runs the stream until the input available now is consumed
(``availableNow``) and returns the maintained result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.timestamps import date_key, timestamp_of
from almacen.operators.columns import status_in_set
from almacen.plans.facts import FACT_SALES_ORDER_ITEM_SQL, ORDER_COLUMNS, with_order_timestamp
from almacen.plans.orders import LINE_COLUMNS, VALID_LINES_SQL, VALID_STATUSES, clean_lines, sql_timestamp
from almacen.sources import fs
from almacen.streaming.sources import job_locations, stream_raw_table
from almacen.streaming.state import AppendedTable, VersionedTable
from almacen.streaming.surrogate_keys import KeyTable


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _to_files(df: DataFrame, path: str, checkpoint: str) -> None:
    _run(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


def _distinct_rows(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append each distinct row of the stream once to the table at ``path``, and read that table."""
    table = AppendedTable(path)
    _run(stream.writeStream.foreachBatch(table.append_new), checkpoint)
    rows = table.rows(spark)
    return rows if rows is not None else spark.createDataFrame([], stream.schema)


def _order_time(orders: DataFrame) -> F.Column:
    types = {f.name: f.dataType for f in orders.schema.fields}
    return timestamp_of(F.col("order_date"), types.get("order_date"))


def stream_valid_sales_by_day(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Valid sales and orders per order day and currency from order and line streams.

    Distinct headers and distinct lines are appended to a table each.  New
    lines meet all headers so far and new headers the earlier lines, so lines
    arriving before their header still match.  Every valid line is appended
    once to a third table; the figures are its sums per day and currency.
    """
    checkpoint, output = job_locations(spark, "stream_valid_sales_by_day", raw_dir, out_dir)
    headers, lines, valid = (AppendedTable(fs.join(output, name)) for name in ("headers", "lines", "valid_sales"))
    orders = stream_raw_table(spark, raw_dir, "sales_order", max_files_per_trigger).where(
        status_in_set(F.col("status"), VALID_STATUSES) & F.col("order_id").isNotNull()
    )
    items = stream_raw_table(spark, raw_dir, "sales_order_item", max_files_per_trigger).where(
        F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    )
    arriving = orders.select(F.struct(*orders.columns).alias("header")).unionByName(
        items.select(F.struct(*LINE_COLUMNS).alias("line")), allowMissingColumns=True
    )

    def match(some_lines: DataFrame, some_headers: DataFrame) -> DataFrame:
        dated = some_headers.withColumn("order_at", _order_time(some_headers)).where(F.col("order_at").isNotNull())
        days = dated.select("order_id", F.to_date("order_at").alias("date"), "currency_code")
        return clean_lines(some_lines).join(days, "order_id", "inner")

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        headers.append_new(batch.where(F.col("header").isNotNull()).select("header.*"), batch_id)
        lines.append_new(batch.where(F.col("line").isNotNull()).select("line.*"), batch_id)
        matched = match(lines.added(session, batch_id), headers.rows(session, before=batch_id + 1))
        earlier = lines.rows(session, before=batch_id)
        if earlier is not None:
            matched = matched.unionByName(match(earlier, headers.added(session, batch_id)))
        valid.write(matched, batch_id)

    _run(arriving.writeStream.foreachBatch(append), fs.join(checkpoint, "valid_sales"))
    table = valid.rows(spark)
    if table is None:
        return spark.createDataFrame([], "date date, currency_code string, valid_sales decimal(38,2), valid_orders bigint")
    per_order = table.groupBy("order_id", "date", "currency_code").agg(F.sum("line_total").alias("s"))
    return per_order.groupBy("date", "currency_code").agg(
        F.sum("s").cast("decimal(38,2)").alias("valid_sales"), F.count(F.lit(1)).alias("valid_orders")
    )


def stream_order_status_hourly(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct orders per clock hour of order time and raw status, late rows included.

    Each (hour window, status, order) is appended once to a table; the counts
    are its rows per window and status.
    """
    checkpoint, output = job_locations(spark, "stream_order_status_hourly", raw_dir, out_dir)
    orders = stream_raw_table(spark, raw_dir, "sales_order", max_files_per_trigger)
    events = (
        orders.withColumn("order_at", _order_time(orders))
        .where(F.col("order_at").isNotNull() & F.col("order_id").isNotNull())
        .select(F.window("order_at", "1 hour").start.alias("window_start"), "status", "order_id")
    )
    table = _distinct_rows(spark, events, fs.join(output, "distinct_order_hours"), fs.join(checkpoint, "distinct_order_hours"))
    return table.groupBy("window_start", "status").agg(F.count(F.lit(1)).alias("orders"))


def stream_payment_dedup(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each distinct payment row once to a table, however often it is re-sent."""
    checkpoint, output = job_locations(spark, "stream_payment_dedup", raw_dir, out_dir)
    payments = stream_raw_table(spark, raw_dir, "payment", max_files_per_trigger)
    return _distinct_rows(spark, payments, fs.join(output, "distinct_payments"), fs.join(checkpoint, "distinct_payments"))


_LATEST_FIELDS = ("shipment_id", "carrier", "status", "shipped_at", "delivered_at")


def _recency(prefix: str = "") -> F.Column:
    """Orders shipment rows: shipped_at, then shipment_id, then delivered_at, nulls lowest."""
    parts = []
    for name in ("shipped_at", "shipment_id", "delivered_at"):
        c = F.col(f"{prefix}{name}")
        parts += [c.isNotNull().alias(f"has_{name}"), c.alias(name)]
    return F.struct(*parts)


def stream_shipment_latest_status(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per order with its latest shipment, upserted as shipment rows stream in.

    Each micro-batch is reduced to one candidate per order (with the set of
    its shipment ids), merged with the orders' previous rows, and written as
    the next version of a table keyed by ``order_id``.
    """
    checkpoint, output = job_locations(spark, "stream_shipment_latest_status", raw_dir, out_dir)
    table = VersionedTable(fs.join(output, "latest"))
    shipments = stream_raw_table(spark, raw_dir, "shipment", max_files_per_trigger).where(
        F.col("order_id").isNotNull()
    )

    def reduce_orders(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.max_by(F.struct(*_LATEST_FIELDS), _recency()).alias("latest"),
            F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.select("order_id", *_LATEST_FIELDS, F.array(F.col("shipment_id")).alias("ids"))
        previous = table.latest(batch.sparkSession, before=batch_id)
        if previous is not None:
            touched = candidates.select("order_id").distinct()
            prior = previous.join(touched, "order_id", "left_semi").select("order_id", *_LATEST_FIELDS, "ids")
            untouched = previous.join(touched, "order_id", "left_anti")
            merged = reduce_orders(candidates.unionByName(prior))
        else:
            untouched, merged = None, reduce_orders(candidates)
        rows = merged.select("order_id", *[F.col(f"latest.{f}").alias(f) for f in _LATEST_FIELDS], "ids")
        table.write(rows if untouched is None else untouched.unionByName(rows), batch_id)

    _run(shipments.writeStream.foreachBatch(upsert), checkpoint)
    latest = table.latest(spark)
    if latest is None:
        return spark.createDataFrame([], "order_id bigint, shipment_id bigint, carrier string, status string, "
                                         "shipped_at timestamp_ntz, delivered_at timestamp_ntz, shipments bigint")
    return latest.select(
        "order_id", "shipment_id", "carrier", "status", "shipped_at", "delivered_at",
        F.size(F.filter("ids", lambda x: x.isNotNull())).cast("bigint").alias("shipments"),
    )


def stream_order_payment_match(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each order's first successful payment within 72 hours, from order and payment streams.

    Orders and PAID payments are unioned into one stream of (order, time)
    events.  Per order the table keeps the earliest order time and the
    distinct PAID payment times seen so far, so payments that arrive before
    their order still match once it arrives.
    """
    checkpoint, output = job_locations(spark, "stream_order_payment_match", raw_dir, out_dir)
    table = VersionedTable(fs.join(output, "matches"))
    orders = stream_raw_table(spark, raw_dir, "sales_order", max_files_per_trigger)
    order_events = orders.select(
        "order_id", _order_time(orders).alias("order_at"), F.lit(None).cast("timestamp_ntz").alias("paid_at")
    ).where(F.col("order_at").isNotNull())
    payments = stream_raw_table(spark, raw_dir, "payment", max_files_per_trigger)
    paid_events = payments.where(F.col("status") == "PAID").select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_at"), "paid_at"
    ).where(F.col("paid_at").isNotNull())
    events = order_events.unionByName(paid_events).where(F.col("order_id").isNotNull())

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.min("order_at").alias("order_at"),
            F.array_distinct(F.flatten(F.collect_list("paid"))).alias("paid"),
        )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(
            "order_id", "order_at", F.when(F.col("paid_at").isNotNull(), F.array("paid_at"))
            .otherwise(F.array().cast("array<timestamp_ntz>")).alias("paid")
        )
        previous = table.latest(batch.sparkSession, before=batch_id)
        if previous is None:
            table.write(fold(incoming), batch_id)
            return
        touched = incoming.select("order_id").distinct()
        untouched = previous.join(touched, "order_id", "left_anti")
        merged = fold(incoming.unionByName(previous.join(touched, "order_id", "left_semi")))
        table.write(untouched.unionByName(merged), batch_id)

    _run(events.writeStream.foreachBatch(upsert), checkpoint)
    state = table.latest(spark)
    if state is None:
        return spark.createDataFrame([], "order_id bigint, order_at timestamp_ntz, first_paid_at timestamp_ntz, "
                                         "paid_in_time boolean")
    window_end = F.col("order_at") + F.expr("INTERVAL 72 HOURS")
    in_window = F.filter("paid", lambda t: (t >= F.col("order_at")) & (t <= window_end))
    return state.where(F.col("order_at").isNotNull()).select(
        "order_id", "order_at", F.array_min(in_window).alias("first_paid_at")
    ).withColumn("paid_in_time", F.col("first_paid_at").isNotNull())


def incremental_order_load(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append arriving orders and lines, cleaned, to the order and line facts.

    Two exactly-once file-sink streams.  A malformed order date raises
    inside the micro-batch, so that batch is not committed and the job stops;
    a restart after fixing the input resumes from the last committed batch.
    Returns the line fact.
    """
    checkpoint, output = job_locations(spark, "incremental_order_load", raw_dir, out_dir)
    orders = stream_raw_table(spark, raw_dir, "sales_order", max_files_per_trigger)
    order_fact = (
        with_order_timestamp(orders)
        .withColumn("order_date_id", date_key(F.col("order_at")))
        .select(*ORDER_COLUMNS)
    )
    items = stream_raw_table(spark, raw_dir, "sales_order_item", max_files_per_trigger).select(*LINE_COLUMNS)
    line_fact = clean_lines(items)
    _to_files(order_fact, fs.join(output, "fact_sales_order"), fs.join(checkpoint, "fact_sales_order"))
    _to_files(line_fact, fs.join(output, "fact_sales_order_item"), fs.join(checkpoint, "fact_sales_order_item"))
    return spark.read.parquet(fs.join(output, "fact_sales_order_item"))


#: The natural id of each dimension: (raw table, id column).
DIMENSION_IDS = {
    "customer": ("shopper", "customer_id"),
    "product": ("product", "product_id"),
    "store": ("retail_store", "store_id"),
    "address": ("address", "address_id"),
    "channel": ("sales_channel", "channel_id"),
    "province": ("province", "province_id"),
}


def incremental_surrogate_keys(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lasting surrogate key of every natural id, extended by the ids that arrived since the last run.

    Keys number the ids of a dimension 1..N; see :mod:`almacen.streaming.surrogate_keys`.
    """
    checkpoint, output = job_locations(spark, "incremental_surrogate_keys", raw_dir, out_dir)
    keys = KeyTable(spark, fs.join(output, "keys"))
    arriving = None
    for dimension, (table, column) in DIMENSION_IDS.items():
        ids = stream_raw_table(spark, raw_dir, table, max_files_per_trigger).select(
            F.lit(dimension).alias("dimension"), F.col(column).cast("bigint").alias("business_key")
        )
        arriving = ids if arriving is None else arriving.unionByName(ids)
    _run(arriving.writeStream.foreachBatch(lambda batch, _: keys.add(batch)), checkpoint)
    return keys.read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): what each stream must equal once its input is consumed.

STREAM_VALID_SALES_BY_DAY_SQL = f"""
WITH {VALID_LINES_SQL}
SELECT order_day AS date, currency_code, CAST(SUM(line_total) AS DECIMAL(38,2)) AS valid_sales,
       COUNT(DISTINCT order_id) AS valid_orders
FROM valid_lines WHERE order_at IS NOT NULL GROUP BY order_day, currency_code"""

STREAM_ORDER_STATUS_HOURLY_SQL = f"""
WITH h AS (SELECT order_id, status, {sql_timestamp('order_date')} AS t FROM sales_order)
SELECT date_trunc('hour', t) AS window_start, status, COUNT(DISTINCT order_id) AS orders
FROM h WHERE t IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2"""

STREAM_PAYMENT_DEDUP_SQL = "SELECT DISTINCT payment_id, order_id, method, status, amount, paid_at, transaction_ref FROM payment"

STREAM_SHIPMENT_LATEST_STATUS_SQL = """
WITH s AS (SELECT * FROM shipment WHERE order_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY shipped_at DESC NULLS LAST,
                                    shipment_id DESC NULLS LAST, delivered_at DESC NULLS LAST) AS rn,
             COUNT(DISTINCT shipment_id) OVER (PARTITION BY order_id) AS shipments FROM s)
SELECT order_id, shipment_id, carrier, status, shipped_at, delivered_at, shipments FROM r WHERE rn = 1"""

STREAM_ORDER_PAYMENT_MATCH_SQL = f"""
WITH o AS (SELECT order_id, MIN({sql_timestamp('order_date')}) AS order_at FROM sales_order
           WHERE order_id IS NOT NULL GROUP BY order_id HAVING MIN({sql_timestamp('order_date')}) IS NOT NULL),
p AS (SELECT o.order_id, MIN(pay.paid_at) AS first_paid_at FROM o JOIN payment pay
        ON pay.order_id = o.order_id AND pay.status = 'PAID'
       AND pay.paid_at >= o.order_at AND pay.paid_at <= o.order_at + INTERVAL 72 HOUR GROUP BY o.order_id)
SELECT o.order_id, o.order_at, p.first_paid_at, p.first_paid_at IS NOT NULL AS paid_in_time
FROM o LEFT JOIN p USING (order_id)"""

INCREMENTAL_ORDER_LOAD_SQL = FACT_SALES_ORDER_ITEM_SQL
