"""Runnable jobs: one function per job, each taking ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the raw tables (see
:class:`almacen.sources.RawCatalog`).  Each job reads the tables it needs,
builds its plan with the DataFrame API and returns the result DataFrame
without collecting it.  Jobs that write tables take their output location
from the session (see :mod:`almacen.plans.warehouse`) unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.plans import (
    approx,
    customers,
    dimensions,
    facts,
    kpis,
    models,
    operations,
    products,
    quality,
    recommendations,
    sales_analysis,
    star,
    warehouse,
    wide,
)
from almacen.sources.catalog import RawCatalog
from almacen.streaming import jobs as streams


def _raw(spark: SparkSession, raw_dir: str, *tables: str) -> RawCatalog:
    return RawCatalog.from_folder(spark, raw_dir, tables or None)


# -- dashboard figures -------------------------------------------------------

def kpi_sales_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sales and valid orders per month, sales channel and currency."""
    return kpis.kpi_sales_by_channel(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def kpi_sales_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sales, valid orders and average order value per month and currency."""
    return kpis.kpi_sales_monthly(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def kpi_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid units and sales per product, ranked by sales within its category."""
    return kpis.kpi_products(_raw(spark, raw_dir, "sales_order", "sales_order_item", "product"))


def kpi_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders, spend and first and last valid order dates per customer."""
    return kpis.kpi_customers(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def kpi_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number and amount of payments per raw payment method and status."""
    return kpis.kpi_payments(_raw(spark, raw_dir, "payment"))


def kpi_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments, share delivered and mean days in transit per raw carrier."""
    return kpis.kpi_shipments(_raw(spark, raw_dir, "shipment"))


def kpi_nps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Net promoter score per response month and channel."""
    return kpis.kpi_nps(_raw(spark, raw_dir, "nps_response"))


# -- dimensions --------------------------------------------------------------

def dim_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The distinct raw channel rows, without a surrogate key."""
    return dimensions.dim_channel(_raw(spark, raw_dir, "sales_channel"))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every customer row with a dense surrogate key."""
    return dimensions.dim_customer(_raw(spark, raw_dir, "shopper"))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every product row with a dense key, its category name and parent."""
    return dimensions.dim_product(_raw(spark, raw_dir, "product", "product_category"))


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores with a dense key and their address's city, province, postal code and country."""
    return dimensions.dim_store(_raw(spark, raw_dir, "retail_store", "address"))


def dim_address(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every address with its province name and code and a dense key."""
    return dimensions.dim_address(_raw(spark, raw_dir, "address", "province"))


def dim_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free daily calendar over the order days."""
    return dimensions.dim_calendar(_raw(spark, raw_dir, "sales_order"))


def dim_calendar_conformed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free daily calendar over the days of all facts."""
    tables = ("sales_order", "payment", "shipment", "web_session", "nps_response")
    return dimensions.dim_calendar_conformed(_raw(spark, raw_dir, *tables))


def dim_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Provinces with a dense key and their name."""
    return dimensions.dim_province(_raw(spark, raw_dir, "province"))


def dim_channel_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct channels with a dense key and the code as business key."""
    return dimensions.dim_channel_keyed(_raw(spark, raw_dir, "sales_channel"))


def calendar_day_of_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day of week (Monday 1 to Sunday 7) of every calendar day."""
    return dimensions.calendar_day_of_week(_raw(spark, raw_dir, "sales_order"))


def order_date_bounds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earliest and latest parsed order timestamps."""
    return dimensions.order_date_bounds(_raw(spark, raw_dir, "sales_order")["sales_order"])


# -- facts -------------------------------------------------------------------

def fact_sales_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order headers with a day key; fails on a malformed order date."""
    return facts.fact_sales_order(_raw(spark, raw_dir, "sales_order"))


def fact_sales_order_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean order lines."""
    return facts.fact_sales_order_item(_raw(spark, raw_dir, "sales_order_item"))


def fact_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments projected to the warehouse columns."""
    return facts.fact_payment(_raw(spark, raw_dir, "payment"))


def fact_shipment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments projected to the warehouse columns."""
    return facts.fact_shipment(_raw(spark, raw_dir, "shipment"))


def fact_nps_response(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey answers with parsed response times and a comment column."""
    return facts.fact_nps_response(_raw(spark, raw_dir, "nps_response"))


def fact_web_session(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web sessions projected to the warehouse columns (needs a web_session table)."""
    return facts.fact_web_session(_raw(spark, raw_dir, "web_session")["web_session"])


def fact_web_session_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web sessions with surrogate and date keys and an ended flag."""
    return facts.fact_web_session_keyed(_raw(spark, raw_dir, "web_session", "shopper"))


def fact_order_item_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean lines with a dense key and a gross amount."""
    return facts.fact_order_item_keyed(_raw(spark, raw_dir, "sales_order_item"))


def order_discount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order-level discount: the sum of line discounts of each order."""
    return facts.order_discount(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def fact_sales_order_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact with customer, channel and store surrogate keys."""
    return facts.fact_sales_order_keyed(
        _raw(spark, raw_dir, "sales_order", "shopper", "sales_channel", "retail_store", "address")
    )


def fact_sales_order_documented(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order fact under its documented names with the order-level discount."""
    return facts.fact_sales_order_documented(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def fact_nps_keyed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey answers with customer and channel surrogate keys and a day key."""
    return facts.fact_nps_keyed(_raw(spark, raw_dir, "nps_response", "shopper", "sales_channel"))


def fact_payment_conformed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments under their documented names with a paid day key."""
    return facts.fact_payment_conformed(_raw(spark, raw_dir, "payment"))


def fact_shipment_conformed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments with day keys and a delivered flag."""
    return facts.fact_shipment_conformed(_raw(spark, raw_dir, "shipment"))


# -- sales analysis ------------------------------------------------------------

def sales_by_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly valid ARS sales and orders by destination province."""
    return sales_analysis.sales_by_province(
        _raw(spark, raw_dir, "sales_order", "sales_order_item", "address", "retail_store", "province")
    )


def daily_sales_gap_filled(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily valid ARS sales on a gap-free calendar with a trailing 7-day mean."""
    return sales_analysis.daily_sales_gap_filled(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def channel_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month growth of valid sales per channel and currency."""
    return sales_analysis.channel_month_over_month(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def hourly_order_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and valid orders by weekday and hour of day."""
    return sales_analysis.hourly_order_heatmap(_raw(spark, raw_dir, "sales_order"))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders by number of lines, per channel."""
    return sales_analysis.basket_size_distribution(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def store_monthly_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores ranked by monthly valid sales, with the previous month's sales."""
    return sales_analysis.store_monthly_ranking(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


# -- products ------------------------------------------------------------------

def top_products_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten best-selling products of each month, ties at the cut kept."""
    return products.top_products_monthly(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def product_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ABC classification of products by cumulative share of valid sales."""
    return products.product_pareto(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def price_realization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Realised selling price against list price per product."""
    return products.price_realization(_raw(spark, raw_dir, "sales_order", "sales_order_item", "product"))


def inactive_product_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sales of inactive products and the last day each was sold."""
    return products.inactive_product_sales(_raw(spark, raw_dir, "sales_order", "sales_order_item", "product"))


def market_basket_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought together in at least ten valid orders."""
    return products.market_basket_pairs(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def category_paths(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Root, depth and id path of every category, flagging broken chains."""
    return products.category_paths(_raw(spark, raw_dir, "product_category"))


def category_rollup_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Own and whole-subtree valid sales of every category."""
    return products.category_rollup_sales(_raw(spark, raw_dir, "sales_order", "sales_order_item", "product", "product_category"))


# -- customers -----------------------------------------------------------------

def customer_rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores of customers with valid ARS orders."""
    return customers.customer_rfm_segments(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and the share active in later months."""
    return customers.customer_cohort_retention(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def customer_order_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean, median and longest days between consecutive valid orders."""
    return customers.customer_order_gaps(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def customer_email_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Emails shared by several customer ids once case and spaces are ignored."""
    return customers.customer_email_dedup(_raw(spark, raw_dir, "shopper"))


def customer_conflicting_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids with differing record versions and the columns that differ."""
    return customers.customer_conflicting_versions(_raw(spark, raw_dir, "shopper"))


def customer_identity_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids grouped by shared emails and phones, followed transitively."""
    return customers.customer_identity_components(_raw(spark, raw_dir, "shopper"))


# -- operations ----------------------------------------------------------------

def carrier_name_standardization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw carrier spelling with its canonical key and shipment count."""
    return operations.carrier_name_standardization(_raw(spark, raw_dir, "shipment"))


def delivery_time_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact transit-time percentiles per standardised carrier."""
    return operations.delivery_time_percentiles(_raw(spark, raw_dir, "shipment"))


def delivery_waiting_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of parcels still undelivered after each day, per standardised carrier."""
    return operations.delivery_waiting_curve(_raw(spark, raw_dir, "shipment"))


def late_delivery_by_province(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of deliveries over seven days per destination province and month."""
    return operations.late_delivery_by_province(
        _raw(spark, raw_dir, "shipment", "sales_order", "address", "province")
    )


def refund_rate_by_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund rate and refunded amount per normalised payment method."""
    return operations.refund_rate_by_method(_raw(spark, raw_dir, "payment"))


def nps_vs_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NPS by transit time of the customer's latest delivery before answering."""
    return operations.nps_vs_delivery(_raw(spark, raw_dir, "nps_response", "shipment", "sales_order"))


def address_standardization(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Standardised addresses with postal code class and province check."""
    return operations.address_standardization(_raw(spark, raw_dir, "address", "province"))


# -- data quality --------------------------------------------------------------

def raw_null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows and nulls of every raw column."""
    return quality.raw_null_profile(_raw(spark, raw_dir))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact copies, repeated and conflicting keys in every raw table."""
    return quality.duplicate_row_report(_raw(spark, raw_dir))


def orphan_reference_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dangling references between raw tables."""
    return quality.orphan_reference_report(_raw(spark, raw_dir))


def integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eleven warehouse assumptions and how many rows or ids break each."""
    return quality.integrity_report(_raw(spark, raw_dir))


def timestamp_parse_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order and survey timestamps counted by layout."""
    return quality.timestamp_parse_audit(_raw(spark, raw_dir, "sales_order", "nps_response"))


def order_line_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each header's subtotal against its clean lines."""
    return quality.order_line_reconciliation(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's total against its payments and refunds."""
    return quality.payment_reconciliation(_raw(spark, raw_dir, "sales_order", "payment"))


# -- warehouse writes ------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish every dimension, fact and the wide sales table."""
    return warehouse.refresh_warehouse(spark, raw_dir)


def refresh_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the six dimension tables."""
    return warehouse.refresh_dimensions(spark, raw_dir)


def refresh_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the fact tables."""
    return warehouse.refresh_facts(spark, raw_dir)


def refresh_wide_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the wide sales table."""
    return warehouse.refresh_wide_table(spark, raw_dir)


def export_wide_table_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the wide sales table as CSV partitioned by month; rows per partition."""
    return warehouse.export_wide_table_by_month(spark, raw_dir)


def quarantine_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write defective raw order lines, with reasons, to the quarantine table."""
    return warehouse.quarantine_order_lines(spark, raw_dir)


def email_validation_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write customer rows with a bad email to their own table; list them."""
    return warehouse.email_validation_quarantine(spark, raw_dir)


def scan_raw_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tables found in a folder, with column and row counts."""
    return warehouse.scan_raw_catalog(spark, raw_dir)


# -- streaming -------------------------------------------------------------------

def stream_valid_sales_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid sales per order day and currency, maintained from order and line streams."""
    return streams.stream_valid_sales_by_day(spark, raw_dir)


def stream_order_status_hourly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct orders per hour window and status over the order stream."""
    return streams.stream_order_status_hourly(spark, raw_dir)


def stream_payment_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct payments appended once each from the payment stream."""
    return streams.stream_payment_dedup(spark, raw_dir)


def stream_shipment_latest_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest shipment state per order, upserted from the shipment stream."""
    return streams.stream_shipment_latest_status(spark, raw_dir)


def stream_order_payment_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First PAID payment within 72 hours of each order, from two streams."""
    return streams.stream_order_payment_match(spark, raw_dir)


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    return recommendations.product_recommendations(_raw(spark, raw_dir, "sales_order", "sales_order_item", "product"))


def refresh_documented_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the star schema of the data dictionary; rows and null references per table."""
    return star.refresh_documented_warehouse(spark, raw_dir)


def incremental_surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The lasting surrogate key of every customer, product, store, address, channel and province."""
    return streams.incremental_surrogate_keys(spark, raw_dir)


def incremental_order_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and lines appended to their facts as they arrive; returns the line fact."""
    return streams.incremental_order_load(spark, raw_dir)


# -- approximate figures and samples ---------------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approx.approx_distinct_customers_monthly(_raw(spark, raw_dir, "sales_order"))


def approx_order_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of valid order totals per channel."""
    return approx.approx_order_value_quantiles(_raw(spark, raw_dir, "sales_order"))


def approx_heavy_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products on at least one percent of order lines."""
    return approx.approx_heavy_products(_raw(spark, raw_dir, "sales_order_item"))


def sample_orders_for_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A one-percent stratified random sample of valid orders per month and channel."""
    return approx.sample_orders_for_audit(_raw(spark, raw_dir, "sales_order"))


# -- models and forecasts ----------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers clustered into behavioural segments with k-means."""
    return models.customer_segments_kmeans(_raw(spark, raw_dir, "sales_order", "sales_order_item", "sales_channel"))


def daily_sales_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Next 28 days of valid ARS sales per channel."""
    return models.daily_sales_forecast(_raw(spark, raw_dir, "sales_order", "sales_order_item"))


def nps_promoter_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Survey answers scored by a promoter model; the answers it was not trained on are flagged."""
    return models.nps_promoter_model(
        _raw(spark, raw_dir, "nps_response", "sales_order", "sales_order_item", "payment", "shipment")
    )


def wide_sales_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 63-column wide sales table, one row per order line, without writing it."""
    return wide.wide_sales_table(_raw(spark, raw_dir))


def build_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the six dimensions as a set, without writing; their row counts."""
    return warehouse.count_tables(spark, warehouse.build_dimensions(_raw(spark, raw_dir)))


def build_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the fact tables as a set, without writing; their row counts."""
    return warehouse.count_tables(spark, warehouse.build_facts(_raw(spark, raw_dir)))


def order_fulfilment_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from order to first shipment and delivery per channel and order month."""
    return operations.order_fulfilment_lag(_raw(spark, raw_dir, "sales_order", "shipment"))


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Twelve-month value and repeat share of each first-purchase cohort (ARS)."""
    return customers.customer_lifetime_value(_raw(spark, raw_dir, "sales_order", "sales_order_item"))
