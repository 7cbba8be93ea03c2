"""Streaming jobs: split inputs streamed in several micro-batches, with a restart in between."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from almacen.sources.catalog import RawCatalog
from almacen.streaming import jobs as streams

from conftest import assert_same

TABLES = ("sales_order", "sales_order_item", "payment", "shipment")


@pytest.fixture(scope="module")
def split_input(spark, odd_dir):
    """The odd tables as folders of several files each, plus the rest delivered later."""
    raw = RawCatalog.from_folder(spark, odd_dir, TABLES)
    first = tempfile.mkdtemp(prefix="almacen-stream-")
    later = {}
    for name in TABLES:
        early, late = raw[name].randomSplit([0.7, 0.3], seed=7)
        early.repartition(3).write.parquet(os.path.join(first, name))
        later[name] = late
    return first, later


CASES = [
    (streams.stream_valid_sales_by_day, streams.STREAM_VALID_SALES_BY_DAY_SQL),
    (streams.stream_order_status_hourly, streams.STREAM_ORDER_STATUS_HOURLY_SQL),
    (streams.stream_payment_dedup, streams.STREAM_PAYMENT_DEDUP_SQL),
    (streams.stream_shipment_latest_status, streams.STREAM_SHIPMENT_LATEST_STATUS_SQL),
    (streams.stream_order_payment_match, streams.STREAM_ORDER_PAYMENT_MATCH_SQL),
    (streams.incremental_order_load, streams.INCREMENTAL_ORDER_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_with_restart_equals_batch(spark, split_input, odd_dir, job, sql):
    first, later = split_input
    # Each job gets its own copy of the input so that late files arrive only once per job.
    folder = tempfile.mkdtemp(prefix="almacen-in-")
    out = tempfile.mkdtemp(prefix="almacen-out-")
    for name in TABLES:
        spark.read.parquet(os.path.join(first, name)).write.parquet(os.path.join(folder, name))
    job(spark, folder, out, max_files_per_trigger=1).count()
    for name in TABLES:
        later[name].repartition(2).write.mode("append").parquet(os.path.join(folder, name))
    result = job(spark, folder, out, max_files_per_trigger=1)
    assert_same(result, odd_dir, sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_streams_keep_no_rows_in_operator_state(spark, small_dir, monkeypatch, job):
    # Operator state lives in the executors' memory, so it would limit how many rows a stream can take.
    ran = []
    run = streams._run
    monkeypatch.setattr(streams, "_run", lambda *args: ran.append(run(*args)) or ran[-1])
    assert job(spark, small_dir, tempfile.mkdtemp(prefix="almacen-out-")).count() > 0
    assert ran and not [state for query in ran for progress in query.recentProgress for state in progress["stateOperators"]]


def test_incremental_load_stops_on_malformed_date_without_committing(spark, small_dir):
    raw = RawCatalog.from_folder(spark, small_dir, ("sales_order", "sales_order_item"))
    folder = tempfile.mkdtemp(prefix="almacen-in-")
    out = tempfile.mkdtemp(prefix="almacen-out-")
    for name in ("sales_order", "sales_order_item"):
        raw[name].write.parquet(os.path.join(folder, name))
    lines = streams.incremental_order_load(spark, folder, out).count()
    order_fact = next(
        os.path.join(root, d) for root, dirs, _ in os.walk(out) for d in dirs if d == "fact_sales_order"
    )
    orders = spark.read.parquet(order_fact).count()
    assert lines > 0 and orders == raw["sales_order"].count()
    # A later file with a malformed order date, made up for this test.
    bad = raw["sales_order"].limit(3).withColumn("order_date", F.lit("31/02/2023"))
    bad.write.mode("append").parquet(os.path.join(folder, "sales_order"))
    with pytest.raises(Exception):
        streams.incremental_order_load(spark, folder, out)
    assert spark.read.parquet(order_fact).count() == orders
