"""Lasting surrogate keys over several loads, and warehouse versions with stops in between."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from almacen.plans import warehouse
from almacen.sources import fs
from almacen.sources.catalog import RawCatalog
from almacen.sources.versions import WarehouseVersions
from almacen.streaming import jobs as streams
from almacen.streaming import surrogate_keys


def keys_of(df):
    rows = df.collect()
    found = {(r.dimension, r.business_key): r.surrogate_key for r in rows}
    assert len(found) == len(rows)
    sizes = Counter(dimension for dimension, _ in found)
    for dimension, n in sizes.items():
        assert sorted(k for (d, _), k in found.items() if d == dimension) == list(range(1, n + 1))
    return found


def test_keys_last_over_loads_and_stops(spark, odd_dir, monkeypatch):
    folder, out = tempfile.mkdtemp(prefix="almacen-in-"), tempfile.mkdtemp(prefix="almacen-out-")
    later, expected = {}, set()
    for dimension, (table, column) in streams.DIMENSION_IDS.items():
        rows = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
        expected |= {(dimension, r[0]) for r in rows.select(column).distinct().collect() if r[0] is not None}
        early, later[table] = rows.randomSplit([0.5, 0.5], seed=3)
        early.repartition(2).write.parquet(os.path.join(folder, table))
    first = keys_of(streams.incremental_surrogate_keys(spark, folder, out, max_files_per_trigger=1))
    for table, rows in later.items():
        rows.write.mode("append").parquet(os.path.join(folder, table))

    # A stop after the block is written, before the stream notes that the batch is done.
    add = surrogate_keys.KeyTable.add

    def add_and_stop(self, ids):
        add(self, ids)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(surrogate_keys.KeyTable, "add", add_and_stop)
    with pytest.raises(Exception, match="stopped for the test"):
        streams.incremental_surrogate_keys(spark, folder, out, max_files_per_trigger=1)
    monkeypatch.undo()
    final = keys_of(streams.incremental_surrogate_keys(spark, folder, out, max_files_per_trigger=1))
    assert set(final) == expected
    assert {k: final[k] for k in first} == first
    assert keys_of(streams.incremental_surrogate_keys(spark, folder, out)) == final


def test_unfinished_key_blocks_do_not_count(spark):
    table = surrogate_keys.KeyTable(spark, tempfile.mkdtemp(prefix="almacen-keys-"))
    ids = spark.createDataFrame([("a", 5), ("a", 5), ("a", 3), ("b", 5), ("a", None), (None, 1)], "dimension string, business_key long")
    half = spark.createDataFrame([("a", 5, 99)], surrogate_keys.KEYS)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(fs.join(table.root, "block-half"))
    table.add(ids.limit(0))
    assert table.read().isEmpty()
    table.add(ids)
    assert keys_of(table.read()) == {("a", 3): 1, ("a", 5): 2, ("b", 5): 1}
    table.add(ids.unionByName(spark.createDataFrame([("a", 1)], ids.schema)))
    assert keys_of(table.read()) == {("a", 3): 1, ("a", 5): 2, ("a", 1): 3, ("b", 5): 1}


def publish(versions, spark, value, fail_at=None):
    load = versions.load()
    for name in ("x", "y"):
        if name == fail_at:
            raise RuntimeError("stopped for the test")
        load.stage(name, spark.range(value))
    load.commit()


def counts(versions, version="current"):
    return {name: df.count() for name, df in versions.read(version).items()}


def test_readers_see_one_load_at_any_moment(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="almacen-versions-")
    versions = WarehouseVersions(spark, root)
    assert counts(versions) == {}
    publish(versions, spark, 1)
    for stop in ("x", "y"):
        with pytest.raises(RuntimeError):
            publish(versions, spark, 7, fail_at=stop)
        assert counts(versions) == {"x": 1, "y": 1}
    # A stop just before the manifest is in place.
    monkeypatch.setattr(fs, "write_text", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped for the test")))
    with pytest.raises(RuntimeError):
        publish(versions, spark, 8)
    monkeypatch.undo()
    assert counts(WarehouseVersions(spark, root)) == {"x": 1, "y": 1}
    publish(versions, spark, 2)
    begun = versions.read()["x"]
    publish(versions, spark, 3)
    assert (counts(versions), counts(versions, "previous"), begun.count()) == ({"x": 3, "y": 3}, {"x": 2, "y": 2}, 2)
    # The first load is deleted; of the three that stopped, two had written something.
    assert len(versions.unused_loads()) == 2
    versions.restore_previous()
    assert (counts(versions), counts(versions, "previous")) == ({"x": 2, "y": 2}, {"x": 3, "y": 3})


def test_two_loads_at_once_do_not_mix(spark):
    versions = WarehouseVersions(spark, tempfile.mkdtemp(prefix="almacen-versions-"))
    one, two = versions.load(), WarehouseVersions(spark, versions.root).load()
    one.stage("x", spark.range(1))
    two.stage("x", spark.range(2))
    one.commit()
    with pytest.raises(FileExistsError):
        two.commit()
    assert counts(versions) == {"x": 1}


def test_failed_warehouse_load_keeps_the_current_version(spark, small_dir):
    raw = RawCatalog.from_folder(spark, small_dir)
    versions = WarehouseVersions(spark, tempfile.mkdtemp(prefix="almacen-versions-"))
    warehouse.publish_warehouse(versions, raw)
    before = versions.paths()
    assert len(before) == 13
    # A malformed order date, made up for this test.
    bad = raw.with_table("sales_order", raw["sales_order"].withColumn("order_date", F.lit("31/02/2023")))
    with pytest.raises(Exception):
        warehouse.publish_warehouse(versions, bad)
    assert versions.paths() == before
    found = {(r.version, r.table_name): r.row_count for r in warehouse.version_row_counts(versions).collect()}
    assert found["current", "fact_sales_order"] == raw["sales_order"].count() and len(found) == 13
