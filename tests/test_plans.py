"""Plan checks: no Cartesian products, nested-loop joins or Python evaluation in any job."""

import inspect

import pytest

from almacen import jobs

RISKY = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
JOBS = [
    (name, fn) for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_risky_operator(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [r for r in RISKY if r in plan]


def test_dense_keys_do_not_depend_on_partitioning(spark, small_dir):
    from almacen.operators.keys import dense_key
    from almacen.sources.catalog import RawCatalog

    shopper = RawCatalog.from_folder(spark, small_dir, ["shopper"])["shopper"]
    cols = shopper.columns
    a = {tuple(r) for r in dense_key(shopper, "k", cols, buckets=3).collect()}
    b = {tuple(r) for r in dense_key(shopper.repartition(7), "k", cols, buckets=5).collect()}
    assert a == b
    assert sorted(r[0] for r in a) == list(range(1, shopper.count() + 1))


def test_dense_keys_with_a_large_group_of_copies(spark):
    # Made-up rows for this test: one row copied 3000 times among a few distinct ones.
    from almacen.operators.keys import dense_key

    rows = [(1, "a")] * 3000 + [(0, "z"), (2, "b"), (None, "n")]
    df = spark.createDataFrame(rows, "id bigint, v string").repartition(5)
    keyed = dense_key(df, "k", ["id", "v"], buckets=4).collect()
    assert sorted(r["k"] for r in keyed) == list(range(1, 3004))
    by_row = {}
    for r in keyed:
        by_row.setdefault((r["id"], r["v"]), []).append(r["k"])
    assert by_row[(None, "n")] == [1] and by_row[(0, "z")] == [2] and by_row[(2, "b")] == [3003]
    assert sorted(by_row[(1, "a")]) == list(range(3, 3003))


def test_positions_within_groups(spark):
    from pyspark.sql import functions as F

    from almacen.operators.keys import position_in_group

    rows = [(g, i) for g in (None, 1, 2) for i in range(50 if g == 1 else 5)]
    df = spark.createDataFrame(rows, "g bigint, i bigint")
    got = position_in_group(df, ["g"], [F.col("i").asc()], "p").collect()
    assert all(r["p"] == r["i"] for r in got) and len(got) == len(rows)


def test_last_value_so_far_splits_a_hot_group(spark):
    from pyspark.sql import functions as F

    from almacen.operators.asof import last_value_so_far

    # Made-up events for this test: group 1 has many rows spread over several ranges,
    # with a value every 7th row; group 2 has two rows.
    rows = [(1, t, ("v%d" % t) if t % 7 == 0 else None) for t in range(1, 400)] + [(2, 1, None), (2, 2, "w")]
    df = spark.createDataFrame(rows, "g bigint, t bigint, v string")
    got = {(r["g"], r["t"]): r["o"]
           for r in last_value_so_far(df, "g", [F.col("t").asc()], "v", "o", buckets=6).collect()}
    for g, t, _ in rows:
        if g == 1:
            assert got[(g, t)] == (("v%d" % (t - t % 7)) if t >= 7 else None)
    assert got[(2, 1)] is None and got[(2, 2)] == "w"


def test_running_sums_across_ranges(spark):
    from pyspark.sql import functions as F

    from almacen.operators.asof import running_in_group

    rows = [(1, t, float(t)) for t in range(1, 300)] + [(2, 1, 5.0)]
    df = spark.createDataFrame(rows, "g bigint, t bigint, x double")
    got = {(r["g"], r["t"]): r["x_so_far"]
           for r in running_in_group(df, "g", [F.col("t").asc()], sums=["x"], buckets=5).collect()}
    assert all(got[(1, t)] == t * (t + 1) / 2 for t in range(1, 300)) and got[(2, 1)] == 5.0


def test_count_before_many_matches_brute_force(spark):
    from decimal import Decimal

    from almacen.operators.keys import count_before_many

    # Made-up rows for this test, with ties and nulls.
    rows = [(i, i % 5, Decimal(i % 7) if i % 11 else None, (i * 3) % 4) for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, a bigint, b decimal(10,2), c int")
    got = {r["id"]: (r["ca"], r["cb"], r["cc"], r["n"]) for r in count_before_many(
        df, [("a", "ca", False), ("b", "cb", False), ("c", "cc", True)], total="n").collect()}
    for i, a, b, c in rows:
        want_a = sum(1 for r in rows if r[1] < a)
        want_b = 0 if b is None else sum(1 for r in rows if r[2] is not None and r[2] < b)
        want_c = sum(1 for r in rows if r[3] > c)
        assert got[i] == (want_a, want_b, want_c, len(rows))
